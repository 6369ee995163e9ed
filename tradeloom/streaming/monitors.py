"""Streaming monitors for the stock queue, storefront APIs and incoming payments.

State is persisted in tables, and each micro-batch reads back only the part it affects. Late-arriving rows are
therefore always counted, with no state store growth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tradeloom.functions import dates
from tradeloom.operators import queue_health, watch
from tradeloom.operators.joins import (
    last_per_key,
    lookup,
    deduplicate_by_key,
    anti_join,
)
from tradeloom.operators.master import with_region
from tradeloom.plans.bookkeeping import claim_messages
from tradeloom.scratch import checkpoint, stage_as_parquet
from tradeloom.sources.ledger import Ledger
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.tables import Tables
from tradeloom.streaming.runner import Pace, StreamHandle, start

_BURSTS_LEDGER = Ledger(
    "bursts", ["product_id", "region"], queue_health.standing_bursts
)
_CALLS_LEDGER = Ledger(
    "calls", ["response_id"], lambda calls: calls.select("response_id")
)
_WINDOWS_LEDGER = Ledger(
    "windows",
    watch.WINDOW_KEY,
    lambda versions: last_per_key(versions, watch.WINDOW_KEY, ["run_id"]),
)
_ENTRIES_LEDGER = Ledger("entries", watch.MATCH_KEY)


def stream_mark_rates(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> StreamHandle:
    """Count marks, distinct changes and distinct products per region and hour, including late-arriving marks.

    Each micro-batch appends its incremental counts to ``rate_increments``; see ``mark_rates`` for the totals. To
    identify new records, it reads previous ``changes`` for only the hours that the batch spans.
    """

    def process_batch(run: Run, marks: DataFrame) -> None:
        regional_marks = with_region(marks, Tables(spark, input_dir).master_records)
        changes = run.write(
            "changes", queue_health.count_marks_per_change(regional_marks)
        )
        previous_changes = run.earlier("changes")
        if previous_changes is not None:
            previous_changes = previous_changes.where(_build_hour_range_filter(changes))
        run.write(
            "rate_increments",
            queue_health.compute_rate_increments(changes, previous_changes),
        )

    return start(
        _read_dated_marks(spark, input_dir, pace),
        JobOutput(spark, output_dir, "mark_rate_stream"),
        pace,
        process_batch,
    )


def mark_rates(output: JobOutput) -> DataFrame:
    """Sum the increments written by ``stream_mark_rates`` into current totals per region and hour."""
    totals = [F.sum(name).alias(name) for name in ("marks", "changes", "product_count")]
    return output.read("rate_increments").groupBy("region", "hour_start").agg(*totals)


def stream_change_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    gap_minutes: int = 10,
    pace: Pace = Pace(),
) -> StreamHandle:
    """Sessionize marks into ``bursts`` per product and region, splitting on gaps longer than ``gap_minutes``.

    A session window would require a watermark and send a hot product key to a single task. Instead, each batch's
    marks are pre-aggregated and merged with the stored bursts for the same products, so an arbitrarily late mark
    can still merge two bursts.
    """

    def process_batch(run: Run, marks: DataFrame) -> None:
        regional_marks = with_region(marks, Tables(spark, input_dir).master_records)
        row_count = marks.count()
        spans = queue_health.aggregate_mark_spans(
            regional_marks, gap_minutes, row_count
        )
        stored_bursts = None
        if run.output.runs(_BURSTS_LEDGER.table, run.run_id):
            spans = checkpoint(spans)
            join_keys = _BURSTS_LEDGER.keys
            burst_history = stage_as_parquet(
                lookup(
                    _BURSTS_LEDGER.earlier(run, spans),
                    spans.select(join_keys).distinct(),
                    join_keys,
                    "left_semi",
                )
            )
            stored_bursts = queue_health.standing_bursts(burst_history)
            row_count = row_count + burst_history.count()
        run.write(
            _BURSTS_LEDGER.table,
            queue_health.merge_bursts(spans, stored_bursts, gap_minutes, row_count),
        )

    return start(
        _read_dated_marks(spark, input_dir, pace),
        JobOutput(spark, output_dir, "burst_stream"),
        pace,
        process_batch,
    )


def change_bursts(output: JobOutput) -> DataFrame:
    """Return the current bursts from ``stream_change_bursts``, including those that may still be extended."""
    return queue_health.standing_bursts(output.read(_BURSTS_LEDGER.table)).drop(
        "run_id"
    )


def stream_api_failure_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_calls: int = 5,
    failure_share: float = 0.25,
    pace: Pace = Pace(),
) -> StreamHandle:
    """Count each store's calls and failures in six-hour windows that slide by the hour, and flag outages.

    Each micro-batch writes its new ``calls`` and the updated ``windows``; read the windows with ``output.current``.
    """

    def process_batch(run: Run, responses: DataFrame) -> None:
        batch_calls = responses.select(
            "response_id", "store", "status_code", "called_at"
        ).distinct()
        new_calls = run.write(
            _CALLS_LEDGER.table,
            anti_join(
                batch_calls, _CALLS_LEDGER.earlier(run, responses), _CALLS_LEDGER.keys
            ),
        )
        increments = watch.count_failures_by_window(new_calls)
        run.write(
            _WINDOWS_LEDGER.table,
            watch.evaluate_alerts(
                increments,
                _WINDOWS_LEDGER.earlier(run, increments),
                min_calls,
                failure_share,
            ),
        )

    stream = Tables(spark, input_dir).stream("api_responses", pace.max_files_per_batch)
    return start(
        stream, JobOutput(spark, output_dir, "api_failure_stream"), pace, process_batch
    )


def stream_order_payment_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    days_before: int = 1,
    days_after: int = 7,
    pace: Pace = Pace(),
) -> StreamHandle:
    """Match orders to payments on account and reference within the time window, and append them to ``pairs``.

    Either side may arrive first; it is retained in ``entries`` indefinitely so that a later batch can match it.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        messages = claim_messages(
            run, Tables(spark, input_dir), deduplicate_by_key(batch_df, "message_id")
        ).inbox_messages
        new_entries = run.write(
            _ENTRIES_LEDGER.table,
            watch.build_match_entries(messages, days_before, days_after),
        )
        run.write(
            "pairs",
            watch.find_new_matches(
                new_entries,
                _ENTRIES_LEDGER.earlier(run, new_entries),
                days_before,
                days_after,
            ),
        )

    stream = Tables(spark, input_dir).stream("inbox_messages", pace.max_files_per_batch)
    output = JobOutput(spark, output_dir, "order_payment_stream")
    return start(
        stream.where(col("type").isin("ORDER", "PAYMENT")), output, pace, process_batch
    )


def _read_dated_marks(spark: SparkSession, input_dir: str, pace: Pace) -> DataFrame:
    marks = Tables(spark, input_dir).stream("stock_marks", pace.max_files_per_batch)
    return marks.where(col("date_added").isNotNull())


def _build_hour_range_filter(changes: DataFrame) -> Column:
    """Build a filter for the clock hours spanned by ``changes``. Literal bounds enable Parquet file skipping."""
    hour = dates.hour_start(col("date_added"))
    bounds = changes.agg(
        F.min(hour).cast("string"),
        (F.max(hour) + expr("interval 1 hour")).cast("string"),
    ).first()
    return col("date_added").between(
        *(lit(bound).cast("timestamp_ntz") for bound in bounds)
    )
