"""Streaming versions of the business pipelines.

Pipeline state (pending marks, stock levels, orders, documents) never expires, so it is persisted in the
job's tables rather than in a state store, and late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline, lit

from tradeloom.operators import catalogue, feed, payloads, sync
from tradeloom.operators.joins import last_per_key, deduplicate_by_key, prefilter
from tradeloom.plans import stock_feed, stock_sync
from tradeloom.plans.bookkeeping import (
    CLAIMS_LEDGER,
    OUTBOX,
    claim_messages,
    filter_tables_by_keys,
    get_last_sequence_numbers,
)
from tradeloom.plans.order_import import run_orders
from tradeloom.plans.payment_import import run_payments
from tradeloom.plans.price_books import run_prices
from tradeloom.scratch import stage_as_parquet
from tradeloom.settings import (
    FeedSettings,
    OrderSettings,
    PaymentSettings,
    PriceSettings,
    SyncSettings,
)
from tradeloom.sources.ledger import Ledger
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.responses import flatten_variant_responses
from tradeloom.sources.tables import Tables
from tradeloom.streaming.runner import Pace, StreamHandle, start, start_ordered_stream

_PER_PRODUCT_TABLES = ("products", "warehouse_stock")
_STOCK_LEDGER = Ledger("stock_ledger", ["variant_gid"], catalogue.ledger_totals)
_SNAPSHOT_LEDGER = Ledger(
    "snapshot",
    ["variant_gid"],
    lambda versions_df: last_per_key(versions_df, ["variant_gid"], ["run_id"]),
)


def stream_stock_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: FeedSettings = FeedSettings(),
    pace: Pace = Pace(),
) -> StreamHandle:
    """Publish stock feeds as stock marks arrive.

    Each batch writes all publishable rows to ``outbox``, oldest first, paginated into as many messages as needed.
    Marks that can't be published yet stay in ``queue`` and are retried in every batch.
    """

    def publish_batch(run: Run, marks_df: DataFrame) -> None:
        tables = Tables(spark, input_dir, stock_marks=marks_df)
        regional_marks_df = stock_feed.regional_marks(tables)
        queue_df = stage_as_parquet(
            feed.aggregate_pending_products(
                regional_marks_df, tables.storefronts, run.previous("queue")
            )
        )
        filtered_tables = {
            name: prefilter(getattr(tables, name), queue_df, ["product_id"])
            for name in _PER_PRODUCT_TABLES
        }
        stock_df = stock_feed.publishable_stock(
            tables.using(**filtered_tables), settings
        )
        pages_df = feed.paginate_queue(queue_df, stock_df, settings.row_limit)
        messages = feed.build_page_messages(
            pages_df,
            tables.storefronts,
            tables.master_records,
            get_last_sequence_numbers(run),
        )
        # Acknowledge marks against the committed outbox, which on a replay predates the current stock.
        sent_df = run.write(OUTBOX, messages).select("store", inline("rows"))
        run.write("queue", feed.acknowledge_marks(queue_df, sent_df))

    marks_df = Tables(spark, input_dir).stream("stock_marks", pace.max_files_per_batch)
    return start(
        marks_df, JobOutput(spark, output_dir, "feed_stream"), pace, publish_batch
    )


def stream_stock_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: SyncSettings = SyncSettings(),
    pace: Pace = Pace(),
) -> StreamHandle:
    """Sync each feed message against the snapshot's stock plus all the deltas sent since.

    Pending messages are processed in id order. A message that arrives after a higher id has been synced is recorded in
    ``late_messages``, and its rows fail as ``superseded`` if they would overwrite newer stock. Writes ``sync_items``,
    their ``payloads``, each batch's net changes to ``stock_ledger``, and for each feed either an audit message to
    ``outbox`` or an entry to ``route_errors``.
    """

    def sync_batch(run: Run, tables: Tables) -> None:
        feed_messages = stock_sync.get_feed_messages(tables, sync.SYNC_MODES)
        audit_routing_future = run.alongside(
            partial(stock_sync.address_audits, run, tables, feed_messages)
        )
        feed_rows_df = last_per_key(
            stock_sync.feed_rows(tables, sync.SYNC_MODES),
            ["message_id", "sku"],
            ["row_idx"],
        )
        tables = filter_tables_by_keys(
            tables,
            lambda: feed_rows_df,
            store_variants="sku",
            products="sku",
            api_responses="message_id",
        )
        matched_df = stock_sync.match_feed_rows(tables, feed_rows_df)
        if run.output.runs(_STOCK_LEDGER.table, run.run_id):
            matched_df = stage_as_parquet(matched_df)
            matched_df = catalogue.with_ledger_stock(
                matched_df, _STOCK_LEDGER.earlier(run, matched_df)
            )
        reconciled_df = sync.reconcile_in_order(matched_df, settings)
        items_df = run.write(
            "sync_items", payloads.batch_adjustments(reconciled_df, settings.batch_size)
        )
        run.write_alongside(
            "payloads",
            payloads.build_adjustment_payloads(items_df, tables.storefronts, settings),
        )
        run.write_alongside(
            _STOCK_LEDGER.table, catalogue.build_ledger_entries(items_df)
        )
        stock_sync.write_audits(
            run, tables, items_df, audit_routing_future.result(), sync.SYNC_MODES
        )

    output = JobOutput(spark, output_dir, "sync_stream")
    return _stream_in_order(
        spark, input_dir, output, "STOCK", pace, sync_batch, read_once=True
    )


def stream_price_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: PriceSettings = PriceSettings(),
    pace: Pace = Pace(),
) -> StreamHandle:
    """Publish price books as requests arrive. A late request never overwrites documents from a newer request."""
    output = JobOutput(spark, output_dir, "price_stream")
    return _stream_messages(
        spark, input_dir, output, "PRICE", pace, partial(run_prices, settings=settings)
    )


def stream_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: OrderSettings = OrderSettings(),
    pace: Pace = Pace(),
) -> StreamHandle:
    """Import orders as messages arrive, tracking all imported orders and created addresses across batches.

    Pending messages are processed in id order. A message that arrives after a higher id has been imported is recorded
    in ``late_messages`` and still imported. If an order already exists, it is kept and the late copy is the duplicate.
    """
    output = JobOutput(spark, output_dir, "order_stream")
    return _stream_in_order(
        spark, input_dir, output, "ORDER", pace, partial(run_orders, settings=settings)
    )


def stream_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: PaymentSettings = PaymentSettings(),
    pace: Pace = Pace(),
) -> StreamHandle:
    """Import payments as messages arrive, in any order, deduplicating by message id."""
    output = JobOutput(spark, output_dir, "payment_stream")
    return _stream_messages(
        spark,
        input_dir,
        output,
        "PAYMENT",
        pace,
        partial(run_payments, settings=settings),
    )


def stream_variant_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> StreamHandle:
    """Upsert incoming variant lookup responses into the catalogue ``snapshot``.

    The first batch writes the full catalogue, and later batches write only the changed variants. Read it with
    ``output.current("snapshot", ["variant_gid"])``.
    """

    def upsert_batch(run: Run, responses: DataFrame) -> None:
        observations_df = catalogue.get_latest_observations(
            flatten_variant_responses(responses)
        )
        if run.output.runs(_SNAPSHOT_LEDGER.table, run.run_id):
            observations_df = stage_as_parquet(observations_df)
            run.write(
                _SNAPSHOT_LEDGER.table,
                catalogue.get_snapshot_changes(
                    _SNAPSHOT_LEDGER.earlier(run, observations_df), observations_df
                ),
            )
        else:
            run.write(
                _SNAPSHOT_LEDGER.table,
                catalogue.build_initial_snapshot(
                    Tables(spark, input_dir).store_variants, observations_df
                ),
            )

    responses = Tables(spark, input_dir).stream(
        "api_responses", pace.max_files_per_batch
    )
    lookups_df = responses.where(col("kind") == "variant_lookup").drop("request")
    return start(
        lookups_df, JobOutput(spark, output_dir, "variant_stream"), pace, upsert_batch
    )


def _stream_messages(
    spark: SparkSession,
    input_dir: str,
    output: JobOutput,
    message_type: str,
    pace: Pace,
    run_pipeline: Callable[[Run, Tables], object],
) -> StreamHandle:
    def process_batch(run: Run, batch_df: DataFrame) -> None:
        run_pipeline(
            run,
            claim_messages(
                run,
                Tables(spark, input_dir),
                deduplicate_by_key(batch_df, "message_id"),
            ),
        )

    messages = Tables(spark, input_dir).stream(
        "inbox_messages", pace.max_files_per_batch
    )
    return start(
        messages.where(col("type") == message_type), output, pace, process_batch
    )


def _stream_in_order(
    spark: SparkSession,
    input_dir: str,
    output: JobOutput,
    message_type: str,
    pace: Pace,
    run_pipeline: Callable[[Run, Tables], object],
    read_once: bool = False,
) -> StreamHandle:
    def process_batch(run: Run, batch_df: DataFrame, batch_filter: Column) -> None:
        tables = claim_messages(
            run,
            Tables(spark, input_dir),
            deduplicate_by_key(batch_df, "message_id"),
            batch_filter,
        )
        run.alongside(lambda: _record_late_messages(run))
        run_pipeline(run, tables)

    messages = (
        Tables(spark, input_dir)
        .stream("inbox_messages")
        .where(col("type") == message_type)
    )
    return start_ordered_stream(
        messages, output, pace, "message_id", process_batch, read_once
    )


def _record_late_messages(run: Run) -> None:
    """Record this run's messages with ids below the high-water mark as late, and update it in ``highest_id``."""
    claimed_df = run.read(CLAIMS_LEDGER.table)
    previous_df = run.previous("highest_id")
    high_water_mark = lit(None if previous_df is None else previous_df.first()[0]).cast(
        "long"
    )
    run.write(
        "late_messages",
        claimed_df.where(col("message_id") < high_water_mark).withColumn(
            "overtaken_by", high_water_mark
        ),
    )
    run.write(
        "highest_id",
        claimed_df.agg(
            greatest(F.max("message_id"), high_water_mark).alias("message_id")
        ),
    )
