"""Jobs that incrementally maintain history tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tradeloom.operators import stock_history
from tradeloom.operators.joins import lookup, union_all, anti_join
from tradeloom.operators.queue_health import build_daily_product_sketches
from tradeloom.operators.stock_history import LEVEL_KEY
from tradeloom.plans.bookkeeping import claim_files, claim_messages
from tradeloom.plans.stock_feed import regional_marks
from tradeloom.sources.messages import read_stock_feed
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.tables import Tables


def update_stock_history(
    spark: SparkSession, input_dir: str, output_dir: str, run_id: int
) -> Run:
    """Merge the new feed messages into a new version of ``history``.

    A late-arriving message can split an existing period, so the underlying ``reports`` are also persisted. Only
    the SKUs affected by the new messages are rebuilt from them.
    """
    tables = Tables(spark, input_dir)
    with JobOutput(spark, output_dir, "stock_history").run(run_id) as run:
        tables = claim_messages(
            run, tables, tables.inbox_messages.where(col("type") == "STOCK")
        )
        reports = run.write(
            "reports",
            stock_history.get_stock_reports(read_stock_feed(tables.inbox_messages)),
        )
        unchanged_history = run.previous("history")
        if unchanged_history is not None:
            affected_keys = reports.select(LEVEL_KEY).distinct()
            unchanged_history = anti_join(unchanged_history, affected_keys, LEVEL_KEY)
            reports = union_all(
                reports,
                lookup(run.earlier("reports"), affected_keys, LEVEL_KEY, "left_semi"),
            )
        run.write(
            "history",
            union_all(stock_history.build_level_history(reports), unchanged_history),
        )
    return run


def summarize_marks(
    spark: SparkSession, input_dir: str, output_dir: str, run_id: int
) -> Run:
    """Append ``daily_sketches`` for the marks in new files. A day's sketches from multiple runs are merged on read."""
    tables = Tables(spark, input_dir)
    with JobOutput(spark, output_dir, "mark_summaries").run(run_id) as run:
        [marks] = claim_files(run, tables.stock_marks)
        run.write(
            "daily_sketches",
            build_daily_product_sketches(
                regional_marks(tables.using(stock_marks=marks))
            ),
        )
    return run
