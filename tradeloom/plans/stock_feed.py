"""Publishing stock feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeloom.operators import backlog, feed, queue_health
from tradeloom.operators.joins import find_hot_keys, union_all
from tradeloom.operators.master import with_region
from tradeloom.plans import mark_queue
from tradeloom.plans.bookkeeping import OUTBOX, claim_files, get_last_sequence_numbers
from tradeloom.settings import FeedSettings
from tradeloom.sources.messages import read_stock_feed
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.tables import Tables

_REQUEUE_JOB = "lost_changes"
_REQUEUED = "requeued_marks"


def publish_stock_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: FeedSettings = FeedSettings(),
    take_marks: bool = True,
) -> Run:
    """Send each store its oldest stock changes, then clear them from its queue.

    The files of ``stock_marks`` that no earlier run has taken join the queue, and so do the marks that
    ``requeue_lost_changes`` has written to the same output folder. Without ``take_marks``, the run only works off the
    backlog. Writes ``feed_rows``, then ``outbox``, and last the new version of the ``mark_queue``.
    """
    tables = Tables(spark, input_dir)
    sources = (
        [tables.stock_marks, JobOutput(spark, output_dir, _REQUEUE_JOB).read(_REQUEUED)]
        if take_marks
        else []
    )
    with JobOutput(spark, output_dir, "stock_feed").run(run_id) as run:
        marks = union_all(tables.stock_marks.limit(0), *claim_files(run, *sources))
        tables = tables.using(stock_marks=marks)
        mark_queue.enqueue(run, regional_marks(tables), tables.storefronts)
        rows = run.produce(
            "feed_rows",
            lambda: feed_rows(
                tables, settings, mark_queue.read_version(run.output, run_id - 1)
            ),
        )
        write_outbox(run, tables, rows)
        mark_queue.commit_dequeue(run, rows)
    return run


def requeue_lost_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    marked_at: datetime | None = None,
    settings: FeedSettings = FeedSettings(),
) -> Run:
    """Find published stock figures that are outdated, and mark those products again that have no mark left.

    Writes ``outdated_figures``, and ``requeued_marks`` dated ``marked_at`` (by default now), which the next feed run in
    the same output folder takes in. A figure is requeued once for each warehouse stock that it is found to miss.
    All of ``stock_marks`` counts as still waiting.
    """
    tables = Tables(spark, input_dir)
    published = read_stock_feed(tables.inbox_messages)
    figures = queue_health.outdated_figures(
        published,
        publishable_stock(tables, settings),
        regional_marks(tables),
        tables.storefronts,
    )
    moment = lit((marked_at or datetime.now()).isoformat()).cast("timestamp_ntz")
    with JobOutput(spark, output_dir, _REQUEUE_JOB).run(run_id) as run:
        lost = run.write("outdated_figures", figures).where("lost")
        previous = run.previous("outdated_figures")
        newly_lost = lost if previous is None else lost.subtract(previous)
        run.write(
            _REQUEUED,
            queue_health.build_correction_marks(
                newly_lost, tables.master_records, moment
            ),
        )
    return run


def render_stock_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: FeedSettings = FeedSettings(),
) -> Run:
    """Write only the ``outbox``, for a back office that clears its own queue. A repeated run replaces it."""
    tables = Tables(spark, input_dir)
    with JobOutput(spark, output_dir, "rendered_feed").run(run_id, replace=True) as run:
        write_outbox(run, tables, feed_rows(tables, settings))
    return run


def regional_marks(tables: Tables) -> DataFrame:
    """The marks whose warehouse has a region, with that region."""
    return with_region(tables.stock_marks, tables.master_records)


def publishable_stock(
    tables: Tables, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """What a feed would say about each product, region and code."""
    return feed.get_publishable_stock(
        tables.warehouse_stock,
        tables.products,
        tables.master_records,
        settings.channel_ref,
    )


def build_all_feed_rows(
    tables: Tables, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """A feed row for every change among the marks."""
    hot = find_hot_keys(tables.stock_marks, "product_id")
    return feed.build_regional_feed_rows(
        regional_marks(tables), publishable_stock(tables, settings), hot
    )


def build_backlog_schedule(
    tables: Tables, settings: FeedSettings = FeedSettings()
) -> DataFrame:
    """The run in which each store would be sent each marked product."""
    hot = find_hot_keys(tables.stock_marks, "product_id")
    rows = feed.build_regional_feed_rows(
        regional_marks(tables), publishable_stock(tables, settings), hot
    )
    return backlog.schedule_backlog(rows, tables.storefronts, settings.row_limit, hot)


def feed_rows(
    tables: Tables,
    settings: FeedSettings = FeedSettings(),
    queue: DataFrame | None = None,
) -> DataFrame:
    """The rows of each store's next feed, from the new marks and the ``queue`` left by earlier runs."""
    stock = publishable_stock(tables, settings)
    return feed.get_oldest_changes(
        regional_marks(tables), queue, stock, tables.storefronts, settings.row_limit
    )


def write_outbox(run: Run, tables: Tables, rows: DataFrame) -> DataFrame:
    """Store one CSV message per store with feed ``rows``."""
    return run.write(
        OUTBOX,
        feed.build_feed_messages(
            rows,
            tables.storefronts,
            tables.master_records,
            get_last_sequence_numbers(run),
        ),
    )
