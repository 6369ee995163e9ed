"""Queries for the stock feed and its queue of change marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import queue_health, stock_history
from tradeloom.plans import history, mark_queue, stock_feed
from tradeloom.scratch import new_scratch_path
from tradeloom.sources.messages import read_order_messages, read_stock_feed
from tradeloom.sources.tables import Tables


def publish_stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed job and return the rows it sends: each store's oldest changes with their regional stock."""
    return stock_feed.publish_stock_feed(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("feed_rows")


def acknowledge_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed job and return the marks remaining in each store's queue."""
    run = stock_feed.publish_stock_feed(spark, data_dir, new_scratch_path(spark), 1)
    return mark_queue.read_version(run.output, run.run_id).drop("region")


def stock_feed_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's next feed as a CSV message with its route and sequence number."""
    outbox = stock_feed.render_stock_feed(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("outbox")
    return outbox.select(
        "store",
        "backend_id",
        "route_id",
        "sequence_no",
        "direction",
        "type",
        "state",
        "body",
    )


def regional_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feed row for every queued change, without store filters or row limits."""
    return stock_feed.build_all_feed_rows(Tables(spark, data_dir))


def drain_stock_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run in which each store would get each product if the feed job ran until it had nothing to send."""
    return stock_feed.build_backlog_schedule(Tables(spark, data_dir))


def stuck_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marks that will never be dequeued, with the reason for each."""
    tables = Tables(spark, data_dir)
    return queue_health.stuck_marks(
        tables.stock_marks,
        tables.warehouse_stock,
        tables.products,
        tables.master_records,
        tables.storefronts,
    )


def requeue_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale published stock levels, flagging those with no pending mark to correct them."""
    return stock_feed.requeue_lost_changes(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("outdated_figures")


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with at least 0.2% of a region's marks, which crowd other products out of its feeds."""
    tables = Tables(spark, data_dir)
    return queue_health.find_heavy_hitters(tables.stock_marks, tables.master_records)


def approx_changed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed products per region by day, by week and overall, from stored daily sketches."""
    run = history.summarize_marks(spark, data_dir, new_scratch_path(spark), 1)
    return queue_health.estimate_changed_products_by_period(run.read("daily_sketches"))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the latency from stock change to feed, per store and month."""
    return queue_health.estimate_feed_latency(
        read_stock_feed(Tables(spark, data_dir).inbox_messages)
    )


def stock_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of the stock levels published to each store, with stock-outs flagged."""
    return history.update_stock_history(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("history")


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its store's stock level as of the time the order was received."""
    messages = Tables(spark, data_dir).inbox_messages
    level_changes = stock_history.get_level_changes(
        stock_history.get_stock_reports(read_stock_feed(messages))
    )
    return stock_history.stock_as_of(read_order_messages(messages), level_changes)
