"""History of the stock levels published by feeds, with point-in-time lookups per store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tradeloom.operators.joins import last_per_key
from tradeloom.operators.ordered import OrderedGroups
from tradeloom.scratch import checkpoint

LEVEL_KEY = ["store", "sku"]


def get_stock_reports(feed_rows: DataFrame) -> DataFrame:
    """Return the parsed feed rows that have a store, SKU and quantity."""
    is_valid = (
        col("store").isNotNull() & (col("sku") != "") & col("quantity").isNotNull()
    )
    return feed_rows.where(is_valid).select(
        *LEVEL_KEY, "received_at", "message_id", "row_idx", "quantity"
    )


def build_level_history(reports: DataFrame) -> DataFrame:
    """Collapse consecutive equal quantities into SCD Type 2 periods. The current period has a null ``valid_to``."""
    received_at = col("received_at")
    is_period_start = col("opens")
    timeline_rows = (
        _build_timeline(reports)
        .last_before("open_since", when(is_period_start, received_at))
        .rows
    )
    null_value = lit(None)
    # Every report counts toward its own period; a report that starts a period also closes the previous one.
    report_event = struct(
        when(is_period_start, received_at).otherwise(col("open_since")),
        null_value,
        "quantity",
    )
    close_event = when(is_period_start, struct("open_since", received_at, null_value))
    event_schema = (
        "struct<valid_from: timestamp_ntz, valid_to: timestamp_ntz, quantity: bigint>"
    )
    return (
        timeline_rows.select(
            *LEVEL_KEY,
            inline(
                array(report_event.cast(event_schema), close_event.cast(event_schema))
            ),
        )
        .where(col("valid_from").isNotNull())
        .groupBy(*LEVEL_KEY, "valid_from")
        .agg(
            F.max("valid_to").alias("valid_to"),
            F.max("quantity").alias("quantity"),
            count("quantity").alias("reports"),
        )
        .withColumn("out_of_stock", col("quantity") <= 0)
    )


def get_level_changes(reports: DataFrame) -> DataFrame:
    """Return the start of each ``build_level_history`` period: store, sku, valid_from and quantity."""
    period_starts = _build_timeline(reports).rows.where("opens")
    return period_starts.select(
        *LEVEL_KEY, col("received_at").alias("valid_from"), "quantity"
    )


def stock_as_of(order_rows: DataFrame, levels: DataFrame) -> DataFrame:
    """As-of join each well-formed order row to the stock level last sent to its store when the order arrived.

    Levels and orders are unioned into one timeline per SKU to avoid join fan-out on frequently ordered SKUs.
    """
    level = struct(
        col("quantity").alias("published_stock"),
        col("valid_from").alias("published_since"),
    )
    level_changes = levels.select(
        *LEVEL_KEY, col("valid_from").alias("received_at"), level.alias("level")
    )
    order_lines = order_rows.where(~col("malformed")).select(
        *LEVEL_KEY, "received_at", "message_id", "row_idx", "quantity"
    )
    events = checkpoint(
        order_lines.unionByName(level_changes, allowMissingColumns=True)
    )
    # Level changes have a null message_id, so they sort before orders with the same timestamp.
    timeline = OrderedGroups.of(
        events, LEVEL_KEY, ["received_at", "message_id", "row_idx"]
    )
    return (
        timeline.last_before("shown", col("level"))
        .rows.where(col("message_id").isNotNull())
        .select("message_id", "row_idx", *LEVEL_KEY, "quantity", "shown.*")
        .withColumn("exceeds_stock", col("quantity") > col("published_stock"))
    )


def _build_timeline(reports: DataFrame) -> OrderedGroups:
    """Order reports by time, keeping the last per timestamp, and set ``opens`` where the quantity changes."""
    arrival_order = ["message_id", "row_idx"]
    deduplicated = last_per_key(
        reports, [*LEVEL_KEY, "received_at"], arrival_order
    ).drop(*arrival_order)
    timeline = OrderedGroups.of(deduplicated, LEVEL_KEY, ["received_at"]).last_before(
        "previous", col("quantity")
    )
    return timeline.with_column("opens", ~col("quantity").eqNullSafe(col("previous")))
