"""Route inbox messages to flows and compute their processing state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from tradeloom.functions.conditions import first_match, zero_if_null
from tradeloom.operators.master import with_store_settings
from tradeloom.operators.sync import CHANGED, FULL

UNROUTED = "unrouted"


def route_messages(messages: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Add ``flow`` based on the message type and, for stock feeds, the store's sync mode."""
    message_type = col("type")
    sync_mode = col("sync_mode")
    flow = first_match(
        (message_type == "ORDER", "orders"),
        (message_type == "PAYMENT", "payments"),
        (message_type == "PRICE", "prices"),
        ((message_type == "STOCK") & (sync_mode == CHANGED), "changed_sync"),
        ((message_type == "STOCK") & (sync_mode == FULL), "full_sync"),
        default=UNROUTED,
    )
    with_sync_mode = with_store_settings(messages, storefronts, "sync_mode", how="left")
    return with_sync_mode.withColumn("flow", flow).drop("sync_mode")


def to_verdicts(outcomes: DataFrame, succeeded: Column) -> DataFrame:
    """Select ``message_id`` and a ``succeeded`` flag from a flow's outcomes."""
    return outcomes.select("message_id", succeeded.alias("succeeded"))


def compute_message_states(
    routed_messages: DataFrame, flow_verdicts: DataFrame
) -> DataFrame:
    """Count each message's successes and failures and derive its ``state``: skipped, done, error or partial."""
    counts = flow_verdicts.groupBy("message_id").agg(
        count_if("succeeded").alias("succeeded"),
        count_if(~col("succeeded")).alias("failed"),
    )
    succeeded = zero_if_null("succeeded")
    failed = zero_if_null("failed")
    state = first_match(
        (succeeded + failed == 0, "skipped"),
        (failed == 0, "done"),
        (succeeded == 0, "error"),
        default="partial",
    )
    return routed_messages.join(counts, "message_id", "left").select(
        "message_id",
        "flow",
        state.alias("state"),
        succeeded.alias("succeeded"),
        failed.alias("failed"),
    )
