"""Batch stock adjustments into JSON payloads and derive their outcomes from storefront responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from tradeloom.functions import ids, json
from tradeloom.functions.conditions import zero_if_null
from tradeloom.operators.joins import last_per_key
from tradeloom.operators.master import with_store_settings
from tradeloom.operators.outbox import collect_in_order
from tradeloom.operators.sync import CHANGED, is_pending
from tradeloom.settings import SyncSettings

# Batch statuses and the success message, as they appear in the audit logs.
SUCCESS, FAIL = "Success", "Fail"
SUCCESS_MESSAGE = "Successfully updated stock"

BATCH_KEY = ["message_id", "batch_no"]

_REQUEST_KEY = ["message_id", "request_key"]


def batch_adjustments(items: DataFrame, batch_size: int) -> DataFrame:
    """Add ``batch_no`` to each message's pending items in row order, ``batch_size`` per batch; null for other items."""
    window = (
        Window.partitionBy("message_id")
        .orderBy("row_idx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    batch_no = floor((count_if(is_pending()).over(window) - 1) / batch_size).cast("int")
    return items.withColumn("batch_no", when(is_pending(), batch_no))


def payload_id() -> Column:
    """Return a deterministic batch id. Deltas aren't idempotent, so a sender must skip ids it has already sent."""
    return concat_ws(
        "/", lit("stock"), *(col(name).cast("string") for name in BATCH_KEY)
    )


def build_adjustment_payloads(
    batched: DataFrame, storefronts: DataFrame, settings: SyncSettings
) -> DataFrame:
    """Build one JSON ``payload`` per batch, in the format required by the store's sync mode."""
    batches = (
        batched.where(is_pending())
        .groupBy(*BATCH_KEY, "store", "sync_mode")
        .agg(
            count("*").cast("int").alias("item_count"),
            F.sum("delta").alias("net_delta"),
            F.min("row_idx").alias("first_row"),
            F.max("row_idx").alias("last_row"),
            collect_in_order(struct("item_gid", "delta"), "row_idx").alias("items"),
        )
    )
    payload = when(col("sync_mode") == CHANGED, _bulk_payload(settings)).otherwise(
        _item_payload(settings)
    )
    return with_store_settings(batches, storefronts, "location_ref").select(
        *BATCH_KEY,
        "store",
        "item_count",
        "net_delta",
        "first_row",
        "last_row",
        payload.alias("payload"),
        payload_id().alias("payload_id"),
    )


def batch_outcomes(batches: DataFrame, write_results: DataFrame) -> DataFrame:
    """Add ``attempts``, ``accepted``, ``status`` and ``message`` to each batch from its classified responses.

    Any accepted response marks the batch as a ``Success``; several mean that the deltas were applied more than once.
    """
    response_stats = (
        write_results.where(col("kind") == "stock_write")
        .groupBy("message_id", "request_key")
        .agg(
            count("*").alias("attempts"),
            count_if(col("outcome") == "ok").alias("accepted"),
            max_by("outcome", "response_id").alias("last_outcome"),
        )
    )
    succeeded = col("accepted") > 0
    failure_reason = coalesce("last_outcome", lit("no_response"))
    outcome_columns = {
        "attempts": zero_if_null("attempts"),
        "accepted": zero_if_null("accepted"),
        "status": when(succeeded, SUCCESS).otherwise(FAIL),
        "message": when(succeeded, SUCCESS_MESSAGE).otherwise(failure_reason),
    }
    return (
        batches.withColumn("request_key", col("batch_no").cast("string"))
        .join(response_stats, _REQUEST_KEY, "left")
        .withColumns(outcome_columns)
        .drop("request_key", "last_outcome")
    )


def sent_adjustments(batched: DataFrame) -> DataFrame:
    """Return the items assigned to a batch, with the variant snapshot that each ``delta`` was computed from."""
    return batched.where(col("batch_no").isNotNull()).select(
        *BATCH_KEY, "sku", "variant_gid", "seen_at", "delta"
    )


def get_confirmed_adjustments(
    batched: DataFrame, accepted_writes: DataFrame
) -> DataFrame:
    """Return the ``sent_adjustments`` whose batch the storefront accepted, with ``accepted_at`` and ``payload_id``."""
    sent = sent_adjustments(batched).withColumn(
        "request_key", col("batch_no").cast("string")
    )
    confirmed = sent.join(accepted_writes, _REQUEST_KEY)
    return confirmed.drop("request_key").withColumn("payload_id", payload_id())


def with_last_error(batches: DataFrame, failed_calls: DataFrame) -> DataFrame:
    """Add ``status_code`` and ``error_text`` from each batch's last failed response; nulls if it has none."""
    errors = last_per_key(
        failed_calls.where(col("kind") == "stock_write"), _REQUEST_KEY, ["response_id"]
    )
    keyed = batches.withColumn("request_key", col("batch_no").cast("string"))
    return keyed.join(
        errors.select(*_REQUEST_KEY, "status_code", "error_text"), _REQUEST_KEY, "left"
    ).drop("request_key")


def renumber_batches(
    batched: DataFrame, existing: DataFrame, responses: DataFrame
) -> DataFrame:
    """Offset each message's batch numbers past those in ``existing`` or ``responses`` to avoid payload id collisions."""
    writes = responses.where(
        (col("kind") == "stock_write") & col("request_key").rlike(r"\A[0-9]{1,8}\z")
    )
    used_numbers = existing.select(BATCH_KEY).union(
        writes.select("message_id", col("request_key").try_cast("int"))
    )
    offsets = used_numbers.groupBy("message_id").agg(
        (F.max("batch_no") + 1).alias("first_free")
    )
    shifted = batched.join(offsets, "message_id", "left").withColumn(
        "batch_no", col("batch_no") + zero_if_null("first_free")
    )
    return shifted.drop("first_free")


def _bulk_payload(settings: SyncSettings) -> Column:
    def build_adjustment(item: Column) -> Column:
        token = ids.item_token(item["item_gid"], settings.platform)
        return struct(
            token.alias("inventoryItemId"), item["delta"].alias("availableDelta")
        )

    location = ids.location_token("location_ref", settings.platform).alias("locationId")
    return json.to_json_with_nulls(
        struct(
            location,
            transform("items", build_adjustment).alias("inventoryItemAdjustments"),
        )
    )


def _item_payload(settings: SyncSettings) -> Column:
    def build_adjustment(item: Column) -> Column:
        location = ids.location_gid("location_ref", settings.platform).alias(
            "locationId"
        )
        return struct(
            ids.strip_gid_prefix(item["item_gid"]).alias("inventoryItemId"),
            item["delta"].alias("delta"),
            location,
        )

    return json.to_json_with_nulls(transform("items", build_adjustment))
