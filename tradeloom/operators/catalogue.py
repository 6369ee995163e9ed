"""Storefront catalogue snapshot: id normalization, incremental updates, and drift from warehouse stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tradeloom.functions import ids
from tradeloom.functions.conditions import first_match, zero_if_null
from tradeloom.functions.numbers import truncate
from tradeloom.operators.joins import last_per_key, lookup, prefilter, union_all
from tradeloom.operators.master import with_store_settings
from tradeloom.operators.sync import FAILED, SUPERSEDED, deduplicate_variants
from tradeloom.sources.schemas import TABLE_SCHEMAS

VARIANT_COLUMNS = TABLE_SCHEMAS["store_variants"].names
_OBSERVATION_KEY = ["variant_gid", "seen_at"]


def normalize_remote_ids(
    variants: DataFrame, storefronts: DataFrame, platform: str
) -> DataFrame:
    """Return each variant's unprefixed ids, and the encoded item and location ids used by stock writes."""
    distinct_variants = variants.select(
        "variant_gid", "store", "item_gid", "product_gid"
    ).distinct()
    return with_store_settings(
        distinct_variants, storefronts, "location_ref", how="left"
    ).select(
        "variant_gid",
        ids.strip_gid_prefix("variant_gid").alias("variant_ref"),
        ids.strip_gid_prefix("item_gid").alias("item_ref"),
        ids.strip_gid_prefix("product_gid").alias("product_ref"),
        ids.item_token("item_gid", platform).alias("item_token"),
        ids.location_gid("location_ref", platform).alias("location_gid"),
        ids.location_token("location_ref", platform).alias("location_token"),
    )


def apply_adjustments(variants: DataFrame, confirmed_deltas: DataFrame) -> DataFrame:
    """Deduplicate variants, add ``confirmed_deltas`` to ``current_stock``, and record their sum in ``applied_delta``.

    A delta is skipped if the variant was observed again after it was accepted, as the stock already includes it.
    """
    distinct_variants = variants.distinct()
    deltas = confirmed_deltas.select(
        "variant_gid", "delta", greatest("seen_at", "accepted_at").alias("shown_after")
    )
    stock_observations = distinct_variants.where(
        col("current_stock").isNotNull()
    ).select(_OBSERVATION_KEY)
    unapplied = lookup(deltas, stock_observations, ["variant_gid"], "inner").where(
        col("seen_at") <= col("shown_after")
    )
    merged = distinct_variants.join(
        unapplied.groupBy("variant_gid").agg(F.sum("delta").alias("applied_delta")),
        "variant_gid",
        "left",
    )
    return merged.withColumn(
        "current_stock", col("current_stock") + zero_if_null("applied_delta")
    )


def get_latest_observations(lookups: DataFrame) -> DataFrame:
    """Return each variant's latest successful lookup as a snapshot row, with its ``response_id``."""
    successful_lookups = lookups.where(
        (col("outcome") == "success") & col("variant_gid").isNotNull()
    )
    observations = successful_lookups.withColumnsRenamed(
        {"remote_sku": "sku", "called_at": "seen_at"}
    )
    return last_per_key(
        observations.select(*VARIANT_COLUMNS, "response_id"),
        ["variant_gid"],
        ["seen_at", "response_id"],
    )


def build_initial_snapshot(variants: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert ``observations`` into ``variants``, keeping the latest state of each variant.

    ``change`` is ``kept``, ``updated`` or ``inserted`` relative to ``variants``, whose rows have a null
    ``response_id`` and take precedence when timestamps tie.
    """
    return _merge_latest_states(
        variants.withColumn("response_id", lit(None)), observations
    ).drop("arriving")


def get_snapshot_changes(snapshot: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the ``observations`` to append to an existing ``snapshot``: those newer than all rows for their variant."""
    existing_rows = snapshot.join(observations, "variant_gid", "left_semi")
    return (
        _merge_latest_states(existing_rows, observations, col("change") != "inserted")
        .where("arriving")
        .drop("arriving")
    )


def build_ledger_entries(items: DataFrame) -> DataFrame:
    """Aggregate sequentially reconciled ``items`` into their net effect on each variant."""
    return (
        items.where(col("status") != FAILED)
        .groupBy("store", "sku", *_OBSERVATION_KEY)
        .agg(
            min_by("current_stock", "message_id").alias("opening_stock"),
            zero_if_null(F.sum("delta")).alias("net_delta"),
            count("delta").alias("adjustments"),
            F.max("message_id").alias("last_message_id"),
        )
    )


def ledger_totals(entries: DataFrame) -> DataFrame:
    """Aggregate ledger ``entries`` to one ``net_delta`` and ``last_message_id`` per variant observation."""
    return entries.groupBy(_OBSERVATION_KEY).agg(
        F.sum("net_delta").alias("net_delta"),
        F.max("last_message_id").alias("last_message_id"),
    )


def with_ledger_stock(matched: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the deltas of existing ledger ``entries`` to the ``current_stock`` of the ``matched`` rows.

    A new observation already includes earlier deltas, so only those sent since are applied. A row is
    marked as superseded if a message with a higher id has set its variant's stock.
    """
    totals = ledger_totals(prefilter(entries, matched, ["variant_gid"]))
    latest_message_ids = totals.groupBy("variant_gid").agg(
        F.max("last_message_id").alias("newest")
    )
    enriched = lookup(
        lookup(matched, totals.drop("last_message_id"), _OBSERVATION_KEY),
        latest_message_ids,
        ["variant_gid"],
    )
    state = when(col("message_id") < col("newest"), SUPERSEDED).otherwise(
        col("quantity_state")
    )
    updates = {
        "current_stock": col("current_stock") + zero_if_null("net_delta"),
        "quantity_state": state,
    }
    return enriched.withColumns(updates).drop("net_delta", "newest")


def compute_ledger_balances(entries: DataFrame) -> DataFrame:
    """Return each variant's opening and final stock from its ledger ``entries`` across all runs."""
    return entries.groupBy("store", "sku", "variant_gid").agg(
        min_by("opening_stock", "run_id").alias("opening_stock"),
        max_by(col("opening_stock") + col("net_delta"), "run_id").alias("final_stock"),
        F.sum("adjustments").alias("adjustments"),
        F.max("last_message_id").alias("last_message_id"),
    )


def compute_stock_drift(
    catalogue_stock: DataFrame, variants: DataFrame, storefronts: DataFrame
) -> DataFrame:
    """Compare ERP stock with storefront stock for every store and SKU present on either side."""
    erp_rows = catalogue_stock.select(
        "store",
        "sku",
        "product_id",
        truncate(zero_if_null("potential_qty")).alias("erp_stock"),
    )
    store_rows = with_store_settings(
        variants.select("store", "sku", "variant_gid", "current_stock"), storefronts
    )
    erp_stock = col("erp_stock")
    store_stock = col("current_stock")
    status = first_match(
        (col("variant_gid").isNull(), "not_listed"),
        (col("product_id").isNull(), "not_published"),
        (store_stock.isNull(), "no_stock_level"),
        (store_stock == erp_stock, "in_step"),
        (store_stock > erp_stock, "too_high"),
        default="too_low",
    )
    joined = erp_rows.join(
        deduplicate_variants(store_rows), ["store", "sku"], "full"
    ).withColumn("status", status)
    return joined.select(
        "store",
        "sku",
        "product_id",
        erp_stock,
        store_stock.alias("store_stock"),
        "status",
    )


def _merge_latest_states(
    snapshot: DataFrame, observations: DataFrame, is_original: Column | bool = True
) -> DataFrame:
    versions = union_all(
        observations.withColumns({"arriving": lit(True), "original": lit(False)}),
        snapshot.withColumns({"arriving": lit(False), "original": lit(is_original)}),
    )
    version_order = struct(
        "seen_at", col("response_id").isNull(), "response_id", ~col("arriving")
    )
    latest_versions = versions.groupBy("variant_gid").agg(
        max_by(struct(*observations.columns, "arriving"), version_order).alias(
            "winner"
        ),
        bool_or("original").alias("original"),
    )
    is_unchanged = col("winner.response_id").isNull()
    change_type = first_match(
        (is_unchanged, "kept"), (col("original"), "updated"), default="inserted"
    )
    return latest_versions.select("winner.*", change_type.alias("change"))
