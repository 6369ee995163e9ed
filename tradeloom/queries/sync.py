"""Queries for storefront stock sync: adjustments, payloads, audit logs and discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.functions.conditions import zero_if_null
from tradeloom.operators import audit, catalogue, feed, sync, sync_reports
from tradeloom.operators.sync import CHANGED, FULL, SYNC_MODES
from tradeloom.plans import stock_feed, stock_sync, sync_follow_up
from tradeloom.scratch import new_scratch_path
from tradeloom.settings import FeedSettings, SyncSettings
from tradeloom.sources.tables import Tables

_VERDICT_COLUMNS = ["current_stock", "target_stock", "delta", "status", "reason"]
_ITEM_COLUMNS = ["store", "sku", "message_id", "row_idx", "item_gid", *_VERDICT_COLUMNS]


def sync_changed_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the changed-only sync and return the outcome for each feed SKU on a store's price list."""
    return (
        stock_sync.sync_changed_stock(spark, data_dir, new_scratch_path(spark), 1)
        .read("sync_items")
        .select(_ITEM_COLUMNS)
    )


def sync_all_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sync and return the outcome per store and feed SKU."""
    return (
        stock_sync.sync_all_stock(spark, data_dir, new_scratch_path(spark), 1)
        .read("sync_items")
        .select(_ITEM_COLUMNS)
    )


def sync_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync against current stock, derived from lookups and accepted writes, and return each feed SKU's outcome."""
    outcomes = sync_follow_up.sync_current_stock(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("judged_rows")
    return outcomes.select(
        "store",
        "sku",
        "message_id",
        "row_idx",
        "variant_gid",
        "carried_delta",
        *_VERDICT_COLUMNS,
    )


def sync_every_feed_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a sync without SKU deduplication and report how far the cumulative deltas would overshoot."""
    items = stock_sync.sync_items(
        Tables(spark, data_dir), SYNC_MODES, SyncSettings(keep_repeats=True)
    )
    columns = "message_id row_idx store sku status reason target_stock delta stock_after overshoot".split()
    return sync_reports.with_delta_overshoot(items).select(columns)


def sync_marked_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjustments for all queued change marks at once, bypassing feed messages."""
    tables = Tables(spark, data_dir)
    stores = tables.storefronts.where(col("sync_mode").isin(*SYNC_MODES))
    sync_rows = sync.build_sync_rows_from_marks(
        stock_feed.regional_marks(tables), stock_feed.publishable_stock(tables), stores
    )
    items = sync.reconcile(
        stock_sync.match_feed_rows(tables, sync_rows), SyncSettings()
    )
    return items.select("store", "sku", "product_id", "region", *_VERDICT_COLUMNS)


def eligible_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellable SKUs of each price list. A changed-only sync is restricted to these SKUs."""
    tables = Tables(spark, data_dir)
    return sync.eligible_skus(tables.price_cache, tables.products)


def bulk_adjust_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the changed-only sync's adjustments into JSON batches with encoded IDs."""
    return stock_sync.adjustment_payloads(Tables(spark, data_dir), [CHANGED])


def item_adjust_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the full sync's adjustments into JSON batches with bare item IDs."""
    return stock_sync.adjustment_payloads(Tables(spark, data_dir), [FULL])


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each batch from its storefront responses as needing a retry, applied, or applied twice."""
    outcomes = sync_follow_up.review_batches(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("batch_outcomes")
    return outcomes.select(
        "message_id", "batch_no", "store", "attempts", "accepted", "status", "message"
    )


def changed_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed-only sync's audit log lines, parsed from the exported CSV."""
    return _get_audit_lines(spark, data_dir, CHANGED)


def full_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full sync's audit log lines, parsed from the exported CSV."""
    return _get_audit_lines(spark, data_dir, FULL)


def apply_stock_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's stock before and after applying the deltas confirmed by its storefront."""
    snapshot = sync_follow_up.apply_stock_adjustments(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("snapshot")
    stock_after = col("current_stock")
    stock_before = stock_after - zero_if_null("applied_delta")
    return snapshot.select(
        "variant_gid",
        "store",
        "sku",
        stock_before.alias("stock_before"),
        "applied_delta",
        stock_after.alias("stock_after"),
    )


def storefront_stock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's full catalogue with warehouse stock to detect drift, including unmarked changes."""
    tables = Tables(spark, data_dir)
    stock = feed.get_catalogue_stock(
        tables.warehouse_stock,
        tables.products,
        tables.master_records,
        tables.storefronts,
        FeedSettings().channel_ref,
    )
    return catalogue.compute_stock_drift(
        stock, tables.store_variants, tables.storefronts
    )


def dropped_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed SKUs that the changed-only sync drops without logging, with the reason for each."""
    tables = Tables(spark, data_dir)
    return sync_reports.dropped_feed_rows(
        stock_sync.feed_rows(tables, [CHANGED]),
        stock_sync.listed_skus(tables),
        sync.get_store_pricelists(tables.storefronts, tables.partners),
        tables.products,
        FeedSettings().channel_ref,
    )


def unreachable_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find storefront variants that cannot be synced because their SKU is missing or used by another variant."""
    return sync_reports.unreachable_variants(Tables(spark, data_dir).store_variants)


def _get_audit_lines(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    logs = sync_follow_up.export_audit_logs(
        spark, data_dir, new_scratch_path(spark), 1, mode
    ).read("audit_logs")
    return audit.parse_logs(logs, stock_sync.LOG_CELLS[mode])
