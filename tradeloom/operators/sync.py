"""Reconciliation of feed quantities against storefront stock levels.

A store's ``sync_mode`` determines the rules. A ``full`` store gets a delta for every SKU it carries. A ``changed``
store gets one only for SKUs on its customer's price list whose stock differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from tradeloom.functions import ids
from tradeloom.functions.conditions import first_match, is_true
from tradeloom.functions.numbers import truncate
from tradeloom.operators.joins import (
    first_per_key,
    last_per_key,
    lookup,
    broadcast_if_small,
)
from tradeloom.operators.master import (
    get_customers,
    fan_out_to_subscribers,
    with_store_settings,
)
from tradeloom.operators.ordered import OrderedGroups
from tradeloom.settings import SyncSettings

CHANGED, FULL = "changed", "full"
SYNC_MODES = (CHANGED, FULL)

# Feed row statuses, as they appear in the audit logs.
PENDING = "Pending Update"
NO_CHANGE = "No Change"
FAILED = "FAILED"

# Quantity state and failure reason for a row superseded by a newer message.
SUPERSEDED = "superseded"

# Feed row columns required by a sync.
ROW_COLUMNS = "store sync_mode sku message_id row_idx received_at quantity quantity_state colour".split()


def get_latest_row_per_sku(feed_rows: DataFrame) -> DataFrame:
    """Return the latest row per store and SKU.

    Deltas are additive, so reconciling duplicates against the same snapshot would overshoot.
    """
    return last_per_key(feed_rows, ["store", "sku"], ["message_id", "row_idx"])


def build_sync_rows_from_marks(
    marks: DataFrame, publishable: DataFrame, storefronts: DataFrame
) -> DataFrame:
    """Build the latest feed row per store and SKU directly from regional marks, with no row limit."""
    keys = ["product_id", "region"]
    has_null_date = bool_or(col("date_added").isNull())
    latest_marks = marks.groupBy(keys).agg(
        has_null_date.alias("undated"),
        when(~has_null_date, F.max("date_added")).alias("latest"),
    )
    feed_rows = fan_out_to_subscribers(
        latest_marks.join(publishable.where(col("default_code") != ""), keys),
        storefronts,
    ).select(
        "store",
        col("default_code").alias("sku"),
        "undated",
        "latest",
        *keys,
        truncate(col("potential_qty")).alias("quantity"),
        "colour",
    )
    latest_rows = last_per_key(
        feed_rows, ["store", "sku"], ["undated", "latest", *keys]
    ).withColumn("quantity_state", lit("ok"))
    return with_store_settings(latest_rows, storefronts, "sync_mode")


def get_sellable_products(products: DataFrame) -> DataFrame:
    """Return ``product_id`` and ``sku`` for active, stockable products with a usable code."""
    is_sellable = (
        col("active") & col("template.active") & (col("template.type") == "product")
    )
    return products.where(is_sellable & ids.is_usable_code(col("sku"))).select(
        "product_id", "sku"
    )


def eligible_skus(
    price_cache: DataFrame, products: DataFrame, per: str = "pricelist_id"
) -> DataFrame:
    """Return the distinct SKUs of sellable products with a price line, for each value of the ``per`` column."""
    priced_products = lookup(
        price_cache.select(per, "product_id"),
        get_sellable_products(products),
        ["product_id"],
        "inner",
    )
    return priced_products.select(per, "sku").distinct()


def get_store_pricelists(storefronts: DataFrame, partners: DataFrame) -> DataFrame:
    """Return ``store`` and ``pricelist_id`` for changed-only stores whose customer has a price list."""
    stores = broadcast_if_small(
        storefronts.where(col("sync_mode") == CHANGED).select("store", "customer_ref")
    )
    store_partners = partners.join(
        stores, col("ref") == col("customer_ref"), "left_semi"
    )
    pricelists = (
        get_customers(store_partners, "pricelist_id")
        .join(stores, "customer_ref")
        .select("store", "pricelist_id")
    )
    return broadcast_if_small(
        pricelists.where(col("pricelist_id").isNotNull()), bounded_by=storefronts
    )


def get_listed_skus(
    storefronts: DataFrame,
    partners: DataFrame,
    price_cache: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return the ``store`` and ``sku`` pairs eligible for a changed-only sync, shuffling only those stores' prices."""
    store_price_lines = lookup(
        price_cache,
        get_store_pricelists(storefronts, partners),
        ["pricelist_id"],
        "inner",
    )
    return eligible_skus(store_price_lines, products, per="store")


def filter_to_listed_skus(feed_rows: DataFrame, listed_skus: DataFrame) -> DataFrame:
    """Drop rows of changed-only stores whose SKU is not in ``listed_skus``."""
    flagged_rows = lookup(
        feed_rows, listed_skus.withColumn("listed", lit(True)), ["store", "sku"]
    )
    return flagged_rows.where((col("sync_mode") == FULL) | col("listed")).drop("listed")


def deduplicate_variants(variants: DataFrame) -> DataFrame:
    """Keep the variant with the smallest id per store and SKU, dropping variants with an empty SKU."""
    return first_per_key(
        variants.where(col("sku") != ""), ["store", "sku"], ["variant_gid"]
    )


def match_variants(feed_rows: DataFrame, variants: DataFrame) -> DataFrame:
    """Left join each row to its variant on store and SKU; unmatched rows get nulls."""
    return lookup(feed_rows, deduplicate_variants(variants), ["store", "sku"])


def reconcile(matched_rows: DataFrame, settings: SyncSettings) -> DataFrame:
    """Compare each matched row with its ``current_stock`` and add target_stock, delta, status and reason."""
    quantity = _feed_quantity()
    current_stock = col("current_stock")
    reason = first_match(
        (col("quantity_state") == SUPERSEDED, SUPERSEDED),
        (quantity.isNull(), "bad_quantity"),
        (col("variant_gid").isNull(), "no_variant"),
        (current_stock.isNull(), "no_stock_level"),
    )
    is_unchanged = (col("sync_mode") == CHANGED) & (current_stock == quantity)
    status = first_match(
        (col("reason").isNotNull(), FAILED), (is_unchanged, NO_CHANGE), default=PENDING
    )
    return (
        matched_rows.withColumn("reason", reason)
        .withColumn("status", status)
        .withColumn(
            "target_stock",
            when(is_pending() & _zeroes_stock(settings), 0).otherwise(quantity),
        )
        .withColumn("delta", when(is_pending(), col("target_stock") - current_stock))
    )


def reconcile_in_order(matched_rows: DataFrame, settings: SyncSettings) -> DataFrame:
    """Run ``reconcile`` on rows (one per message and SKU) against the stock resulting from earlier messages.

    No sequential processing is needed, because a row's effect depends only on the previous quantity. A regular
    row sets the stock to its own quantity. A row with the zero-stock colour is a no-op if it repeats the previous
    quantity, and otherwise sets the stock to zero. Each row's starting stock is therefore a forward fill of the
    values set by earlier rows.
    """
    initial_stock = col("current_stock")
    quantity = when(initial_stock.isNotNull(), _feed_quantity())
    is_unchanged = quantity == coalesce("previous_quantity", initial_stock)
    new_stock = first_match((~_zeroes_stock(settings), quantity), (~is_unchanged, 0))
    sequenced_rows = (
        OrderedGroups.of(
            matched_rows, ["store", "sku"], ["message_id"], many_groups=True
        )
        .last_before("previous_quantity", quantity)
        .last_before("stock_left", new_stock)
        .rows.withColumn("current_stock", coalesce("stock_left", initial_stock))
    )
    return reconcile(sequenced_rows.drop("previous_quantity", "stock_left"), settings)


def is_pending() -> Column:
    """Return whether a reconciled row requires a stock adjustment."""
    return col("status") == PENDING


def _feed_quantity() -> Column:
    blank_is_zero = (col("sync_mode") == CHANGED) & (col("quantity_state") == "blank")
    return when(blank_is_zero, 0).when(
        col("quantity_state") != SUPERSEDED, col("quantity")
    )


def _zeroes_stock(settings: SyncSettings) -> Column:
    return is_true(
        (col("sync_mode") == CHANGED) & (col("colour") == settings.zero_stock_colour)
    )
