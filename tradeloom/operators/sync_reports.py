"""Stock sync diagnostics: cumulative delta overshoot, dropped feed rows and unreachable variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, when

from tradeloom.functions.conditions import first_match
from tradeloom.operators.feed import channel_aliases
from tradeloom.operators.joins import lookup
from tradeloom.operators.sync import deduplicate_variants, is_pending


def with_delta_overshoot(items: DataFrame) -> DataFrame:
    """Add the ``stock_after`` and ``overshoot`` that result from sending all of a message's duplicate SKU rows."""
    cumulative_window = (
        Window.partitionBy("message_id", "sku")
        .orderBy("row_idx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    stock_after = when(
        is_pending(), col("current_stock") + F.sum("delta").over(cumulative_window)
    )
    items_with_stock = items.withColumn("stock_after", stock_after)
    return items_with_stock.withColumn(
        "overshoot", col("stock_after") - col("target_stock")
    )


def dropped_feed_rows(
    feed_rows: DataFrame,
    listed_skus: DataFrame,
    store_pricelists: DataFrame,
    products: DataFrame,
    channel_ref: str,
) -> DataFrame:
    """Return the SKUs in changed-only ``feed_rows`` that are missing from ``listed_skus``, with the reason.

    The ``alias`` reason is easy to overlook: feeds identify a product by channel alias, but price lists use its SKU.
    """
    canonical_skus = products.select("sku", lit(True).alias("is_own_code"))
    aliases = products.select(explode(channel_aliases(channel_ref)), lit(False))
    known_codes = (
        canonical_skus.union(aliases)
        .groupBy("sku")
        .agg(bool_or("is_own_code").alias("is_own_code"))
    )
    reason = first_match(
        (col("pricelist_id").isNull(), "no_pricelist"),
        (col("is_own_code"), "not_eligible"),
        (~col("is_own_code"), "alias"),
        default="unknown_sku",
    )
    return (
        feed_rows.groupBy("store", "sku")
        .agg(
            count("*").alias("feed_rows"), F.max("message_id").alias("last_message_id")
        )
        .join(listed_skus, ["store", "sku"], "left_anti")
        .join(store_pricelists, "store", "left")
        .join(known_codes, "sku", "left")
        .select("store", "sku", reason.alias("reason"), "feed_rows", "last_message_id")
    )


def unreachable_variants(variants: DataFrame) -> DataFrame:
    """Return variants that are never synced because their SKU is missing (``no_sku``) or a duplicate (``shadowed``)."""
    distinct_variants = variants.select(
        "variant_gid", "store", "sku", "current_stock"
    ).distinct()
    canonical_variants = deduplicate_variants(
        distinct_variants.drop("current_stock")
    ).withColumnRenamed("variant_gid", "matched_gid")
    return (
        lookup(distinct_variants, canonical_variants, ["store", "sku"])
        .where(~col("variant_gid").eqNullSafe(col("matched_gid")))
        .select(*distinct_variants.columns, "matched_gid")
        .withColumn(
            "reason", when(col("matched_gid").isNull(), "no_sku").otherwise("shadowed")
        )
    )
