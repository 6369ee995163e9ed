"""Market basket analysis: find products that are frequently ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    size,
    sort_array,
    struct,
    when,
)

from tradeloom.functions.conditions import zero_if_null
from tradeloom.operators.joins import lookup, top_per_group
from tradeloom.operators.orders import ORDER_KEY
from tradeloom.operators.pairs import generate_pairs
from tradeloom.scratch import checkpoint

_PAIR_KEY = ["low", "high"]


def find_frequent_pairs(
    orders: DataFrame, min_baskets: int = 3, bulk_size: int = 32
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with exact counts and lift.

    Pair generation skips infrequent products and defers each product's ``min_baskets - 1`` largest bulk orders
    (those with more than ``bulk_size`` products). No frequent pair is lost, because the smallest order containing
    it is deferred for neither product. Deferred orders are only probed for candidate pairs generated from other
    orders, so the cost of one very large order is linear rather than quadratic in its size.
    """
    products = array_distinct("lines.product_id")
    baskets = checkpoint(
        orders.select(struct(*ORDER_KEY).alias("basket"), products.alias("products"))
    )
    items = baskets.select(
        "basket",
        size("products").alias("size"),
        explode("products").alias("product_id"),
    )
    support = checkpoint(
        items.groupBy("product_id").count().where(col("count") >= min_baskets)
    )
    frequent_items = lookup(items, support, ["product_id"], "left_semi")

    bulk_items = frequent_items.where(col("size") > bulk_size).withColumn(
        "largest_first", -col("size")
    )
    deferred_items = top_per_group(
        bulk_items, ["product_id"], ["largest_first", "basket"], min_baskets - 1
    )
    deferred_items = checkpoint(deferred_items.select("product_id", "basket"))
    candidate_pairs = checkpoint(
        _count_pairs(
            frequent_items.join(deferred_items, ["product_id", "basket"], "left_anti")
        )
    )
    pairs = (
        candidate_pairs.join(
            _count_deferred_pairs(candidate_pairs, deferred_items, bulk_items),
            _PAIR_KEY,
            "left",
        )
        .withColumn("together", col("listed") + zero_if_null("aside"))
        .where(col("together") >= min_baskets)
        .withColumnsRenamed({"low": "product_a", "high": "product_b"})
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            support.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
            "inner",
        )
    basket_count = baskets.agg(count("*").cast("double")).scalar()
    lift = (
        col("together")
        * basket_count
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return pairs.select(
        "product_a", "product_b", "together", "orders_a", "orders_b", lift.alias("lift")
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count the baskets containing each pair as ``listed``. Pairs are generated only once for identical baskets."""
    distinct_baskets = (
        items.groupBy("basket")
        .agg(sort_array(collect_list("product_id")).alias("products"))
        .groupBy("products")
        .agg(F.min("basket").alias("basket"), count("*").alias("copies"))
    )
    basket_items = distinct_baskets.select(
        "basket",
        "copies",
        size("products").alias("group_size"),
        explode("products").alias("product_id"),
    )
    return (
        generate_pairs(basket_items, ["basket", "copies"], "product_id")
        .groupBy(_PAIR_KEY)
        .agg(F.sum("copies").alias("listed"))
    )


def _count_deferred_pairs(
    pairs: DataFrame, deferred_items: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    """Count the baskets that contain each pair and were deferred for either of its products."""
    pair_products = pairs.select(
        *_PAIR_KEY, explode(array(*_PAIR_KEY)).alias("product_id")
    )
    other_product = when(col("product_id") == col("low"), col("high")).otherwise(
        col("low")
    )
    probes = lookup(pair_products, deferred_items, ["product_id"], "inner").withColumn(
        "product_id", other_product
    )
    matches = lookup(probes, bulk_items, ["basket", "product_id"], "left_semi")
    return matches.groupBy(_PAIR_KEY).agg(count_distinct("basket").alias("aside"))
