"""Entity resolution queries for misspelt or shared product codes and duplicate addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import address_matching, sku_matching
from tradeloom.sources.messages import read_order_messages
from tradeloom.sources.tables import Tables


def suggest_unknown_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely product for each ordered SKU that the import cannot match."""
    tables = Tables(spark, data_dir)
    return sku_matching.suggest_products(
        read_order_messages(tables.inbox_messages), tables.products
    )


def sku_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a group of products connected by shared SKUs and aliases."""
    return sku_matching.find_identity_groups(Tables(spark, data_dir).products)


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery address to a cluster of records for the same contact."""
    return address_matching.address_clusters(Tables(spark, data_dir).partners)


def near_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate delivery address pairs, which accumulate because exact matching misses spelling variants."""
    return address_matching.near_duplicate_addresses(Tables(spark, data_dir).partners)
