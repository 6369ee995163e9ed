"""Lookups against back-office master data. Duplicate names or refs resolve to the lowest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode

from tradeloom.operators.joins import first_per_key, lookup, broadcast_if_small


def filter_by_kind(master: DataFrame, kind: str) -> DataFrame:
    """Return master records of one ``kind``: warehouses, carriers, currencies, message routes or stock routes."""
    return master.where(col("kind") == kind)


def get_warehouse_regions(master: DataFrame) -> DataFrame:
    """Return ``warehouse_id`` and ``region`` for warehouses that have a region."""
    warehouses = filter_by_kind(master, "warehouse").where(col("region").isNotNull())
    return warehouses.select(col("record_id").alias("warehouse_id"), "region")


def get_subscriptions(storefronts: DataFrame) -> DataFrame:
    """Return one row per ``store`` and subscribed ``region``."""
    return storefronts.select(
        "store", explode(array_distinct("regions")).alias("region")
    )


def with_region(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add the ``region`` of each row's warehouse, dropping rows that have none."""
    return df.join(broadcast_if_small(get_warehouse_regions(master)), "warehouse_id")


def fan_out_to_subscribers(df: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Replicate each row for every ``store`` that subscribes to its region."""
    return df.join(broadcast_if_small(get_subscriptions(storefronts)), "region")


def with_store_settings(
    df: DataFrame, storefronts: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add the given ``columns`` from each row's storefront."""
    return df.join(
        broadcast_if_small(storefronts.select("store", *columns)), "store", how
    )


def get_customers(partners: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``customer_ref``, with its ``partner_id`` and the given partner ``columns``."""
    accounts = partners.where(col("ref").isNotNull()).withColumnRenamed(
        "ref", "customer_ref"
    )
    return first_per_key(
        accounts.select("customer_ref", "partner_id", *columns),
        ["customer_ref"],
        ["partner_id"],
    )


def resolve_customer(df: DataFrame, partners: DataFrame) -> DataFrame:
    """Add the ``partner_id`` of each row's ``account``; null if it is unknown."""
    accounts = partners.groupBy(col("ref").alias("account")).agg(
        F.min("partner_id").alias("partner_id")
    )
    return lookup(df, accounts, ["account"])


def resolve_currency(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add the ``currency_id`` of each row's ``currency`` code; null if it is unknown."""
    by_code = filter_by_kind(master, "currency").groupBy(col("name").alias("currency"))
    return df.join(
        broadcast_if_small(by_code.agg(F.min("record_id").alias("currency_id"))),
        "currency",
        "left",
    )


def resolve_message_route(
    df: DataFrame, master: DataFrame, same_backend: bool
) -> DataFrame:
    """Add the ``route_id`` of the message route whose name matches each row's ``feed``; null if there is none."""
    keys = ["feed", "backend_id"] if same_backend else ["feed"]
    routes = filter_by_kind(master, "message_route").withColumnRenamed("name", "feed")
    return df.join(
        broadcast_if_small(
            routes.groupBy(keys).agg(F.min("record_id").alias("route_id"))
        ),
        keys,
        "left",
    )
