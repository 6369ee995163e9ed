"""Reconciliation of orders with payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tradeloom.functions.conditions import first_match, zero_if_null
from tradeloom.functions.numbers import MONEY_TOTAL_TYPE
from tradeloom.operators.orders import order_total


def build_account_entries(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Union accepted orders (``ordered``) and created payments (``paid``) into a single customer ledger."""
    day = col("received_at").cast("date").alias("day")
    debits = orders.select(
        "partner_id", _order_ref(), day, order_total().alias("ordered")
    )
    credits = payments.select(
        "partner_id", _order_ref("order_number"), day, col("amount").alias("paid")
    )
    return debits.unionByName(credits, allowMissingColumns=True)


def reconcile_references(entries: DataFrame, existing_orders: DataFrame) -> DataFrame:
    """Compute the payment status per customer and order reference.

    Payments that match only an order in ``existing_orders`` get the status ``earlier_order``.
    """
    existing_refs = existing_orders.select(
        "partner_id", _order_ref(), lit(1).alias("filed")
    )
    total = col("order_total")
    paid = col("paid_total")
    payment_count = col("payment_count")
    status = first_match(
        (total.isNull() & (col("filed") > 0), "earlier_order"),
        (total.isNull(), "no_order"),
        (payment_count == 0, "unpaid"),
        (paid == total, "settled"),
        (paid < total, "underpaid"),
        default="overpaid",
    )
    return (
        entries.unionByName(existing_refs, allowMissingColumns=True)
        .groupBy("partner_id", "order_ref")
        .agg(
            F.max("ordered").alias("order_total"),
            count("paid").alias("payment_count"),
            zero_if_null(F.sum("paid")).alias("paid_total"),
            count("filed").alias("filed"),
        )
        .where(total.isNotNull() | (payment_count > 0))
        .select(
            "partner_id",
            "order_ref",
            total,
            payment_count,
            paid,
            status.alias("status"),
        )
    )


def compute_daily_balances(entries: DataFrame) -> DataFrame:
    """Compute each customer's daily order and payment totals and running outstanding ``balance``.

    The window runs over daily totals, so even the largest account's partition has at most one row per day.
    """
    running_window = (
        Window.partitionBy("partner_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        zero_if_null(F.sum(name)).cast(MONEY_TOTAL_TYPE).alias(name)
        for name in ("ordered", "paid")
    ]
    balance = (
        F.sum(col("ordered") - col("paid")).over(running_window).cast(MONEY_TOTAL_TYPE)
    )
    return (
        entries.groupBy("partner_id", "day").agg(*totals).withColumn("balance", balance)
    )


def _order_ref(column: str = "client_order_ref") -> Column:
    return col(column).alias("order_ref")
