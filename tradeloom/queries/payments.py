"""Queries for imported payments and their reconciliation against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tradeloom.operators import orders, payments, settlement
from tradeloom.operators.payments import CREATED, PAYMENT_KEY
from tradeloom.plans import order_import, payment_import
from tradeloom.scratch import new_scratch_path
from tradeloom.settings import PaymentSettings
from tradeloom.sources.messages import read_payment_messages
from tradeloom.sources.tables import Tables


def import_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payment import and return each payment with its posting details or skip reason."""
    outcomes = payment_import.import_payments(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("payment_outcomes")
    fields = payments.ledger_fields(PaymentSettings())
    posting_columns = {
        name: when(col("status") == CREATED, value) for name, value in fields.items()
    }
    return outcomes.drop("received_at").withColumns(posting_columns)


def import_payments_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post only the last order's payment in each message and return it with the number of orders left unpaid."""
    posted_payments = payment_import.import_last_payments(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("payments")
    return posted_payments.select(
        *PAYMENT_KEY, "partner_id", "currency_id", "amount", "orders_left_unpaid"
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payment postings, since the import itself does not deduplicate."""
    tables = Tables(spark, data_dir)
    return payments.duplicate_payments(
        payments.filter_created(payment_import.payment_outcomes(tables)),
        tables.inbox_messages,
    )


def payment_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each payment's total matches its lines and whether the funds were captured."""
    return payments.check_totals(
        read_payment_messages(Tables(spark, data_dir).inbox_messages)
    )


def reconcile_orders_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer reference as settled, unpaid, underpaid, overpaid, or paid without a new order."""
    tables = Tables(spark, data_dir)
    return settlement.reconcile_references(
        _build_account_entries(tables), tables.existing_orders
    )


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's closing balance for every day with an order or a payment."""
    return settlement.compute_daily_balances(
        _build_account_entries(Tables(spark, data_dir))
    )


def _build_account_entries(tables: Tables) -> DataFrame:
    validated_payments = payments.validate_payments(
        read_payment_messages(tables.inbox_messages), tables.partners
    )
    return settlement.build_account_entries(
        orders.filter_accepted(order_import.validate_inbox_orders(tables)),
        payments.filter_created(validated_payments),
    )
