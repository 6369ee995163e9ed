"""Queries that return each stream's state after it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tradeloom.operators.audit import with_item_totals
from tradeloom.operators.catalogue import VARIANT_COLUMNS, compute_ledger_balances
from tradeloom.plans.price_books import current_documents
from tradeloom.scratch import new_scratch_path
from tradeloom.streaming import flows, monitors


def stream_stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stock levels that the feed stream has sent to each store."""
    outbox = (
        flows.stream_stock_feed(spark, data_dir, new_scratch_path(spark))
        .finish()
        .read("outbox")
    )
    sent_rows = outbox.select("store", inline("rows"))
    return sent_rows.select(
        "store", "product_id", "region", "default_code", "potential_qty", "colour"
    ).distinct()


def stream_stock_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's stock before and after syncing all feed messages sequentially."""
    output = flows.stream_stock_sync(spark, data_dir, new_scratch_path(spark)).finish()
    return compute_ledger_balances(output.read("stock_ledger"))


def stream_audit_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming sync's sequenced audit message for each feed, or an error if its route is missing."""
    output = flows.stream_stock_sync(spark, data_dir, new_scratch_path(spark)).finish()
    errors = output.read("route_errors").withColumnRenamed("reason", "state")
    audit_messages = output.read("outbox").unionByName(errors, allowMissingColumns=True)
    envelope_columns = "message_id store backend_id route_id sequence_no state".split()
    total_columns = "item_rows failed_rows batch_rows net_delta".split()
    return with_item_totals(audit_messages, output.read("sync_items")).select(
        *envelope_columns, *total_columns, "body"
    )


def stream_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current price documents with the originating request."""
    documents = current_documents(
        flows.stream_price_requests(spark, data_dir, new_scratch_path(spark)).finish()
    )
    return documents.select(
        "customer_ref",
        "doc_key",
        "owner_gid",
        "send_order",
        "message_id",
        "requested_at",
        "value",
    )


def stream_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders created by the order stream, one per customer and reference."""
    sales_orders = (
        flows.stream_orders(spark, data_dir, new_scratch_path(spark))
        .finish()
        .read("sales_orders")
    )
    return sales_orders.select(
        "partner_id", "client_order_ref", "message_id", "line_count", "promised_at"
    )


def stream_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments posted by the payment stream."""
    posted_payments = (
        flows.stream_payments(spark, data_dir, new_scratch_path(spark))
        .finish()
        .read("payments")
    )
    return posted_payments.select(
        "message_id", "order_number", "partner_id", "currency_id", "amount", "booked_at"
    )


def stream_variant_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all stored lookups into the catalogue snapshot and return each variant with its change type."""
    output = flows.stream_variant_snapshot(
        spark, data_dir, new_scratch_path(spark)
    ).finish()
    return output.current("snapshot", ["variant_gid"]).select(
        *VARIANT_COLUMNS, "change"
    )


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its payments received between one day before and one week after the order."""
    output = monitors.stream_order_payment_match(
        spark, data_dir, new_scratch_path(spark)
    ).finish()
    return output.read("pairs").drop("run_id")


def stream_mark_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the marks, changes and products entering the queue per region and hour."""
    return monitors.mark_rates(
        monitors.stream_mark_rates(spark, data_dir, new_scratch_path(spark)).finish()
    )


def stream_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each product's change marks into bursts that each need only one feed row."""
    return monitors.change_bursts(
        monitors.stream_change_bursts(spark, data_dir, new_scratch_path(spark)).finish()
    )


def stream_api_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's failed API calls in six-hour sliding windows and flag likely outages."""
    output = monitors.stream_api_failure_alerts(
        spark, data_dir, new_scratch_path(spark)
    ).finish()
    return output.current("windows", ["store", "window_start"])
