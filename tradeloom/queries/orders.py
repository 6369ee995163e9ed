"""Queries for imported orders: validation results, lines, dates, addresses and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.models import demand, late_delivery
from tradeloom.operators import baskets, orders, sales_reports, supply
from tradeloom.operators.orders import ORDER_KEY, filter_accepted
from tradeloom.plans import order_import, order_repair
from tradeloom.plans.order_import import (
    get_available_products,
    get_orders_with_dates,
    validate_inbox_orders,
)
from tradeloom.scratch import new_scratch_path
from tradeloom.sources.messages import read_order_messages
from tradeloom.sources.tables import Tables


def import_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order import and return each order with its promised date if accepted, or its first error if rejected."""
    outcomes = order_import.import_orders(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("order_outcomes")
    return outcomes.select(
        *ORDER_KEY, "partner_id", "status", "bad_row", "line_count", "promised_at"
    )


def import_orders_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each message atomically and return its outcome, with the order that caused any rejection."""
    return order_import.import_whole_messages(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("message_verdicts")


def available_to_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's available-to-promise quantity and next replenishment date."""
    return get_available_products(Tables(spark, data_dir)).select(
        "product_id", "available_qty", "next_purchase_at"
    )


def sales_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of accepted orders with their product, route and stock shortage flag."""
    columns = "message_id line_ref client_order_ref product_id quantity price_unit route_id is_short po_date".split()
    return orders.explode_order_lines(
        filter_accepted(get_orders_with_dates(Tables(spark, data_dir)))
    ).select(columns)


def order_promised_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted order's carrier, lead time, start date and promised date."""
    accepted_orders = filter_accepted(get_orders_with_dates(Tables(spark, data_dir)))
    return accepted_orders.select(
        *ORDER_KEY, "carrier_ref", "lead_days", "start_at", "promised_at"
    )


def backorder_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staff notes stating when stock for a backordered line is due, or that none is on order."""
    return supply.backorder_notes(
        orders.explode_order_lines(
            filter_accepted(get_orders_with_dates(Tables(spark, data_dir)))
        )
    )


def match_or_create_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each accepted order's delivery address to the address book, inserting each new address once."""
    order_addresses = order_import.extend_address_book(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("order_addresses")
    return order_addresses.select(
        *ORDER_KEY, "matched_partner_id", "creates_address", "address_key"
    )


def created_address_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order import and return the full partner record for each delivery address it creates."""
    return order_import.import_orders(spark, data_dir, new_scratch_path(spark), 1).read(
        "new_addresses"
    )


def sales_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return one document per accepted order, including its lines and delivery charge."""
    return order_import.export_order_documents(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("documents")


def allocate_stock_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate allocating stock to order lines in queue order to show how much has been oversold."""
    tables = Tables(spark, data_dir)
    return supply.allocate_stock(
        orders.explode_order_lines(filter_accepted(validate_inbox_orders(tables))),
        get_available_products(tables),
    )


def purchase_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantities that must still be purchased to fulfil all accepted orders."""
    tables = Tables(spark, data_dir)
    return supply.purchase_shortfalls(
        orders.explode_order_lines(filter_accepted(validate_inbox_orders(tables))),
        get_available_products(tables),
    )


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose rows disagree on account, address or shipping. The first row takes precedence."""
    return sales_reports.find_header_conflicts(
        read_order_messages(Tables(spark, data_dir).inbox_messages)
    )


def rejected_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon a corrected resubmission was accepted for each invalid order."""
    return sales_reports.rejected_order_recovery(
        validate_inbox_orders(Tables(spark, data_dir))
    )


def repair_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate orders rejected for an unknown product after resolving aliases and correcting misspellings."""
    run = order_repair.repair_rejected_orders(
        spark, data_dir, new_scratch_path(spark), 1
    )
    return run.read("repairs").drop("store", "backend_id")


def carrier_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the delivery workload by carrier and promised date."""
    return sales_reports.carrier_workload(
        filter_accepted(get_orders_with_dates(Tables(spark, data_dir)))
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total and backordered sales by store, month and brand, with subtotals."""
    return sales_reports.sales_rollup(
        filter_accepted(
            get_orders_with_dates(Tables(spark, data_dir), line_fields=["brand"])
        )
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three accepted orders, where a stockout of one delays the other."""
    return baskets.find_frequent_pairs(
        filter_accepted(validate_inbox_orders(Tables(spark, data_dir)))
    )


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week demand forecast per product alongside the actual units ordered."""
    run = demand.forecast_product_demand(spark, data_dir, new_scratch_path(spark), 1)
    return run.read("forecasts").drop("baseline_units")


def predict_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent order's probability of missing its promised date, using a model trained on earlier orders."""
    return late_delivery.predict_late_delivery(
        spark, data_dir, new_scratch_path(spark), 1
    ).read("predictions")
