"""Order import: group parsed rows into orders, validate them, and assign a carrier and promised date.

An order consists of the rows in a message that share a reference, adjacent or not. Its first row is the header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from tradeloom.functions import dates
from tradeloom.functions.conditions import first_match, zero_if_null
from tradeloom.functions.numbers import INVOICE_TOTAL_TYPE
from tradeloom.operators.joins import lookup
from tradeloom.scratch import checkpoint
from tradeloom.settings import OrderSettings, ShippingRule

ORDER_KEY = ["message_id", "client_order_ref"]
CUSTOMER_REFERENCE = ["partner_id", "client_order_ref"]
ACCEPTED, DUPLICATE = "accepted", "duplicate"

# Optional line fields needed by ``with_promised_dates`` and the order documents.
SUPPLY_FIELDS = ("route_id", "is_short", "po_date", "brand_lead_days")


def resolve_product(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the catalogue's columns for each row's ``sku``; nulls if it is unknown."""
    return lookup(df, catalogue, ["sku"])


def group_orders(
    df: DataFrame, header_fields: Sequence[str] = (), line_fields: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per order, with header fields, totals, first invalid rows and ``lines`` in row order."""
    header = struct(
        "account", "commitment_date", "shipping_title", "shipping_price", *header_fields
    )
    row_idx = col("row_idx")
    line = struct(
        row_idx.alias("line_ref"),
        "sku",
        "product_id",
        "quantity",
        col("price").alias("price_unit"),
        *line_fields,
    )
    return (
        df.groupBy(*ORDER_KEY, "store", "backend_id", "received_at")
        .agg(
            min_by(header, row_idx).alias("header"),
            count("*").alias("line_count"),
            F.sum(col("quantity") * col("price")).alias("goods_total"),
            F.min(when(col("malformed"), row_idx)).alias("malformed_row"),
            F.min(when(col("product_id").isNull(), row_idx)).alias("unknown_row"),
            sort_array(collect_list(line)).alias("lines"),
        )
        .select("*", "header.*")
        .drop("header")
    )


def classify_shipping(orders: DataFrame, rules: Sequence[ShippingRule]) -> DataFrame:
    """Add ``carrier_ref`` and ``lead_days`` from the first rule that matches the shipping title; nulls if none does."""
    conditions = [(col("shipping_title").contains(rule.text), rule) for rule in rules]
    return orders.withColumns(
        {
            "carrier_ref": first_match(
                *((matches, rule.carrier_ref) for matches, rule in conditions)
            ).cast("string"),
            "lead_days": first_match(
                *((matches, rule.lead_days) for matches, rule in conditions)
            ).cast("int"),
        }
    )


def with_promised_dates(orders: DataFrame, settings: OrderSettings) -> DataFrame:
    """Add ``start_at`` and ``promised_at``.

    Fulfilment starts on receipt (a day later if past the cut-off) or when the last backorder is due, whichever
    is later. The carrier's lead time applies unless the last line belongs to the override brand. If the customer
    requests a later date, that date is promised instead.
    """
    start_at = greatest(
        dates.apply_cutoff(col("received_at"), settings.cutoff),
        array_max("lines.po_date"),
    )
    lead_days = coalesce(element_at("lines.brand_lead_days", -1), "lead_days")
    earliest_date = dates.add_business_days(col("start_at"), col("lead_days"))
    with_start = orders.withColumns({"start_at": start_at, "lead_days": lead_days})
    return with_start.withColumn(
        "promised_at", greatest(earliest_date, _requested_date())
    )


def validate_orders(orders: DataFrame) -> DataFrame:
    """Add ``status`` (the first validation error, or ``accepted``) and ``bad_row`` (the row that caused it, if any)."""
    status = first_match(
        (col("malformed_row").isNotNull(), "malformed"),
        (col("partner_id").isNull(), "unknown_customer"),
        (col("unknown_row").isNotNull(), "unknown_product"),
        (col("carrier_ref").isNull(), "unknown_shipping"),
        ((col("commitment_date") != "") & _requested_date().isNull(), "bad_date"),
        (col("goods_total") == 0, "zero_value"),
        default=ACCEPTED,
    )
    bad_row = coalesce(
        "malformed_row", when(col("partner_id").isNotNull(), col("unknown_row"))
    )
    validated = orders.withColumns({"status": status, "bad_row": bad_row})
    return validated.drop(
        "malformed_row", "unknown_row", "account", "commitment_date", "shipping_title"
    )


def reject_duplicates(
    validated_orders: DataFrame, existing_orders: DataFrame
) -> DataFrame:
    """Mark orders as ``duplicate`` if their customer and reference already exist or were accepted in an earlier message.

    Only a valid order reserves a reference, so an invalid one never blocks a corrected resubmission. ``duplicate``
    takes precedence over every validation error except ``malformed`` and ``unknown_customer``.
    """
    orders = checkpoint(validated_orders)
    used_refs = (
        filter_accepted(orders)
        .select(*CUSTOMER_REFERENCE, "message_id")
        .unionByName(
            existing_orders.select(CUSTOMER_REFERENCE), allowMissingColumns=True
        )
        .groupBy(CUSTOMER_REFERENCE)
        .agg(
            bool_or(col("message_id").isNull()).alias("on_file"),
            F.min("message_id").alias("first_message_id"),
        )
    )
    is_ref_used = col("on_file") | (col("first_message_id") < col("message_id"))
    is_duplicate = is_ref_used & (col("status") != "malformed")
    updates = {
        "status": when(is_duplicate, DUPLICATE).otherwise(col("status")),
        "bad_row": when(is_duplicate, None).otherwise(col("bad_row")),
    }
    return (
        lookup(orders, used_refs, CUSTOMER_REFERENCE)
        .withColumns(updates)
        .drop("on_file", "first_message_id")
    )


def filter_accepted(orders: DataFrame) -> DataFrame:
    """Return the orders that passed validation."""
    return orders.where(col("status") == ACCEPTED)


def order_rejects(orders: DataFrame) -> DataFrame:
    """Return the rejected orders with their rejection ``reason``."""
    rejected = orders.where(col("status") != ACCEPTED)
    return rejected.select(
        *ORDER_KEY, "partner_id", col("status").alias("reason"), "bad_row", "line_count"
    )


def explode_order_lines(orders: DataFrame, *order_columns: str) -> DataFrame:
    """Return one row per order line, with the order's key and ``order_columns``."""
    return orders.select(*ORDER_KEY, *order_columns, inline("lines"))


def order_total() -> Column:
    """Return the order total: goods plus shipping, rounded to two decimal places."""
    return (col("goods_total").cast("decimal(36,7)") + col("shipping_price")).cast(
        INVOICE_TOTAL_TYPE
    )


def build_order_headers(
    orders: DataFrame, settings: OrderSettings, *extra_columns: Column | str
) -> DataFrame:
    """Build confirmed sales order headers, linked to their message, from orders with a promised date and address."""
    return orders.select(
        *ORDER_KEY,
        "partner_id",
        "backend_id",
        col("client_order_ref").alias("external_id"),
        lit(settings.origin).alias("origin"),
        lit("confirmed").alias("state"),
        "address_key",
        "carrier_ref",
        "promised_at",
        "delivery_instructions",
        col("shipping_price").alias("delivery_charge"),
        "goods_total",
        *extra_columns,
    )


def build_order_documents(orders: DataFrame, settings: OrderSettings) -> DataFrame:
    """Return the output of ``build_order_headers`` with a nested ``lines`` array."""
    fields = ["line_ref", "product_id", "quantity", "price_unit", "route_id"]
    lines = transform(
        "lines", lambda line: struct(*(line[name].alias(name) for name in fields))
    )
    return build_order_headers(orders, settings, lines.alias("lines"))


def message_verdicts(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each ``ORDER`` message's overall state: ``empty``, ``done``, or ``error`` with its first rejected order."""
    failure = struct(
        col("client_order_ref").alias("failed_ref"),
        col("status").alias("reason"),
        "bad_row",
    )
    totals = orders.groupBy("message_id").agg(
        count("*").alias("order_count"),
        F.min(when(col("status") != ACCEPTED, failure)).alias("failure"),
    )
    order_count = zero_if_null("order_count")
    has_failure = col("failure").isNotNull()
    return (
        messages.where(col("type") == "ORDER")
        .select("message_id")
        .join(totals, "message_id", "left")
        .select(
            "message_id",
            first_match(
                (order_count == 0, "empty"), (has_failure, "error"), default="done"
            ).alias("state"),
            order_count.alias("order_count"),
            when(has_failure, 0).otherwise(order_count).alias("orders_created"),
            "failure.*",
        )
    )


def _requested_date() -> Column:
    return dates.parse_requested_date(col("commitment_date"))
