"""Supply available to orders: on-hand stock, incoming purchases and order line routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    concat,
    count,
    element_at,
    format_string,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tradeloom.functions.conditions import first_match, is_true, zero_if_null
from tradeloom.functions.dates import format_seconds
from tradeloom.functions.numbers import QUANTITY_TOTAL_TYPE, truncate
from tradeloom.operators.joins import first_per_key, lookup, broadcast_if_small
from tradeloom.operators.master import filter_by_kind
from tradeloom.operators.ordered import OrderedGroups
from tradeloom.settings import BrandOverride

STOCKED, MANUFACTURED = "stocked", "manufactured"

# Templates for the backorder notes shown to staff, and the placeholder for a missing date.
DUE_NOTE = "PO Date: %s!"
NOT_ON_ORDER_NOTE = "No PO found for: %s!"
NO_DATE = "0"


def with_available_to_promise(
    products: DataFrame, stock: DataFrame, master: DataFrame
) -> DataFrame:
    """Add ``available_qty`` and ``next_purchase_at`` to each product.

    Unlike in the feed, negative lots count as zero, and only warehouses that fulfil orders are included.
    """
    order_warehouses = (
        filter_by_kind(master, "warehouse")
        .where("for_orders")
        .select(col("record_id").alias("warehouse_id"))
    )
    on_hand_stock = (
        stock.where(col("potential_qty") > 0)
        .join(broadcast_if_small(order_warehouses), "warehouse_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("potential_qty").alias("available_qty"))
    )
    supply_columns = {
        "available_qty": zero_if_null("available_qty"),
        "next_purchase_at": array_min("purchases.due"),
    }
    return products.join(on_hand_stock, "product_id", "left").withColumns(
        supply_columns
    )


def build_product_id_lookup(products: DataFrame) -> DataFrame:
    """Map each ``sku`` to the ``product_id`` it resolves to in orders (the lowest). Aliases are ignored."""
    return products.groupBy("sku").agg(F.min("product_id").alias("product_id"))


def build_order_catalogue(
    availability: DataFrame, master: DataFrame, override: BrandOverride
) -> DataFrame:
    """Return the ``build_product_id_lookup`` mapping with the columns needed to route and schedule a line.

    The override brand uses its configured route (null if that route is missing) and gets ``brand_lead_days``.
    """
    is_override_brand = col("brand") == override.brand
    routes = (
        filter_by_kind(master, "stock_route")
        .groupBy("name")
        .agg(F.min("record_id").alias("brand_route_id"))
    )
    routed_products = availability.join(
        broadcast_if_small(routes),
        routes["name"] == when(is_override_brand, override.route_name),
        "left",
    )
    lead_days = when(col("classification") == MANUFACTURED, override.manufactured_days)
    catalogue = routed_products.select(
        "sku",
        "product_id",
        "brand",
        is_true(col("classification") == STOCKED).alias("is_stocked"),
        "available_qty",
        "next_purchase_at",
        when(is_override_brand, col("brand_route_id"))
        .otherwise(col("route_id"))
        .alias("route_id"),
        when(is_override_brand, lead_days.otherwise(override.other_days)).alias(
            "brand_lead_days"
        ),
    )
    return first_per_key(catalogue, ["sku"], ["product_id"])


def flag_backorders(lines: DataFrame) -> DataFrame:
    """Add ``is_short``, and ``po_date`` on backordered lines. Lines are checked independently; no stock is reserved."""
    is_short = is_true(
        col("is_stocked") & (col("available_qty") < truncate(col("quantity")))
    )
    return lines.withColumns(
        {"is_short": is_short, "po_date": when(is_short, col("next_purchase_at"))}
    )


def backorder_notes(lines: DataFrame) -> DataFrame:
    """Build a purchase date note for each backordered line, plus a second note if nothing is on order."""
    due_text = coalesce(format_seconds(col("po_date")), lit(NO_DATE))
    notes = array(
        format_string(DUE_NOTE, due_text),
        when(col("po_date").isNull(), format_string(NOT_ON_ORDER_NOTE, "sku")),
    )
    return (
        lines.where("is_short")
        .select("*", posexplode(array_compact(notes)).alias("index", "note"))
        .select(
            "message_id",
            "line_ref",
            (col("index") + 1).alias("note_no"),
            "client_order_ref",
            "note",
        )
    )


def allocate_stock(lines: DataFrame, availability: DataFrame) -> DataFrame:
    """Allocate supply to each stocked product's lines in FIFO order: on-hand stock first, then purchases.

    ``cover`` is ``stock``, ``purchase`` (due at ``covered_at``) or ``none``.
    """
    demand = lines.where(col("quantity") > 0).select(
        "message_id", "line_ref", "product_id", "quantity"
    )
    demand_queue = OrderedGroups.of(
        demand, ["product_id"], ["message_id", "line_ref"]
    ).sum_before("ahead", col("quantity"))
    stocked_products = availability.where(col("classification") == STOCKED)
    supply = stocked_products.select(
        "product_id", "available_qty", _cumulative_supply().alias("steps")
    )
    prior_demand = col("ahead").cast(QUANTITY_TOTAL_TYPE)
    on_hand_qty = col("available_qty")
    cumulative_demand = col("demand_to_date")
    allocated_qty = least(greatest(on_hand_qty - prior_demand, lit(0)), col("quantity"))
    covered_at = get(
        F.filter("steps", lambda step: step["supplied"] >= cumulative_demand), 0
    )["due"]
    cover = first_match(
        (cumulative_demand <= on_hand_qty, "stock"),
        (col("covered_at").isNotNull(), "purchase"),
        default="none",
    )
    return (
        lookup(demand_queue.rows, supply, ["product_id"], "inner")
        .withColumn(
            "demand_to_date", (prior_demand + col("quantity")).cast(QUANTITY_TOTAL_TYPE)
        )
        .withColumn("covered_at", covered_at)
        .select(
            "message_id",
            "line_ref",
            "product_id",
            "demand_to_date",
            allocated_qty.cast(QUANTITY_TOTAL_TYPE).alias("allocated_qty"),
            cover.alias("cover"),
            "covered_at",
        )
    )


def purchase_shortfalls(lines: DataFrame, availability: DataFrame) -> DataFrame:
    """Return stocked products whose demand exceeds on-hand plus on-order stock, with the shortfall in ``to_buy``.

    A purchase counts as on order whether or not it has a due date.
    """
    demand = (
        lines.where(col("quantity") > 0)
        .groupBy("product_id")
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("ordered_qty"))
    )
    purchase_quantities = F.filter("purchases.qty", lambda quantity: quantity > 0)
    incoming_qty = zero_if_null(
        aggregate(
            purchase_quantities,
            lit(0).cast(QUANTITY_TOTAL_TYPE),
            lambda acc, x: (acc + x).cast(QUANTITY_TOTAL_TYPE),
        )
    )
    quantity_columns = {
        "incoming_qty": incoming_qty,
        "to_buy": col("ordered_qty") - col("available_qty") - incoming_qty,
    }
    return (
        demand.join(availability.where(col("classification") == STOCKED), "product_id")
        .withColumns(
            {
                name: quantity.cast(QUANTITY_TOTAL_TYPE)
                for name, quantity in quantity_columns.items()
            }
        )
        .where(col("to_buy") > 0)
        .select(
            "product_id",
            "sku",
            "line_count",
            "ordered_qty",
            "available_qty",
            *quantity_columns,
        )
    )


def _cumulative_supply() -> Column:
    """Return a product's running supply total: on-hand stock with a null date, then one step per purchase."""

    def build_step(due: Column, cumulative_qty: Column) -> Column:
        return array(
            struct(
                due.alias("due"),
                cumulative_qty.cast(QUANTITY_TOTAL_TYPE).alias("supplied"),
            )
        )

    def append_purchase(steps: Column, purchase: Column) -> Column:
        return concat(
            steps,
            build_step(
                purchase["due"], element_at(steps, -1)["supplied"] + purchase["qty"]
            ),
        )

    incoming_purchases = F.filter(
        "purchases",
        lambda purchase: purchase["due"].isNotNull() & (purchase["qty"] > 0),
    )
    return aggregate(
        sort_array(incoming_purchases),
        build_step(lit(None).cast("timestamp_ntz"), col("available_qty")),
        append_purchase,
    )
