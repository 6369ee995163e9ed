"""Reports on imported orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_zip,
    bit_count,
    bitwise_not,
    col,
    count,
    count_if,
    datediff,
    explode,
    first,
    get,
    grouping,
    grouping_id,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from tradeloom.functions import dates
from tradeloom.functions.conditions import zero_if_null
from tradeloom.functions.numbers import QUANTITY_TOTAL_TYPE
from tradeloom.operators.addresses import ADDRESS_FIELDS
from tradeloom.operators.ordered import OrderedGroups
from tradeloom.operators.orders import ACCEPTED, DUPLICATE, ORDER_KEY, filter_accepted


def carrier_workload(orders: DataFrame) -> DataFrame:
    """Aggregate orders, lines, units and backorders per carrier and promised day, with a rolling 7-day order count."""
    zero = lit(0).cast(QUANTITY_TOTAL_TYPE)
    units = aggregate(
        "lines.quantity",
        zero,
        lambda total, quantity: (total + quantity).cast(QUANTITY_TOTAL_TYPE),
    )
    rolling_window = (
        Window.partitionBy("carrier_ref")
        .orderBy(unix_date("promised_day"))
        .rangeBetween(-6, 0)
    )
    return (
        orders.groupBy(
            "carrier_ref", col("promised_at").cast("date").alias("promised_day")
        )
        .agg(
            count("*").alias("order_count"),
            F.sum("line_count").alias("line_count"),
            F.sum(units).cast(QUANTITY_TOTAL_TYPE).alias("units"),
            count_if(array_contains("lines.is_short", True)).alias("backorders"),
        )
        .withColumn("orders_7_days", F.sum("order_count").over(rolling_window))
    )


def sales_rollup(orders: DataFrame) -> DataFrame:
    """Roll up sales by store, month and brand (``depth`` 3), with subtotals up to the grand total (``depth`` 0).

    Orders are counted by flagging their first line, and their first line per brand. The flags can be summed
    before the shuffle, whereas a distinct count would shuffle every order once per rollup level.
    """
    dimensions = ["store", "month_start", "brand"]
    brand_totals = (
        _flag_first_lines(orders)
        .groupBy(dimensions)
        .agg(
            *(count_if(name).alias(name) for name in ("opens_order", "opens_brand")),
            *(
                F.sum(name).alias(name)
                for name in ("quantity", "revenue", "short_revenue")
            ),
        )
    )
    return (
        brand_totals.rollup(dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            when(grouping("brand") == 0, F.sum("opens_brand"))
            .otherwise(F.sum("opens_order"))
            .alias("order_count"),
            F.sum("quantity").cast(QUANTITY_TOTAL_TYPE).alias("units"),
            F.sum("revenue").alias("revenue"),
            zero_if_null(F.sum("short_revenue")).alias("short_revenue"),
        )
        .select(
            "depth", *dimensions, "order_count", "units", "revenue", "short_revenue"
        )
    )


def rejected_order_recovery(orders: DataFrame) -> DataFrame:
    """Match each failed order to the next accepted order with the same reference, if any.

    The customer must also match, unless it was unknown. Accepted orders are therefore emitted twice, once with
    their ``partner_id`` and once with null, and each group is scanned in descending ``message_id`` order.
    """
    day = col("received_at").cast("date").alias("day")
    failed_orders = orders.where(~col("status").isin(ACCEPTED, DUPLICATE))
    candidates = (
        filter_accepted(orders)
        .where(col("client_order_ref") != "")
        .select(
            *ORDER_KEY,
            explode(array("partner_id", lit(None))).alias("partner_id"),
            struct("message_id", day).alias("recovery"),
        )
    )
    submissions = (
        failed_orders.select(
            *ORDER_KEY, "partner_id", col("status").alias("reason"), day
        )
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("newest_first", bitwise_not("message_id"))
    )
    return (
        OrderedGroups.of(
            submissions, ["client_order_ref", "partner_id"], ["newest_first"]
        )
        .last_before("next", col("recovery"))
        .rows.where(col("reason").isNotNull())
        .select(
            *ORDER_KEY,
            "reason",
            col("next.message_id").alias("recovered_message_id"),
            datediff("next.day", "day").alias("days_to_recover"),
        )
    )


def find_header_conflicts(order_rows: DataFrame) -> DataFrame:
    """Find header fields where an order's later rows conflict with its first row, which the import silently uses.

    A conflicting ``account`` means that two customers used the same reference in one message, so their rows
    were merged into a single order.
    """
    fields = [
        "account",
        *ADDRESS_FIELDS,
        "commitment_date",
        "shipping_title",
        "shipping_price",
    ]
    order_window = Window.partitionBy(ORDER_KEY).orderBy("row_idx")
    values = array(*(col(name).cast("string") for name in fields))
    return (
        order_rows.select(*ORDER_KEY, "row_idx", values.alias("values"))
        .withColumn("header", first("values").over(order_window))
        .where(col("values") != col("header"))
        .select(
            *ORDER_KEY,
            "row_idx",
            inline(arrays_zip(lit(fields).alias("field"), "header", "values")),
        )
        .where(col("values") != col("header"))
        .groupBy(*ORDER_KEY, "field", col("header").alias("header_value"))
        .agg(
            count("*").alias("conflicting_rows"),
            F.min("row_idx").alias("first_row"),
            min_by("values", "row_idx").alias("first_value"),
        )
    )


def _flag_first_lines(orders: DataFrame) -> DataFrame:
    """Explode ``orders`` into lines sorted by brand, flagging each order's first line and first line per brand."""

    def key_by_brand(line: Column) -> Column:
        return struct(line["brand"].alias("brand"), line.alias("line"))

    def build_flagged_line(entry: Column, index: Column) -> Column:
        line, brand = entry["line"], entry["brand"]
        revenue = line["quantity"] * line["price_unit"]
        return struct(
            brand.alias("brand"),
            (index == 0).alias("opens_order"),
            (
                (index == 0) | ~brand.eqNullSafe(get("by_brand", index - 1)["brand"])
            ).alias("opens_brand"),
            line["quantity"].alias("quantity"),
            revenue.alias("revenue"),
            when(line["is_short"], revenue).alias("short_revenue"),
        )

    month = dates.month_start(col("received_at")).alias("month_start")
    sorted_lines = orders.withColumn(
        "by_brand", sort_array(transform("lines", key_by_brand))
    )
    return sorted_lines.select(
        "store", month, inline(transform("by_brand", build_flagged_line))
    )
