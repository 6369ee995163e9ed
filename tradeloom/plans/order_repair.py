"""Repair job for orders rejected because of an unknown SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, size, when

from tradeloom.operators import orders, outbox, sales_reports, sku_matching
from tradeloom.operators.joins import lookup, anti_join
from tradeloom.operators.orders import ACCEPTED, CUSTOMER_REFERENCE, ORDER_KEY
from tradeloom.plans.order_import import validate_order_rows, validate_inbox_orders
from tradeloom.scratch import stage_as_parquet
from tradeloom.settings import OrderSettings
from tradeloom.sources.messages import read_order_messages
from tradeloom.sources.outputs import JobOutput, Run
from tradeloom.sources.schemas import ORDER_LAYOUT
from tradeloom.sources.tables import Tables


def repair_rejected_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: int,
    settings: OrderSettings = OrderSettings(),
) -> Run:
    """Repair rejected orders that use a product alias or alternate SKU spelling, and prepare them for resubmission.

    Writes each order's new status to ``repairs``, every replaced SKU to ``repair_log``, orders that still fail to
    ``review``, and the rest to ``resubmissions`` as ``ORDER`` messages. A customer reference is resubmitted at most
    once, and never if the import has already accepted it in any message.
    """
    tables = Tables(spark, input_dir)
    with JobOutput(spark, output_dir, "order_repair").run(run_id) as run:
        validated_orders = stage_as_parquet(
            validate_inbox_orders(tables, settings).select(
                *ORDER_KEY, "partner_id", "status", "received_at"
            )
        )
        order_rows = stage_as_parquet(
            sku_matching.repair_skus(
                _get_unrecovered_rows(validated_orders, tables.inbox_messages),
                tables.products,
            )
        )
        revalidated_orders = validate_order_rows(
            order_rows,
            tables.using(existing_orders=orders.filter_accepted(validated_orders)),
            settings,
        )
        repairs = run.write("repairs", _with_bodies(revalidated_orders, order_rows))

        sku_replacements = order_rows.where(
            col("old_sku").isNotNull()
        ).withColumnRenamed("sku", "new_sku")
        run.write_alongside(
            "repair_log",
            sku_replacements.select(*ORDER_KEY, "row_idx", "old_sku", "new_sku"),
        )
        run.write_alongside(
            "review",
            repairs.where(col("status") != ACCEPTED).select(*ORDER_KEY, "status"),
        )
        resubmissions = anti_join(
            orders.filter_accepted(repairs),
            run.earlier("resubmissions"),
            CUSTOMER_REFERENCE,
        ).select(
            col("message_id").alias("rejected_message_id"),
            *CUSTOMER_REFERENCE,
            lit(ORDER_LAYOUT.message_type).alias("type"),
            "store",
            "backend_id",
            "body",
        )
        run.write("resubmissions", resubmissions)
    return run


def _get_unrecovered_rows(
    validated_orders: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the rows of orders that were rejected for an unknown product and never successfully resubmitted."""
    rejected_orders = sales_reports.rejected_order_recovery(validated_orders)
    unrecovered_orders = stage_as_parquet(
        rejected_orders.where(
            (col("reason") == "unknown_product") & col("recovered_message_id").isNull()
        )
    )
    order_rows = read_order_messages(
        messages.join(unrecovered_orders, "message_id", "left_semi")
    )
    return stage_as_parquet(
        lookup(order_rows, unrecovered_orders, ORDER_KEY, "left_semi")
    )


def _with_bodies(revalidated_orders: DataFrame, order_rows: DataFrame) -> DataFrame:
    csv_bodies = order_rows.groupBy(ORDER_KEY).agg(
        count("old_sku").alias("repaired_rows"),
        outbox.csv_lines([col(name) for name in ORDER_LAYOUT.cells], "row_idx").alias(
            "body"
        ),
    )
    unknown_row_count = (
        size(F.filter("lines.product_id", isnull)).cast("long").alias("unknown_rows")
    )
    body = when(col("status") == ACCEPTED, col("body")).alias("body")
    columns = [
        *ORDER_KEY,
        "partner_id",
        "repaired_rows",
        unknown_row_count,
        "status",
        body,
        "store",
        "backend_id",
    ]
    return revalidated_orders.join(csv_bodies, ORDER_KEY).select(columns)
