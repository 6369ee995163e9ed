"""Data quality checks for input errors that the pipelines would otherwise silently ignore."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tradeloom.functions import ids
from tradeloom.functions.conditions import zero_if_null
from tradeloom.functions.numbers import parse_serial_number
from tradeloom.operators.joins import lookup, union_all, anti_join
from tradeloom.operators.ordered import OrderedGroups
from tradeloom.sources.tables import Tables


@dataclass(frozen=True)
class QualityCheck:
    """A named data quality check on ``table``, with the failing rows in ``offenders``."""

    name: str
    table: str
    offenders: DataFrame


def build_master_data_checks(tables: Tables) -> list[QualityCheck]:
    """Build checks for missing or duplicate lookup keys, which make rows unreachable, and for orphaned references."""
    products = tables.products
    partners = tables.partners
    has_sku = ids.is_usable_code(col("sku"))
    with_pricelist = partners.where(col("pricelist_id").isNotNull())
    return [
        QualityCheck("unusable_sku", "products", products.where(~has_sku)),
        QualityCheck(
            "shadowed_sku",
            "products",
            _find_duplicate_code_rows(products.where(has_sku), "sku", "product_id"),
        ),
        QualityCheck(
            "shadowed_ref",
            "partners",
            _find_duplicate_code_rows(partners, "ref", "partner_id"),
        ),
        QualityCheck(
            "unknown_pricelist",
            "partners",
            anti_join(with_pricelist, tables.pricelists, ["pricelist_id"]),
        ),
        QualityCheck(
            "orphan_price",
            "price_cache",
            anti_join(tables.price_cache, products, ["product_id"]),
        ),
        QualityCheck(
            "orphan_stock",
            "warehouse_stock",
            anti_join(tables.warehouse_stock, products, ["product_id"]),
        ),
        QualityCheck(
            "orphan_mark",
            "stock_marks",
            anti_join(tables.stock_marks, products, ["product_id"]),
        ),
    ]


def get_violations(checks: list[QualityCheck]) -> DataFrame:
    """Return every failing row as JSON, with its check name and table name."""
    return union_all(
        *(
            check.offenders.select(
                lit(check.name).alias("check_name"),
                lit(check.table).alias("table_name"),
                to_json(
                    struct("*"), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
                ).alias("record"),
            )
            for check in checks
        )
    )


def summarize_checks(
    checks: list[QualityCheck], violations: DataFrame, tables: Tables
) -> DataFrame:
    """Count the rows checked and the violations for each check, including checks that passed."""
    row_counts = [
        getattr(tables, check.table).agg(
            lit(check.name).alias("check_name"), count("*").alias("rows_checked")
        )
        for check in checks
    ]
    summary = union_all(*row_counts).join(
        violations.groupBy("check_name").count(), "check_name", "left"
    )
    return summary.select(
        "check_name", "rows_checked", zero_if_null("count").alias("violations")
    )


def find_sequence_violations(messages: DataFrame) -> DataFrame:
    """Find missing (``gap``) and duplicate (``repeat``) message sequence numbers for each backend.

    Price requests are excluded because they have no sequence number.
    """
    number = col("number")
    previous = col("previous")
    occurrences = col("copies")
    sequence_counts = (
        messages.where(~col("type").eqNullSafe("PRICE"))
        .select("backend_id", parse_serial_number(col("external_id")).alias("number"))
        .where(number.isNotNull())
        .groupBy("backend_id", "number")
        .agg(count("*").alias("copies"))
    )
    gap_size = zero_if_null(number - previous - 1)
    violation_schema = "struct<first_number: bigint, last_number: bigint, finding: string, messages: bigint>"
    gap = when(
        gap_size > 0, struct(previous + 1, number - 1, lit("gap"), gap_size)
    ).cast(violation_schema)
    duplicate = when(
        occurrences > 1, struct(number, number, lit("repeat"), occurrences)
    ).cast(violation_schema)
    with_previous = (
        OrderedGroups.of(sequence_counts, ["backend_id"], ["number"])
        .last_before("previous", number)
        .rows
    )
    return with_previous.select(
        "backend_id", inline(array_compact(array(gap, duplicate)))
    )


def _find_duplicate_code_rows(df: DataFrame, key: str, id_column: str) -> DataFrame:
    id_ranges = df.groupBy(key).agg(
        F.min(id_column).alias("first_id"), F.max(id_column).alias("last_id")
    )
    duplicate_keys = id_ranges.where(col("first_id") < col("last_id")).drop("last_id")
    return (
        lookup(df, duplicate_keys, [key], "inner")
        .where(col(id_column) > col("first_id"))
        .select(df.columns)
    )
