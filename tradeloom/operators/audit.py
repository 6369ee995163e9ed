"""Stock sync audit logs: each feed message's items, followed by the outcome of each batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number, when

from tradeloom.functions import dates, ids
from tradeloom.functions.conditions import first_match, empty_if_null, zero_if_null
from tradeloom.operators import outbox
from tradeloom.operators.joins import last_per_key
from tradeloom.operators.payloads import BATCH_KEY, batch_outcomes
from tradeloom.operators.sync import FAILED, NO_CHANGE, PENDING, is_pending
from tradeloom.sources.messages import parse_csv_with_header

# The columns of each log, in output order.
CHANGED_LOG_COLUMNS = (
    "logged_at title product_ref variant_ref item_ref current_stock remote_sku sku target_stock status message "
    "request response inventory_request inventory_response"
).split()
FULL_LOG_COLUMNS = "logged_at variant_ref item_ref current_stock target_stock delta sku status message".split()

# Placeholders for unused fields in batch lines and failed items, and the item message for each status.
BATCH_PLACEHOLDER = "BATCH"
NOT_AVAILABLE = "#N/A"
ITEM_MESSAGES = {PENDING: "Pending update", NO_CHANGE: "No update needed"}


def sent_batches(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct batches of pending ``items``. Audit logs fall back to this when ``batches`` is omitted."""
    return (
        items.where(is_pending())
        .select(*BATCH_KEY, "received_at", *extra_columns)
        .distinct()
    )


def changed_sync_audit(
    items: DataFrame,
    write_results: DataFrame,
    responses: DataFrame,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Build the changed-only sync log with each item's latest stored lookup. Failed items have blank variant fields."""
    lookups = responses.where(col("kind") == "variant_lookup").select(
        "message_id", col("request_key").alias("sku"), "response_id", "request", "body"
    )
    join_keys = ["message_id", "sku"]
    enriched_items = items.join(
        last_per_key(lookups, join_keys, ["response_id"]), join_keys, "left"
    )
    variant_cells = {
        "title": col("title"),
        "product_ref": ids.strip_gid_prefix("product_gid"),
        "variant_ref": ids.strip_gid_prefix("variant_gid"),
        "item_ref": ids.strip_gid_prefix("item_gid"),
        "current_stock": col("current_stock"),
        "remote_sku": col("sku"),
    }
    cells = {
        **_mask_failed_cells(variant_cells, ""),
        "request": col("request"),
        "response": col("body"),
        "inventory_request": lit(""),
        "inventory_response": lit(""),
    }
    return _build_audit_log(
        _item_lines(enriched_items, cells, CHANGED_LOG_COLUMNS),
        items,
        batches,
        write_results,
        CHANGED_LOG_COLUMNS,
    )


def full_sync_audit(
    items: DataFrame, write_results: DataFrame, batches: DataFrame | None = None
) -> DataFrame:
    """Build the full sync log with each item's delta. Failed items show ``#N/A`` for the variant fields and delta."""
    variant_cells = {
        "variant_ref": ids.strip_gid_prefix("variant_gid"),
        "item_ref": ids.strip_gid_prefix("item_gid"),
        "current_stock": col("current_stock"),
        "delta": col("delta"),
    }
    item_lines = _item_lines(
        items, _mask_failed_cells(variant_cells, NOT_AVAILABLE), FULL_LOG_COLUMNS
    )
    return _build_audit_log(item_lines, items, batches, write_results, FULL_LOG_COLUMNS)


def render_logs(
    log: DataFrame, messages: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a CSV ``body`` to each of the feed ``messages``: the header, then the message's log lines, if any."""
    cells = [
        dates.format_wall_clock(col("logged_at")),
        *(col(name) for name in columns[1:]),
    ]
    lines = log.groupBy("message_id").agg(
        outbox.csv_lines(cells, "line_no").alias("body")
    )
    return messages.join(lines, "message_id", "left").withColumn(
        "body", outbox.csv_body(columns, col("body"))
    )


def parse_logs(logs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse rendered CSV logs into one row per log line."""
    return parse_csv_with_header(logs.select("message_id", "body"), columns).select(
        "message_id",
        (col("row_idx") + 1).alias("line_no"),
        dates.parse_timestamp_ntz(col("logged_at")).alias("logged_at"),
        *columns[1:],
    )


def with_item_totals(messages: DataFrame, items: DataFrame) -> DataFrame:
    """Add each feed message's ``item_rows``, ``failed_rows``, ``batch_rows`` and ``net_delta``."""
    aggregations = {
        "item_rows": count("*"),
        "failed_rows": count_if(col("status") == FAILED),
        "batch_rows": F.max("batch_no").cast("long") + 1,
        "net_delta": F.sum("delta"),
    }
    totals = items.groupBy("message_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return messages.join(totals, "message_id", "left").withColumns(
        {name: zero_if_null(name) for name in aggregations}
    )


def _mask_failed_cells(
    cells: Mapping[str, Column], placeholder: str
) -> dict[str, Column]:
    is_failed = col("status") == FAILED
    return {
        name: when(is_failed, placeholder).otherwise(cell.cast("string"))
        for name, cell in cells.items()
    }


def _item_lines(
    items: DataFrame, extra_cells: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    message_cases = [
        (col("status") == status, text) for status, text in ITEM_MESSAGES.items()
    ]
    cells = {
        "sku": col("sku"),
        "target_stock": col("target_stock").cast("string"),
        "status": col("status"),
        "message": first_match(*message_cases, default=col("reason")),
        **extra_cells,
    }
    output_cells = [empty_if_null(cells[name]).alias(name) for name in columns[1:]]
    return items.select(
        "message_id",
        lit(0).alias("section"),
        col("row_idx").alias("rank"),
        "received_at",
        *output_cells,
    )


def _build_audit_log(
    item_lines: DataFrame,
    items: DataFrame,
    batches: DataFrame | None,
    write_results: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    batches = batch_outcomes(
        sent_batches(items) if batches is None else batches, write_results
    )
    batch_cells = [
        name if name in ("status", "message") else lit(BATCH_PLACEHOLDER)
        for name in columns[1:]
    ]
    lines = item_lines.union(
        batches.select("message_id", lit(1), "batch_no", "received_at", *batch_cells)
    )
    line_no = row_number().over(
        Window.partitionBy("message_id").orderBy("section", "rank")
    )
    return lines.select(
        "message_id",
        line_no.alias("line_no"),
        col("received_at").alias("logged_at"),
        *columns[1:],
    )
