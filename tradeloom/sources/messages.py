"""Parse inbox messages with CSV bodies into typed, indexed rows.

Every reader supports batch and streaming DataFrames, keeps the message's envelope columns on each row, and adds
a zero-based ``row_idx`` per message. Each body is a single value in a single row, so any grouping by message is
bounded by the message size, and work scales with the number of messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    get,
    inline,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tradeloom.functions import csv, dates, numbers
from tradeloom.functions.conditions import first_match, empty_if_null
from tradeloom.operators.joins import repartition_small_input
from tradeloom.sources import schemas


def read_order_messages(messages: DataFrame, headers_only: bool = False) -> DataFrame:
    """Parse ``ORDER`` messages into one row per record, keeping the original text in ``raw_record``.

    A record is ``malformed`` if a number can't be parsed or it doesn't have exactly 24 fields. In the latter case
    only the order reference is kept, so that the order it belongs to can be rejected. ``headers_only`` keeps
    only the first record per reference in each message, without a shuffle.
    """
    records_df = _parse_headerless_csv(messages, schemas.ORDER_LAYOUT, headers_only)
    is_malformed = col("malformed")
    for name in schemas.ORDER_LAYOUT.numbers:
        is_malformed |= col(name).isNull()
    return records_df.withColumn("malformed", is_malformed)


def read_payment_messages(messages: DataFrame, headers_only: bool = False) -> DataFrame:
    """Parse ``PAYMENT`` messages into one row per record, keeping the original text in ``raw_record``.

    A record without exactly 21 fields is ``malformed`` and keeps only its order number. Unparseable numbers
    become null, since only an order's first record needs its totals. See ``read_order_messages`` for ``headers_only``.
    """
    return _parse_headerless_csv(messages, schemas.PAYMENT_LAYOUT, headers_only)


def read_stock_feed(messages: DataFrame) -> DataFrame:
    """Parse ``STOCK`` messages into one row per data record, regardless of column order.

    ``quantity`` is in whole units, and ``quantity_state`` is ``ok``, ``blank`` or ``invalid``.
    """
    records_df = parse_csv_with_header(
        _filter_by_type(messages, "STOCK"), schemas.STOCK_FEED_COLUMNS
    )
    raw_quantity = col("potential_qty")
    quantity_state = first_match(
        (raw_quantity == "", "blank"),
        (col("quantity").isNull(), "invalid"),
        default="ok",
    )
    return (
        records_df.withColumnsRenamed(
            {"product_id": "product_ref", "default_code": "sku"}
        )
        .withColumns(
            {
                "date_added": dates.parse_timestamp_ntz(col("date_added")),
                "quantity": numbers.whole_units(raw_quantity),
            }
        )
        .withColumn("quantity_state", quantity_state)
        .drop("potential_qty")
    )


def parse_csv_with_header(
    messages: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Extract the given columns as strings from CSV bodies that have a header row.

    Missing columns and fields become empty strings. If a column name is duplicated, the last occurrence is used.
    """
    envelope_cols = _envelope_columns(messages)
    header = col("header")
    records = col("records")
    fields = col("cells")
    positions = transform(
        lit(list(column_names)),
        lambda name: when(
            array_contains(header, name),
            size(header) - array_position(reverse(header), name),
        ),
    )
    data_records = transform(F.filter(records, lambda _, index: index > 0), csv.cells)
    value_cols = [
        empty_if_null(get(fields, col("positions")[index])).alias(name)
        for index, name in enumerate(column_names)
    ]
    return (
        messages.select(*envelope_cols, csv.split_records(col("body")).alias("records"))
        .withColumn("header", csv.cells(get(records, 0)))
        .withColumn("positions", positions.cast("array<int>"))
        .select(
            *envelope_cols,
            "positions",
            posexplode(data_records).alias("row_idx", "cells"),
        )
        .select(*envelope_cols, "row_idx", *value_cols)
    )


def _parse_headerless_csv(
    messages: DataFrame, layout: schemas.CsvLayout, headers_only: bool
) -> DataFrame:
    def parse_record(record: Column, index: Column) -> Column:
        return struct(
            index.alias("row_idx"),
            record.alias("raw_record"),
            csv.cells(record).alias("cells"),
        )

    fields = col("cells")
    has_expected_length = size(fields) == len(layout.cells)

    def parse_field(index: int, name: str) -> Column:
        if name == layout.reference:
            return empty_if_null(get(fields, index))
        raw_value = when(has_expected_length, get(fields, index))
        return (
            numbers.parse_plain_decimal(raw_value, layout.numbers[name])
            if name in layout.numbers
            else raw_value
        )

    envelope_cols = _envelope_columns(messages)
    filtered_df = _filter_by_type(messages, layout.message_type)
    records = transform(csv.split_records(col("body")), parse_record)
    if headers_only:
        filtered_df, records = _deduplicate_by_reference(
            filtered_df, records, layout.cells.index(layout.reference)
        )
    value_cols = [
        parse_field(index, name).alias(name) for index, name in enumerate(layout.cells)
    ]
    # Split inside the generator so that pushed-down filters don't repeat the split for every field they test.
    return filtered_df.select(*envelope_cols, inline(records)).select(
        *envelope_cols,
        "row_idx",
        *value_cols,
        (~has_expected_length).alias("malformed"),
        "raw_record",
    )


def _deduplicate_by_reference(
    messages: DataFrame, records: Column, reference_index: int
) -> tuple[DataFrame, Column]:
    def key_by_reference(record: Column) -> Column:
        return struct(
            empty_if_null(get(record["cells"], reference_index)).alias("reference"),
            record.alias("record"),
        )

    def is_first_in_group(entry: Column, index: Column) -> Column:
        return ~entry["reference"].eqNullSafe(
            get("by_reference", index - 1)["reference"]
        )

    keyed_df = messages.withColumn(
        "by_reference", sort_array(transform(records, key_by_reference))
    )
    return keyed_df, F.filter("by_reference", is_first_in_group)["record"]


def _filter_by_type(messages: DataFrame, message_type: str) -> DataFrame:
    return repartition_small_input(
        messages.where(col("type") == message_type), "message_id"
    )


def _envelope_columns(messages: DataFrame) -> list[str]:
    return [
        name for name in messages.columns if name not in ("type", "external_id", "body")
    ]
