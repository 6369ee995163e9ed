"""Parse and format CSV stored in a string column.

Spark's CSV reader provides no stable record number, and several pipelines depend on the record order within
a message. These expressions split the body into an array instead, so the index serves as the record number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

LINE_END = "\r\n"

# A quote only opens a quoted value at the start of a cell, so the inch mark in `24" desk` is a literal.
# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:(?<![^,\r\n]){_QUOTED_PATTERN}|[^"\r\n]++|")++'
_CELL_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"


def split_records(body: Column) -> Column:
    """Split a CSV body into non-empty records on unquoted LF, CR or CRLF."""
    return regexp_extract_all(body, lit(_RECORD_PATTERN), 0)


def cells(record: Column) -> Column:
    """Split a record into cells and unquote them, preserving whitespace."""
    has_quoted_cell = record.startswith('"') | record.contains(',"')
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(_CELL_PATTERN), 1)
    return when(has_quoted_cell, transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def format_record(*values: Column) -> Column:
    """Format a CSV record with its line terminator. Nulls become empty cells, and quoting is minimal."""
    quote = lit('"')
    escaped_quote = lit('""')
    empty = lit("")

    def format_cell(value: Column) -> Column:
        text = coalesce(value.cast("string"), empty)
        return when(
            text.rlike('[,"\r\n]'),
            concat(quote, replace(text, quote, escaped_quote), quote),
        ).otherwise(text)

    return concat(concat_ws(",", *map(format_cell, values)), lit(LINE_END))


def _unquote(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(
        cell.startswith('"') & cell.endswith('"'), replace(inner, lit('""'), lit('"'))
    ).otherwise(cell)
