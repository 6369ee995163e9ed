"""Build the bodies, envelopes and sequence numbers of outgoing CSV messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    create_map,
    format_string,
    lit,
    sort_array,
    struct,
)

from tradeloom.functions import csv
from tradeloom.functions.conditions import empty_if_null, zero_if_null
from tradeloom.operators.joins import lookup, broadcast_if_small


def collect_in_order(value: Column, order_by: str) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``. Use only for groups of bounded size."""
    return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]


def csv_lines(fields: Sequence[Column], order_by: str) -> Column:
    """Aggregate a message's rows into a string of CSV records."""
    return array_join(collect_in_order(csv.format_record(*fields), order_by), "")


def csv_body(header: Sequence[str], lines: Column) -> Column:
    """Prepend a CSV header to ``lines``, which may be null."""
    return concat(lit(",".join(header) + csv.LINE_END), empty_if_null(lines))


def with_envelope(
    messages: DataFrame, direction: str, offsets: DataFrame | None
) -> DataFrame:
    """Add envelope columns to stock messages that are numbered from 0 per backend in ``backend_index``.

    ``sequence_no`` continues from the backend's ``last_number`` in ``offsets``, or starts at 1.
    """
    last_number = lit(0)
    if offsets is not None:
        messages = lookup(messages, broadcast_if_small(offsets), ["backend_id"])
        last_number = zero_if_null("last_number")
    sequence_no = last_number + col("backend_index").cast("long") + 1
    envelope = {
        "sequence_no": sequence_no,
        "external_id": format_string("%09d", sequence_no),
        "direction": lit(direction),
        "type": lit("STOCK"),
        "state": lit("pending"),
        "metadata": create_map().cast("map<string,string>"),
    }
    return messages.withColumns(envelope).drop("backend_index", "last_number")
