"""Strict JSON parsing and null-preserving JSON serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    size,
    to_json,
    when,
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_strictly(text: Column, schema: str) -> Column:
    """Parse ``text`` as the DDL type ``schema``; return null unless the entire input is valid JSON of that type.

    By default, ``from_json`` returns partial results for truncated documents and ignores trailing content.
    Wrapping the input in an object that ends with a sentinel field detects both cases. Checking the
    wrapper's key count also rejects input that injects additional top-level fields.
    """
    wrapped = concat(lit('{"value":'), text, lit(',"complete":true}'))
    parsed = from_json(
        wrapped, f"value {schema}, complete boolean, fault string", _STRICT_OPTIONS
    )
    valid_documents = F.filter(
        array(parsed),
        lambda document: document["complete"] & document["fault"].isNull(),
    )
    return when(size(json_object_keys(wrapped)) == 2, get(valid_documents, 0)["value"])


def to_json_with_nulls(value: Column) -> Column:
    """Serialize to JSON, writing null fields as ``null`` instead of omitting them."""
    return to_json(value, {"ignoreNullFields": "false"})
