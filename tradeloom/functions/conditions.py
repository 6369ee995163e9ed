"""Conditional expressions and null-handling helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def first_match(*rules: tuple[Column, object], default: object = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default`` if none matches."""
    if not rules:
        return lit(default)
    case_expr = when(*rules[0])
    for rule in rules[1:]:
        case_expr = case_expr.when(*rule)
    return case_expr.otherwise(default)


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))
