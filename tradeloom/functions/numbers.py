"""Parse numbers from strings. Invalid or out-of-range input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    regexp_extract,
    regexp_replace,
    rpad,
    substring_index,
    when,
)

from tradeloom.functions.conditions import first_match, zero_if_null

QUANTITY_TYPE = "decimal(18,3)"
MONEY_TYPE = "decimal(18,4)"
QUANTITY_TOTAL_TYPE = "decimal(28,3)"
MONEY_TOTAL_TYPE = "decimal(28,4)"
INVOICE_TOTAL_TYPE = "decimal(28,2)"

_MAX_UNIT_DIGITS = 12
_SCIENTIFIC_PATTERN = (
    r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)


def parse_plain_decimal(text: Column, decimal_type: str) -> Column:
    """Parse 1-9 digits with an optional minus sign and fraction, rounding half up to ``decimal_type``."""
    return when(
        text.rlike(r"\A-?[0-9]{1,9}(?:\.[0-9]++)?\z"), text.try_cast(decimal_type)
    )


def parse_serial_number(text: Column) -> Column:
    """Parse 1-18 digits as a long. Leading zeros are allowed."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))


def whole_units(text: Column) -> Column:
    """Parse a decimal with magnitude below 10^12 and truncate it toward zero.

    A sign, an exponent and surrounding spaces are allowed. Truncation uses string operations because
    a floating-point conversion would round 0.999... up to 1.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _SCIENTIFIC_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = regexp_replace(concat(integer_part, fraction), r"\A0+", "")
    integer_width = (
        length(digits) - length(fraction) + zero_if_null(exponent.try_cast("double"))
    )
    return first_match(
        (
            text.rlike(rf"\A-?[0-9]{{1,{_MAX_UNIT_DIGITS}}}(?:\.[0-9]*+)?\z"),
            substring_index(text, ".", 1).try_cast("long"),
        ),
        (~text.rlike(_SCIENTIFIC_PATTERN), None),
        ((digits == "") | (integer_width <= 0), 0),
        (
            integer_width <= _MAX_UNIT_DIGITS,
            concat(sign, rpad(digits, integer_width.try_cast("int"), "0")).try_cast(
                "long"
            ),
        ),
    )


def truncate(number: Column) -> Column:
    """Truncate a decimal toward zero, e.g. -3.9 becomes -3."""
    return number.try_cast("long")
