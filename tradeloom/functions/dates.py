"""Date and time expressions for ``timestamp_ntz`` values. No time zone conversion is applied."""

from __future__ import annotations

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    floor,
    get,
    greatest,
    hour,
    lit,
    make_dt_interval,
    rpad,
    split,
    substring,
    substring_index,
    trunc,
    when,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRIDAY = 4


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}(?:\.[0-9]{{1,6}})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_requested_date(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss+00:00`` as ``timestamp_ntz``, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\+00:00\z"),
        substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def format_seconds(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(moment.cast("string"), ".", 1)


def format_minutes(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``, dropping seconds."""
    return substring_index(moment.cast("string"), ":", 2)


def format_wall_clock(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, appending six fractional digits unless all are zero."""
    fraction = get(split(moment.cast("string"), r"\."), 1)
    return when(
        moment.isNotNull(),
        concat_ws(".", format_seconds(moment), rpad(fraction, 6, "0")),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _start_of_day(moment) + make_dt_interval(hours=hour(moment))


def week_start(moment: Column) -> Column:
    """Return the Monday on or before the date."""
    return trunc(moment.cast("date"), "week")


def month_start(moment: Column) -> Column:
    """Return the first day of the month."""
    return trunc(moment.cast("date"), "month")


def apply_cutoff(moment: Column, cutoff: time) -> Column:
    """Add one calendar day if the time of day is strictly after ``cutoff``."""
    cutoff_ts = _start_of_day(moment) + lit(cutoff.isoformat()).cast(
        "interval hour to second"
    )
    return moment + make_dt_interval((moment > cutoff_ts).cast("int"))


def add_business_days(moment: Column, days: Column) -> Column:
    """Add ``days`` business days, preserving the time of day. Weekends are skipped, but holidays are not."""
    weekday = F.weekday(moment)
    days_past_friday = greatest(weekday - _FRIDAY, lit(0))
    weekends = floor((weekday - days_past_friday + days) / 5).cast("int")
    return moment + make_dt_interval(
        when(days <= 0, 0).otherwise(days + 2 * weekends - days_past_friday)
    )


def _start_of_day(moment: Column) -> Column:
    return moment.cast("date").cast("timestamp_ntz")
