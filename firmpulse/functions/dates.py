"""Helpers for dates and timezone-naive UTC timestamps, independent of the session time zone."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    concat,
    hour,
    lit,
    make_dt_interval,
    substring,
    translate,
    unix_date,
    when,
)

from firmpulse.functions.columns import ColumnOrName, as_column


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def iso_instant(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2024-01-31T08:05:00Z``."""
    truncated_to_seconds = substring(as_column(timestamp).cast("string"), 1, 19)
    return concat(translate(truncated_to_seconds, " ", "T"), lit("Z"))


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:mm:ss``, e.g. ``08:05:00``."""
    return substring(as_column(timestamp).cast("string"), 12, 8)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_interval(hours: ColumnOrName) -> Column:
    """Build an interval of the given number of hours."""
    return make_dt_interval(hours=hours)


def floor_to_hours(timestamp: ColumnOrName, length: int = 1) -> Column:
    """Floor a timestamp to the start of its ``length``-hour bucket, with buckets aligned to midnight."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + hours_interval(hour(timestamp) - hour(timestamp) % length)


def trailing_days_window(
    key_col: str, date_col: str, days: int, include_current: bool = True
) -> WindowSpec:
    """Build a range window that looks back ``days`` calendar days. Assumes one row per key and date."""
    frame_end = Window.currentRow if include_current else -1
    return (
        Window.partitionBy(key_col)
        .orderBy(unix_date(date_col))
        .rangeBetween(-days, frame_end)
    )
