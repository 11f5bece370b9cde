"""Date and time helpers for ``timestamp_ntz`` columns.

Most Spark formatting and truncation functions convert these timestamps through the session time
zone, shifting values in a daylight saving gap. These helpers are independent of the time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    hour,
    lit,
    make_dt_interval,
    month,
    replace,
    rpad,
    when,
    year,
)

_ISO_MICROS_LENGTH = len("2025-01-31T23:59:59.000001")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss``, adding six fractional digits unless all are zero."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, _ISO_MICROS_LENGTH, "0")).otherwise(text)


def format_year_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return date_format(timestamp.cast("date"), "yyyy-MM")


def month_index(timestamp: Column) -> Column:
    """Return a sequential month index, for differences that ignore the day of the month."""
    return year(timestamp) * 12 + month(timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since 0001-01-01 (not the Unix epoch), truncating the fractional part."""
    return (timestamp - lit("0001-01-01").cast("timestamp_ntz")).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (end - start).cast("decimal(20,6)")


def microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (seconds_between(_epoch(), timestamp) * 1_000_000).cast("long")


def from_epoch_microseconds(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + lit(timedelta(microseconds=1)) * micros


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
