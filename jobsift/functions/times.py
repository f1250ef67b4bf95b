"""Calendar arithmetic in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (24 * MICROS_PER_HOUR)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """00:00 of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)
