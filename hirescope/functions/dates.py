"""Calendar buckets in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_week(ts: Column | str) -> Column:
    """The Monday (UTC) of a timestamp's week."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    # Day 0, 1970-01-01, was a Thursday: three days after a Monday.
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))
