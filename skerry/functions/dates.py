"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_year_month(date_col: Column) -> Column:
    """Convert a date or ``timestamp_ntz`` column to a ``yyyyMM`` integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_number_of(value: date) -> int:
    """Convert a Python date or datetime to a ``yyyyMM`` integer, like :func:`to_year_month`."""
    return value.year * 100 + value.month


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a time-zone-aware timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def years_since(start_date: Column, as_of: date | None = None) -> Column:
    """Return the difference in calendar years, ignoring months and days. ``as_of`` defaults to today."""
    return F.year(F.lit(as_of) if as_of else F.current_date()) - F.year(start_date)


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to microseconds since the Unix epoch."""
    elapsed = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))
