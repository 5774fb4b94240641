"""A materialized monthly punctuality summary per airline, so reports can avoid scanning the flights table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.dates import to_year_month
from skerry.plans.flights.punctuality import compute_punctuality
from skerry.sources.monthly import (
    PART_MONTH,
    filter_by_months,
    replace_months,
    with_part_month,
    write_monthly,
)


def write_monthly_summary(flights: DataFrame, table: str) -> None:
    """Aggregate all ``flights`` by month and airline, and overwrite ``table`` with the result."""
    write_monthly(_summarize(_with_month(flights)), table)


def refresh_monthly_summary(
    flights: DataFrame, new_flights: DataFrame, table: str
) -> None:
    """Refresh the summary after ``new_flights`` have been appended to ``flights``.

    Affected months are recomputed rather than incremented, so the refresh is idempotent. Only those
    months are scanned if the layout of ``flights`` allows partition pruning.
    """
    months = [
        month
        for (month,) in new_flights.select(to_year_month(F.col("fl_date")))
        .distinct()
        .collect()
    ]
    replace_months(
        _summarize(_with_month(filter_by_months(flights, "fl_date", months))), table
    )


def _with_month(flights: DataFrame) -> DataFrame:
    return (
        flights
        if PART_MONTH in flights.columns
        else with_part_month(flights, "fl_date")
    )


def _summarize(flights: DataFrame) -> DataFrame:
    return compute_punctuality(flights, PART_MONTH, "unique_carrier").drop(
        "on_time_rate"
    )
