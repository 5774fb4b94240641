"""Data quality checks for raw flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.parsing import format_date_parts
from skerry.operators.constraints import find_key_violations

FLIGHT_KEY = ("flight_date", "reporting_airline", "flight_number", "origin")


def check_dates(raw_flights: DataFrame) -> DataFrame:
    """Return each flight's date rebuilt from its string fields, the parts of ``flight_date``, and a match flag."""
    rebuilt_date = format_date_parts(
        F.col("flight_year"), F.col("flight_month"), F.col("day_of_month")
    )
    return raw_flights.select(
        "flight_id",
        "flight_date",
        rebuilt_date.alias("resurrect"),
        F.year("flight_date").alias("ex_year"),
        F.month("flight_date").alias("ex_month"),
        F.dayofmonth("flight_date").alias("ex_day"),
    ).withColumn(
        "dates_match",
        F.coalesce(
            F.col("resurrect") == F.col("flight_date").cast("string"), F.lit(False)
        ),
    )


def find_flight_key_violations(raw_flights: DataFrame) -> DataFrame:
    """The flight keys that are incomplete or were reported more than once, with their first record."""
    return find_key_violations(
        raw_flights, FLIGHT_KEY, F.min("flight_id").alias("first_flight_id")
    )
