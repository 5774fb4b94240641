"""The standardized flights view and the business rules shared by all flight reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.parsing import parse_double_sql, parse_flag_sql, quoted
from skerry.sources.catalog import quote_qualified_name, replace_view
from skerry.sources.monthly import PART_MONTH

LATE_THRESHOLD_MINUTES = 15


def standardize(
    raw_df: DataFrame, *, strict: bool = False, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert raw flight records to the standard schema and append ``extra_columns``.

    Malformed numbers become null, or fail the query if ``strict``. The ``part_month`` column is always
    retained when present, so that date filters can prune partitions.
    """
    return raw_df.selectExpr(*_standard_columns(raw_df, strict, extra_columns))


def publish_standard_view(
    spark: SparkSession,
    raw_table: str,
    view: str,
    *,
    strict: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Create or replace a persistent, non-materialized view that applies :func:`standardize` to ``raw_table``."""
    columns = _standard_columns(
        spark.table(quote_qualified_name(raw_table)), strict, extra_columns
    )
    replace_view(
        spark,
        view,
        f"SELECT {', '.join(columns)} FROM {quote_qualified_name(raw_table)}",
    )
    return spark.table(view)


def _standard_columns(
    raw_df: DataFrame, strict: bool, extra_columns: Sequence[str]
) -> list[str]:
    def parse_number(column: str) -> str:
        return f"{parse_double_sql(column, strict)} AS {column}"

    def parse_flag(column: str) -> str:
        return f"{parse_flag_sql(column)} AS {column}"

    partition_columns = (
        [PART_MONTH]
        if PART_MONTH in raw_df.columns and PART_MONTH not in extra_columns
        else []
    )
    return [
        "flight_id",
        "flight_date AS fl_date",
        "reporting_airline AS unique_carrier",
        "origin_airport_seq_id",
        "origin",
        "dest_airport_seq_id",
        "dest",
        "crs_dep_time",
        "dep_time",
        parse_number("dep_delay"),
        parse_number("taxi_out"),
        "wheels_off",
        "wheels_on",
        parse_number("taxi_in"),
        "crs_arr_time",
        "arr_time",
        parse_number("arr_delay"),
        parse_flag("cancelled"),
        parse_flag("diverted"),
        parse_number("distance"),
        *map(quoted, extra_columns),
        *partition_columns,
    ]


def is_completed() -> Column:
    """Return whether a flight was neither cancelled nor diverted."""
    return ~F.col("cancelled") & ~F.col("diverted")


def is_on_time() -> Column:
    """Return whether a flight arrived less than 15 minutes late, or null if ``arr_delay`` is null."""
    return F.col("arr_delay") < LATE_THRESHOLD_MINUTES


def punctuality_label(
    on_time_label: str = "ON TIME", late_label: str = "LATE"
) -> Column:
    """Label a flight as on time or late. A null ``arr_delay`` counts as late."""
    return F.when(is_on_time(), on_time_label).otherwise(late_label)


def detailed_status() -> Column:
    """Return the first matching status: ``CANCELLED``, ``DIVERTED``, ``ON TIME``, ``LATE`` or ``UNKNOWN``."""
    arrival_status = F.when(F.col("arr_delay").isNull(), "UNKNOWN").otherwise(
        punctuality_label()
    )
    return (
        F.when(F.col("cancelled"), "CANCELLED")
        .when(F.col("diverted"), "DIVERTED")
        .otherwise(arrival_status)
    )
