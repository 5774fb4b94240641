"""Trip report queries over the ``bike_trips`` table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skerry.operators.relational import counts_with_total
from skerry.plans.trips import reports
from skerry.sources.catalog import register_parquet
from skerry.sources.datasets import load_table, table_path
from skerry.sources.monthly import save_query
from skerry.workspace import scratch_database


def trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's duration in minutes."""
    return reports.durations_in_minutes(_load_trips(spark, data_dir))


def timed_trips(
    spark: SparkSession,
    data_dir: str,
    exclude: Sequence[str] = reports.UNNEEDED_COLUMNS,
) -> DataFrame:
    """Return trips with a non-null duration, dropping the columns in ``exclude``."""
    return reports.filter_trips_with_duration(_load_trips(spark, data_dir), exclude)


def preview_of_male_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips by male riders among the earliest 200 trips with a duration."""
    return reports.preview_trips_for_gender(_load_trips(spark, data_dir), "male")


def trips_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by rider gender, including the overall total on each row."""
    return counts_with_total(
        _load_trips(spark, data_dir), ["gender"], "trips", "total_trips"
    )


def station_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each station name."""
    return reports.tokenize_station_names(_load_trips(spark, data_dir))


def station_opening_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and year of each station's first trip."""
    return reports.infer_station_opening_dates(_load_trips(spark, data_dir))


def station_installation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station with its installation date and year."""
    return reports.with_installation_year(load_table(spark, data_dir, "bike_stations"))


def trip_minutes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a trip duration query as a table partitioned by month and clustered by station and user type."""
    database = scratch_database(spark, "trips")
    register_parquet(
        spark, f"{database}.bike_trips", table_path(data_dir, "bike_trips")
    )
    query = f"""
        SELECT bikeid, starttime, start_station_name, usertype, tripduration / 60 AS duration_trip_minutes
        FROM {database}.bike_trips WHERE tripduration IS NOT NULL
    """
    return save_query(
        spark,
        query,
        f"{database}.trip_minutes",
        "starttime",
        ["start_station_name", "usertype"],
    )


def riding_time_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and maximum trip duration per start station using custom reducers."""
    return reports.aggregate_duration_by_station(_load_trips(spark, data_dir))


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bike_trips")
