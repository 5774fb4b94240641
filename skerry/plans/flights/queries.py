"""Flight report queries over the ``flights_raw`` table in a data directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from skerry.plans.flights import punctuality, quality
from skerry.plans.flights.dashboard import DashboardFilters, compare_filter_presets
from skerry.plans.flights.standard import (
    is_completed,
    publish_standard_view,
    standardize,
)
from skerry.sources.catalog import register_parquet
from skerry.sources.datasets import load_table, table_path
from skerry.workspace import scratch_database

_SUMMER = (date(2015, 6, 1), date(2015, 8, 31))
FILTER_PRESETS = {
    "none": DashboardFilters(),
    "summer": DashboardFilters(dates=_SUMMER),
    "airlines": DashboardFilters(airlines=["C01", "C04"]),
    "routes": DashboardFilters(origins=["QAA"], destinations=["QAB", "QAC"]),
    "combined": DashboardFilters(
        dates=_SUMMER, airlines=["C01", "C04"], origins=["QAA"]
    ),
}


def standard_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flights with standardised column names and types."""
    return standardize(load_table(spark, data_dir, "flights_raw"))


def standard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standard view over the raw table and return it as a DataFrame."""
    database = scratch_database(spark, "flights")
    register_parquet(
        spark, f"{database}.flights_raw", table_path(data_dir, "flights_raw")
    )
    return publish_standard_view(
        spark, f"{database}.flights_raw", f"{database}.flights"
    )


def date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flight's loaded date with the date rebuilt from its year, month and day."""
    return quality.check_dates(load_table(spark, data_dir, "flights_raw"))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete or duplicate flight keys (date, airline, flight number and origin)."""
    return quality.find_flight_key_violations(
        load_table(spark, data_dir, "flights_raw")
    )


def completed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed flight with its on-time or late status."""
    return punctuality.completed_with_status(standard_flights(spark, data_dir))


def on_time_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall on-time percentage for all flights and for completed flights."""
    return punctuality.scorecard(standard_flights(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of cancelled, diverted, on-time, late and unknown flights."""
    return punctuality.compute_status_shares(standard_flights(spark, data_dir))


def daily_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily on-time rate."""
    return punctuality.compute_daily_rates(standard_flights(spark, data_dir))


def carrier_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by on-time rate."""
    return punctuality.rank_carriers(standard_flights(spark, data_dir))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count, on-time rate and mean arrival delay for each route."""
    return punctuality.compute_punctuality(
        standard_flights(spark, data_dir), *punctuality.ROUTE
    )


def best_worst_routes(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` best and ``top_n`` worst routes by on-time rate."""
    return punctuality.find_best_and_worst_routes(
        standard_flights(spark, data_dir), top_n
    )


def delay_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay by day of week and departure hour."""
    return punctuality.compute_delay_heatmap(standard_flights(spark, data_dir))


def carrier_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return punctuality metrics overall, per airline, per airline and origin, and per airline and route."""
    return punctuality.compute_drilldown(standard_flights(spark, data_dir))


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly delay minutes by cause."""
    return punctuality.aggregate_delay_causes(
        load_table(spark, data_dir, "flights_raw")
    )


def dashboard_filter(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, DashboardFilters] = FILTER_PRESETS,
) -> DataFrame:
    """Return summary metrics for each dashboard filter preset."""
    return compare_filter_presets(standard_flights(spark, data_dir), settings)


def _load_completed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard_flights(spark, data_dir).filter(is_completed())
