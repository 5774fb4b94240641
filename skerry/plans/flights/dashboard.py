"""Filters and precomputed metrics for the punctuality dashboard's six charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.dates import month_number_of
from skerry.functions.parsing import parse_hour
from skerry.plans.flights.loading import reload_all_files
from skerry.plans.flights.punctuality import (
    ROUTE,
    ADDITIVE_METRICS,
    merge_totals,
    compute_punctuality_by_condition,
    aggregate_totals,
    with_rates,
)
from skerry.plans.flights.standard import publish_standard_view, punctuality_label
from skerry.sources.catalog import replace_table
from skerry.sources.monthly import PART_MONTH


@dataclass(frozen=True)
class DashboardFilters:
    """Dashboard filter values. Unset filters match all flights; the ``dates`` range is inclusive."""

    dates: tuple[date, date] | None = None
    airlines: Sequence[str] | None = None
    origins: Sequence[str] | None = None
    destinations: Sequence[str] | None = None

    def condition(self, flights: DataFrame) -> Column:
        """Build the filter predicate. A date range also prunes partitions if ``flights`` has ``part_month``."""
        predicate = F.lit(True)
        if self.dates:
            predicate &= F.col("fl_date").between(*self.dates)
            if PART_MONTH in flights.columns:
                predicate &= F.col(PART_MONTH).between(
                    *map(month_number_of, self.dates)
                )
        for column, codes in zip(
            ("unique_carrier", *ROUTE), (self.airlines, self.origins, self.destinations)
        ):
            if codes is not None:
                predicate &= F.col(column).isin(list(codes))
        return predicate

    def apply(self, flights: DataFrame) -> DataFrame:
        """Return the flights that match the filters, for use in any punctuality report."""
        return flights.filter(self.condition(flights))


def compare_filter_presets(
    flights: DataFrame, presets: Mapping[str, DashboardFilters]
) -> DataFrame:
    """Compute summary metrics for each filter preset, with the preset name in the ``setting`` column."""
    conditions = {name: filters.condition(flights) for name, filters in presets.items()}
    return compute_punctuality_by_condition(flights, "setting", conditions).drop(
        "on_time_rate"
    )


def compute_chart_metrics(flights: DataFrame) -> DataFrame:
    """Compute metrics for all six charts in one scan, keyed by ``chart``, ``dim1`` and ``dim2``.

    Flights are pre-aggregated at two grains, time and network, whose cardinality does not grow with
    flight volume. Each chart is rolled up from one of them.
    """
    time_dims = {
        "fl_date": F.col("fl_date"),
        "hour": parse_hour(F.col("dep_time")),
        "status": punctuality_label(),
    }
    network_dims = {
        name: F.nullif(F.col(name), F.lit("")) for name in ("unique_carrier", *ROUTE)
    }
    with_dims = flights.withColumns(time_dims | network_dims)
    grouped = with_dims.groupingSets(
        [list(time_dims), list(network_dims)], *time_dims, *network_dims
    )
    totals = aggregate_totals(grouped, (F.grouping("status") == 0).alias("is_by_time"))

    time_charts = F.array(
        _chart_key("scorecard"),
        _chart_key("status", F.col("status")),
        _chart_key("daily", F.col("fl_date")),
        _chart_key("heatmap", F.dayofweek("fl_date"), F.col("hour")),
    )
    network_charts = F.array(
        _chart_key("carrier", F.col("unique_carrier")),
        _chart_key("route", *map(F.col, ROUTE)),
    )
    chart_rows = totals.select(
        F.inline(F.when(F.col("is_by_time"), time_charts).otherwise(network_charts)),
        *ADDITIVE_METRICS,
    )
    return with_rates(merge_totals(chart_rows.groupBy("chart", "dim1", "dim2")))


def _chart_key(name: str, *dimensions: Column) -> Column:
    dim1, dim2, *_ = (*dimensions, F.lit(None), F.lit(None))
    return F.struct(
        F.lit(name).alias("chart"),
        dim1.cast("string").alias("dim1"),
        dim2.cast("string").alias("dim2"),
    )


def build_dashboard(
    spark: SparkSession, input_dir: str, database: str, *, multiline: bool = False
) -> DataFrame:
    """Load the monthly CSV files in ``input_dir``, then compute, save and return the chart metrics.

    Creates the table ``flights_raw``, the view ``flights`` and the table ``dashboard`` in ``database``.
    Each run fully refreshes all three, so months missing from the input are dropped from the charts.
    """
    reload_all_files(spark, input_dir, f"{database}.flights_raw", multiline=multiline)
    flights = publish_standard_view(
        spark, f"{database}.flights_raw", f"{database}.flights"
    )
    replace_table(compute_chart_metrics(flights), f"{database}.dashboard")
    return spark.table(f"{database}.dashboard")
