"""Punctuality reports over standardised flights.

Rates use all input rows as the denominator, so a cancelled flight lowers its airline's on-time rate.
Filter with ``is_completed`` first to measure only completed flights.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skerry.functions.dates import to_year_month
from skerry.functions.parsing import parse_hour, parse_double
from skerry.operators.relational import counts_with_total, union_all
from skerry.plans.flights.standard import (
    detailed_status,
    is_completed,
    is_on_time,
    punctuality_label,
)

ROUTE = ("origin", "dest")
ADDITIVE_METRICS = ("flights", "on_time", "arrivals", "delay_minutes")


def aggregate_totals(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Compute counts and sums for grouped flights. Unlike rates and means, these totals are additive."""
    return grouped.agg(
        F.count("*").alias("flights"),
        F.count(F.when(is_on_time(), 1)).alias("on_time"),
        F.count("arr_delay").alias("arrivals"),
        F.sum("arr_delay").alias("delay_minutes"),
        *extra_aggs,
    )


def merge_totals(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Roll up grouped totals to a coarser grain."""
    return grouped.agg(
        *(F.sum(metric).alias(metric) for metric in ADDITIVE_METRICS), *extra_aggs
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Convert totals to ``flights``, ``on_time``, ``on_time_rate`` and ``avg_arr_delay``."""
    rates = {
        "on_time_rate": F.try_divide("on_time", "flights"),
        "avg_arr_delay": F.try_divide("delay_minutes", "arrivals"),
    }
    return totals.withColumns(rates).drop("arrivals", "delay_minutes")


def compute_punctuality(flights: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute flight count, on-time count and rate, and mean arrival delay per group (batch or streaming)."""
    return with_rates(aggregate_totals(flights.groupBy(*keys)))


def completed_with_status(flights: DataFrame) -> DataFrame:
    """Return completed flights labelled ``ON TIME`` or ``LATE``."""
    return flights.filter(is_completed()).select(
        "flight_id",
        "fl_date",
        "unique_carrier",
        *ROUTE,
        "arr_delay",
        punctuality_label().alias("flight_status"),
    )


def compute_punctuality_by_condition(
    flights: DataFrame, label_col: str, conditions: dict[str, Column]
) -> DataFrame:
    """Compute one row of metrics per named condition in a single scan, including conditions with no matches.

    Flights are pre-aggregated by their condition flags, then the matching totals are summed per condition.
    """
    flags = [
        condition.alias(f"_meets_{index}")
        for index, condition in enumerate(conditions.values())
    ]
    matched = flights.filter(reduce(or_, conditions.values()))

    def build_totals_struct(index: int, label: str) -> Column:
        sums = (
            F.zeroifnull(F.sum(F.when(F.col(f"_meets_{index}"), F.col(metric)))).alias(
                metric
            )
            for metric in ADDITIVE_METRICS
        )
        return F.struct(F.lit(label).alias(label_col), *sums)

    rows = F.array(
        *(build_totals_struct(index, label) for index, label in enumerate(conditions))
    )
    return with_rates(
        aggregate_totals(matched.groupBy(*flags))
        .agg(rows.alias("rows"))
        .select(F.inline("rows"))
    )


def scorecard(flights: DataFrame) -> DataFrame:
    """Compute the on-time count and percentage for ``all`` flights and for ``completed`` flights."""
    metrics = compute_punctuality_by_condition(
        flights, "scope", {"all": F.lit(True), "completed": is_completed()}
    )
    on_time_pct = F.try_divide(100 * F.col("on_time"), "flights")
    return metrics.select(
        "scope", "flights", "on_time", on_time_pct.alias("on_time_pct")
    )


def compute_status_shares(flights: DataFrame) -> DataFrame:
    """Compute the count and share of flights by status: cancelled, diverted, on time, late or unknown."""
    counts = counts_with_total(
        flights, [detailed_status().alias("flight_status")], "flights"
    )
    return counts.select(
        "flight_status", "flights", (F.col("flights") / F.col("total")).alias("share")
    )


def compute_daily_rates(flights: DataFrame) -> DataFrame:
    """Compute the daily on-time rate, sorted by date with nulls last."""
    return (
        compute_punctuality(flights, "fl_date")
        .drop("avg_arr_delay")
        .orderBy(F.asc_nulls_last("fl_date"))
    )


def rank_carriers(flights: DataFrame) -> DataFrame:
    """Rank airlines by descending on-time rate; ties share a rank. The global window sorts one row per airline."""
    rank = F.rank().over(Window.orderBy(F.desc("on_time_rate")))
    return (
        compute_punctuality(flights, "unique_carrier")
        .drop("avg_arr_delay")
        .withColumn("place", rank)
        .orderBy("place")
    )


def find_best_and_worst_routes(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the best and worst routes by on-time rate, breaking ties by higher flight count, then airport codes."""
    valid_flights = flights.filter(
        F.col("origin").isNotNull() & F.col("dest").isNotNull()
    )
    routes = compute_punctuality(valid_flights, *ROUTE).drop("on_time", "avg_arr_delay")

    def select_top_routes(label: str, rate_order: Column) -> DataFrame:
        sort_keys = [rate_order, F.desc("flights"), *ROUTE]
        rank = F.row_number().over(Window.orderBy(*sort_keys))
        return (
            routes.orderBy(*sort_keys)
            .limit(top_n)
            .select(F.lit(label).alias("ranking"), rank.alias("place"), "*")
        )

    return union_all(
        [
            select_top_routes("best", F.desc("on_time_rate")),
            select_top_routes("worst", F.asc("on_time_rate")),
        ]
    )


def compute_delay_heatmap(flights: DataFrame) -> DataFrame:
    """Compute the mean arrival delay by day of week (Sunday is 1) and departure hour."""
    group_keys = [
        F.dayofweek("fl_date").alias("day_of_week"),
        parse_hour(F.col("dep_time")).alias("dep_hour"),
    ]
    return compute_punctuality(flights, *group_keys).drop("on_time", "on_time_rate")


def compute_drilldown(
    flights: DataFrame, levels: Sequence[str] = ("unique_carrier", *ROUTE)
) -> DataFrame:
    """Compute metrics for all flights (``depth`` 0) and for each prefix of ``levels``.

    A rollup duplicates each input row once per depth, so flights are pre-aggregated at the finest grain.
    """
    depth = len(levels) - F.bit_count(F.grouping_id())
    rolled_up = merge_totals(
        aggregate_totals(flights.groupBy(*levels)).rollup(*levels), depth.alias("depth")
    )
    return with_rates(rolled_up.select("depth", *levels, *ADDITIVE_METRICS))


def aggregate_delay_causes(raw_flights: DataFrame) -> DataFrame:
    """Sum monthly delay minutes from raw records by cause: carrier, weather and air traffic (NAS)."""
    causes = ("carrier", "weather", "nas")
    delays = raw_flights.select(
        to_year_month(F.col("flight_date")).alias("part_month"),
        *(parse_double(f"{c}_delay").alias(c) for c in causes),
    )
    monthly_totals = delays.groupBy("part_month").agg(
        F.count("*").alias("flights"),
        *(F.zeroifnull(F.sum(cause)).alias(f"{cause}_minutes") for cause in causes),
        F.count(F.when(F.col("weather") > 0, 1)).alias("weather_flights"),
    )
    total_minutes = sum(F.col(f"{cause}_minutes") for cause in causes)
    return monthly_totals.withColumn(
        "weather_share", F.try_divide("weather_minutes", total_minutes)
    )
