"""Reports over bike trips."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.text import split_literal
from skerry.operators.custom import reduce_by_key
from skerry.operators.relational import except_columns, first_rows

UNNEEDED_COLUMNS = ("stoptime", "end_station_id")


def filter_trips_with_duration(
    trips: DataFrame, leave_out: Sequence[str] = UNNEEDED_COLUMNS
) -> DataFrame:
    """Return trips with a non-null duration, dropping the columns in ``leave_out``."""
    return except_columns(trips.filter(F.col("tripduration").isNotNull()), leave_out)


def durations_in_minutes(trips: DataFrame) -> DataFrame:
    """Return each trip's bike ID, start time and unrounded duration in minutes, skipping null durations."""
    minutes = F.col("tripduration") / 60
    return filter_trips_with_duration(trips, leave_out=[]).select(
        "bikeid", "starttime", minutes.alias("duration_trip_minutes")
    )


def preview_trips_for_gender(
    trips: DataFrame, gender: str, limit: int = 200
) -> DataFrame:
    """Filter the earliest ``limit`` trips with a duration by ``gender``. The limit applies before the gender filter."""
    return first_rows(filter_trips_with_duration(trips), limit, ["starttime"]).filter(
        F.col("gender") == gender
    )


def extract_station_visits(trips: DataFrame) -> DataFrame:
    """Unpivot each trip's start and end into ``station_id``, ``station_name`` and ``visited_at`` in a single scan."""
    start_cols = ("start_station_id", "start_station_name", "starttime")
    end_cols = ("end_station_id", "end_station_name", "stoptime")
    visits = trips.select(
        F.stack(F.lit(2), *start_cols, *end_cols).alias(
            "station_id", "station_name", "visited_at"
        )
    )
    return visits.filter(F.col("station_name").isNotNull())


def tokenize_station_names(trips: DataFrame) -> DataFrame:
    """Replace `` at `` with a space in each station name and split the result into words."""
    stations = (
        extract_station_visits(trips).select("station_id", "station_name").distinct()
    )
    cleaned_df = stations.withColumn(
        "clean_name", F.replace("station_name", F.lit(" at "), F.lit(" "))
    )
    return cleaned_df.withColumn("words", split_literal(F.col("clean_name"), " "))


def infer_station_opening_dates(trips: DataFrame) -> DataFrame:
    """Infer each station's opening date and year from its earliest visit."""
    opening_date = F.min("visited_at").cast("date")
    visits_by_station = (
        extract_station_visits(trips)
        .filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
    )
    return visits_by_station.agg(
        opening_date.alias("first_used_on"), F.year(opening_date).alias("opening_year")
    )


def with_installation_year(stations: DataFrame) -> DataFrame:
    """Add an ``installation_year`` column, which is null if the installation date is null."""
    return stations.withColumn("installation_year", F.year("installation_date"))


def aggregate_duration_by_station(trips: DataFrame) -> DataFrame:
    """Compute the total and maximum trip duration per start station using Python reducers."""
    reducers = {"total_seconds": operator.add, "longest_seconds": max}
    return reduce_by_key(trips, "start_station_id", "tripduration", reducers)
