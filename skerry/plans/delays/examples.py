"""Labelled datasets for training and evaluating the delay models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.ml.features import NamedNumbers
from skerry.operators.relational import with_pushdown_barrier
from skerry.plans.flights.standard import (
    LATE_THRESHOLD_MINUTES,
    is_completed,
    punctuality_label,
)

LABEL = "ontime"
ON_TIME, LATE = "ontime", "late"
CLASSES = (ON_TIME, LATE)
FEATURES = NamedNumbers(("dep_delay", "taxi_out", "distance"))
BANDS = ("early", "ontime", "late")


def build_training_set(
    flights: DataFrame, features: NamedNumbers = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, the label and the features for each completed flight."""
    return flights.filter(is_completed()).select(
        *keep, punctuality_label(ON_TIME, LATE).alias(LABEL), *features.names
    )


def build_complete_examples(flights: DataFrame) -> DataFrame:
    """Return the rows of :func:`build_training_set` that have no missing features."""
    return with_pushdown_barrier(build_training_set(flights)).dropna()


def delay_band(minutes: Column) -> Column:
    """Bucket a delay as ``early`` (below 0), ``ontime`` (below 15) or ``late``. Null delays stay null."""
    early, on_time, late = BANDS
    return (
        F.when(minutes < 0, early)
        .when(minutes < LATE_THRESHOLD_MINUTES, on_time)
        .when(minutes.isNotNull(), late)
    )


def predict_baseline_bands(flights: DataFrame) -> DataFrame:
    """Predict, as a naive baseline, that each completed flight arrives in its departure delay band."""
    delays = with_pushdown_barrier(
        flights.filter(is_completed()).select("arr_delay", "dep_delay")
    ).dropna()
    return delays.select(
        delay_band(F.col("arr_delay")), delay_band(F.col("dep_delay"))
    ).toDF("actual", "predicted")
