"""Delay model queries over the ``flights_raw`` table in a data directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.ml import metrics
from skerry.ml.examples import SPLIT_COL, TRAIN_VALIDATION_TEST, with_split
from skerry.ml.features import NamedNumbers
from skerry.ml.linear import (
    WEIGHTS_SCHEMA,
    get_model_weights,
    predict_with_weights,
    sigmoid,
)
from skerry.ml.registry import ModelRegistry
from skerry.plans.delays import examples, training
from skerry.plans.delays.examples import (
    BANDS,
    FEATURES,
    LABEL,
    LATE,
    ON_TIME,
    build_complete_examples,
)
from skerry.plans.flights.queries import standard_flights
from skerry.sources.literal import literal_table

# Coefficients of the serving model, which predicts the log-odds of a late arrival.
SERVING_WEIGHTS = {
    "intercept": -7.125,
    "dep_delay": 0.25,
    "taxi_out": 0.25,
    "distance": -1 / 2048,
}

_PREDICTION_COLUMN = f"predicted_{LABEL}"


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the three features for each completed flight."""
    return examples.build_training_set(
        standard_flights(spark, data_dir), keep=["flight_id"]
    )


def flight_split(
    spark: SparkSession,
    data_dir: str,
    fractions: Mapping[str, float] = TRAIN_VALIDATION_TEST,
    seed: int = 0,
) -> DataFrame:
    """Assign each flight to a reproducible random split."""
    return with_split(
        standard_flights(spark, data_dir), "flight_id", fractions, seed
    ).select("flight_id", SPLIT_COL)


def fitted_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the late-arrival model on all examples and return its weights, in log-odds per minute or mile."""
    model, num_examples = training.fit_delay_model(training_set(spark, data_dir))
    return get_model_weights(spark, model).select(
        "feature", "weight", F.lit(num_examples).cast("bigint").alias("examples")
    )


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "late_arrival",
    day: date = date(2016, 1, 15),
) -> DataFrame:
    """Train and register the model, then score one day's flights with the reloaded model."""
    flights = standard_flights(spark, data_dir)
    return training.score_day(
        flights,
        training.train_and_register(
            flights, ModelRegistry.in_scratch(spark), model_name
        ),
        day,
    )


def backtest(
    spark: SparkSession, data_dir: str, cutoff: date = date(2016, 1, 1)
) -> DataFrame:
    """Train on flights before ``cutoff`` and return metrics for flights on or after it."""
    return training.backtest(standard_flights(spark, data_dir), cutoff)


def holdout_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a model that uses only departure delay and distance on a 20% holdout set."""
    return training.evaluate_holdout(
        standard_flights(spark, data_dir), NamedNumbers(("dep_delay", "distance"))
    )


def model_search(spark: SparkSession, data_dir: str, budget: int = 6) -> DataFrame:
    """Run a model search and return one row per candidate, flagging the selected model."""
    flights = standard_flights(spark, data_dir)
    return training.tune_and_register(
        flights, ModelRegistry.in_scratch(spark), "late_arrival", budget
    )


def serving_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each completed flight with the serving model."""
    scored = _score_with_serving_weights(training_set(spark, data_dir))
    return scored.select(
        "flight_id",
        *FEATURES.names,
        sigmoid(F.col("log_odds")).alias("prob_late"),
        _PREDICTION_COLUMN,
    )


def serving_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's accuracy, precision, recall and F1 with each class as the positive label."""
    scored = _score_with_serving_weights(
        build_complete_examples(standard_flights(spark, data_dir))
    )
    return metrics.binary_metrics(scored, LABEL, _PREDICTION_COLUMN, [LATE, ON_TIME])


def serving_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's exact ROC AUC and log loss."""
    scored = _score_with_serving_weights(
        build_complete_examples(standard_flights(spark, data_dir))
    )
    is_late = F.col(LABEL) == LATE
    log_odds = F.col("log_odds")
    true_class_probability = sigmoid(F.when(is_late, log_odds).otherwise(-log_odds))
    metrics_df = metrics.ranking_metrics(
        scored, is_late, log_odds, true_class_probability
    )
    return metrics_df.withColumnsRenamed(
        {"positives": "late_rows", "negatives": "ontime_rows"}
    )


def band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of arrival versus departure delay bands (early, on time or late)."""
    return _build_band_confusion_matrix(spark, data_dir).toDF(
        "actual_band", "predicted_band", "flights"
    )


def band_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for the departure delay band as a predictor of the arrival delay band."""
    return metrics.class_report(
        _build_band_confusion_matrix(spark, data_dir)
    ).withColumnRenamed("label", "band")


def _score_with_serving_weights(flights: DataFrame) -> DataFrame:
    weights = literal_table(
        flights.sparkSession, SERVING_WEIGHTS.items(), WEIGHTS_SCHEMA
    )
    return predict_with_weights(
        flights, weights, LABEL, positive=LATE, negative=ON_TIME
    )


def _build_band_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = examples.predict_baseline_bands(standard_flights(spark, data_dir))
    return metrics.confusion_matrix(predictions, "actual", "predicted", BANDS)
