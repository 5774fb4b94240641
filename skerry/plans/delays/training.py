"""Training, evaluation, model selection and scoring for the late-arrival model."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.ml.classifier import (
    COPIES_COL,
    Classifier,
    TrainingSet,
    deduplicate_examples,
)
from skerry.ml.evaluation import evaluate_binary, roc_aucs
from skerry.ml.examples import SPLIT_COL, TRAIN_VALIDATION_TEST, in_split, with_split
from skerry.ml.features import NamedNumbers
from skerry.ml.linear import get_model_weights
from skerry.ml.metrics import binary_metrics
from skerry.ml.registry import ModelRegistry
from skerry.ml.search import NUMERIC_CANDIDATES, select_best_trial, search
from skerry.plans.delays.examples import (
    CLASSES,
    FEATURES,
    LABEL,
    LATE,
    ON_TIME,
    build_training_set,
)
from skerry.plans.flights.standard import is_completed
from skerry.sources.literal import literal_table

TARGET_ACCURACY = 0.80
TARGET_ROC_AUC = 0.75

_SEARCH_SCHEMA = """
    candidate_no int, examples bigint, train_rows bigint, validation_rows bigint, test_rows bigint,
    settings string, validation_auc double, chosen boolean, test_auc double, test_accuracy double
"""


def fit_delay_model(
    examples: DataFrame, features: NamedNumbers = FEATURES
) -> tuple[Classifier, int]:
    """Fit an unregularised logistic regression for late arrivals; return the model and the training set size."""
    with TrainingSet(examples, features, LABEL, classes=CLASSES) as training_set:
        return (
            training_set.fit(LogisticRegression(maxIter=200, tol=1e-10)),
            training_set.size,
        )


def evaluate_model(model: Classifier, examples: DataFrame) -> DataFrame:
    """Return one row of metrics with ``late`` as the positive class, plus a ``meets_targets`` flag."""
    meets_targets = (F.col("accuracy") > TARGET_ACCURACY) & (
        F.col("roc_auc") > TARGET_ROC_AUC
    )
    return evaluate_binary(model, examples, LATE).withColumn(
        "meets_targets", F.coalesce(meets_targets, F.lit(False))
    )


def train_and_register(
    flights: DataFrame, registry: ModelRegistry, model_name: str
) -> Classifier:
    """Train on all completed flights, register the model with its ``weights`` and ``metrics``, and reload it."""
    examples = deduplicate_examples(build_training_set(flights), FEATURES, LABEL)
    model, _ = fit_delay_model(examples)
    reports = {
        "weights": get_model_weights(flights.sparkSession, model),
        "metrics": evaluate_model(model, examples),
    }
    registry.save(model, model_name, reports=reports)
    return registry.load(model_name, version=1)


def score_day(flights: DataFrame, model: Classifier, day: date) -> DataFrame:
    """Return predictions and actual delays for one day's completed flights, longest delay first."""
    scored = model.predict(flights.filter(is_completed() & (F.col("fl_date") == day)))
    return scored.select(
        "flight_id",
        "fl_date",
        "unique_carrier",
        "origin",
        "dest",
        *model.features.columns,
        F.col("arr_delay").alias("actual_arr_delay"),
        model.prediction,
        model.probability(LATE).alias("prob_late"),
        model.probability(ON_TIME).alias("prob_ontime"),
    ).orderBy(F.desc_nulls_last("actual_arr_delay"))


def backtest(flights: DataFrame, cutoff: date) -> DataFrame:
    """Train on flights before ``cutoff`` and run :func:`evaluate_model` on flights on or after it."""
    model, train_count = fit_delay_model(
        build_training_set(flights.filter(F.col("fl_date") < cutoff))
    )
    metrics = evaluate_model(
        model, build_training_set(flights.filter(F.col("fl_date") >= cutoff))
    )
    metrics = metrics.withColumnRenamed("examples", "test_rows")
    return metrics.select(F.lit(train_count).cast("bigint").alias("train_rows"), "*")


def evaluate_holdout(
    flights: DataFrame,
    features: NamedNumbers,
    test_fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Fit and evaluate on a random train/test split of completed flights, with on time as the positive class."""
    fractions = {"train": 1 - test_fraction, "test": test_fraction}
    split_flights = with_split(flights, "flight_id", fractions, seed)
    model, train_count = fit_delay_model(
        build_training_set(split_flights.filter(in_split("train")), features), features
    )
    scored = model.predict(
        build_training_set(split_flights.filter(in_split("test")), features)
    )
    metrics = binary_metrics(scored, LABEL, model.prediction, [ON_TIME]).drop(
        "positive_label"
    )
    test_count = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return metrics.select(
        (test_count + train_count).alias("examples"), test_count.alias("test_rows"), "*"
    )


def tune_and_register(
    flights: DataFrame,
    registry: ModelRegistry,
    model_name: str,
    budget: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Fit ``budget`` models on one 80/10/10 split and register the one with the best validation ROC AUC.

    Returns one row per candidate. Only the best model is evaluated on the test set.
    """
    labelled = build_training_set(
        with_split(flights, "flight_id", seed=seed), keep=[SPLIT_COL]
    )
    examples = deduplicate_examples(labelled, FEATURES, LABEL, keep=[SPLIT_COL])
    counts_by_split = dict(examples.groupBy(SPLIT_COL).sum(COPIES_COL).collect())
    split_sizes = [counts_by_split.get(split, 0) for split in TRAIN_VALIDATION_TEST]

    trials = search(
        examples,
        FEATURES,
        LABEL,
        NUMERIC_CANDIDATES,
        budget,
        partial(roc_aucs, positive=LATE),
        CLASSES,
    )
    best_trial = select_best_trial(trials)
    test_metrics = (
        evaluate_model(best_trial.classifier, examples.filter(in_split("test")))
        .select("roc_auc", "accuracy")
        .first()
    )
    rows = [
        (
            trial.number,
            sum(split_sizes),
            *split_sizes,
            trial.settings,
            trial.score,
            trial is best_trial,
        )
        + (tuple(test_metrics) if trial is best_trial else (None, None))
        for trial in trials
    ]
    report = literal_table(flights.sparkSession, rows, _SEARCH_SCHEMA)
    registry.save(best_trial.classifier, model_name, reports={"trials": report})
    return report
