"""Test the delay models against a NumPy maximum-likelihood reference fitted with Newton's method."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from skerry.ml.classifier import InsufficientExamplesError
from skerry.ml.examples import in_split, with_split
from skerry.ml.registry import ModelRegistry
from skerry.plans.delays import queries, training
from skerry.plans.flights.queries import standard_flights
from skerry.plans.flights.sql import WITH_FLIGHTS
from tests.support import collect_column, connect_duckdb

FEATURES = ["dep_delay", "taxi_out", "distance"]


@pytest.fixture(scope="module")
def completed(data_dir):
    query = f"{WITH_FLIGHTS} SELECT *, NOT coalesce(arr_delay < 15, false) AS late FROM completed"
    return connect_duckdb(data_dir).sql(query).df()


def build_design_matrix(examples, features):
    return examples[features].assign(intercept=1.0).to_numpy()


def predict_late_probability(weights, examples, features=FEATURES):
    return 1 / (1 + np.exp(-build_design_matrix(examples, features) @ weights))


def fit_logistic_regression(examples, features=FEATURES):
    x = build_design_matrix(examples, features)
    weights = np.zeros(len(features) + 1)
    for _ in range(25):
        p = predict_late_probability(weights, examples, features)
        weights += np.linalg.solve(
            x.T * (p * (1 - p)) @ x, x.T @ (examples.late.to_numpy() - p)
        )
    return weights


def test_weights_match_maximum_likelihood_fit(spark, data_dir, completed):
    examples = completed.dropna(subset=FEATURES)
    weights_df = queries.fitted_weights(spark, data_dir)
    assert collect_column(weights_df, "feature") == [*FEATURES, "intercept"]
    assert collect_column(weights_df, "weight") == pytest.approx(
        fit_logistic_regression(examples), rel=1e-6
    )
    assert set(collect_column(weights_df, "examples")) == {len(examples)}


def test_registered_model_scores_one_day_and_persists_reports(
    spark, data_dir, completed
):
    flights_df = standard_flights(spark, data_dir)
    registry = ModelRegistry.in_scratch(spark)
    model = training.train_and_register(flights_df, registry, "late")
    predictions = training.score_day(flights_df, model, date(2016, 1, 15)).toPandas()

    assert set(predictions.flight_id) == set(
        completed[completed.fl_date == "2016-01-15"].flight_id
    )
    expected = predict_late_probability(
        fit_logistic_regression(completed.dropna(subset=FEATURES)), predictions
    )
    assert predictions.prob_late.to_numpy() == pytest.approx(
        expected, abs=1e-5, nan_ok=True
    )
    assert predictions.prob_ontime.to_numpy() == pytest.approx(
        1 - expected, abs=1e-5, nan_ok=True
    )
    assert ((predictions.predicted_ontime == "late") == (expected > 0.5)).all()
    assert predictions.actual_arr_delay.fillna(-np.inf).is_monotonic_decreasing
    reports = registry.reports("late")
    assert reports["metrics"].first().meets_targets and reports["weights"].count() == 4


def test_backtest_evaluates_only_flights_on_or_after_cutoff(spark, data_dir, completed):
    examples = completed.dropna(subset=FEATURES)
    train_set = examples[examples.fl_date < "2016-01-01"]
    test_set = examples[examples.fl_date >= "2016-01-01"]
    p = predict_late_probability(fit_logistic_regression(train_set), test_set)
    is_late = test_set.late.to_numpy()
    metrics = queries.backtest(spark, data_dir).first()

    assert (metrics.train_rows, metrics.test_rows, metrics.meets_targets) == (
        len(train_set),
        len(test_set),
        True,
    )
    assert metrics.accuracy == pytest.approx(((p > 0.5) == is_late).mean())
    assert metrics.precision_score == pytest.approx(is_late[p > 0.5].mean())
    assert metrics.recall_score == pytest.approx((p[is_late] > 0.5).mean())
    assert metrics.roc_auc == pytest.approx(
        (np.sign(p[is_late][:, None] - p[~is_late]).mean() + 1) / 2, abs=1e-5
    )
    assert metrics.log_loss == pytest.approx(
        -np.log(np.where(is_late, p, 1 - p)).mean(), abs=1e-5
    )


def test_holdout_confusion_matrix_matches_reference_fit_on_train_split(
    spark, data_dir, completed
):
    features = ["dep_delay", "distance"]
    split_df = queries.flight_split(spark, data_dir, {"train": 0.8, "test": 0.2})
    examples = completed.dropna(subset=features)
    is_test = examples.flight_id.isin(
        collect_column(split_df.where(in_split("test")), "flight_id")
    )
    predicted_late = (
        predict_late_probability(
            fit_logistic_regression(examples[~is_test], features),
            examples[is_test],
            features,
        )
        > 0.5
    )
    is_late = examples[is_test].late.to_numpy()

    metrics = queries.holdout_study(spark, data_dir).first()
    assert (metrics.examples, metrics.test_rows) == (len(examples), is_test.sum())
    assert (metrics.tp, metrics.fp) == (
        sum(~is_late & ~predicted_late),
        sum(is_late & ~predicted_late),
    )
    assert (metrics.fn, metrics.tn) == (
        sum(~is_late & predicted_late),
        sum(is_late & predicted_late),
    )


def test_tuning_selects_on_validation_split_and_registers_best_model(spark, data_dir):
    flights_df = standard_flights(spark, data_dir)
    registry = ModelRegistry.in_scratch(spark)
    trials = training.tune_and_register(flights_df, registry, "late").collect()
    (best_trial,) = [trial for trial in trials if trial.chosen]
    assert len({trial.settings for trial in trials}) == 6
    assert best_trial.validation_auc == max(trial.validation_auc for trial in trials)
    assert best_trial.test_auc > 0.75 and best_trial.test_accuracy > 0.8
    assert (
        best_trial.train_rows + best_trial.validation_rows + best_trial.test_rows
        == best_trial.examples
    )
    assert all(trial.test_auc is None for trial in trials if not trial.chosen)
    assert registry.versions() == [("late", 1)]

    corrupted_delay = F.when(in_split("test"), 30 - F.col("arr_delay")).otherwise(
        F.col("arr_delay")
    )
    corrupted_df = with_split(flights_df, "flight_id").withColumn(
        "arr_delay", corrupted_delay
    )
    rerun_trials_df = training.tune_and_register(
        corrupted_df, registry, "late", budget=2
    )
    assert collect_column(rerun_trials_df, "validation_auc") == pytest.approx(
        [trial.validation_auc for trial in trials[:2]]
    )


def test_training_raises_when_a_class_is_missing(spark, odd_dir):
    on_time_df = standard_flights(spark, odd_dir).where("arr_delay < 0")
    with pytest.raises(InsufficientExamplesError, match="none has the label 'late'"):
        training.train_and_register(on_time_df, ModelRegistry.in_scratch(spark), "late")
