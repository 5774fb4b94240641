import math

import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.sql import functions as F

from skerry.ml.classifier import InsufficientExamplesError, train
from skerry.ml.evaluation import evaluate_stored
from skerry.ml.features import NamedNumbers, WordsOf
from skerry.ml.linear import WEIGHTS_SCHEMA, get_model_weights, predict_with_weights
from skerry.ml.registry import ModelNotFoundError, ModelRegistry
from skerry.ml.search import NUMERIC_CANDIDATES, Trial, select_best_trial, search
from skerry.sources.literal import literal_table
from tests.support import collect_column, collect_rows

SIZE_FEATURES = NamedNumbers(("width", "height"))


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [(9.0, 1.0, "flat")] * 6 + [(1.0, 9.0, "tall"), (2.0, 8.0, "tall")]
    rows += [(math.nan, 1.0, "tall"), (5.0, 5.0, None)]
    return literal_table(spark, rows, "width double, height double, shape string")


@pytest.fixture(scope="module")
def model(shapes):
    return train(shapes, SIZE_FEATURES, "shape", LogisticRegression(regParam=0.01))


def test_features_are_matched_by_name(spark, model):
    df = literal_table(spark, [(9, 1), (1, 9), (None, 1)], "height int, width int")
    tall_row, flat_row, null_row = model.predict(df).collect()
    assert (tall_row.predicted_shape, flat_row.predicted_shape) == ("tall", "flat")
    probabilities = dict(tall_row.predicted_shape_probs)
    assert probabilities["tall"] > 0.5 and sum(probabilities.values()) == pytest.approx(
        1
    )
    assert null_row.predicted_shape is None and null_row.predicted_shape_probs is None
    with pytest.raises(ValueError, match="missing columns: width"):
        model.predict(df.drop("width"))


def test_predict_overwrites_existing_prediction_columns(shapes, model):
    assert model.predict(model.predict(shapes)).columns == model.predict(shapes).columns


def test_features_can_be_matched_by_position(spark, model):
    arrays = [
        [1.0, 9.0],
        [9.0, 1.0],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.inf, 1.0],
        None,
    ]
    instances_df = literal_table(
        spark, [(array,) for array in arrays], "instance array<double>"
    )
    predictions_df = model.by_position("instance").predict(instances_df)
    assert collect_column(predictions_df, "predicted_shape") == [
        "tall",
        "flat",
        *[None] * 5,
    ]


@pytest.mark.parametrize(
    ("balanced", "intercept"), [(False, math.log(1 / 4)), (True, 0)]
)
def test_duplicates_add_weight_and_balancing_equalizes_classes(
    spark, balanced, intercept
):
    rows = [(x, label) for x in (-1.0, 1.0) for label in "aaaab"]
    examples_df = literal_table(spark, rows, "x double, label string")
    fitted_model = train(
        examples_df,
        NamedNumbers(("x",)),
        "label",
        LogisticRegression(),
        balanced=balanced,
    )
    weights = dict(
        collect_rows(get_model_weights(spark, fitted_model), "feature", "weight")
    )
    assert weights["intercept"] == pytest.approx(intercept, abs=1e-6)


@pytest.mark.parametrize("kind", [DecisionTreeClassifier, LogisticRegression])
def test_single_class_model_always_predicts_that_class(shapes, kind):
    fitted_model = train(
        shapes.filter("shape = 'tall'"), SIZE_FEATURES, "shape", kind()
    )
    assert fitted_model.predict(shapes).first()[-2:] == ("tall", [("tall", 1.0)])


def test_train_raises_without_valid_examples(shapes):
    with pytest.raises(InsufficientExamplesError):
        train(
            shapes.filter(F.isnan("width")),
            SIZE_FEATURES,
            "shape",
            LogisticRegression(),
        )


def test_predict_with_weights_matches_features_by_name(spark):
    weights_df = literal_table(
        spark, [("b", -1.0), ("intercept", 0.5), ("a", 2.0)], WEIGHTS_SCHEMA
    )
    df = literal_table(
        spark, [(1.0, 0.5), (0.0, 0.5), (None, 1.0)], "a double, b double"
    )
    positive_row, boundary_row, null_row = predict_with_weights(
        df, weights_df, "y", positive="yes", negative="no"
    ).collect()
    assert (
        positive_row.log_odds,
        positive_row.predicted_y,
        boundary_row.predicted_y,
        null_row.predicted_y_probs,
    ) == (2.0, "yes", "no", None)
    assert dict(positive_row.predicted_y_probs) == pytest.approx(
        {"yes": 1 / (1 + math.exp(-2)), "no": 1 / (1 + math.exp(2))}
    )
    with pytest.raises(ValueError, match="missing columns: b"):
        predict_with_weights(df.drop("b"), weights_df, "y", "yes", "no")
    with pytest.raises(ValueError, match="more than once"):
        predict_with_weights(df, weights_df.union(weights_df), "y", "yes", "no")


def test_select_best_trial_returns_first_on_tie():
    trials = [
        Trial(number, "", None, score)
        for number, score in enumerate([None, 0.7, 0.9, 0.9], start=1)
    ]
    assert select_best_trial(trials).number == 3


def test_registry_overwrites_lists_and_drops_versions_across_instances(
    spark, shapes, model, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    for version in (2, 10):
        registry.save(model, "shape", version)
    registry.save(
        train(shapes, NamedNumbers(("height",)), "shape", DecisionTreeClassifier()),
        "shape",
        2,
    )

    reopened = ModelRegistry(spark, str(tmp_path))
    assert reopened.versions() == [("shape", 2), ("shape", 10)]
    assert reopened.load("shape", 2).features.columns == ["height"]
    assert collect_rows(
        reopened.load("shape").predict(shapes.dropna())
    ) == collect_rows(model.predict(shapes.dropna()))
    reopened.drop("shape", 10)
    reopened.drop("never_saved")
    assert registry.versions() == [("shape", 2)]
    with pytest.raises(ModelNotFoundError):
        registry.load("shape", 10)


def test_failed_save_preserves_existing_model(spark, model, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.save(model, "shape", reports={"note": spark.range(1)})
    failing_df = spark.range(1).select(F.raise_error("broken report").cast("int"))
    with pytest.raises(Exception, match="broken report"):
        registry.save(model, "shape", reports={"other": failing_df})
    assert list(registry.reports("shape")) == ["note"]


def test_registry_rejects_path_traversal_in_model_name(spark, model, tmp_path):
    with pytest.raises(ValueError, match="model name"):
        ModelRegistry(spark, str(tmp_path)).save(model, "../elsewhere")


def test_text_features_keep_word_seen_once_in_large_corpus(spark):
    content_expr = "if(id = 0, 'zither', concat('note ', id))"
    label_expr = "if(id % 2 = 0, 'music', 'other')"
    train_df = spark.range(-1, 24_000).selectExpr(
        f"{content_expr} AS content", f"{label_expr} AS label"
    )
    model = train(train_df, WordsOf("content"), "label", NaiveBayes())
    test_df = literal_table(spark, [("zither",), ("unheard",)], "content string")
    assert collect_column(model.predict(test_df), model.prediction) == [
        "music",
        "other",
    ]


def test_search_rejects_budget_exceeding_candidate_count(shapes):
    with pytest.raises(ValueError, match="only 8 candidates"):
        search(shapes, SIZE_FEATURES, "shape", NUMERIC_CANDIDATES, budget=9)


def test_evaluates_stored_model_on_new_data_with_unseen_label(spark, model, tmp_path):
    registry = ModelRegistry.in_scratch(spark)
    registry.save(model, "shapes")
    rows = [
        ("flat", 1.0, 8.0),
        ("flat", 1.0, 8.0),
        ("round", 1.0, 9.0),
        (None, 1.0, 1.0),
    ]
    test_df = literal_table(spark, rows, "shape string, height double, width double")
    evaluate_stored(registry, "shapes", test_df, str(tmp_path))
    report = sorted(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/class_report"),
            "label",
            "support",
            "recall_score",
        )
    )
    assert report == [
        ("flat", 2, 1.0),
        ("macro", 3, 1 / 3),
        ("round", 1, 0.0),
        ("tall", 0, 0.0),
    ]
    assert spark.read.parquet(f"{tmp_path}/accuracy").first() == (3, 2 / 3)
    with pytest.raises(ValueError, match="missing columns: width"):
        evaluate_stored(registry, "shapes", test_df.drop("width"), f"{tmp_path}/again")
