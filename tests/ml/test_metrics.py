import math
import random

from pyspark.sql import functions as F

from skerry.ml.metrics import (
    binary_metrics,
    class_report,
    confusion_matrix,
    ranking_metrics,
)
from skerry.sources.literal import literal_table
from tests.support import assert_same_rows

OUTCOME_SCHEMA = "actual string, predicted string, n int"


def test_binary_metrics_with_either_class_as_positive(spark):
    scored_df = literal_table(spark, [("y", "y", 3), ("n", "y", 1)], OUTCOME_SCHEMA)
    expected = [
        ("y", 3, 1, 0, 0, 0.75, 0.75, 1.0, 6 / 7),
        ("n", 0, 0, 1, 3, 0.75, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        binary_metrics(scored_df, "actual", "predicted", ["y", "n"], copies="n"),
        expected,
    )


def test_class_report_includes_absent_classes_in_macro_average(spark):
    scored_df = literal_table(
        spark, [("a", "a", 2), ("a", "b", 2), ("b", "b", 1)], OUTCOME_SCHEMA
    )
    matrix_df = confusion_matrix(
        scored_df, "actual", "predicted", ["a", "b", "c"], copies="n"
    )
    assert matrix_df.count() == 9
    expected = [
        ("a", 4, 1.0, 0.5, 2 / 3),
        ("b", 1, 1 / 3, 1.0, 0.5),
        ("c", 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        class_report(matrix_df), [*expected, ("macro", 5, 4 / 9, 0.5, 7 / 18)]
    )


def test_auc_matches_pairwise_reference(spark, at_any_scale):
    rng = random.Random(4)
    rows = [
        (
            rng.random() < 0.3,
            rng.choice([0.5, 0.5, rng.random(), 1.0]),
            rng.randint(1, 3),
        )
        for _ in range(300)
    ]
    examples = [
        (is_positive, score) for is_positive, score, count in rows for _ in range(count)
    ]
    positives, negatives = (
        [score for is_positive, score in examples if is_positive is label]
        for label in (True, False)
    )
    auc = (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )
    log_loss = sum(
        -math.log(max(score if is_positive else 1 - score, 1e-15))
        for is_positive, score in examples
    ) / len(examples)

    is_positive = F.col("positive")
    score = F.col("score")
    scored_df = literal_table(spark, rows, "positive boolean, score double, n int")
    metrics_df = ranking_metrics(
        scored_df,
        is_positive,
        score,
        F.when(is_positive, score).otherwise(1 - score),
        copies="n",
    )
    assert_same_rows(metrics_df, [(len(positives), len(negatives), auc, log_loss)])


def test_auc_is_undefined_with_one_class(spark):
    metrics_df = ranking_metrics(
        spark.range(2), F.col("id") >= 0, F.col("id"), F.lit(1.0)
    )
    assert_same_rows(metrics_df, [(2, 0, None, 0.0)])
