"""Exact classification metrics. Each scans the predictions once and then operates on aggregated counts.

For deduplicated input, ``copies`` names the column holding the number of examples each row represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.numbers import ratio_or_zero
from skerry.operators.ordering import with_exclusive_running_sum

MACRO = "macro"
SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")

_MIN_PROBABILITY = 1e-15


def accuracy(actual_col: str, predicted_col: str, copies: str | None = None) -> Column:
    """Return an aggregate expression for the fraction of correct predictions; null for empty input."""
    return F.try_divide(
        _count_if(F.col(actual_col) == F.col(predicted_col), copies),
        _count_if(F.lit(True), copies),
    )


def binary_metrics(
    predictions_df: DataFrame,
    actual_col: str,
    predicted_col: str,
    positive_labels: Sequence[str],
    copies: str | None = None,
) -> DataFrame:
    """Compute one-vs-rest confusion counts, accuracy, precision, recall and F1 for each ``positive_label``."""

    def build_confusion_counts(positive_label: str) -> Column:
        is_positive = F.col(actual_col) == positive_label
        is_predicted_positive = F.col(predicted_col) == positive_label
        conditions = {
            "tp": is_positive & is_predicted_positive,
            "fp": ~is_positive & is_predicted_positive,
            "fn": is_positive & ~is_predicted_positive,
            "tn": ~is_positive & ~is_predicted_positive,
        }
        counts = (
            _count_if(condition, copies).alias(name)
            for name, condition in conditions.items()
        )
        return F.struct(F.lit(positive_label).alias("positive_label"), *counts)

    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    counts_df = predictions_df.agg(
        F.array(*map(build_confusion_counts, positive_labels)).alias("views")
    )
    return counts_df.select(F.inline("views")).select(
        "*",
        ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        *_precision_recall_f1(tp, tp + fp, tp + fn),
    )


def confusion_matrix(
    predictions_df: DataFrame,
    actual_col: str,
    predicted_col: str,
    classes: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Count ``rows`` per ``actual`` and ``predicted`` class, including zero counts for all pairs of ``classes``."""
    outcomes_df = predictions_df.select(
        actual_col, predicted_col, _copies(copies)
    ).toDF("actual", "predicted", "rows")
    class_names = F.lit(list(classes)).cast("array<string>")
    zero_counts_df = predictions_df.sparkSession.tvf.explode(class_names).select(
        F.col("col").alias("actual"),
        F.explode(class_names).alias("predicted"),
        F.lit(0).alias("rows"),
    )
    return (
        outcomes_df.unionByName(zero_counts_df)
        .groupBy("actual", "predicted")
        .agg(F.sum("rows").alias("rows"))
    )


def class_scores(confusion_df: DataFrame) -> DataFrame:
    """Compute per-``label`` metrics from a :func:`confusion_matrix`.

    Returns the ``support``, ``predicted`` and ``correct`` counts with precision, recall and F1.
    """
    row_count = F.col("rows")
    zero = F.lit(0).cast("bigint")
    correct = F.when(F.col("actual") == F.col("predicted"), row_count).otherwise(zero)
    stacked_counts = F.stack(
        F.lit(2), "actual", row_count, zero, correct, "predicted", zero, row_count, zero
    )
    count_cols = ("support", "predicted", "correct")
    totals_df = (
        confusion_df.select(stacked_counts.alias("label", *count_cols))
        .groupBy("label")
        .sum(*count_cols)
        .toDF("label", *count_cols)
    )
    return totals_df.select(
        "*",
        *_precision_recall_f1(F.col("correct"), F.col("predicted"), F.col("support")),
    )


def class_report(confusion_df: DataFrame) -> DataFrame:
    """Report ``support``, precision, recall and F1 per ``label`` from a :func:`confusion_matrix`.

    An additional ``macro`` row holds the total support and the unweighted mean of each score.
    """
    per_class_df = class_scores(confusion_df)
    row_label = F.when(F.grouping("label") == 1, MACRO).otherwise(F.col("label"))
    rollup_df = per_class_df.rollup("label").agg(
        row_label.alias("title"), F.sum("support"), *map(F.avg, SCORE_COLUMNS)
    )
    return rollup_df.drop("label").toDF("label", "support", *SCORE_COLUMNS)


def ranking_metrics(
    predictions_df: DataFrame,
    is_positive: Column,
    score: Column,
    true_class_probability: Column,
    group_cols: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives``, exact ``roc_auc`` and ``log_loss``, overall or by ``group_cols``.

    AUC is the fraction of positive-negative pairs that ``score`` ranks correctly, with ties counting
    as half. Pairs are never materialized: each distinct score only needs the count of negatives below it.
    ``true_class_probability`` is the predicted probability of the row's actual class.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    per_score_df = predictions_df.groupBy(*group_cols, score.alias("_score")).agg(
        _count_if(is_positive, copies).alias("positives"),
        _count_if(~is_positive, copies).alias("negatives"),
        F.sum(
            -F.log(F.greatest(true_class_probability, F.lit(_MIN_PROBABILITY)))
            * _copies(copies)
        ).alias("loss"),
    )
    ranked_df = with_exclusive_running_sum(
        per_score_df, "negatives_below", negatives, ["_score"], group_cols
    )
    concordant_pairs = F.sum(positives * (F.col("negatives_below") + negatives / 2))
    return ranked_df.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum(positives)).alias("positives"),
        F.zeroifnull(F.sum(negatives)).alias("negatives"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        F.try_divide(F.sum("loss"), F.sum(positives + negatives)).alias("log_loss"),
    )


def _copies(copies: str | None) -> Column:
    return F.col(copies) if copies else F.lit(1)


def _count_if(condition: Column, copies: str | None) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, _copies(copies))))


def _precision_recall_f1(
    tp: Column, predicted_count: Column, support: Column
) -> list[Column]:
    scores = (
        ratio_or_zero(tp, predicted_count),
        ratio_or_zero(tp, support),
        ratio_or_zero(2 * tp, predicted_count + support),
    )
    return [score.alias(name) for score, name in zip(scores, SCORE_COLUMNS)]
