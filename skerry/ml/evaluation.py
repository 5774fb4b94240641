"""Evaluate fitted classifiers. Duplicate examples are scored once and weighted by their count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.concurrency import map_concurrently, run_concurrently
from skerry.ml.classifier import COPIES_COL, Classifier, deduplicate_examples
from skerry.ml.metrics import (
    SCORE_COLUMNS,
    accuracy,
    binary_metrics,
    class_report,
    confusion_matrix,
    ranking_metrics,
)
from skerry.ml.registry import ModelRegistry
from skerry.operators.relational import union_all
from skerry.sources.literal import literal_table
from skerry.workspace import pin

_OUTCOME_COLUMNS = ("actual", "predicted")
_BINARY_METRICS_SCHEMA = """
    examples bigint, accuracy double, precision_score double, recall_score double, f1_score double,
    roc_auc double, log_loss double
"""


@dataclass(frozen=True)
class ClassEvaluation:
    """A confusion matrix and the reports derived from it."""

    confusion: DataFrame

    def per_class(self) -> DataFrame:
        """Return support, precision, recall and F1 per label, plus a macro-average row."""
        return class_report(self.confusion)

    def overall(self) -> DataFrame:
        """Return the number of ``examples`` and the overall ``accuracy``."""
        correct = F.sum(
            F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0)
        )
        return self.confusion.agg(
            F.sum("rows").alias("examples"),
            F.try_divide(correct, F.sum("rows")).alias("accuracy"),
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return all three reports keyed by name, for saving with the model."""
        return {
            "accuracy": self.overall(),
            "class_report": self.per_class(),
            "confusion": self.confusion,
        }


def evaluate_classes(classifier: Classifier, examples: DataFrame) -> ClassEvaluation:
    """Score the valid, labelled examples once and build their confusion matrix."""
    return ClassEvaluation(
        pin(
            confusion_matrix(
                _score_examples(classifier, examples),
                *_OUTCOME_COLUMNS,
                copies=COPIES_COL,
            )
        )
    )


def evaluate_stored(
    registry: ModelRegistry,
    name: str,
    examples: DataFrame,
    output_dir: str,
    version: int | None = None,
) -> ClassEvaluation:
    """Evaluate a registered model on labelled data and write its three reports to a new ``output_dir``.

    Feature and label columns are resolved by name. Labels not seen in training count as misclassified,
    and every class known to the model is reported even if it is absent from the data.
    """
    model = registry.load(name, version)
    predictions_df = _score_examples(model, examples)
    evaluation = ClassEvaluation(
        pin(
            confusion_matrix(
                predictions_df, *_OUTCOME_COLUMNS, model.classes, COPIES_COL
            )
        )
    )
    reports = evaluation.reports()
    map_concurrently(
        registry.spark,
        lambda report_name: reports[report_name].write.parquet(
            f"{output_dir}/{report_name}"
        ),
        reports,
    )
    return evaluation


def evaluate_binary(
    classifier: Classifier, examples: DataFrame, positive: str
) -> DataFrame:
    """Return one row with ``examples``, accuracy, precision, recall, F1, ``roc_auc`` and ``log_loss``."""
    spark = examples.sparkSession
    predictions_df = pin(_score_examples(classifier, examples, positive))
    classification_row, ranking_row = run_concurrently(
        spark,
        lambda: binary_metrics(
            predictions_df, *_OUTCOME_COLUMNS, [positive], COPIES_COL
        )
        .select("accuracy", *SCORE_COLUMNS)
        .first(),
        lambda: _compute_ranking_metrics(predictions_df, positive).first(),
    )
    row = (
        ranking_row.positives + ranking_row.negatives,
        *classification_row,
        ranking_row.roc_auc,
        ranking_row.log_loss,
    )
    return literal_table(spark, [row], _BINARY_METRICS_SCHEMA)


def accuracies(
    classifiers: Sequence[Classifier], examples: DataFrame
) -> list[float | None]:
    """Compute every model's accuracy in a single job. Values are None if there are no examples."""
    metrics_df = (
        _score_with_models(classifiers, examples)
        .groupBy("model")
        .agg(accuracy(*_OUTCOME_COLUMNS, COPIES_COL))
    )
    return _collect_in_model_order(metrics_df, len(classifiers))


def roc_aucs(
    classifiers: Sequence[Classifier], examples: DataFrame, positive: str
) -> list[float | None]:
    """Compute every model's exact ROC AUC in a single job. Values are None unless both classes are present."""
    metrics_df = _compute_ranking_metrics(
        _score_with_models(classifiers, examples, positive), positive, by=["model"]
    )
    return _collect_in_model_order(
        metrics_df.select("model", "roc_auc"), len(classifiers)
    )


def verify_registry(
    registry: ModelRegistry,
    original_models: Mapping[tuple[str, int], Classifier],
    examples: DataFrame,
) -> DataFrame:
    """Reload every registered version and compare its predictions with those of the original model.

    Returns one row per version with ``features``, ``rows_scored``, ``changed_predictions`` and ``accuracy``.
    """

    def verify_version(model_key: tuple[str, int]) -> DataFrame:
        original = original_models[model_key]
        reloaded = registry.load(*model_key)
        baseline_df = original.predict(examples).select(
            *examples.columns, F.col(original.prediction).alias("_before")
        )
        return reloaded.predict(baseline_df).agg(
            F.lit(model_key[0]).alias("model_name"),
            F.lit(model_key[1]).alias("model_version"),
            F.lit(",".join(sorted(reloaded.features.columns))).alias("features"),
            F.count(reloaded.prediction).alias("rows_scored"),
            F.count_if(~F.col(reloaded.prediction).eqNullSafe(F.col("_before"))).alias(
                "changed_predictions"
            ),
            accuracy(reloaded.label, reloaded.prediction).alias("accuracy"),
        )

    return union_all(
        map_concurrently(registry.spark, verify_version, registry.versions())
    )


def _score_examples(
    classifier: Classifier, examples: DataFrame, positive: str | None = None
) -> DataFrame:
    probability_cols = (
        [classifier.probability(positive).alias("probability")] if positive else []
    )
    return classifier.predict(
        deduplicate_examples(examples, classifier.features, classifier.label)
    ).select(
        F.col(classifier.label).alias("actual"),
        F.col(classifier.prediction).alias("predicted"),
        COPIES_COL,
        *probability_cols,
    )


def _score_with_models(
    classifiers: Sequence[Classifier], examples: DataFrame, positive: str | None = None
) -> DataFrame:
    return union_all(
        _score_examples(classifier, examples, positive).withColumn(
            "model", F.lit(model_index)
        )
        for model_index, classifier in enumerate(classifiers)
    )


def _compute_ranking_metrics(
    predictions_df: DataFrame, positive: str, by: Sequence[str] = ()
) -> DataFrame:
    is_positive = F.col("actual") == positive
    probability = F.col("probability")
    true_class_probability = F.when(is_positive, probability).otherwise(1 - probability)
    return ranking_metrics(
        predictions_df, is_positive, probability, true_class_probability, by, COPIES_COL
    )


def _collect_in_model_order(
    metrics_df: DataFrame, num_models: int
) -> list[float | None]:
    metric_by_model = dict(metrics_df.collect())
    return [metric_by_model.get(model_index) for model_index in range(num_models)]
