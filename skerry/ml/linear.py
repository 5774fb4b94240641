"""Export logistic regression models as human-readable weight tables and score them without MLlib."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.ml.classifier import Classifier
from skerry.ml.features import NamedNumbers
from skerry.operators.relational import require_columns
from skerry.sources.literal import literal_table

INTERCEPT = "intercept"
WEIGHTS_SCHEMA = "feature string, weight double"


def get_model_weights(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return a logistic model's ``weight`` per ``label`` and ``feature``, on the original feature scale.

    A binary model has rows for its positive class only; a positive weight increases that class's probability.
    """
    model = classifier.pipeline.stages[-1]
    if not isinstance(classifier.features, NamedNumbers) or not hasattr(
        model, "coefficientMatrix"
    ):
        raise TypeError("only a logistic model of named numbers has named weights")
    coefficients = model.coefficientMatrix.toArray().tolist()
    rows = []
    labels = classifier.classes[-len(coefficients) :]
    for label, weights, intercept in zip(
        labels, coefficients, model.interceptVector.toArray().tolist()
    ):
        rows += [
            (label, feature, weight)
            for feature, weight in zip(classifier.features.names, weights)
        ]
        rows.append((label, INTERCEPT, intercept))
    return literal_table(spark, rows, f"label string, {WEIGHTS_SCHEMA}")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def predict_with_weights(
    df: DataFrame, weights_df: DataFrame, label_col: str, positive: str, negative: str
) -> DataFrame:
    """Score a binary logistic model given as rows of ``feature`` and ``weight``, in any order.

    Adds the positive class's ``log_odds``, ``predicted_<label_col>`` and ``predicted_<label_col>_probs``,
    all null if any feature is null. Every feature except ``intercept`` must be a column of ``df``.
    """
    # A valid table has at most one row per column plus the intercept, so one extra row is enough to reject it.
    weight_rows = sorted(
        weights_df.select("feature", "weight").head(len(df.columns) + 2)
    )
    weights = dict(weight_rows)
    if len(weights) < len(weight_rows):
        raise ValueError("the weights name a feature more than once")
    intercept = weights.pop(INTERCEPT, 0.0)
    require_columns(df, weights)

    log_odds = F.col("log_odds")
    class_probabilities = F.array(
        F.struct(F.lit(positive).alias("label"), sigmoid(log_odds).alias("prob")),
        F.struct(F.lit(negative).alias("label"), sigmoid(-log_odds).alias("prob")),
    )
    scored_df = df.withColumn(
        "log_odds",
        sum(
            (F.col(name) * weight for name, weight in weights.items()), F.lit(intercept)
        ),
    )
    return scored_df.withColumns(
        {
            f"predicted_{label_col}": F.when(log_odds > 0, positive).when(
                log_odds <= 0, negative
            ),
            f"predicted_{label_col}_probs": F.when(
                log_odds.isNotNull(), class_probabilities
            ),
        }
    )
