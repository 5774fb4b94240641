"""Train and apply MLlib classifiers on plain DataFrame columns with string labels."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.ml.features import VECTOR_COL, Features, NamedNumbers, NumberArray
from skerry.operators.relational import require_columns
from skerry.workspace import pin

COPIES_COL = "_copies"
MAX_CLASSES = 10_000

_MIN_ROWS_PER_TASK = 20_000
_MODEL_COLUMNS = {
    "featuresCol": VECTOR_COL,
    "labelCol": "_class",
    "weightCol": "_weight",
    "predictionCol": "_predicted",
    "probabilityCol": "_probabilities",
    "rawPredictionCol": "_raw",
}


class InsufficientExamplesError(ValueError):
    """Raised when there are too few examples to train the requested model."""


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline, with its input features and its class labels in index order."""

    features: Features
    label: str
    classes: Sequence[str]
    pipeline: PipelineModel

    @property
    def prediction(self) -> str:
        """The name of the predicted class column added by :meth:`predict`."""
        return f"predicted_{self.label}"

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_<label>`` and ``predicted_<label>_probs``, an array of (``label``, ``prob``) structs.

        Both are null for rows with missing or non-finite features. Supports streaming DataFrames.
        """
        require_columns(df, self.features.columns)
        scored = self.pipeline.transform(self.features.prepare(df))
        has_valid_features = self.features.usable()
        classes = F.lit(list(self.classes))
        class_probs = F.arrays_zip(
            classes.alias("label"),
            vector_to_array(F.col("_probabilities")).alias("prob"),
        )
        return scored.select(
            *df.drop(self.prediction, f"{self.prediction}_probs").columns,
            F.when(
                has_valid_features, F.get(classes, F.col("_predicted").cast("int"))
            ).alias(self.prediction),
            F.when(
                has_valid_features, F.slice(class_probs, 1, len(self.classes))
            ).alias(f"{self.prediction}_probs"),
        )

    def probability(self, label: str) -> Column:
        """Return the probability of the given class, as an expression on the output of :meth:`predict`."""
        return F.col(f"{self.prediction}_probs")[self.classes.index(label)]["prob"]

    def confidence(self) -> Column:
        """Return the probability of the predicted class, as an expression on the output of :meth:`predict`."""
        return F.array_max(F.col(f"{self.prediction}_probs")["prob"])

    def by_position(self, column: str) -> Classifier:
        """Return a copy of the model that reads its named features from one array column, in training order."""
        if not isinstance(self.features, NamedNumbers):
            raise TypeError("only a model of named numbers can take them by position")
        return replace(self, features=NumberArray(column, len(self.features.names)))


def deduplicate_examples(
    examples: DataFrame, features: Features, label: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct labelled rows with valid features, with their occurrence counts in ``COPIES_COL``.

    Training and evaluation weight each row by its count, so results are unchanged. Discrete features,
    such as minutes and miles, reduce to their distinct combinations regardless of table size, and only
    this step scans the full table. The result is materialized, and passing it in again skips the aggregation.
    """
    require_columns(examples, [*features.columns, label])
    if COPIES_COL not in examples.columns:
        examples = pin(
            examples.groupBy(*keep, *features.columns, label).agg(
                F.count("*").alias(COPIES_COL)
            )
        )
    return examples.filter(features.usable() & F.col(label).isNotNull())


class TrainingSet:
    """Context manager that encodes and caches the output of :func:`deduplicate_examples` for reuse across fits.

    ``balanced`` gives every class the same total weight. ``classes`` sets the classes and their order,
    with a binary model's positive class last; it defaults to the observed labels, sorted.
    """

    def __init__(
        self,
        examples: DataFrame,
        features: Features,
        label: str,
        *,
        classes: Sequence[str] | None = None,
        balanced: bool = False,
    ) -> None:
        deduplicated = deduplicate_examples(examples, features, label).select(
            *features.columns, label, COPIES_COL
        )
        self._features, self._label = features, label
        self.class_sizes = _count_examples_per_class(deduplicated, label, classes)
        self.size = sum(self.class_sizes.values())

        prepared = features.prepare(
            _repartition_deterministically(deduplicated, self.size)
        )
        self._encoders = features.fit_encoders(prepared)
        self._rows = (
            PipelineModel(self._encoders)
            .transform(prepared)
            .select(VECTOR_COL, *self._targets(balanced))
            .persist()
        )

    def fit(self, estimator: Estimator) -> Classifier:
        """Fit any probabilistic MLlib classifier."""
        if len(self.class_sizes) == 1:
            # Not every estimator handles single-class data, so use a depth-0 tree as a constant predictor.
            estimator = DecisionTreeClassifier(maxDepth=0)
        column_params = {
            param: _MODEL_COLUMNS[param.name]
            for param in estimator.params
            if param.name in _MODEL_COLUMNS
        }
        model = estimator.fit(self._rows, column_params)
        return Classifier(
            self._features,
            self._label,
            list(self.class_sizes),
            PipelineModel([*self._encoders, model]),
        )

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_: object) -> None:
        self._rows.unpersist()

    def _targets(self, balanced: bool) -> list[Column]:
        class_index = (
            F.array_position(F.lit(list(self.class_sizes)), F.col(self._label)).cast(
                "int"
            )
            - 1
        )
        weight = F.col(COPIES_COL).cast("double")
        if balanced:
            class_weights = [
                self.size / (len(self.class_sizes) * class_size)
                for class_size in self.class_sizes.values()
            ]
            weight *= F.get(F.lit(class_weights), class_index)
        # Declaring the number of classes saves MLlib a pass over the data. It requires at least two.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(self.class_sizes), 2)}
        }
        return [
            class_index.cast("double").alias("_class", metadata=label_metadata),
            weight.alias("_weight"),
        ]


def train(
    examples: DataFrame,
    features: Features,
    label: str,
    estimator: Estimator,
    *,
    classes: Sequence[str] | None = None,
    balanced: bool = False,
) -> Classifier:
    """Fit one model; see :class:`TrainingSet` for the options."""
    with TrainingSet(
        examples, features, label, classes=classes, balanced=balanced
    ) as training_set:
        return training_set.fit(estimator)


def _count_examples_per_class(
    deduplicated: DataFrame, label: str, classes: Sequence[str] | None
) -> dict[str, int]:
    class_counts = dict(
        deduplicated.groupBy(label).agg(F.sum(COPIES_COL)).head(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label} has more than {MAX_CLASSES} values and cannot be a class label"
        )
    if not class_counts:
        raise InsufficientExamplesError(
            "too few examples to train: no row has both a label and usable features"
        )
    if classes is None:
        return dict(sorted(class_counts.items()))
    if unknown_labels := sorted(class_counts.keys() - set(classes)):
        raise ValueError(
            f"{label} holds values that are not among the classes: {unknown_labels}"
        )
    if missing_classes := [name for name in classes if name not in class_counts]:
        raise InsufficientExamplesError(
            f"too few examples to train: none has the label {missing_classes[0]!r}"
        )
    return {name: class_counts[name] for name in classes}


def _repartition_deterministically(df: DataFrame, num_examples: int) -> DataFrame:
    """Repartition and sort by all columns, so that seeded estimators do not depend on the input file layout."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(math.ceil(num_examples / _MIN_ROWS_PER_TASK), max_partitions)
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)
