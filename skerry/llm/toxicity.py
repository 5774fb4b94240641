"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Features are binary n-gram indicators, so an
insult has the same weight regardless of text length. Each ratio is also shrunk according to its
statistical significance. This sets uninformative n-grams to exactly zero, which keeps their noise from
accumulating over long texts and makes the training rows very sparse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.llm.arrays import segment_sums
from skerry.llm.characters import NgramHasher
from skerry.llm.logistic import SparseRows, fit_logistic, sigmoid
from skerry.llm.sampling import bounded_sample
from skerry.llm.tasks import (
    WorkerSingleton,
    map_text_batches,
    map_texts,
    iter_text_slices,
    encode_utf8,
)
from skerry.operators.lookup import Lookup
from skerry.workspace import pin


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training a toxicity model.

    Log-count ratios are computed over all labelled texts. Only the regression is fitted on a sample,
    capped at ``sample_rows`` texts and ``sample_features`` non-zero features in total. ``evidence`` is a
    z-score threshold: n-grams at or below it are dropped, and the rest are shrunk less the more they exceed it.
    """

    orders: tuple[int, ...] = (4, 5, 6)
    bits: int = 22
    smoothing: float = 2.0
    evidence: float = 3.0
    penalty: float = 1.0
    sample_rows: int = 50_000
    sample_features: int = 4_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model over hashed n-gram indicators. N-grams outside ``buckets`` have zero weight."""

    settings: ToxicitySettings
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (probability that the whole text is toxic) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Null and empty texts are scored from the intercept alone. Every row, including duplicates, is scored
    independently from its text, without a shuffle.
    """
    vectorizer = WorkerSingleton(
        docs.sparkSession,
        _NgramVectorizer,
        model.settings,
        model.buckets,
        model.weights,
    )
    intercept = model.intercept

    def predict_proba(texts: list[bytes]) -> np.ndarray:
        rows = vectorizer.value.of(texts)
        return sigmoid(segment_sums(rows.values, rows.offsets, np.float64) + intercept)

    scored = docs.withColumn("score", map_texts(predict_proba, "double", text))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels``.

    Rows with a null key or any other label are ignored. Identical texts under different keys are
    deduplicated and treated as toxic if any of them is; duplicate rows under the same key each count.
    Unless both classes are present, the model predicts a constant: the smoothed fraction of toxic
    examples, or 1/3 if there are no examples.
    """
    texts = docs.select(
        F.col(key).alias("key"), encode_utf8(text).alias("text")
    ).withColumn("digest", F.xxhash64("text"))
    label_lookup = Lookup(
        _deduplicate_labels(texts, labels, key, label), ["key", "digest"]
    )
    class_counts = dict(label_lookup.table.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        odds = (class_counts.get(True, 0) + 0.5) / (class_counts.get(False, 0) + 1)
        return ToxicityModel(
            settings,
            np.empty(0, np.int32),
            np.empty(0, np.float32),
            float(np.log(odds)),
        )

    buckets, ratios = log_count_ratios(
        *_count_texts_per_bucket(label_lookup.join(texts), settings), settings
    )
    sample = bounded_sample(
        label_lookup.table,
        F.col("digest"),
        F.lit(1),
        settings.sample_rows,
        settings.sample_rows,
    )
    rows, is_toxic = _build_training_rows(
        Lookup(sample, label_lookup.keys).join(texts), settings, buckets, ratios
    )
    rows = rows._replace(columns=np.searchsorted(buckets, rows.columns))
    weights, intercept = fit_logistic(
        rows, is_toxic, np.ones(len(is_toxic)), len(buckets), settings.penalty
    )
    return ToxicityModel(settings, buckets, weights * ratios, intercept)


def log_count_ratios(
    buckets: np.ndarray,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discriminative buckets and their shrunk naive Bayes log-count ratios.

    ``toxic_counts`` and ``clean_counts`` are per-bucket document frequencies. Smoothing is split between
    the classes in proportion to their total counts, so an unseen n-gram has a log ratio of zero.
    """
    toxic_fraction = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    ratios = np.log(
        (toxic_counts / toxic_fraction + settings.smoothing)
        / (clean_counts / (1 - toxic_fraction) + settings.smoothing)
    )

    def g_test_term(observed: np.ndarray, expected_fraction: float) -> np.ndarray:
        return observed * np.log(
            np.maximum(observed, 1)
            / ((toxic_counts + clean_counts) * expected_fraction)
        )

    z_scores = np.sqrt(
        np.maximum(
            2
            * (
                g_test_term(toxic_counts, toxic_fraction)
                + g_test_term(clean_counts, 1 - toxic_fraction)
            ),
            0,
        )
    )
    significant = z_scores > settings.evidence
    return buckets[significant], (
        ratios[significant] * (1 - settings.evidence / z_scores[significant])
    ).astype(np.float32)


class _NgramVectorizer:
    def __init__(
        self, settings: ToxicitySettings, buckets: np.ndarray, weights: np.ndarray
    ) -> None:
        self._hasher = NgramHasher(settings.orders, settings.bits)
        self._weights = np.zeros(2**settings.bits, np.float32)
        self._weights[buckets] = weights
        self._wanted = self._weights != 0

    def of(self, texts: list[bytes]) -> SparseRows:
        rows = self._hasher.counts(texts, self._wanted)
        return rows._replace(values=self._weights[rows.columns])


def _deduplicate_labels(
    texts: DataFrame, labels: DataFrame, key: str, label: str
) -> DataFrame:
    """Return the digest, smallest key and label of each distinct labelled text, without shuffling the text."""
    label_value = F.col(label).try_cast("double")
    labels_by_key = (
        labels.filter(label_value.isin(0, 1))
        .groupBy(F.col(key).alias("key"))
        .agg(F.max(label_value == 1).alias("toxic"))
    )
    labelled = texts.select("key", "digest").join(labels_by_key, "key")
    return labelled.groupBy("digest").agg(
        F.min("key").alias("key"), F.max("toxic").alias("toxic")
    )


def _count_texts_per_bucket(
    examples: DataFrame, settings: ToxicitySettings
) -> list[np.ndarray]:
    """Return the buckets in ascending order, with their toxic and clean document frequencies."""
    hasher = WorkerSingleton(
        examples.sparkSession, NgramHasher, settings.orders, settings.bits
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * 2**settings.bits, np.int32)
        for batch in batches:
            for is_toxic in (False, True):
                for texts in iter_text_slices(
                    batch["text"].filter(
                        batch["toxic"].to_numpy(zero_copy_only=False) == is_toxic
                    )
                ):
                    np.add.at(
                        counts,
                        2 * hasher.value.counts(texts).columns + is_toxic,
                        np.int32(1),
                    )
        buckets = np.flatnonzero(counts.view(np.int64)).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": buckets,
                "toxic": counts[2 * buckets + 1],
                "clean": counts[2 * buckets],
            }
        )

    partial_counts = map_text_batches(
        examples.select("text", "toxic"),
        count_partition,
        "bucket int, toxic int, clean int",
    )
    totals = (
        partial_counts.groupBy("bucket")
        .sum("toxic", "clean")
        .toArrow()
        .sort_by("bucket")
    )
    return [column.to_numpy() for column in totals.columns]


def _build_training_rows(
    examples: DataFrame,
    settings: ToxicitySettings,
    buckets: np.ndarray,
    ratios: np.ndarray,
) -> tuple[SparseRows, np.ndarray]:
    vectorizer = WorkerSingleton(
        examples.sparkSession, _NgramVectorizer, settings, buckets, ratios
    )
    sparse_row = map_texts(
        lambda texts: vectorizer.value.of(texts).to_arrow(), SparseRows.SCHEMA, "text"
    )
    vectorized = pin(examples.select("digest", "toxic", sparse_row.alias("row")))
    num_nonzero = F.size("row.columns")
    sample = bounded_sample(
        vectorized,
        F.col("digest"),
        num_nonzero,
        settings.sample_rows,
        settings.sample_features,
    )
    table = sample.toArrow().sort_by("digest")
    return SparseRows.from_arrow(table["row"]), table["toxic"].to_numpy()
