"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword, and one binary n-gram classifier predicts each bit. A text is assigned the
language whose codeword has the lowest loss. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2008):
each bit is weighted by its classifier's confidence and by that classifier's training accuracy on the
language. Codewords differ in many bits, so decoding tolerates a few bit errors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.llm.arrays import segment_sums
from skerry.llm.characters import NgramHasher
from skerry.llm.logistic import SparseRows, fit_logistic
from skerry.llm.sampling import bounded_sample
from skerry.llm.tables import collect_distinct, with_struct_fields
from skerry.llm.tasks import WorkerSingleton, map_texts, to_struct_array
from skerry.operators.lookup import Lookup
from skerry.workspace import pin

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred string, score double, ambiguous boolean>"
_MAX_LANGUAGES = 1024
_MAX_EXHAUSTIVE_CODE_CLASSES = 6
_RANDOM_BITS_PER_DOUBLING = 10
_RANDOM_CODE_TRIALS = 50


@dataclass(frozen=True)
class LanguageSettings:
    """Training parameters and ambiguity threshold for language identification.

    The classifiers are fitted on at most ``sample_rows`` untruncated texts totalling ``sample_bytes``, with
    both budgets split equally across languages. A long text counts as at most a tenth of its language's
    byte budget, since only its ``2 ** bits`` hashed counts are kept. A prediction is ambiguous if the mean
    per-bit losses of the two best codewords differ by less than ``ambiguity``.
    """

    orders: tuple[int, ...] = (1, 2, 3)
    bits: int = 17
    penalty: float = 0.01
    sample_rows: int = 20_000
    sample_bytes: int = 8_000_000
    ambiguity: float = 0.25


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model: a -1/+1 codeword and bit weights (``trust``) per language, and a linear classifier per bit."""

    settings: LanguageSettings
    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return the log-odds that each bit is 1, with shape ``(rows, bits)``."""
        return _compute_margins(features, self.weights, self.intercepts)

    def decode(self, margins: np.ndarray) -> pa.StructArray:
        """Decode each row of margins into the nearest codeword's language, its probability and an ambiguity flag."""
        losses = sum(
            np.einsum(
                "tb,lb->tl",
                np.logaddexp(0.0, -sign * margins),
                self.trust * (self.codewords == sign),
            )
            for sign in (-1, 1)
        )
        loss_gaps = losses - losses.min(axis=1, keepdims=True)
        return to_struct_array(
            lang_pred=pa.array(self.languages).take(losses.argmin(axis=1)),
            score=1 / np.exp(-loss_gaps * self.codewords.shape[1]).sum(axis=1),
            ambiguous=(loss_gaps < self.settings.ambiguity).sum(axis=1) > 1,
        )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    Null texts and texts without letters get ``und`` with score 0 and are flagged ambiguous, as are all
    texts if the model has no languages. Ties are broken by language name. Each row, including duplicates,
    is classified independently on its full text, without a shuffle.
    """
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(True)).cast(
        _PREDICTION_SCHEMA
    )
    if not model.languages:
        return with_struct_fields(docs, undetermined)
    hasher = WorkerSingleton(
        docs.sparkSession, NgramHasher, model.settings.orders, model.settings.bits
    )
    shared_model = WorkerSingleton.of(docs.sparkSession, model)

    def predict_batch(texts: list[bytes]) -> pa.StructArray:
        return shared_model.value.decode(
            shared_model.value.margins(_features(hasher.value, texts))
        )

    return with_struct_fields(
        docs,
        F.when(
            _has_letter(text_col),
            map_texts(predict_batch, _PREDICTION_SCHEMA, text_col),
        ).otherwise(undetermined),
    )


def train_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Train on a sample of the distinct labelled texts that contain a letter. Fails on more than 1,024 languages."""
    labelled = docs.filter(F.col(language_col).isNotNull() & _has_letter(text_col))
    labelled = labelled.select(
        F.col(language_col).alias("language"), F.col(text_col).alias("text")
    )
    sample = _sample_rows(labelled, settings)
    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)
    features = SparseRows.from_arrow(sample["row"])
    codewords = make_codewords(len(languages))
    class_counts = np.bincount(labels, minlength=len(languages))
    sample_weights = len(labels) / (len(languages) * class_counts[labels])

    num_features = 2**settings.bits
    weights = np.zeros((codewords.shape[1], num_features), np.float32)
    intercepts = np.zeros(codewords.shape[1])
    for bit, signs in enumerate(codewords.T):
        weights[bit], intercepts[bit] = fit_logistic(
            features, signs[labels] > 0, sample_weights, num_features, settings.penalty
        )

    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts,
        labels,
        _compute_margins(features, weights, intercepts) * codewords[labels] > 0,
    )
    bit_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        settings, languages.tolist(), codewords, bit_weights, weights, intercepts
    )


def make_codewords(num_classes: int) -> np.ndarray:
    """Build the code matrix, with one -1/+1 row per class.

    Uses an exhaustive code (one bit per binary split) for few classes, otherwise the best separated of
    several random codes.
    """
    if num_classes <= _MAX_EXHAUSTIVE_CODE_CLASSES:
        splits = np.arange(1, 2 ** max(num_classes - 1, 0))
        return 2 * (splits >> np.arange(num_classes)[:, None] & 1) - 1
    num_bits = math.ceil(_RANDOM_BITS_PER_DOUBLING * math.log2(num_classes))
    balanced_code = np.tile(2 * (np.arange(num_classes)[:, None] % 2) - 1, num_bits)
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max(),
    )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _features(hasher: NgramHasher, texts: list[bytes]) -> SparseRows:
    """Return the square roots of the relative n-gram frequencies, giving unit L2 norm for any text length."""
    counts = hasher.counts(texts)
    totals = np.repeat(
        segment_sums(counts.values, counts.offsets), np.diff(counts.offsets)
    )
    return counts._replace(values=np.sqrt(counts.values / totals))


def _compute_margins(
    features: SparseRows, weights: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    features = features._replace(columns=features.columns.astype(np.intp))
    return (
        np.reshape(
            [features.times(coefs) for coefs in weights],
            (len(weights), len(features.offsets) - 1),
        ).T
        + intercepts
    )


def _sample_rows(labelled: DataFrame, settings: LanguageSettings) -> pa.Table:
    num_languages = max(
        1, len(collect_distinct(labelled.select("language"), _MAX_LANGUAGES))
    )
    max_rows = math.ceil(settings.sample_rows / num_languages)
    max_bytes = math.ceil(settings.sample_bytes / num_languages)
    capped_size = F.least(F.octet_length("text"), F.lit(max_bytes // 10))
    # Deduplicate by digest so that only the sampled texts are shuffled.
    hashed = labelled.withColumn("digest", F.xxhash64("language", "text"))
    digests = pin(
        hashed.select("language", "digest", capped_size.alias("size")).distinct()
    )
    sampled_digests = bounded_sample(
        digests,
        F.col("digest"),
        F.col("size"),
        max_rows,
        max_bytes,
        stratum=F.col("language"),
    )
    sample = (
        Lookup(sampled_digests.select("digest"), ["digest"])
        .join(hashed, "left_semi")
        .distinct()
    )
    hasher = WorkerSingleton(
        labelled.sparkSession, NgramHasher, settings.orders, settings.bits
    )
    features = map_texts(
        lambda texts: _features(hasher.value, texts).to_arrow(),
        SparseRows.SCHEMA,
        "text",
    )
    return (
        sample.select("language", "digest", features.alias("row"))
        .toArrow()
        .sort_by("digest")
    )
