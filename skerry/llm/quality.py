"""Quality filtering: count-based rules for short and repetitive texts, plus a perplexity band per language.

Text above its language's band is atypical for that language, such as noise, markup or another script.
Text below it is too predictable, such as filler and templates. Models and bands are fitted on the corpus,
so no labels are needed, but most text in each language must be of good quality. A model would assign low
perplexity to any common kind of junk, so it is trained only on texts that pass the count-based rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.llm.arrays import segment_sums
from skerry.llm.perplexity import compute_document_perplexities, compute_ngram_costs
from skerry.llm.tables import row_identity, with_lookup_column, anti_join_keys
from skerry.llm.tasks import map_texts, to_struct_array

Count = TypeVar("Count", Column, np.ndarray)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
_BINS_PER_NAT = 500
_QUARTILE_Z_SCORE = 0.6745


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the quality rules.

    A band extends ``deviations`` robust standard deviations of log perplexity on either side of the
    language's median, and at least a factor of ``min_ratio``. A language has no band if fewer than
    ``min_texts`` distinct texts pass the count-based rules. Models are trained on all texts that pass those
    rules and have at most ``max_teaching_symbols`` symbols per 100 words. ``broadcast_grams`` limits how
    many n-grams are broadcast to the workers and never affects results.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_teaching_symbols: int = 10
    order: int = 5
    deviations: float = 5.0
    min_ratio: float = 1.5
    min_texts: int = 20
    broadcast_grams: int = 4_000_000

    def fails(self, n_words: Count, n_repeat_words: Count) -> Count:
        """Return whether each text is too short or too repetitive."""
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )

    def teaches(self, texts: list[bytes]) -> np.ndarray:
        """Return a mask of the texts eligible for language model training."""
        n_words, _, n_symbols, _, n_repeat_words = (
            counts.to_numpy() for counts in measure(texts).flatten()
        )
        return ~self.fails(n_words, n_repeat_words) & (
            100 * n_symbols <= self.max_teaching_symbols * n_words
        )


def evaluate_quality(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return each row's ``key``, metrics, ``base_failed``, ``kept``, perplexity and perplexity band.

    The metrics count words, code points in words, the symbols ``#*$%&|<>``, non-blank lines that duplicate
    an earlier line, and words in repeated three-word windows. A text fails the count-based rules if it has
    too few words, which includes null and empty texts, or too many repeated words. Otherwise it is kept
    unless its perplexity is outside the band, whose bounds are inclusive. A null language is treated as a
    separate language. Duplicate rows each get a result, but duplicate texts count once towards the band.
    """
    evaluated = _apply_quality_rules(docs, settings, key, text, language)
    return evaluated.select(
        F.col("row.key").alias(key),
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "perplexity",
        "band.*",
    )


def drop_low_quality(
    docs: DataFrame,
    settings: QualitySettings = QualitySettings(),
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    rejected = (
        _apply_quality_rules(docs, settings, key, text, language)
        .filter("NOT kept")
        .select("row")
    )
    return anti_join_keys(docs, row_identity(key, text, language), rejected)


def measure(texts: list[bytes]) -> pa.StructArray:
    """Compute the ``METRIC_COLUMNS`` for a batch of UTF-8 texts."""
    tokens = pc.ascii_split_whitespace(
        pa.array(texts, pa.large_binary()).view(pa.large_string())
    )
    lengths = pc.utf8_length(tokens.values).to_numpy()
    nonempty_indices = np.flatnonzero(lengths)
    offsets = np.searchsorted(nonempty_indices, tokens.offsets.to_numpy())
    word_ids = tokens.values.dictionary_encode().indices.to_numpy()[nonempty_indices]
    return to_struct_array(
        n_words=np.diff(offsets),
        word_chars=segment_sums(lengths[nonempty_indices], offsets),
        n_symbols=[len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        n_dup_lines=list(map(_count_duplicate_lines, texts)),
        n_repeat_words=segment_sums(
            _in_repeated_window(word_ids, offsets), offsets, np.int64
        ),
    )


def _apply_quality_rules(
    docs: DataFrame, settings: QualitySettings, key: str, text: str, language: str
) -> DataFrame:
    texts = docs.select(key, text, language).toDF("key", "text", "language")
    counts = map_texts(
        measure, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS), "text"
    ).alias("counts")
    row_id = row_identity("key", "text", "language")
    columns = [F.struct("language").alias("language"), counts]
    costs = compute_ngram_costs(texts, settings.teaches, settings.order, row_id)
    scored = compute_document_perplexities(
        texts, costs, settings.order, settings.broadcast_grams, row_id, columns
    )

    base_failed = settings.fails(
        F.col("counts.n_words"), F.col("counts.n_repeat_words")
    )
    metrics = scored.select(
        "row", "language", "perplexity", "counts.*", base_failed.alias("base_failed")
    )
    with_bands = with_lookup_column(
        metrics,
        "band",
        F.col("language"),
        _compute_perplexity_bands(metrics.filter("NOT base_failed"), settings),
    )
    in_band = F.col("perplexity").between(
        F.col("band.min_perplexity"), F.col("band.max_perplexity")
    )
    return with_bands.withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(in_band, F.lit(True))
    )


def _compute_perplexity_bands(
    metrics: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Compute each language's perplexity band from the quartiles of all its distinct texts.

    Log perplexities are rounded into narrow bins, so each task builds only a small histogram of its rows.
    The spread is measured from the median to the nearer quartile, so outliers on one side cannot widen the band.
    """
    log_perplexity_bin = F.rint(F.log("perplexity") * _BINS_PER_NAT) / _BINS_PER_NAT
    texts = metrics.select(
        "language", "row.digest", log_perplexity_bin.alias("level")
    ).distinct()
    q1, median, q3 = (F.percentile("level", [0.25, 0.5, 0.75])[i] for i in range(3))
    spread = settings.deviations * F.least(median - q1, q3 - median) / _QUARTILE_Z_SCORE
    margin = F.greatest(spread, F.log(F.lit(settings.min_ratio)))
    band = F.struct(
        F.exp(median - margin).alias("min_perplexity"),
        F.exp(median + margin).alias("max_perplexity"),
    )
    return texts.groupBy("language").agg(
        F.when(F.count("*") >= settings.min_texts, band)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _in_repeated_window(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text.

    Windows are extended one word at a time, and those that become unique are pruned at each step.
    """
    group_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + _WINDOW_WORDS <= offsets[group_ids + 1]
    )
    group_ids = group_ids[starts]
    for step in range(_WINDOW_WORDS):
        group_ids = (
            pa.array(group_ids * len(word_ids) + word_ids[starts + step])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated].astype(np.int64)
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return is_covered
