"""Document perplexity scoring with per-language byte n-gram models trained on the corpus itself.

A model would assign low perplexity even to gibberish if it had been trained on it. To avoid this leakage,
each language's documents are split into two folds, and each fold is scored by the other fold's model.
Folds are assigned by MinHash, which keeps duplicates and most near-duplicates together. A duplicate cluster
would still bias its fold's model, so only one member per cluster and language is used for training.

N-grams are counted over the whole corpus without pruning. Costs (negative log probabilities) of the most
frequent n-grams are broadcast as size-limited sorted hash arrays, and any remaining costs are added with
a join. Costs are integers, so results are bit-identical regardless of the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.llm.arrays import (
    compute_offsets,
    concat_ranges,
    segment_sums,
    sum_counts_by_key,
    value_counts,
)
from skerry.llm.families import TextPredicate, compute_minhashes, find_redundant_members
from skerry.llm.kneser_ney import compute_ngram_probabilities
from skerry.llm.tables import with_lookup_column
from skerry.llm.tasks import (
    WorkerSingleton,
    to_list_array,
    map_text_batches,
    map_texts,
    to_struct_array,
    iter_text_slices,
    encode_utf8,
)
from skerry.operators.lookup import Lookup
from skerry.workspace import pin

# Key layout, from high to low bits: language hash, fold, n-gram of up to five bytes.
_LANGUAGE_BITS = 22
_NGRAM_BITS = 40
_COST_UNITS_PER_NAT = 2**16
_COUNTING_SLICE_BYTES = 2**19
_MAX_BUFFERED_KEYS = 750_000
_ROWS_PER_BATCH = 100_000
# Start-of-text and end-of-text sentinels. Neither byte occurs in valid UTF-8.
_BEFORE, _AFTER = b"\xff" * 7, b"\xfe"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SortedHashArrays:
    """Integer-keyed lookup table sorted by a bijective hash, whose high bits determine where probing starts."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._hashes = np.append(keys.view(np.uint64) * _HASH_MULTIPLIER, ~np.uint64(0))
        self._values = np.append(values[np.argsort(self._hashes[:-1])], np.int32(0))
        self._hashes.sort()
        bits = len(self._hashes).bit_length()
        self._shift = np.uint64(64 - bits)
        sizes = np.bincount((self._hashes >> self._shift).view(np.int64)).astype(
            np.int32
        )
        self._starts = np.cumsum(sizes, dtype=np.int32) - sizes

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value of each key (0 if missing) and the indices of the missing keys."""
        hashes = keys.view(np.uint64) * _HASH_MULTIPLIER
        positions = self._starts.take((hashes >> self._shift).view(np.int64)).astype(
            np.intp
        )
        pending = mismatched = np.flatnonzero(self._hashes.take(positions) != hashes)
        while len(
            pending := pending[self._hashes[positions[pending]] < hashes[pending]]
        ):
            positions[pending] += 1
        missing = mismatched[self._hashes[positions[mismatched]] != hashes[mismatched]]
        positions[missing] = len(self._values) - 1
        return self._values.take(positions), missing


def compute_ngram_costs(
    docs: DataFrame, training_filter: TextPredicate, order: int, row_id: Column
) -> DataFrame:
    """Return each n-gram's ``key``, its ``cost`` under the other fold's model, and its log2 frequency ``level``.

    Models are trained on each ``text`` that passes ``training_filter``, keeping one per duplicate cluster;
    ``row_id`` distinguishes duplicates. A null ``language`` is treated as a separate language. A model with no
    training data assigns every byte the same probability.
    """
    if not 2 <= order <= _NGRAM_BITS // 8:
        raise ValueError(f"order must be from 2 to {_NGRAM_BITS // 8}")
    counts = _count_ngrams(docs, training_filter, order, F.xxhash64(row_id))
    language = F.shiftright("key", _NGRAM_BITS + 1)
    fold = F.getbit("key", F.lit(_NGRAM_BITS))

    def sum_counts(training_fold: int) -> Column:
        count = F.sum(F.when(fold == training_fold, F.col("count")).otherwise(0))
        uses = F.sum(F.when(fold != training_fold, F.col("uses")).otherwise(0))
        return F.struct(
            (2 * language + training_fold).alias("model"),
            count.alias("count"),
            uses.alias("uses"),
        )

    by_ngram = counts.groupBy(
        language, F.col("key").bitwiseAND(2**_NGRAM_BITS - 1).alias("gram")
    )
    ngrams = by_ngram.agg(F.array(sum_counts(0), sum_counts(1)).alias("models")).select(
        "gram", F.inline("models")
    )
    probabilities = compute_ngram_probabilities(
        ngrams.filter("count + uses > 0"), order
    ).filter("uses > 0")
    key = F.shiftleft(F.col("model").bitwiseXOR(1), _NGRAM_BITS).bitwiseOR(
        F.col("gram")
    )
    cost = F.rint(-F.log("probability") * _COST_UNITS_PER_NAT).cast("int")
    return pin(
        probabilities.select(
            key.alias("key"), cost.alias("cost"), F.floor(F.log2("uses")).alias("level")
        )
    )


def compute_document_perplexities(
    docs: DataFrame,
    costs: DataFrame,
    order: int,
    broadcast_limit: int,
    row_id: Column,
    columns: Sequence[Column] = (),
) -> DataFrame:
    """Return ``row``, ``columns`` and per-byte ``perplexity`` (end marker included) for each ``text`` and ``language``.

    ``costs`` must come from ``compute_ngram_costs`` on the same texts. Rows may share a ``row_id`` only if
    they have the same text and language.
    """
    min_level, all_broadcast = _find_broadcast_level(costs, broadcast_limit)
    frequent = costs.filter(F.col("level") >= min_level).select("key", "cost").toArrow()
    lookup = WorkerSingleton(
        docs.sparkSession,
        SortedHashArrays,
        frequent["key"].to_numpy(),
        frequent["cost"].to_numpy(),
    )

    def score(texts: list[bytes], languages: np.ndarray) -> pa.StructArray:
        keys, offsets = compute_ngram_keys(texts, languages, order)
        values, missing = lookup.value.find(keys)
        rare_keys = to_list_array(
            np.searchsorted(offsets, missing, side="right") - 1,
            keys[missing],
            len(texts),
        )
        return to_struct_array(
            cost=segment_sums(values, offsets, np.int64),
            symbols=np.diff(offsets),
            rare=rare_keys,
        )

    partial_score = map_texts(
        score,
        "cost bigint, symbols bigint, rare array<bigint>",
        "text",
        _language_hash("language"),
    )
    scored = pin(
        docs.select(
            row_id.alias("row"),
            F.struct(*columns).alias("others"),
            partial_score.alias("score"),
        )
    )
    cost = F.col("score.cost")
    if not all_broadcast:
        rare_costs = _sum_rare_ngram_costs(
            scored, costs.filter(F.col("level") < min_level)
        )
        scored = with_lookup_column(scored, "rest", F.col("row"), rare_costs)
        cost = cost + F.coalesce("rest", F.lit(0))
    perplexity = F.exp(cost / _COST_UNITS_PER_NAT / F.col("score.symbols"))
    return scored.select("row", "others.*", perplexity.alias("perplexity"))


def compute_ngram_keys(
    texts: list[bytes], languages: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key for every byte and end marker, and the offsets delimiting each text's keys."""
    joined = _BEFORE + b"".join(text + _AFTER + _BEFORE for text in texts)
    symbol_counts = np.diff(compute_offsets(texts)) + 1
    offsets = np.append(0, np.cumsum(symbol_counts))
    starts = offsets[:-1] + len(_BEFORE) * np.arange(1, len(texts) + 1)
    byte_windows = np.ndarray(len(joined) - 7, ">u8", joined, strides=(1,)).astype(
        np.uint64
    )
    folds = np.bitwise_count(compute_minhashes(texts)[0]) & 1
    ngrams = (
        byte_windows.take(concat_ranges(starts - 7, symbol_counts)).view(np.int64)
        & 256**order - 1
    )
    return (
        ngrams | np.repeat((languages << 1 | folds) << _NGRAM_BITS, symbol_counts),
        offsets,
    )


def _language_hash(language_col: str) -> Column:
    return F.pmod(F.xxhash64(language_col), F.lit(2**_LANGUAGE_BITS))


def _count_ngrams(
    docs: DataFrame, training_filter: TextPredicate, order: int, member_id: Column
) -> DataFrame:
    """Return per-task partial counts for each key: ``count`` over training texts and ``uses`` over all texts."""

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            remaining = np.array([batch["language"], batch["surplus"]])
            for texts in iter_text_slices(batch["text"], _COUNTING_SLICE_BYTES):
                (languages, duplicate_flags), remaining = np.hsplit(
                    remaining, [len(texts)]
                )
                is_training = training_filter(texts) & (duplicate_flags == 0)
                for weight in np.unique(is_training):
                    mask = is_training == weight
                    keys, uses = value_counts(
                        compute_ngram_keys(
                            list(compress(texts, mask)), languages[mask], order
                        )[0]
                    )
                    yield np.stack([keys, uses * weight, uses])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in sum_counts_by_key(count_slices(batches), _MAX_BUFFERED_KEYS):
            yield from pa.table(list(columns), ["key", "count", "uses"]).to_batches(
                _ROWS_PER_BATCH
            )

    texts = docs.select(
        encode_utf8("text"), _language_hash("language"), member_id
    ).toDF("text", "language", "member")
    duplicates = find_redundant_members(texts, training_filter).withColumn(
        "surplus", F.lit(1)
    )
    flagged = (
        with_lookup_column(texts, "surplus", F.col("member"), duplicates)
        .fillna({"surplus": 0})
        .drop("member")
    )
    return map_text_batches(
        flagged, count_partition, "key bigint, count bigint, uses bigint"
    )


def _find_broadcast_level(costs: DataFrame, broadcast_limit: int) -> tuple[int, bool]:
    """Return the lowest level cutoff that keeps the broadcast within its limit, and whether all n-grams fit."""
    levels = sorted(costs.groupBy("level").count().collect(), reverse=True)
    for (level, _), total in zip(levels, accumulate(size for _, size in levels)):
        if total > broadcast_limit:
            return level + 1, False
    return 0, True


def _sum_rare_ngram_costs(scored: DataFrame, rare_costs: DataFrame) -> DataFrame:
    unresolved = (
        scored.filter(F.size("score.rare") > 0)
        .select("row", "score.rare")
        .dropDuplicates(["row"])
    )
    occurrences = pin(unresolved).select("row", F.explode("rare").alias("key"))
    return (
        Lookup(rare_costs.select("key", "cost"), ["key"])
        .join(occurrences)
        .groupBy("row")
        .sum("cost")
    )
