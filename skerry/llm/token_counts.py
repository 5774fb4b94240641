"""Exact token counts using a two-tier lookup, without shuffling the text data.

The first tier is a compact broadcast hash table with the token counts of frequent pre-tokens. Misses
fall back to the second tier, a worker-local cache that calls the tokenizer on a cache miss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.llm.arrays import segment_sums
from skerry.llm.piece_cache import MAX_CACHED_PIECE_BYTES
from skerry.llm.pretokens import PIECE_SLICE_BYTES, PieceEncoder, Pieces, read_tokenizer
from skerry.llm.tasks import (
    WorkerSingleton,
    map_text_batches,
    map_texts,
    to_struct_array,
    iter_text_slices,
    encode_utf8,
)
from skerry.workspace import pin

_SUMMARY_SCHEMA = pa.schema({"piece": pa.binary(), "uses": pa.int64()})


class LengthTable:
    """An open-addressing hash table mapping 64-bit pre-token hashes to token counts, using nine bytes per slot."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        self._mask = np.uint64(2 ** (2 * len(hashes)).bit_length() - 1)
        self._hashes = np.zeros(int(self._mask) + 1, np.uint64)
        self._lengths = np.zeros(int(self._mask) + 1, np.uint8)
        slots = hashes & self._mask
        while len(slots):
            candidates = np.flatnonzero(self._lengths[slots] == 0)
            inserted = candidates[np.unique(slots[candidates], return_index=True)[1]]
            self._hashes[slots[inserted]], self._lengths[slots[inserted]] = (
                hashes[inserted],
                lengths[inserted],
            )
            hashes, lengths, slots = (
                np.delete(arr, inserted)
                for arr in (hashes, lengths, slots + 1 & self._mask)
            )

    def lengths(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count stored for each hash, or 0 if the hash is not found."""
        slots = hashes & self._mask
        pending = np.arange(len(hashes))
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self._lengths[probe_slots] != 0)
                & (self._hashes[probe_slots] != hashes[pending])
            ]
            slots[pending] = slots[pending] + 1 & self._mask
        return self._lengths[slots].astype(np.int64)


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    text: str = "text",
    table_entries: int = 250_000,
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each full text, using the given ``tokenizers`` file.

    Special tokens are not added; any that appear literally in a text are counted as the tokenizer encodes
    them. Null and empty texts have a count of 0. Each row is counted independently, including duplicates.

    The broadcast table holds up to ``table_entries`` of the most frequent pre-tokens, estimated from
    frequency summaries of the same size that together cover all texts. This limit only affects which
    tier serves a lookup, never the resulting count.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, PieceEncoder, read_tokenizer(tokenizer)
    )
    length_table = _build_frequent_piece_table(
        docs.select(encode_utf8(text).alias("text")), encoder, table_entries
    )
    broadcast_table = WorkerSingleton.of(docs.sparkSession, length_table)

    def count_batch_tokens(texts: list[bytes]) -> np.ndarray:
        pieces = encoder.value.cut(texts)
        lengths = broadcast_table.value.lengths(_hashes(pieces.distinct))
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = _encoded_lengths(
            encoder.value, pieces.distinct[miss_indices]
        )
        return segment_sums(lengths[pieces.uses], pieces.offsets)

    return docs.withColumn(
        "n_tokens",
        map_texts(count_batch_tokens, "bigint", text, slice_bytes=PIECE_SLICE_BYTES),
    )


def _hashes(pieces: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))


def _encoded_lengths(encoder: PieceEncoder, pieces: np.ndarray) -> np.ndarray:
    packed_ids = encoder.encode_pieces(pa.array(pieces, pa.large_binary()))
    return pc.binary_length(packed_ids).to_numpy() // encoder.id_type.itemsize


def _build_frequent_piece_table(
    texts: DataFrame, encoder: WorkerSingleton[PieceEncoder], capacity: int
) -> LengthTable:
    """Build the lookup table by merging per-task frequency summaries of at most ``capacity`` counters each."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            text_slice
            for batch in batches
            for text_slice in iter_text_slices(batch["text"], PIECE_SLICE_BYTES)
        )
        yield from _build_frequency_summary(
            map(encoder.value.cut, slices), capacity
        ).to_batches()

    def build_entries(piece_batch: list[bytes]) -> pa.StructArray:
        pieces = np.array(piece_batch, object)
        return to_struct_array(
            hash=_hashes(pieces).view(np.int64),
            length=_encoded_lengths(encoder.value, pieces),
        )

    summaries_df = map_text_batches(
        texts, summarize_partition, "piece binary, uses bigint"
    )
    freq_df = pin(
        summaries_df.groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    entry = map_texts(build_entries, "hash bigint, length bigint", "piece").alias(
        "entry"
    )
    entries_df = (
        freq_df.filter(F.col("uses") >= _find_min_frequency(freq_df, capacity))
        .select(entry)
        .select("entry.*")
    )
    valid_entries = entries_df.filter(F.col("length").between(1, 255)).toArrow()
    return LengthTable(
        valid_entries["hash"].to_numpy().view(np.uint64),
        valid_entries["length"].to_numpy(),
    )


def _build_frequency_summary(cuts: Iterable[Pieces], max_counters: int) -> pa.Table:
    """Build a Misra-Gries summary, undercounting each piece by at most total occurrences / ``(max_counters + 1)``."""
    summary = _SUMMARY_SCHEMA.empty_table()
    for pieces in cuts:
        batch_counts = pa.table(
            [pieces.distinct, np.bincount(pieces.uses)], schema=_SUMMARY_SCHEMA
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(batch_counts["piece"]), MAX_CACHED_PIECE_BYTES
        )
        summary = pa.concat_tables([summary, batch_counts.filter(is_cacheable)])
        if len(summary) > 2 * max_counters:
            summary = _reduce_summary(summary, max_counters)
    return _reduce_summary(summary, max_counters)


def _reduce_summary(summary: pa.Table, max_counters: int) -> pa.Table:
    aggregated = summary.group_by("piece", use_threads=False).aggregate(
        [("uses", "sum")]
    )
    counts = aggregated["uses_sum"].to_numpy()
    if len(counts) > max_counters:
        counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
    return pa.table([aggregated["piece"], counts], schema=_SUMMARY_SCHEMA).filter(
        counts > 0
    )


def _find_min_frequency(freq_df: DataFrame, capacity: int) -> int:
    """Return the lowest inclusive frequency threshold that selects at most ``capacity`` pieces."""
    histogram = sorted(freq_df.groupBy("uses").count().collect(), reverse=True)
    running_totals = accumulate(n_pieces for _, n_pieces in histogram)
    return next(
        (
            frequency + 1
            for (frequency, _), total in zip(histogram, running_totals)
            if total > capacity
        ),
        0,
    )
