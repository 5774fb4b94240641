"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle.

The bits are split into ``m`` partitions, each with a threshold of at least -1, and the thresholds sum to
``distance - m + 1``. Any two fingerprints within the distance then meet the threshold in at least one
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Correlated bits are grouped into
the same partition, and thresholds are chosen per fingerprint by dynamic programming on estimated
candidate counts. Sparse partitions are therefore probed with a larger radius, and dense ones are skipped.

Fingerprints in a dense cluster of near-duplicates have no cheap thresholds and use meet-in-the-middle search:
each enumerates the values within half the distance, so the work is linear in the cluster size
rather than quadratic. Estimates only affect the search strategy; a bad estimate never loses a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.llm.arrays import split_by_weight, concat_ranges
from skerry.llm.components import compute_star_edges
from skerry.llm.tasks import WorkerSingleton, rebatch_by_key

FINGERPRINT_BITS = 64

# Shuffling and sorting one probe costs about as much as verifying this many candidates.
_PROBE_COST = 8
_MAX_HISTOGRAM_BUCKETS = 2**18
_ROWS_PER_BLOCK = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_near_duplicate_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``distance`` bits.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column and is scanned three times. Each
    task reduces its verified candidates to a spanning forest before emitting them.
    """
    count, correlations = _compute_bit_correlations(fingerprints)
    partitions = group_bits(correlations, choose_partition_count(count, distance))
    histogram = _find_frequent_buckets(fingerprints, partitions, count)
    planner = WorkerSingleton(
        fingerprints.sparkSession, ProbePlanner, partitions, histogram, count, distance
    )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from planner.value.entries(
                batch["fingerprint"].to_numpy().view(np.uint64)
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "bucket", _ROWS_PER_BLOCK):
            yield from _verify_candidate_pairs(
                *(column.to_numpy() for column in block.columns), distance
            )

    schema = "bucket bigint, fingerprint bigint, stored boolean, probing boolean"
    entries = fingerprints.select("fingerprint").mapInArrow(generate_entries, schema)
    # Sort on all columns so a retried task emits the same forest, consistent with any output already fetched.
    by_bucket = entries.repartition("bucket").sortWithinPartitions(*entries.columns)
    return by_bucket.mapInArrow(verify_candidates, "one bigint, other bigint")


def choose_partition_count(count: int, distance: int) -> int:
    """Return the cheapest partition count for uniform fingerprints. Larger corpora get fewer, wider partitions."""

    def estimate_cost(parts: int) -> float:
        probes = sum(
            _hamming_ball_size(FINGERPRINT_BITS // parts, (distance - part) // parts)
            for part in range(parts)
        )
        return parts * _PROBE_COST + probes * (
            _PROBE_COST + count / 2 ** (FINGERPRINT_BITS // parts)
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(correlations: np.ndarray, num_parts: int) -> list[list[int]]:
    """Group bits into partitions of nearly equal width, greedily adding the most correlated bit to each."""
    abs_corr = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining_parts in range(num_parts, 0, -1):
        width = len(unassigned) // remaining_parts
        selected = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, selected)].sum(axis=1).argmax()
                )
            )
        partitions.append(sorted(selected))
    return partitions


def allocate_thresholds(
    costs: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's optimal thresholds and their total cost, given ``costs[partition, threshold + 1, query]``."""
    num_parts, num_choices, num_queries = costs.shape
    min_costs = np.full((distance + 2, num_queries), np.inf)
    min_costs[0] = 0
    backpointers = []
    for part in range(num_parts):
        candidate_costs = np.full((num_choices, *min_costs.shape), np.inf)
        for allocation in range(min(num_choices, len(min_costs))):
            candidate_costs[allocation, allocation:] = (
                min_costs[: len(min_costs) - allocation] + costs[part, allocation]
            )
        min_costs = candidate_costs.min(axis=0)
        backpointers.append(candidate_costs.argmin(axis=0))
    allocations = np.empty((num_parts, num_queries), np.int64)
    remaining = np.full(num_queries, distance + 1)
    for part in reversed(range(num_parts)):
        allocations[part] = backpointers[part][remaining, np.arange(num_queries)]
        remaining -= allocations[part]
    return allocations - 1, min_costs[-1]


class ProbePlanner:
    """Determines which buckets each fingerprint is stored in and which it probes.

    Bucket sizes come from ``histogram``; buckets not listed there are assumed to be of average size.
    """

    def __init__(
        self,
        partitions: list[list[int]],
        histogram: pa.Table,
        count: int,
        distance: int,
    ) -> None:
        self._distance = distance
        self._halves = (distance // 2, distance - distance // 2)
        self._crowd_cost = _PROBE_COST * sum(
            _hamming_ball_size(FINGERPRINT_BITS, radius) for radius in self._halves
        )
        self._masks = [np.uint64(_mask(bits)) for bits in partitions]
        self._averages = [count / 2 ** len(bits) for bits in partitions]
        self._radii = range(min(distance, distance // len(partitions) + 1) + 1)
        self._shells = [
            [
                _bit_flip_masks(bits, radius)
                for radius in self._radii
                if self._affordable(_hamming_ball_size(len(bits), radius))
            ]
            for bits in partitions
        ]
        parts, keys, sizes = (
            column.to_numpy() for column in histogram.sort_by("key").columns
        )
        self._common = [
            (keys[parts == part], sizes[parts == part])
            for part in range(len(partitions))
        ]

    def thresholds(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-partition thresholds and a mask of fingerprints in dense clusters, which probe no partition."""
        costs = np.full(
            (len(self._masks), len(self._radii) + 1, len(fingerprints)), np.inf
        )
        costs[:, 0] = 0
        for part, mask in enumerate(self._masks):
            for radius, flips in enumerate(self._shells[part]):
                candidates = self._sizes(
                    part, (fingerprints & mask)[:, None] ^ flips
                ).sum(axis=1)
                costs[part, radius + 1] = (
                    costs[part, radius] + candidates + _PROBE_COST * len(flips)
                )
        thresholds, cost = allocate_thresholds(costs, self._distance)
        is_dense = cost > self._crowd_cost
        return np.where(is_dense, -1, thresholds), is_dense

    def entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches of (bucket, fingerprint) rows, each flagged as stored, probing or both."""
        max_flips = max(len(flips) for shells in self._shells for flips in shells)
        for batch in _split(fingerprints, max_flips):
            thresholds, is_dense = self.thresholds(batch)
            for part, mask in enumerate(self._masks):
                # Skip oversized buckets: any fingerprint that would probe one uses meet-in-the-middle search instead.
                probed = self._sizes(part, batch & mask) <= self._crowd_cost
                yield _entries(
                    part,
                    mask,
                    batch[probed],
                    self._shells[part][0],
                    True,
                    thresholds[part, probed] >= 0,
                )
                for radius, flips in enumerate(self._shells[part][1:], 1):
                    yield _entries(
                        part,
                        mask,
                        batch[thresholds[part] >= radius],
                        flips,
                        False,
                        True,
                    )
            if is_dense.any():
                yield from self._halfway_entries(batch[is_dense])

    def _halfway_entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        for radius in range(self._halves[1] + 1):
            flips = _bit_flip_masks(range(FINGERPRINT_BITS), radius)
            for batch in _split(fingerprints, len(flips)):
                yield _entries(
                    len(self._masks),
                    ~np.uint64(0),
                    batch,
                    flips,
                    radius <= self._halves[0],
                    True,
                )

    def _affordable(self, num_probes: int) -> bool:
        return _PROBE_COST * num_probes <= self._crowd_cost

    def _sizes(self, part: int, keys: np.ndarray) -> np.ndarray:
        frequent_keys, sizes = self._common[part]
        if not len(frequent_keys):
            return np.full(keys.shape, self._averages[part])
        positions = np.searchsorted(frequent_keys, keys.view(np.int64)).clip(
            max=len(frequent_keys) - 1
        )
        return np.where(
            frequent_keys[positions] == keys.view(np.int64),
            sizes[positions],
            self._averages[part],
        )


def _mask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, flipped) for flipped in range(radius + 1))


def _bit_flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return all XOR masks that flip exactly ``radius`` of the given bits."""
    return np.array(
        [_mask(flipped) for flipped in combinations(bits, radius)], np.uint64
    )


def _split(fingerprints: np.ndarray, rows_per_fingerprint: int) -> Iterator[np.ndarray]:
    batch_size = max(1, _ROWS_PER_BLOCK // rows_per_fingerprint)
    return (
        fingerprints[start : start + batch_size]
        for start in range(0, len(fingerprints), batch_size)
    )


def _entries(
    part: int,
    mask: np.uint64,
    fingerprints: np.ndarray,
    flips: np.ndarray,
    stored: bool,
    probing: bool | np.ndarray,
) -> pa.RecordBatch:
    buckets = (
        ((fingerprints & mask)[:, None] ^ flips) * _HASH_MULTIPLIER + np.uint64(part)
    ).ravel()
    repeated = np.repeat(fingerprints, len(flips))
    flags = {
        "stored": np.full(len(buckets), stored),
        "probing": np.full(len(buckets), probing),
    }
    return pa.record_batch(
        {
            "bucket": buckets.view(np.int64),
            "fingerprint": repeated.view(np.int64),
            **flags,
        }
    )


def _verify_candidate_pairs(
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    stored: np.ndarray,
    probing: np.ndarray,
    distance: int,
) -> Iterator[pa.RecordBatch]:
    queries = fingerprints[probing]
    indexed = fingerprints[stored]
    starts, ends = (
        np.searchsorted(buckets[stored], buckets[probing], side)
        for side in ("left", "right")
    )
    sizes = ends - starts
    for block in split_by_weight(sizes, 4 * _ROWS_PER_BLOCK):
        left = np.repeat(queries[block], sizes[block])
        right = indexed[concat_ranges(starts[block], sizes[block])]
        is_match = (np.bitwise_count((left ^ right).view(np.uint64)) <= distance) & (
            left != right
        )
        yield pa.record_batch(
            list(compute_star_edges(left[is_match], right[is_match])), ["one", "other"]
        )


def _compute_bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the pairwise bit correlation matrix."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1), np.int64)
        for batch in batches:
            bits = np.unpackbits(
                batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8),
                bitorder="little",
            )
            # Append an always-set bit to count the rows.
            by_bit = np.packbits(
                np.vstack(
                    [
                        bits.reshape(-1, FINGERPRINT_BITS).T,
                        np.ones(len(batch), np.uint8),
                    ]
                ),
                axis=1,
            )
            pair_counts += np.bitwise_count(by_bit[:, None] & by_bit).sum(
                axis=2, dtype=np.int64
            )
        yield pa.record_batch(
            {"bit": np.arange(FINGERPRINT_BITS + 1), "both": pair_counts.tolist()}
        )

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_pairs, "bit bigint, both array<bigint>"
    )
    sums = F.expr(
        f"array({', '.join(f'sum(both[{bit}])' for bit in range(FINGERPRINT_BITS + 1))})"
    )
    pair_counts = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    for bit, totals in partial_counts.groupBy("bit").agg(sums).collect():
        pair_counts[bit] = totals
    count = pair_counts[FINGERPRINT_BITS, FINGERPRINT_BITS]
    joint_probs = pair_counts[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(min=1e-12))
    return int(count), covariance / np.outer(stddev, stddev)


def _find_frequent_buckets(
    fingerprints: DataFrame, partitions: list[list[int]], count: int
) -> pa.Table:
    """Return a bounded histogram of the largest buckets, including only those well above the average size."""
    masks = (
        np.array([_mask(bits) for bits in partitions], np.uint64)
        .view(np.int64)
        .tolist()
    )
    keys = F.posexplode(
        F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    ).alias("part", "key")
    size_threshold = _PROBE_COST + 4 * count / 2 ** min(map(len, partitions))
    sizes = (
        fingerprints.select(keys)
        .groupBy("part", "key")
        .count()
        .filter(F.col("count") > size_threshold)
    )
    return (
        sizes.orderBy(F.desc("count"), "part", "key")
        .limit(_MAX_HISTOGRAM_BUCKETS)
        .toArrow()
    )
