"""NumPy helpers for flattened ragged arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence, Sized

import numpy as np


def compute_offsets(items: Sequence[Sized]) -> np.ndarray:
    """Return each item's start offset after concatenation, followed by the total length."""
    return np.concatenate(
        [[0], np.cumsum(np.fromiter(map(len, items), np.int64, len(items)))]
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total weight below ``limit`` excluding its first item."""
    starts = find_run_starts(np.cumsum(weights, dtype=np.int64) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def sum_counts_by_key(
    count_batches: Iterable[np.ndarray], max_keys: int
) -> Iterator[np.ndarray]:
    """Sum counts by key in bounded memory, flushing a partial aggregate whenever it exceeds ``max_keys`` keys.

    Each batch has distinct, ascending keys in its first row and counts in the rest. It may be modified in place.
    """
    acc = np.empty((0, 0))
    for batch in count_batches:
        acc = _merge_counts(acc, batch) if acc.size else batch
        if acc.shape[1] > max_keys:
            yield acc
            acc = np.empty((0, 0))
    if acc.size:
        yield acc


def _merge_counts(acc: np.ndarray, batch: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(acc[0], batch[0])
    key_exists = acc[0].take(indices, mode="clip") == batch[0]
    acc[1:, indices[key_exists]] += batch[1:, key_exists]
    return np.insert(acc, indices[~key_exists], batch[:, ~key_exists], axis=1)
