"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys, given as distinct 64-bit hashes, are grouped into small buckets. Each bucket stores a pilot: a value
that is mixed into its keys' hashes to map them to collision-free slots. The ``n`` keys map one-to-one
to slots 0 through ``n - 1``, and each lookup reads a single pilot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

PILOT_DTYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2
# The increment and the multipliers of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets (one pilot each) for ``num_keys`` keys."""
    return num_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each key."""
    return (hashes % np.uint64(bucket_count(num_keys))).astype(np.int64)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. A negative pilot directly encodes a single-key bucket's slot."""
    mixed = hashes + pilots.astype(np.uint64) * _STEP
    mixed = (mixed ^ mixed >> 30) * _FIRST_FACTOR
    mixed = (mixed ^ mixed >> 27) * _SECOND_FACTOR
    return np.where(
        pilots < 0,
        ~pilots,
        ((mixed ^ mixed >> 31) % np.uint64(num_keys)).astype(np.int64),
    )


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for every bucket, placing the largest buckets first while most slots are still free."""
    num_keys = len(hashes)
    if len(np.unique(hashes)) < num_keys:
        raise ValueError("two keys have the same hash")
    buckets = compute_buckets(hashes, num_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    by_bucket = hashes[np.argsort(buckets, kind="stable")]
    starts = np.cumsum(bucket_sizes) - bucket_sizes
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        for pilot in count():
            if not len(pending):
                break
            slots = compute_slots(
                by_bucket[starts[pending, None] + np.arange(size)],
                np.array([pilot]),
                num_keys,
            )
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            first_indices = np.unique(slots[candidates], return_index=True)[1]
            placed = candidates[
                np.bincount(first_indices // size, minlength=len(candidates)) == size
            ]
            pilots[pending[placed]], occupied[slots[placed]] = pilot, True
            pending = np.delete(pending, placed)
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
