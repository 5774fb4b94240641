"""Cluster exact and near duplicates with MinHash, so that corpus statistics can count each cluster once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.llm.arrays import compute_offsets
from skerry.llm.tasks import map_texts
from skerry.operators.lookup import Lookup
from skerry.workspace import pin

TextPredicate = Callable[[list[bytes]], np.ndarray]

_PADDING = b"\xff" * 16
# Odd constants with well-mixed bits: one per MinHash function.
_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B97F4A7C15], [0xBF58476D1CE4E5B9], [0x94D049BB133111EB]], np.uint64
)


def compute_minhashes(texts: list[bytes]) -> np.ndarray:
    """Return ``(3, len(texts))`` MinHashes over the 16-byte shingles at each text's start and at every space."""
    buffer = _PADDING.join([*texts, b""])
    text_offsets = compute_offsets(texts)[:-1] + len(_PADDING) * np.arange(len(texts))
    is_shingle_start = np.frombuffer(buffer, np.uint8) == ord(" ")
    is_shingle_start[text_offsets] = True
    shingle_offsets = np.flatnonzero(is_shingle_start)
    uint64_view = np.ndarray(len(buffer) - 7, ">u8", buffer, strides=(1,))
    hashes = uint64_view[shingle_offsets] * _HASH_MULTIPLIERS
    hashes = (
        hashes ^ hashes >> 32 ^ uint64_view[shingle_offsets + 8]
    ) * _HASH_MULTIPLIERS
    return np.minimum.reduceat(
        hashes, np.searchsorted(shingle_offsets, text_offsets), axis=1
    )


def compute_cluster_ids(texts: list[bytes]) -> np.ndarray:
    """Return a cluster ID per text. Exact duplicates always share an ID, and near duplicates usually do."""
    return np.bitwise_xor.reduce(compute_minhashes(texts)).view(np.int64)


def find_redundant_members(docs: DataFrame, is_eligible: TextPredicate) -> DataFrame:
    """Return every ``member`` with an eligible ``text``, except the minimum per cluster and ``language``.

    A cluster's representative depends only on its own rows, so other documents cannot affect the choice.
    """
    cluster_id = map_texts(
        lambda texts: pa.array(compute_cluster_ids(texts), mask=~is_eligible(texts)),
        "bigint",
        "text",
    )
    members = pin(
        docs.select("language", "member", cluster_id.alias("family")).filter(
            "family IS NOT NULL"
        )
    )
    clusters = members.groupBy("language", "family").agg(
        F.min("member").alias("least"), F.max("member").alias("most")
    )
    duplicate_clusters = Lookup(
        clusters.filter("least < most").drop("most"), ["language", "family"]
    )
    return (
        duplicate_clusters.join(members)
        .filter("member > least")
        .select("member")
        .distinct()
    )
