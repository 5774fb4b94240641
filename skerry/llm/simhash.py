"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group of
exact duplicates contributes only one row to it. The joins that map group labels back to rows are salted.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.llm.components import connected_components
from skerry.llm.pigeonhole import FINGERPRINT_BITS, find_near_duplicate_edges
from skerry.llm.tables import row_identity, with_lookup_column, anti_join_keys
from skerry.llm.tasks import map_texts
from skerry.operators.lookup import salted_join
from skerry.operators.relational import unique_column_name
from skerry.workspace import pin

_SEED = 42
_MAX_HAMMING_DISTANCE = 8


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Only A-Z is lowercased. A text shorter than ``shingle_words`` is one shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, FINGERPRINT_BITS)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, hex ``fingerprint``, ``component_id`` and ``group_size``.

    Fingerprints share an edge if their Hamming distance is at most ``max_distance``, and each connected
    component is a group. Its ``component_id`` is its smallest key, which is null only if all its keys are.
    Null, empty and blank texts have fingerprint 0 and are matched like any other. Grouping depends only on
    the text, so rows with duplicate keys each get their own result.
    """
    rows = _assign_groups(docs, max_distance, shingle_words, key, text)
    groups = rows.groupBy("group").agg(
        F.min("row.key").alias("smallest"), F.count("*").alias("size")
    )
    return salted_join(rows, groups.filter("size > 1"), ["group"], "left").select(
        F.col("row.key").alias(key),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("smallest", "row.key").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only the row with the smallest key, unchanged, from each ``find_near_duplicate_groups`` group.

    Null keys sort last and ties are broken by the text hash. If rows match on both, exactly one is kept.
    """
    rows = _assign_groups(docs, max_distance, shingle_words, key, text)
    canonical_row = F.min(F.struct(F.isnull("row.key"), "row"))["row"]
    groups = rows.groupBy("group").agg(
        canonical_row.alias("first"), F.count("*").alias("size")
    )
    members = pin(
        salted_join(rows, groups.filter("size > 1"), ["group"], "inner").select(
            "row", "first"
        )
    )
    tied_ids = pin(
        members.filter("row = first")
        .groupBy("row")
        .count()
        .filter("count > 1")
        .select("row")
    )

    row_id = row_identity(key, text)
    tie_col = unique_column_name("tie", docs)
    deduplicated = anti_join_keys(
        docs, row_id, members.filter("row != first").select("row").union(tied_ids)
    )
    if not tied_ids.count():
        return deduplicated
    flagged = with_lookup_column(
        docs, tie_col, row_id, tied_ids.select("row", F.col("row").alias(tie_col))
    )
    return deduplicated.union(
        flagged.filter(F.col(tie_col).isNotNull())
        .dropDuplicates([tie_col])
        .drop(tie_col)
    )


def _assign_groups(
    docs: DataFrame, max_distance: int, shingle_words: int, key: str, text: str
) -> DataFrame:
    """Return each ``row`` with its ``fingerprint`` and its ``group``, labelled by the group's smallest fingerprint."""
    if not (0 <= max_distance <= _MAX_HAMMING_DISTANCE and shingle_words >= 1):
        raise ValueError(
            f"max_distance must be from 0 to {_MAX_HAMMING_DISTANCE}, and shingle_words at least 1"
        )
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    fingerprints = map_texts(lambda texts: list(map(hash_text, texts)), "bigint", text)
    rows = pin(
        docs.select(
            row_identity(key, text).alias("row"), fingerprints.alias("fingerprint")
        )
    )
    edges = find_near_duplicate_edges(
        pin(rows.select("fingerprint").distinct()), max_distance
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = salted_join(rows, roots, ["fingerprint"], "left")
    return pin(
        with_roots.select(
            "row", "fingerprint", F.coalesce("root", "fingerprint").alias("group")
        )
    )
