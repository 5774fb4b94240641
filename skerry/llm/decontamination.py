"""Detect and remove documents that contain exact or near-exact matches of benchmark text.

The benchmark is measured first, then broadcast in size-bounded blocks, so the search never shuffles the
documents. See ``passage_search`` for candidate filtering and alignment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.llm.passage_search import Match, MatchSettings, PassageIndex
from skerry.llm.tables import with_lookup_column
from skerry.llm.tasks import (
    WorkerSingleton,
    to_list_array,
    map_texts,
    to_struct_array,
    encode_utf8,
)
from skerry.operators.ordering import with_exclusive_running_sum
from skerry.operators.relational import union_all, unique_column_name
from skerry.workspace import pin


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    text_col: str = "text",
    output_col: str = "matches",
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """Add ``output_col`` with each document's matches against ``benchmark`` (columns ``item_id`` and ``text``).

    The column is a sorted array of structs with ``item_id``, ``start`` and ``end`` (0-based code point
    offsets, end exclusive) and ``edits``. Matching ignores case, punctuation and whitespace. Null and empty
    texts on either side never match. Duplicate benchmark rows count once, distinct items with the same text
    are all reported, and a null ``item_id`` is preserved. Each document is matched on its full text alone.

    Scans the documents once per ``block_bytes`` of benchmark text.
    """
    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    if not earlier_blocks:
        return docs.withColumn(
            output_col, F.sort_array(_find_matches(last_block, text_col, settings))
        )
    digest = F.sha2(encode_utf8(text_col), 256)
    prior_matches_col = unique_column_name("known", docs)
    block_matches = [
        pin(
            docs.select(
                digest.alias("digest"),
                F.explode(_find_matches(block, text_col, settings)).alias("match"),
            ).distinct()
        )
        for block in earlier_blocks
    ]
    joined = with_lookup_column(
        docs,
        prior_matches_col,
        digest,
        union_all(block_matches).groupBy("digest").agg(F.collect_list("match")),
    )
    all_matches = F.flatten(
        F.array_compact(
            F.array(prior_matches_col, _find_matches(last_block, text_col, settings))
        )
    )
    return joined.withColumn(output_col, F.sort_array(all_matches)).drop(
        prior_matches_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which ``with_benchmark_matches`` finds a match. Rows with null or empty text are kept."""
    matches_col = unique_column_name("matches", docs)
    return (
        with_benchmark_matches(docs, benchmark, settings, text_col, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the distinct items into blocks, each exceeding ``block_bytes`` by at most its last item."""
    items = benchmark.select("item_id", encode_utf8("text").alias("text"))
    item_bytes = F.length("text") + 1
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        return [items.distinct()]
    with_offsets = with_exclusive_running_sum(
        items.distinct(), "before", item_bytes, ["item_id", "text"]
    )
    with_offsets = pin(
        with_offsets.withColumn("block", F.floor(F.col("before") / block_bytes))
    )
    return [
        with_offsets.filter(F.col("block") == block_id)
        for (block_id,) in with_offsets.select("block").distinct().collect()
    ]


def _find_matches(block: DataFrame, text_col: str, settings: MatchSettings) -> Column:
    items = block.select("item_id", "text").toArrow()
    index = WorkerSingleton(
        block.sparkSession, PassageIndex, items["text"].to_pylist(), settings
    )
    item_ids = WorkerSingleton.of(block.sparkSession, items["item_id"].combine_chunks())

    def search_batch(texts: list[bytes]) -> pa.ListArray:
        row_indices, item_indices, start, end, edits = (
            np.array(index.value.search(texts), np.int32)
            .reshape(-1, len(Match._fields))
            .T
        )
        matches = to_struct_array(
            item_id=item_ids.value.take(item_indices), start=start, end=end, edits=edits
        )
        return to_list_array(row_indices, matches, len(texts))

    id_type = block.schema["item_id"].dataType.simpleString()
    return map_texts(
        search_batch,
        f"array<struct<item_id {id_type}, start int, end int, edits int>>",
        text_col,
    )
