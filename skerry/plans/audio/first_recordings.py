"""Assemble each user's first recording and find the chunks it leaves unused.

Unlike a full replay, a first marker has no prior state, so aggregations and joins are enough. No
step sorts one user's chunks in a single task, except to assemble the recording itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.text import ordered_concat
from skerry.operators.lookup import Lookup
from skerry.operators.replay import is_marker

_CHUNK_KEY = ("user_id", "chunk_order")


def get_latest_chunks(events: DataFrame) -> DataFrame:
    """Deduplicate to the latest chunk per user and order, with the number of ``copies`` sent."""
    return (
        events.filter(~is_marker())
        .groupBy(*_CHUNK_KEY)
        .agg(
            F.max("seq").alias("seq"),
            F.max_by("chunk_data", "seq").alias("chunk_data"),
            F.count("*").alias("copies"),
        )
    )


def assemble_first_recordings(events: DataFrame) -> DataFrame:
    """Concatenate the chunks before each user's first marker, from order 0 up to the first gap."""
    markers = _build_first_marker_lookup(events)
    chunks = get_latest_chunks(
        markers.join(events).filter(_is_before_marker() & _is_before_gap())
    )
    recordings = chunks.groupBy("user_id").agg(
        ordered_concat(F.col("chunk_order"), F.col("chunk_data")).alias("recording")
    )
    return markers.table.join(recordings, "user_id", "left").fillna({"recording": ""})


def find_unused_chunks(events: DataFrame) -> DataFrame:
    """Return the latest chunks that are not part of a first recording.

    ``reason`` is ``no_marker``, ``after_marker`` or ``after_gap``.
    """
    reason = (
        F.when(F.col("marker_seq").isNull(), "no_marker")
        .when(~_is_before_marker(), "after_marker")
        .when(~_is_before_gap(), "after_gap")
    )
    joined = _build_first_marker_lookup(events).join(
        get_latest_chunks(events).select(*_CHUNK_KEY, "seq"), "left"
    )
    return joined.select(*_CHUNK_KEY, "seq", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def _is_before_marker() -> Column:
    return F.col("seq") < F.col("marker_seq")


def _is_before_gap() -> Column:
    return F.col("chunk_order") < F.col("n_chunks")


def _build_first_marker_lookup(events: DataFrame) -> Lookup:
    """Build a lookup of each user's first ``marker_seq`` and ``n_chunks``, the lowest order missing before it.

    A gap can only start at 0 or directly after a chunk, so generate those candidates and exclude any sent.
    """
    markers = Lookup(
        events.filter(is_marker())
        .groupBy("user_id")
        .agg(F.min("seq").alias("marker_seq")),
        ["user_id"],
    )
    preceding_chunks = markers.join(
        events.filter(~is_marker()).select(*_CHUNK_KEY, "seq")
    ).filter(_is_before_marker())
    current_and_next = F.stack(
        F.lit(2), "chunk_order", F.lit(True), F.col("chunk_order") + 1, F.lit(False)
    )
    candidates = preceding_chunks.select(
        "user_id", "marker_seq", current_and_next.alias("chunk_order", "sent")
    ).unionByName(
        markers.table.withColumns({"chunk_order": F.lit(0), "sent": F.lit(False)})
    )
    gaps = (
        candidates.groupBy(*_CHUNK_KEY, "marker_seq")
        .agg(F.bool_or("sent").alias("sent"))
        .filter(~F.col("sent"))
    )
    return Lookup(
        gaps.groupBy("user_id", "marker_seq").agg(
            F.min("chunk_order").alias("n_chunks")
        ),
        ["user_id"],
    )
