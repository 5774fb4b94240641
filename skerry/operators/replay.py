"""Exact replay of a log of chunks and end markers, even when it is heavily skewed by user.

Events have ``user_id``, ``seq``, ``received_us``, ``chunk_order`` and ``chunk_data``; a marker is an
event with a null order. A regular user's events form one segment, and the replay is a single shuffle.

A hot user's events are split into consecutive segments that run in parallel. The buffered chunks that
a segment inherits are not known in advance, so they are resolved by fixed-point iteration:

1. For each order, only a segment's last chunk can propagate, and only as far as the next segment
   that resends that order. This range of segments is the chunk's *span*.
2. Replay the segments. A chunk propagates up to the first segment that did not leave it in the
   buffer, or otherwise across its whole span.
3. Replay the segments whose inherited chunks changed, and repeat until none change.

The first segment inherits nothing and is correct immediately, and any other is correct once all its
predecessors are, so the iteration converges to the result of a sequential pass. New chunks quickly
overwrite incorrectly inherited ones, so a few iterations usually suffice. An error can only spread to
higher orders, so the iteration count is bounded by the length of the longest recording, not by the
length of the log. The iterations shuffle no chunk data.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.operators.chunk_buffer import (
    EVENT_COLUMNS,
    SEGMENT_KEY,
    get_event_order_columns,
    replay_segments,
)
from skerry.operators.lookup import Lookup
from skerry.operators.ordering import RANGE_ID, with_range_id
from skerry.operators.relational import union_all
from skerry.session import get_hot_key_threshold
from skerry.workspace import pin

logger = logging.getLogger(__name__)

# Segment numbers count up to 0, so every user's final buffer state is in segment 0.
_LAST_SEGMENT = 0
_INITIAL_ORDER_LIMIT = 4096
_SPAN_KEY = ("user_id", "chunk_order", "origin")


@dataclass(frozen=True)
class ReplayResult:
    """The output of a replay: one recording per marker, plus the unconsumed chunks."""

    played: DataFrame

    def recordings(self) -> DataFrame:
        """Return one row per marker. ``carried_over`` counts its chunks that an earlier marker left buffered."""
        return self.played.filter(is_marker()).select(
            F.col("seq").alias("marker_seq"),
            "user_id",
            "n_chunks",
            F.col("chunk_data").alias("recording"),
            "carried_over",
        )

    def waiting(self) -> DataFrame:
        """Return the chunks still buffered at the end of the log, as events."""
        return self.played.filter(
            ~is_marker() & (F.col("segment") == _LAST_SEGMENT)
        ).select(*EVENT_COLUMNS)

    def pinned(self) -> ReplayResult:
        """Return a materialized result, for callers that need both the recordings and the buffered chunks."""
        return ReplayResult(pin(self.played))


def is_marker() -> Column:
    """Return a predicate that is true for end markers and false for chunks."""
    return F.col("chunk_order").isNull()


def replay(events: DataFrame, time_to_live: timedelta | None = None) -> ReplayResult:
    """Apply the buffer rule to every user's events, which are read more than once and should be stored.

    With ``time_to_live``, events are ordered by time of receipt, and a marker does not take a chunk
    that has waited longer than that.
    """
    rows_per_segment = get_hot_key_threshold(events.sparkSession)
    hot_users = Lookup(
        events.groupBy("user_id").count().filter(F.col("count") > rows_per_segment),
        ["user_id"],
    )
    if not hot_users.row_count:
        return ReplayResult(
            replay_segments(_assign_single_segment(events), time_to_live)
        )

    num_segments = math.ceil(
        hot_users.table.agg(F.sum("count")).first()[0] / rows_per_segment
    )
    logger.info(
        "cutting the events of %d busy users into %d segments",
        hot_users.row_count,
        num_segments,
    )
    hot_events = _split_into_segments(
        hot_users.join(events, "left_semi"), num_segments, time_to_live
    )

    # Higher orders never affect lower ones, so chunks beyond the longest recording stay buffered and
    # need no propagation. That length is unknown, so raise the order limit until no marker reaches it.
    order_limit = min(_INITIAL_ORDER_LIMIT, rows_per_segment)
    spans, limit_reached = _resolve_spans(
        hot_events.filter(_is_within_order_limit(order_limit)),
        None,
        order_limit,
        time_to_live,
    )
    while limit_reached:
        order_limit *= 8
        spans, limit_reached = _resolve_spans(
            hot_events.filter(_is_within_order_limit(order_limit)),
            spans,
            order_limit,
            time_to_live,
        )

    regular_events = _assign_single_segment(hot_users.join(events, "left_anti"))
    replayed = replay_segments(
        union_all(
            [
                regular_events,
                hot_events.filter(_is_within_order_limit(order_limit)),
                _get_inherited_events(spans),
            ]
        ),
        time_to_live,
    )
    over_limit_chunks = _get_latest_events(
        hot_events.filter(~_is_within_order_limit(order_limit)),
        ["user_id", "chunk_order"],
        time_to_live,
    )
    buffered = over_limit_chunks.withColumn("segment", F.lit(_LAST_SEGMENT))
    return ReplayResult(replayed.unionByName(buffered, allowMissingColumns=True))


def _is_within_order_limit(order_limit: int) -> Column:
    return is_marker() | (F.col("chunk_order") < order_limit)


def _assign_segment(
    events: DataFrame, segment: Column, inherited: bool = False
) -> DataFrame:
    return events.select(
        *EVENT_COLUMNS, segment.alias("segment"), F.lit(inherited).alias("inherited")
    )


def _assign_single_segment(events: DataFrame) -> DataFrame:
    return _assign_segment(events, F.lit(_LAST_SEGMENT))


def _split_into_segments(
    events: DataFrame, num_segments: int, time_to_live: timedelta | None
) -> DataFrame:
    partitioned = with_range_id(
        events, ["user_id", *get_event_order_columns(time_to_live)], num_segments
    )
    last_range_ids = Lookup(
        partitioned.groupBy("user_id").agg(F.max(RANGE_ID).alias("last_slice")),
        ["user_id"],
    )
    return _assign_segment(
        last_range_ids.join(partitioned), F.col(RANGE_ID) - F.col("last_slice")
    )


def _get_latest_events(
    events: DataFrame, keys: list[str], time_to_live: timedelta | None
) -> DataFrame:
    latest = F.max_by(
        F.struct("seq", "received_us", "chunk_data"),
        F.struct(*get_event_order_columns(time_to_live)),
    )
    return events.groupBy(*keys).agg(latest.alias("event")).select(*keys, "event.*")


def _init_spans(events: DataFrame, time_to_live: timedelta | None) -> DataFrame:
    """Create an unpropagated span for each segment's last marker and its last chunk of each order."""
    latest = _get_latest_events(
        events.withColumnRenamed("segment", "origin"), list(_SPAN_KEY), time_to_live
    )
    next_origin = F.lead("origin", 1, _LAST_SEGMENT).over(
        Window.partitionBy("user_id", "chunk_order").orderBy("origin")
    )
    return latest.withColumns({"span_end": next_origin, "handed_to": F.col("origin")})


def _explode_spans(spans: DataFrame) -> DataFrame:
    """Return one row for each segment that an event currently reaches, including its origin."""
    return spans.withColumn("segment", F.explode(F.sequence("origin", "handed_to")))


def _get_inherited_events(spans: DataFrame) -> DataFrame:
    return _assign_segment(
        _explode_spans(spans).filter(F.col("segment") > F.col("origin")),
        F.col("segment"),
        inherited=True,
    )


def _resolve_spans(
    hot_events: DataFrame,
    resolved_spans: DataFrame | None,
    order_limit: int,
    time_to_live: timedelta | None,
) -> tuple[DataFrame, bool]:
    """Iterate to convergence, returning the spans and whether any recording reaches ``order_limit``.

    ``resolved_spans`` from a lower limit remain valid, so only the new orders need further iterations.
    """

    def compute_buffer_state(events: DataFrame) -> DataFrame:
        replayed = replay_segments(
            events.withColumn("chunk_data", F.lit("")), time_to_live
        )
        return replayed.filter(
            ~is_marker() | (F.col("n_chunks") >= order_limit)
        ).select(*SEGMENT_KEY, "chunk_order", "seq")

    spans = _init_spans(hot_events, time_to_live)
    if resolved_spans is not None:
        spans = spans.join(resolved_spans, ["user_id", "seq"], "left_anti").unionByName(
            resolved_spans.select(*spans.columns)
        )
    spans = pin(spans)
    buffer_state = pin(
        compute_buffer_state(hot_events.unionByName(_get_inherited_events(spans)))
    )
    while True:
        spans = pin(_propagate_spans(spans, buffer_state))
        stale_segments = Lookup(_find_affected_segments(spans), SEGMENT_KEY)
        if not stale_segments.row_count:
            return spans, not buffer_state.filter(is_marker()).isEmpty()
        logger.info(
            "playing %d segments again with a changed inheritance",
            stale_segments.row_count,
        )
        updated_state = compute_buffer_state(
            stale_segments.join(
                hot_events.unionByName(_get_inherited_events(spans)), "left_semi"
            )
        )
        buffer_state = pin(
            stale_segments.join(buffer_state, "left_anti").unionByName(updated_state)
        )


def _propagate_spans(spans: DataFrame, buffer_state: DataFrame) -> DataFrame:
    """Update ``handed_to`` from each segment's final buffer, saving the previous value as ``was_handed_to``."""
    removed = _explode_spans(spans.filter(~is_marker())).join(
        buffer_state, [*SEGMENT_KEY, "chunk_order", "seq"], "left_anti"
    )
    first_removals = removed.groupBy(*_SPAN_KEY).agg(F.min("segment").alias("gone_in"))
    updates = {
        "was_handed_to": F.col("handed_to"),
        "handed_to": F.coalesce("gone_in", "span_end"),
    }
    return (
        spans.join(first_removals, list(_SPAN_KEY), "left")
        .withColumns(updates)
        .drop("gone_in")
    )


def _find_affected_segments(spans: DataFrame) -> DataFrame:
    end_cols = ("handed_to", "was_handed_to")
    changed = (
        spans.filter(F.col("handed_to") != F.col("was_handed_to"))
        .select("user_id", *end_cols)
        .distinct()
    )
    segment_range = F.sequence(F.least(*end_cols) + 1, F.greatest(*end_cols))
    return changed.select(
        "user_id", F.explode(segment_range).alias("segment")
    ).distinct()
