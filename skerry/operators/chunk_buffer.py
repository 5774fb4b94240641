"""Buffer and reassemble numbered chunks, one bounded segment of a user's messages at a time.

An incoming chunk replaces any buffered chunk with the same ``chunk_order``. An end marker consumes chunks
0, 1, 2 and so on up to the first gap; the rest stay buffered. Each marker's result depends on what all
earlier markers consumed, which window functions cannot express, so this step runs on Arrow batches.
Matching uses integer arrays vectorized across markers, and payloads are never converted to Python objects.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skerry.operators.arrow_rows import register_pickle_by_value

register_pickle_by_value(__name__)

EVENT_SCHEMA = "user_id string, seq bigint, received_us bigint, chunk_order bigint, chunk_data string"
EVENT_COLUMNS = ("user_id", "seq", "received_us", "chunk_order", "chunk_data")
SEGMENT_KEY = ("user_id", "segment")

_REPLAY_SCHEMA = f"segment int, {EVENT_SCHEMA}, n_chunks bigint, carried_over bigint"
_LOOKUP_BATCH_SIZE = 1024
_UNTAKEN, _EXPIRED = -1, -2


def get_event_order_columns(time_to_live: timedelta | None) -> list[str]:
    """Return the sort columns for a user's events. TTL expiry requires non-decreasing timestamps."""
    return ["seq"] if time_to_live is None else ["received_us", "seq"]


def replay_segments(events_df: DataFrame, time_to_live: timedelta | None) -> DataFrame:
    """Replay each segment, starting from an empty buffer.

    ``events_df`` has the event columns plus ``segment`` and ``inherited``. Inherited chunks restore the
    buffer state; inherited markers only determine which chunks count as carried over. Returns one row
    per non-inherited marker, with its recording in ``chunk_data``, and one per chunk still buffered.
    """
    ttl_us = (
        math.inf if time_to_live is None else time_to_live // timedelta(microseconds=1)
    )
    partitioned_df = events_df.select(
        "segment", *EVENT_COLUMNS, "inherited"
    ).repartition(*SEGMENT_KEY)
    partitioned_df = partitioned_df.sortWithinPartitions(
        *SEGMENT_KEY, *get_event_order_columns(time_to_live)
    )
    return partitioned_df.mapInArrow(
        lambda batches: replay_batches(batches, ttl_us), _REPLAY_SCHEMA
    )


def replay_batches(
    batches: Iterator[pa.RecordBatch], ttl_us: float
) -> Iterator[pa.RecordBatch]:
    """Replay sorted events. Segments can span batches, so the last segment's buffer carries over to the next batch."""
    buffered = None
    for batch in batches:
        events = (
            batch
            if buffered is None
            else pa.concat_batches([buffered, batch.cast(buffered.schema)])
        )
        is_marker = _to_numpy_mask(events["chunk_order"].is_null())
        segment_starts = _find_segment_starts(events)
        markers = np.flatnonzero(is_marker & ~_to_numpy_mask(events["inherited"]))
        consumed_by = _match_chunks_to_markers(events, markers, segment_starts, ttl_us)
        is_pending = _is_latest_chunk(events, segment_starts) & (
            consumed_by == _UNTAKEN
        )
        in_last_segment = segment_starts == segment_starts[-1]
        yield _build_recordings_batch(
            events, markers, consumed_by, np.cumsum(is_marker) - is_marker
        )
        yield _build_unconsumed_batch(events.filter(is_pending & ~in_last_segment))

        is_pending[np.flatnonzero(is_marker)[-1:]] = True
        buffered = events.filter(is_pending & in_last_segment).drop_columns("inherited")
        buffered = buffered.append_column("inherited", pa.repeat(True, len(buffered)))
    if buffered is not None:
        yield _build_unconsumed_batch(
            buffered.filter(buffered["chunk_order"].is_valid())
        )


def _to_numpy_mask(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _find_segment_starts(events: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each event's segment."""
    user_codes = (
        events["user_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    is_boundary = (np.diff(user_codes) != 0) | (
        np.diff(events["segment"].to_numpy()) != 0
    )
    return np.maximum.accumulate(np.arange(len(events)) * np.append(True, is_boundary))


def _is_latest_chunk(events: pa.RecordBatch, segment_starts: np.ndarray) -> np.ndarray:
    """Return a mask selecting the latest chunk for each segment and ``chunk_order``."""
    chunk_orders = events["chunk_order"].fill_null(-1).to_numpy()
    sort_indices = np.argsort(chunk_orders, kind="stable")
    is_latest = chunk_orders >= 0
    is_latest[
        sort_indices[:-1][
            (np.diff(chunk_orders[sort_indices]) == 0)
            & (np.diff(segment_starts[sort_indices]) == 0)
        ]
    ] = False
    return is_latest


def _match_chunks_to_markers(
    events: pa.RecordBatch,
    markers: np.ndarray,
    segment_starts: np.ndarray,
    ttl_us: float,
) -> np.ndarray:
    """Return the index of the marker that consumes each chunk, or ``_UNTAKEN`` or ``_EXPIRED``.

    Iterates over chunk orders, tracking the markers that have not yet hit a gap. Each active marker matches
    the latest preceding chunk with the current order, unless the previous active marker also follows that
    chunk and so has already consumed it. When few markers remain, several orders are checked at once,
    up to the first order for which a marker's chunk is missing or expired.
    """
    num_events = len(events)
    chunk_orders, received_us = (
        events[name].fill_null(-1).to_numpy() for name in ("chunk_order", "received_us")
    )
    candidate_indices = np.flatnonzero(
        (chunk_orders >= 0) & (chunk_orders < num_events)
    )
    sorted_keys = np.sort(
        np.append(chunk_orders[candidate_indices] * num_events + candidate_indices, -1)
    )
    consumed_by = np.full(num_events, _UNTAKEN)
    current_order = 0
    while len(markers):
        key_offsets = (
            num_events
            * (current_order + np.arange(max(1, _LOOKUP_BATCH_SIZE // len(markers))))[
                :, None
            ]
        )
        latest_indices = (
            sorted_keys[np.searchsorted(sorted_keys, key_offsets + markers) - 1]
            - key_offsets
        )
        is_buffered = latest_indices > np.maximum(
            np.append(-1, markers[:-1]), segment_starts[markers] - 1
        )
        is_consumable = is_buffered & (
            received_us[markers] - received_us[latest_indices.clip(0)] <= ttl_us
        )
        num_resolved = np.append(is_consumable.all(axis=1)[:-1], False).argmin() + 1
        is_buffered[num_resolved:] = False
        consumed_by[latest_indices[is_buffered]] = np.where(
            is_consumable, markers, _EXPIRED
        )[is_buffered]
        markers = markers[is_consumable[num_resolved - 1]]
        current_order = current_order + num_resolved
    return consumed_by


def _build_recordings_batch(
    events: pa.RecordBatch,
    markers: np.ndarray,
    consumed_by: np.ndarray,
    prior_marker_counts: np.ndarray,
) -> pa.RecordBatch:
    chunk_indices = np.flatnonzero(consumed_by >= 0)
    chunk_indices = chunk_indices[
        np.lexsort(
            (
                events["chunk_order"].take(chunk_indices).to_numpy(),
                consumed_by[chunk_indices],
            )
        )
    ]
    offsets = np.append(
        np.searchsorted(consumed_by[chunk_indices], markers), len(chunk_indices)
    )
    payloads = events["chunk_data"].take(chunk_indices)
    recordings = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, payloads), pa.scalar("", payloads.type)
    )
    cumulative_carryover = np.append(
        0,
        np.cumsum(
            prior_marker_counts[chunk_indices]
            < prior_marker_counts[consumed_by[chunk_indices]]
        ),
    )
    return _build_result_batch(
        events.take(markers),
        recordings,
        np.diff(offsets),
        np.diff(cumulative_carryover[offsets]),
    )


def _build_unconsumed_batch(chunks: pa.RecordBatch) -> pa.RecordBatch:
    return _build_result_batch(
        chunks, chunks["chunk_data"], *[pa.nulls(len(chunks), pa.int64())] * 2
    )


def _build_result_batch(
    events: pa.RecordBatch, *result_arrays: pa.Array | np.ndarray
) -> pa.RecordBatch:
    column_names = ["segment", *EVENT_COLUMNS, "n_chunks", "carried_over"]
    return pa.record_batch(
        [*map(events.column, column_names[: -len(result_arrays)]), *result_arrays],
        column_names,
    )
