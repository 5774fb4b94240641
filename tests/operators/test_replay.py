import random
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skerry.operators.chunk_buffer import EVENT_COLUMNS, EVENT_SCHEMA, replay_batches
from skerry.operators.replay import replay
from skerry.sources.literal import literal_table
from tests.chunk_logs import (
    MICROS_PER_MINUTE,
    make_events,
    replay_sequentially,
    generate_random_events,
)
from tests.support import assert_same_rows, collect_rows

END = None


def run_replay(spark, events, ttl=None):
    shuffled = random.Random(0).sample(events, len(events))
    return replay(literal_table(spark, shuffled, EVENT_SCHEMA), ttl).pinned()


def assert_replay_matches_reference(spark, events):
    result, (expected_recordings, expected_pending) = run_replay(
        spark, events
    ), replay_sequentially(events)
    assert_same_rows(result.recordings(), expected_recordings)
    assert_same_rows(result.waiting(), expected_pending)
    return result


@pytest.mark.parametrize(
    ("orders", "recordings"),
    [
        ([1, 0, END], [("<1><0>", 0)]),
        ([0, 0, END], [("<1>", 0)]),
        ([0, END, END], [("<0>", 0), ("", 0)]),
        ([3, 4, END], [("", 0)]),
        ([0, 2, END, 0, 1, END], [("<0>", 0), ("<3><4><1>", 1)]),
    ],
    ids=[
        "out of order",
        "overwritten",
        "repeated marker",
        "no first chunk",
        "carried over",
    ],
)
def test_reassembles_buffered_chunks(spark, orders, recordings):
    recordings_df = (
        run_replay(spark, make_events(("u", order) for order in orders))
        .recordings()
        .orderBy("marker_seq")
    )
    assert collect_rows(recordings_df, "recording", "carried_over") == recordings


@pytest.mark.parametrize("seed", [1, 2])
def test_random_logs_match_sequential_reference(spark, at_any_scale, seed):
    assert_replay_matches_reference(spark, generate_random_events(seed, 1500))


def test_hot_key_is_split_and_pending_chunk_carries_across_all_segments(
    spark, as_if_huge
):
    result = assert_replay_matches_reference(
        spark, make_events(("hot", order) for order in [2, *[0, END] * 300, 0, 1, END])
    )
    segment_counts_df = result.played.groupBy("segment").count()
    assert segment_counts_df.agg(F.max("count")).first()[0] <= 60


def test_handles_recording_longer_than_segment_and_initial_horizon(spark, as_if_huge):
    assert_replay_matches_reference(
        spark,
        make_events(("hot", order) for order in [*range(200, 0, -1), END, 900, 0, END]),
    )


def test_resolves_cascading_dependencies_across_segments(spark, as_if_huge):
    chunk_orders = [
        order
        for gap_index in range(1, 20)
        for order in (*range(gap_index), gap_index + 1, END)
    ]
    assert_replay_matches_reference(
        spark, make_events(("hot", order) for order in [1, *chunk_orders])
    )


def test_expiry_uses_receipt_time_not_sequence_number(spark, at_any_scale):
    events = [
        (user_id, -seq, *rest) for user_id, seq, *rest in generate_random_events(3, 900)
    ]
    expected, _ = replay_sequentially(events, 8 * MICROS_PER_MINUTE)
    recordings_df = run_replay(spark, events, timedelta(minutes=8)).recordings()
    assert_same_rows(
        recordings_df.drop("carried_over"), [recording[:4] for recording in expected]
    )


def test_ttl_boundary_is_inclusive(spark):
    events = make_events([("u", 1), ("u", 0), ("u", END)])
    assert collect_rows(
        run_replay(spark, events, timedelta(minutes=1)).recordings(), "recording"
    ) == [("<1>",)]


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 120),
    st.sampled_from([float("inf"), 8 * MICROS_PER_MINUTE]),
)
def test_replay_is_independent_of_arrow_batch_boundaries(seed, batch_size, ttl_micros):
    events = generate_random_events(seed, 100)
    table = pa.table(
        list(zip(*sorted(events, key=lambda event: event[:2]))), list(EVENT_COLUMNS)
    )
    table = table.add_column(0, "segment", [[0] * len(events)]).append_column(
        "inherited", [[False] * len(events)]
    )
    output_rows = pa.Table.from_batches(
        replay_batches(iter(table.to_batches(batch_size)), ttl_micros)
    ).to_pylist()

    def select_rows(columns, is_marker):
        return [
            tuple(row[column] for column in columns)
            for row in output_rows
            if (row["chunk_order"] is None) == is_marker
        ]

    expected_recordings, expected_pending = replay_sequentially(events, ttl_micros)
    assert_same_rows(
        select_rows(("seq", "user_id", "n_chunks", "chunk_data", "carried_over"), True),
        expected_recordings,
    )
    if ttl_micros == float("inf"):
        assert_same_rows(select_rows(EVENT_COLUMNS, False), expected_pending)
