import os
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from skerry.session import MESSAGES_PER_STEP, using_settings
from skerry.streaming import sql
from skerry.streaming.audio import AudioRouter, AudioSubscriber
from skerry.streaming.runner import Pace
from tests.chunk_logs import (
    MICROS_PER_MINUTE,
    make_events,
    replay_sequentially,
    generate_random_events,
)
from tests.odd_tables import START, chunk, marker
from tests.streaming.arrivals import append_files, crash_after_writing, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def to_message_table(events):
    return pa.Table.from_pylist(
        [
            {
                "seq": seq,
                "topic": "audio",
                "message_id": seq,
                "received_at": START + timedelta(microseconds=received_us),
                "payload": marker(user) if order is None else chunk(user, order, data),
            }
            for user, seq, received_us, order, data in events
        ]
    )


def assert_state(subscriber, expected_recordings, expected_buffer):
    assert_same_rows(
        subscriber.recordings.read(),
        [recording[:4] for recording in expected_recordings],
    )
    buffered = subscriber.buffer.read().drop("received_us")
    assert_same_rows(
        buffered, [(user, seq, *rest) for user, seq, _, *rest in expected_buffer]
    )


def test_results_are_unaffected_by_batch_boundaries_and_crashes(spark, tmp_path):
    events = generate_random_events(5, 900)
    topic = append_files(tmp_path / "topic", to_message_table(events), files=5)
    output_dir = str(tmp_path / "out")
    for table, batch in [("buffer/changes", 1), ("recordings", 3)]:
        with crash_after_writing(table, batch):
            AudioSubscriber(spark, output_dir).listen(topic, ONE_FILE_PER_BATCH)
    subscriber = AudioSubscriber(spark, output_dir)
    subscriber.listen(topic, ONE_FILE_PER_BATCH)
    assert subscriber.recordings.batches() == [0, 1, 2, 3, 4]
    assert_state(subscriber, *replay_sequentially(events))


def make_topic_with_swapped_times(folder, events):
    topic = append_files(folder, to_message_table(events), files=2)
    os.utime(folder / "000.parquet", (1e9 + 5, 1e9 + 5))
    return topic


def test_backlog_is_batched_in_arrival_order_regardless_of_file_mtime(spark, tmp_path):
    events = generate_random_events(8, 400)
    subscriber = AudioSubscriber(spark, str(tmp_path / "out"))
    topic = make_topic_with_swapped_times(tmp_path / "topic", events[:300])
    with using_settings(spark, {MESSAGES_PER_STEP: "100"}), crash_after_writing(
        "recordings", 1
    ):
        subscriber.listen(topic)
    first_batch_files = subscriber.recordings.read_batches([0]).inputFiles()
    subscriber.listen(append_files(tmp_path / "topic", to_message_table(events[300:])))
    assert subscriber.recordings.batches() == [0, 1, 2, 3]
    assert subscriber.recordings.read_batches([0]).inputFiles() == first_batch_files
    assert_state(subscriber, *replay_sequentially(events))


def test_out_of_order_files_fail_stream_with_clear_error(spark, tmp_path):
    subscriber = AudioSubscriber(spark, str(tmp_path / "out"))
    with pytest.raises(StreamingQueryException, match="do not follow arrival order"):
        subscriber.listen(
            make_topic_with_swapped_times(
                tmp_path / "topic", generate_random_events(9, 100)
            ),
            ONE_FILE_PER_BATCH,
        )
    assert subscriber.recordings.batches() == [0]


def test_skewed_user_replay_resumes_from_stored_buffer(spark, tmp_path, as_if_huge):
    events = generate_random_events(6, 500)
    subscriber = AudioSubscriber(spark, str(tmp_path / "out"))
    subscriber.listen(
        append_files(tmp_path / "topic", to_message_table(events), files=2),
        ONE_FILE_PER_BATCH,
    )
    assert_state(subscriber, *replay_sequentially(events))


def test_buffer_ttl_applies_across_batches_and_crash_recovery(spark, tmp_path):
    events = generate_random_events(7, 400)
    topic = append_files(tmp_path / "topic", to_message_table(events), files=4)
    subscriber = AudioSubscriber(spark, str(tmp_path / "out"), timedelta(minutes=30))
    with crash_after_writing("buffer/changes", 2):
        subscriber.listen(topic, ONE_FILE_PER_BATCH)
    subscriber.listen(topic, ONE_FILE_PER_BATCH)
    recordings, buffered = replay_sequentially(events, 30 * MICROS_PER_MINUTE)
    assert_state(
        subscriber,
        recordings,
        [
            event
            for event in buffered
            if events[-1][2] - event[2] <= 30 * MICROS_PER_MINUTE
        ],
    )


def test_inactive_user_chunks_are_evicted(spark, tmp_path):
    events = make_events([("silent", 0), ("other", 5), ("other", 6)])
    subscriber = AudioSubscriber(spark, str(tmp_path / "out"), timedelta(minutes=1))
    subscriber.listen(append_files(tmp_path / "topic", to_message_table(events[:2])))
    assert ("silent",) in collect_rows(subscriber.buffer.read(), "user_id")
    subscriber.listen(append_files(tmp_path / "topic", to_message_table(events[2:])))
    assert_same_rows(
        subscriber.buffer.read().select("user_id", "chunk_order"),
        [("other", 5), ("other", 6)],
    )


def test_router_preserves_dead_letter_payloads_and_recovers_from_crash(
    spark, odd_dir, tmp_path
):
    messages = read_table(odd_dir, "topic_messages")
    router = AudioRouter(spark, str(tmp_path / "out"))
    topic = append_files(tmp_path / "topic", messages, files=3)
    with crash_after_writing("dead_letters", 1):
        router.listen(topic, ONE_FILE_PER_BATCH)
    router.listen(topic, ONE_FILE_PER_BATCH)

    assert_matches_sql(router.outcomes(), connect_duckdb(odd_dir), sql.ROUTED_MESSAGES)
    sent_payloads = dict(
        zip(messages["seq"].to_pylist(), messages["payload"].to_pylist())
    )
    dead_letter_payloads = dict(
        collect_rows(router.dead_letters.read(), "seq", "payload")
    )
    assert (
        b"\xff" in dead_letter_payloads.values()
        and dead_letter_payloads.items() <= sent_payloads.items()
    )
