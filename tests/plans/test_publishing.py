"""Tests for publishing recordings, using synthetic strings in place of audio data."""

import json
from collections import defaultdict

from skerry.plans.audio.publishing import publish_recordings
from skerry.sources.literal import literal_table
from skerry.sources.topics import read_topic
from skerry.streaming.audio import AudioSubscriber
from tests.support import assert_same_rows

CHUNKS = [
    (1, None, "last"),
    (1, 2, "b"),
    (1, 2, 'a"\\\né'),
    (1, 2, "b"),
    (1, 0, None),
    (1, 1, ""),
    (2, 0, None),
]


def publish(spark, chunks, topic):
    df = literal_table(spark, chunks, "sender int, turn int, piece string")
    publish_recordings(df, topic, user="sender", data="piece", order_by=["turn"])


def test_chunks_are_numbered_and_followed_by_end_of_stream_marker(
    spark, tmp_path, at_any_scale
):
    publish(spark, CHUNKS, f"{tmp_path}/topic")
    payloads_by_user = defaultdict(list)
    for message in read_topic(spark, f"{tmp_path}/topic").orderBy("seq").collect():
        payload = json.loads(message.payload)
        payloads_by_user[payload.pop("userId")].append(payload)

    ordered_data = ["", 'a"\\\né', "b", "b", "last"]
    chunks = [
        {"type": "audioChunk", "data": data, "order": index}
        for index, data in enumerate(ordered_data)
    ]
    assert payloads_by_user == {
        "1": [*chunks, {"type": "endOfStream"}],
        "2": [{"type": "endOfStream"}],
    }


def test_second_publish_appends_to_topic(spark, tmp_path):
    publish(spark, CHUNKS, f"{tmp_path}/topic")
    publish(spark, [(1, 0, "again")], f"{tmp_path}/topic")
    subscriber = AudioSubscriber(spark, f"{tmp_path}/out")
    subscriber.listen(f"{tmp_path}/topic")
    expected = [("1", 'a"\\\nébblast'), ("1", "again"), ("2", "")]
    assert_same_rows(
        subscriber.recordings.read().select("user_id", "recording"), expected
    )
