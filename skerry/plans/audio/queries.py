"""Batch jobs over the audio messages in the ``topic_messages`` table of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.operators.replay import replay
from skerry.plans.audio import first_recordings
from skerry.plans.audio.messages import parse_audio_events
from skerry.sources.datasets import load_table
from skerry.sources.files import read_json
from skerry.workspace import pin, scratch_folder


def latest_chunks_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each chunk as JSON records and read them back."""
    latest_chunks = first_recordings.get_latest_chunks(_load_events(spark, data_dir))
    output_dir = scratch_folder(spark, "chunks")
    latest_chunks.write.json(output_dir)
    return read_json(spark, output_dir, latest_chunks.schema)


def first_recording_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first recording."""
    return first_recordings.assemble_first_recordings(
        pin(_load_events(spark, data_dir))
    )


def stranded_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks not used by any first recording, with the reason for each."""
    return first_recordings.find_unused_chunks(pin(_load_events(spark, data_dir)))


def all_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every recording in the log, as a subscriber would have emitted it."""
    return replay(pin(_load_events(spark, data_dir))).recordings()


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_audio_events(load_table(spark, data_dir, "topic_messages"))
