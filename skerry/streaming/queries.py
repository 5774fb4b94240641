"""Entry points that run each streaming job over a table in a data directory until all input is processed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from skerry.ml.registry import ModelRegistry
from skerry.plans.notes.corpus import train_text_model
from skerry.sources.datasets import load_table, table_path
from skerry.streaming.audio import AudioRouter, AudioSubscriber
from skerry.streaming.runner import Pace, read_stream
from skerry.streaming.scoring import score_requests
from skerry.streaming.totals import live_punctuality, running_word_counts
from skerry.streaming.uploads import UploadSummarizer
from skerry.workspace import scratch_folder

# Split a large backlog into micro-batches, so a failure reprocesses one batch rather than the whole run.
_SIZE_LIMITED_CONFIG = Pace(bytes_per_batch=256 * 2**30)


def routed_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each audio message as a chunk, end marker, ignored or rejected."""
    router = AudioRouter(spark, scratch_folder(spark, "routed"))
    router.listen(table_path(data_dir, "topic_messages"), _SIZE_LIMITED_CONFIG)
    return router.outcomes()


def recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recording that the subscriber emits for each end marker."""
    return _run_audio_subscriber(spark, data_dir).recordings.read()


def buffered_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks left in the subscriber's buffer because they arrived late or follow a sequence gap."""
    return (
        _run_audio_subscriber(spark, data_dir)
        .buffer.read()
        .select("user_id", "chunk_order", "seq", "chunk_data")
    )


def recordings_with_expiry(
    spark: SparkSession, data_dir: str, time_to_live: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return the recordings emitted when buffered chunks expire after ``time_to_live``."""
    return _run_audio_subscriber(spark, data_dir, time_to_live).recordings.read()


def upload_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary for each upload notification, or the reason none was produced."""
    summarizer = UploadSummarizer(
        spark, table_path(data_dir, "bucket_objects"), scratch_folder(spark, "uploads")
    )
    summarizer.listen(table_path(data_dir, "topic_messages"), _SIZE_LIMITED_CONFIG)
    return summarizer.outcomes()


def note_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of each word in the notes."""
    notes_path = table_path(data_dir, "labelled_texts")
    return running_word_counts(
        spark, notes_path, scratch_folder(spark, "words"), _SIZE_LIMITED_CONFIG
    ).read()


def daily_carrier_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running on-time performance metrics per day and carrier."""
    flights_path = table_path(data_dir, "flights_raw")
    return live_punctuality(
        spark, flights_path, scratch_folder(spark, "live"), _SIZE_LIMITED_CONFIG
    ).read()


def note_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a text classifier, then stream the notes as raw text and predict their categories."""
    registry = ModelRegistry.in_scratch(spark)
    train_text_model(
        load_table(spark, data_dir, "labelled_texts"), registry, "subjects", budget=1
    )
    requests = read_stream(
        spark,
        table_path(data_dir, "labelled_texts"),
        "text_id bigint, content string",
        _SIZE_LIMITED_CONFIG,
    )
    return score_requests(
        requests, registry, "subjects", scratch_folder(spark, "answers")
    )


def _run_audio_subscriber(
    spark: SparkSession, data_dir: str, time_to_live: timedelta | None = None
) -> AudioSubscriber:
    """Run an audio subscriber over ``topic_messages`` without a batch limit.

    A stored table's file modification times do not reflect arrival order, so the subscriber splits the
    backlog itself.
    """
    subscriber = AudioSubscriber(
        spark, scratch_folder(spark, "subscriber"), time_to_live
    )
    subscriber.listen(table_path(data_dir, "topic_messages"))
    return subscriber
