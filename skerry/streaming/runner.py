"""Helpers for reading a directory as a stream and running a streaming query for a bounded time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skerry.sources.storage import escape_glob, is_file
from skerry.sources.topics import MESSAGE_SCHEMA

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Pace:
    """Run duration and micro-batch size limits for a streaming query.

    Without ``seconds``, the query processes all available data and stops. Without a batch limit, a batch
    contains all available data. With one, files are read in modification time order. For order-sensitive
    jobs, that must match arrival order, as it does in an append-only directory.
    """

    seconds: float | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None


def read_stream(
    spark: SparkSession, path: str, schema: str, trigger: Pace = Pace()
) -> DataFrame:
    """Read existing and new Parquet files at ``path`` as a stream with an explicit schema."""
    if is_file(spark, path):
        # The file source accepts only directories and globs, so express a single file as a glob.
        directory, separator, file_name = path.rpartition("/")
        path = f"{escape_glob(directory)}{separator}{{{escape_glob(file_name)}}}"
    limits = {
        "maxFilesPerTrigger": trigger.files_per_batch,
        "maxBytesPerTrigger": trigger.bytes_per_batch,
    }
    reader = spark.readStream.options(
        **{option: limit for option, limit in limits.items() if limit}
    )
    return reader.schema(schema).parquet(path)


def run_stream(writer: DataStreamWriter, output: str, trigger: Pace = Pace()) -> None:
    """Run a streaming query from the checkpoint in ``output``, and stop it between micro-batches."""
    await_stream(start_stream(writer, output, trigger), trigger)


def start_stream(
    writer: DataStreamWriter, output: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Start a query checkpointed in ``output`` without blocking. It captures the session config at startup."""
    writer = writer.option("checkpointLocation", f"{output}/_progress")
    return (
        writer.trigger(availableNow=True) if trigger.seconds is None else writer
    ).start()


def await_stream(query: StreamingQuery, trigger: Pace = Pace()) -> None:
    """Wait for a query to finish or time out, then stop it between micro-batches. Query failures are raised here."""
    try:
        query.awaitTermination(trigger.seconds)
        _await_current_batch(query)
    finally:
        query.stop()


def consume_topic(
    spark: SparkSession,
    topic_dir: str,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Pace = Pace(),
) -> None:
    """Call ``process_batch`` with each micro-batch of new topic messages and its batch ID."""
    run_stream(
        read_stream(spark, topic_dir, MESSAGE_SCHEMA, trigger).writeStream.foreachBatch(
            process_batch
        ),
        output,
        trigger,
    )


def _await_current_batch(query: StreamingQuery) -> None:
    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress["timestamp"]

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        query.awaitTermination(_POLL_SECONDS)
