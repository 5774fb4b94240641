"""Summarize documents from a stream of upload notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.concurrency import run_concurrently
from skerry.plans.documents.uploads import (
    SUMMARIZED,
    process_notifications,
    decode_notifications,
)
from skerry.sources.topics import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from skerry.streaming.runner import Pace, consume_topic
from skerry.streaming.tables import AppendTable
from skerry.workspace import pin


class UploadSummarizer:
    """Appends a summary for each notification of a stored PDF, and records the rest with a rejection reason.

    ``objects`` is the path of the Parquet table that holds each stored file's extracted text. It is
    reloaded for every batch to pick up new files. Only documents referenced by a notification are read,
    and each is summarized independently, so its summary does not drift as the corpus grows.
    """

    def __init__(
        self, spark: SparkSession, objects: str, output: str, max_sentences: int = 3
    ) -> None:
        self._spark = spark
        self._objects = objects
        self._output = output
        self._max_sentences = max_sentences
        self.summaries = AppendTable(
            spark, f"{output}/summaries", "seq bigint, object_id bigint, summary string"
        )
        self.refused = AppendTable(
            spark, f"{output}/refused", f"{MESSAGE_SCHEMA}, outcome string"
        )

    def listen(self, topic: str, trigger: Pace = Pace()) -> None:
        """Consume unprocessed notifications from ``topic``."""
        consume_topic(self._spark, topic, self._output, self._handle, trigger)

    def outcomes(self) -> DataFrame:
        """Return the outcome of every processed notification."""
        summaries_df = self.summaries.read().withColumn("outcome", F.lit(SUMMARIZED))
        return (
            self.refused.read()
            .select("seq", "outcome")
            .unionByName(summaries_df, allowMissingColumns=True)
        )

    def _handle(self, messages: DataFrame, batch_id: int) -> None:
        notifications = pin(decode_notifications(messages, MESSAGE_COLUMNS))
        objects = messages.sparkSession.read.parquet(self._objects)
        results = process_notifications(notifications, objects, self._max_sentences)
        run_concurrently(
            messages.sparkSession,
            lambda: self.summaries.write(
                results.filter(F.col("outcome") == SUMMARIZED), batch_id
            ),
            lambda: self.refused.write(
                results.filter(F.col("outcome") != SUMMARIZED), batch_id
            ),
        )
