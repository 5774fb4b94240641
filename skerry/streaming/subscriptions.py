"""Subscriptions: independent consumers that each archive every message of a topic exactly once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.sources.topics import MESSAGE_SCHEMA, read_topic
from skerry.streaming.runner import Pace, read_stream, run_stream


@dataclass(frozen=True)
class Subscription:
    """A consumer of the ``topic`` directory that stores its archive and checkpoint in ``output``.

    Subscriptions share no state, so a slow consumer does not block the others. The file sink's
    commit log hides files from uncommitted batches, which are retried on restart.
    """

    spark: SparkSession
    topic: str
    output: str

    def pull(self, trigger: Pace = Pace()) -> None:
        """Archive the messages that this subscription has not yet consumed."""
        messages = read_stream(self.spark, self.topic, MESSAGE_SCHEMA, trigger)
        run_stream(
            messages.writeStream.format("parquet").option(
                "path", f"{self.output}/archive"
            ),
            self.output,
            trigger,
        )

    def archive(self) -> DataFrame:
        """Return all archived messages, including their payloads."""
        return read_topic(self.spark, f"{self.output}/archive")


def payload_fingerprints(messages: DataFrame) -> DataFrame:
    """Return each message's payload size and SHA-256 digest, for reconciling an archive with its source."""
    size = F.length("payload").cast("bigint")
    digest = F.sha2("payload", 256)
    return messages.select(
        "seq",
        "topic",
        "message_id",
        size.alias("payload_bytes"),
        digest.alias("payload_sha256"),
    )


def delivery_totals(messages: DataFrame) -> DataFrame:
    """Aggregate ``deliveries``, distinct ``messages``, ``payload_bytes`` and the ``seq`` range per topic."""
    return messages.groupBy("topic").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
        F.zeroifnull(F.sum(F.length("payload"))).alias("payload_bytes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
