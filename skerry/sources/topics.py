"""A message topic backed by a directory of Parquet files, which publishers append to and streams consume.

``seq`` is the arrival sequence number. It increases at least within each sender's messages, and it alone
defines their order. ``message_id`` is stable across redeliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.sources.storage import exists

MESSAGE_SCHEMA = "seq bigint, topic string, message_id bigint, received_at timestamp_ntz, payload binary"
MESSAGE_COLUMNS = ("seq", "topic", "message_id", "received_at", "payload")


def read_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Read all messages currently in a topic directory."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic_dir)


def next_seq(spark: SparkSession, topic_dir: str) -> int:
    """Return the next sequence number for a topic, or 0 if it is empty or does not exist yet."""
    max_seq = (
        read_topic(spark, topic_dir).agg(F.max("seq")).first()[0]
        if exists(spark, topic_dir)
        else None
    )
    return 0 if max_seq is None else max_seq + 1


def append_messages(messages: DataFrame, topic_dir: str, topic: str) -> None:
    """Append rows of ``seq`` and ``payload`` to a topic directory, adding a message ID and UTC timestamp."""
    metadata_columns = {
        "topic": F.lit(topic),
        "message_id": F.xxhash64("seq", "payload"),
        "received_at": F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()),
    }
    messages.withColumns(metadata_columns).select(*MESSAGE_COLUMNS).write.parquet(
        topic_dir, mode="append"
    )
