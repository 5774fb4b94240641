"""Publish recordings to the audio topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.operators.ordering import with_row_index
from skerry.plans.audio.messages import AUDIO_TOPIC, chunk_payload, marker_payload
from skerry.sources.topics import append_messages, next_seq


def publish_recordings(
    df: DataFrame, topic_dir: str, user: str, data: str, order_by: Sequence[str]
) -> None:
    """Append each user's rows to a topic directory as chunks numbered from 0, followed by an end marker.

    Rows are sorted by ``order_by``, nulls last, and then by ``data``. Rows with null data are skipped, but
    their user still gets a marker. All chunks are committed before the first marker is written, so a
    concurrent subscriber never sees a marker before its chunks. Assumes a single publisher at a time.
    """
    first_seq = F.lit(next_seq(df.sparkSession, topic_dir)).cast("bigint")
    user_id = F.col(user).cast("string")
    message_index = F.col("_message_no")

    def publish(indexed: DataFrame, payload: Column) -> None:
        append_messages(
            indexed.select(first_seq + message_index, payload).toDF("seq", "payload"),
            topic_dir,
            AUDIO_TOPIC,
        )

    valid_rows = df.select(user, *order_by, data).filter(F.col(user).isNotNull())
    sort_cols = [*map(F.asc_nulls_last, order_by), data]
    chunks = with_row_index(
        valid_rows.filter(F.col(data).isNotNull()), "_message_no", sort_cols, [user]
    )
    publish(chunks, chunk_payload(user_id, F.col(data), message_index))
    publish(
        valid_rows.groupBy(user).agg(F.count(data).alias("_message_no")),
        marker_payload(user_id),
    )
