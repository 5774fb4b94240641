"""Consumers of the audio topic: one that validates messages, and one that reassembles recordings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.concurrency import run_concurrently
from skerry.functions.dates import epoch_microseconds
from skerry.operators.chunk_buffer import EVENT_SCHEMA, get_event_order_columns
from skerry.operators.lookup import Lookup
from skerry.operators.relational import union_all
from skerry.operators.replay import is_marker, replay
from skerry.plans.audio.messages import (
    CHUNK,
    END,
    IGNORED,
    REJECTED,
    routed_to_events,
    route,
)
from skerry.sources.topics import MESSAGE_SCHEMA
from skerry.streaming.runner import Pace, consume_topic
from skerry.streaming.steps import split_batch
from skerry.streaming.tables import AppendTable, UpsertTable
from skerry.workspace import pin

_IGNORED_SCHEMA = "seq bigint, outcome string, user_id string"
_ACCEPTED_SCHEMA = f"{_IGNORED_SCHEMA}, chunk_order bigint, chunk_data string"
_DEAD_LETTER_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"
_RECORDING_SCHEMA = (
    "marker_seq bigint, user_id string, n_chunks bigint, recording string"
)
_CHUNK_KEY = ["user_id", "chunk_order"]


class OutOfOrderError(RuntimeError):
    """Raised when a message arrives after a later message from the same user has been processed."""


class AudioRouter:
    """Routes messages to three tables.

    ``accepted`` stores chunks and end markers, ``ignored`` records messages of other types, and
    ``dead_letters`` stores rejected messages unchanged, with the rejection reason.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark, self._output = spark, output
        self.accepted = AppendTable(spark, f"{output}/accepted", _ACCEPTED_SCHEMA)
        self.ignored = AppendTable(spark, f"{output}/ignored", _IGNORED_SCHEMA)
        self.dead_letters = AppendTable(
            spark, f"{output}/dead_letters", _DEAD_LETTER_SCHEMA
        )

    def listen(self, topic_dir: str, trigger: Pace = Pace()) -> None:
        """Consume the topic's unprocessed messages."""
        consume_topic(self._spark, topic_dir, self._output, self._handle, trigger)

    def outcomes(self) -> DataFrame:
        """Return the routing outcome of every message processed so far."""
        rejected_df = self.dead_letters.read().select(
            "seq", F.lit(REJECTED).alias("outcome"), "reason"
        )
        valid_df = self.accepted.read().unionByName(
            self.ignored.read(), allowMissingColumns=True
        )
        return rejected_df.unionByName(valid_df, allowMissingColumns=True)

    def _handle(self, messages: DataFrame, batch_id: int) -> None:
        routed_df = _route_batch(messages)
        run_concurrently(
            messages.sparkSession,
            lambda: self.accepted.write(
                routed_df.filter(F.col("outcome").isin(CHUNK, END)), batch_id
            ),
            lambda: self.ignored.write(
                routed_df.filter(F.col("outcome") == IGNORED), batch_id
            ),
            lambda: self.dead_letters.write(
                routed_df.filter(F.col("outcome") == REJECTED), batch_id
            ),
        )


class AudioSubscriber:
    """Buffers each user's chunks and appends a recording at every end marker.

    Maintains three tables: ``recordings``, the ``buffer`` of pending chunks, and ``dead_letters``.
    With ``time_to_live``, end markers skip expired chunks, which are evicted from the buffer as soon as
    the topic's event time passes their expiry, even if their user sends no more messages.

    The buffer is a table rather than per-key state, because per-key state holds all of a user's chunks in
    one value and processes all of the user's messages in one task. Each batch replays the new messages
    on top of the buffered chunks, which distributes a high-volume user across many tasks.

    A large backlog is processed in arrival order, in steps that are each committed as a separate batch.
    If the file order delivers a user's message after a later one has been processed, the stream fails
    with ``OutOfOrderError`` before writing incorrect results.
    """

    def __init__(
        self, spark: SparkSession, output: str, time_to_live: timedelta | None = None
    ) -> None:
        self._spark = spark
        self._output = output
        self._time_to_live = time_to_live
        self.recordings = AppendTable(spark, f"{output}/recordings", _RECORDING_SCHEMA)
        self.buffer = UpsertTable(spark, f"{output}/buffer", EVENT_SCHEMA, _CHUNK_KEY)
        self._handled = UpsertTable(
            spark, f"{output}/_handled", "user_id string, position bigint", ["user_id"]
        )
        self._position = get_event_order_columns(time_to_live)[0]
        self.dead_letters = AppendTable(
            spark, f"{output}/dead_letters", _DEAD_LETTER_SCHEMA
        )

    def listen(self, topic_dir: str, trigger: Pace = Pace()) -> None:
        """Consume the topic's unprocessed messages."""
        consume_topic(self._spark, topic_dir, self._output, self._handle, trigger)

    def _handle(self, messages: DataFrame, batch_id: int) -> None:
        position = (
            F.col("seq")
            if self._time_to_live is None
            else epoch_microseconds(F.col("received_at"))
        )
        for step_id, routed_df in split_batch(
            _route_batch(messages), position, f"{self._output}/_steps", batch_id
        ):
            self._take(routed_df, step_id)

    def _take(self, routed_df: DataFrame, batch_id: int) -> None:
        new_events, buffered_chunks = routed_to_events(routed_df), self.buffer.read(
            before=0
        )
        if batch_id:
            self._require_order(new_events, batch_id)
            # Only users with an end marker need their buffered chunks. Other users' new chunks are simply upserted.
            buffered_chunks = pin(
                self.buffer.read(
                    before=batch_id,
                    matching=_build_user_lookup(new_events.filter(is_marker())),
                )
            )
        replay_result = replay(
            buffered_chunks.unionByName(new_events), self._time_to_live
        ).pinned()
        high_water_marks = new_events.groupBy("user_id").agg(
            F.max(self._position).alias("position")
        )
        run_concurrently(
            routed_df.sparkSession,
            lambda: self.recordings.write(replay_result.recordings(), batch_id),
            lambda: self._update_buffer(
                buffered_chunks, replay_result.waiting(), new_events, batch_id
            ),
            lambda: self.dead_letters.write(
                routed_df.filter(F.col("outcome") == REJECTED), batch_id
            ),
            lambda: self._handled.write(high_water_marks, batch_id),
        )

    def _require_order(self, new_events: DataFrame, batch_id: int) -> None:
        first_positions = new_events.groupBy("user_id").agg(
            F.min(self._position).alias("first")
        )
        (min_position,) = new_events.agg(F.min(self._position)).first()
        later_positions = self._handled.versions(before=batch_id).filter(
            F.col("position") > min_position
        )
        if (
            violation := later_positions.join(first_positions, "user_id")
            .filter("position > first")
            .first()
        ):
            raise OutOfOrderError(
                f"user {violation.user_id!r} has {self._position} {violation.first} after {violation.position}: the times of the "
                "topic's files do not follow arrival order, so read it into a new output without a batch limit"
            )

    def _update_buffer(
        self,
        buffered_chunks: DataFrame,
        pending_chunks: DataFrame,
        new_events: DataFrame,
        batch_id: int,
    ) -> None:
        """Upsert new or changed pending chunks into the buffer, and delete consumed or expired ones."""
        delete_candidates = [buffered_chunks]
        max_received_us = (
            new_events.agg(F.max("received_us")).first()[0]
            if self._time_to_live is not None
            else None
        )
        if max_received_us is not None:
            is_expired = F.col(
                "received_us"
            ) < max_received_us - self._time_to_live // timedelta(microseconds=1)
            pending_chunks = pending_chunks.filter(~is_expired)
            if batch_id:
                affected_users = _build_user_lookup(
                    self.buffer.versions(before=batch_id).filter(is_expired)
                )
                delete_candidates.append(
                    self.buffer.read(before=batch_id, matching=affected_users).filter(
                        is_expired
                    )
                )
        upserts = pending_chunks.join(
            buffered_chunks, [*_CHUNK_KEY, "seq"], "left_anti"
        )
        deletes = union_all(
            chunks.join(pending_chunks, _CHUNK_KEY, "left_anti")
            for chunks in delete_candidates
        )
        self.buffer.write(upserts, batch_id, deletes)


def _build_user_lookup(events: DataFrame) -> Lookup:
    return Lookup(events.select("user_id").distinct(), ["user_id"])


def _route_batch(messages: DataFrame) -> DataFrame:
    """Parse and route a batch once for all output tables, keeping the payload only for rejected messages."""
    return pin(
        route(messages).withColumn(
            "payload", F.when(F.col("outcome") == REJECTED, F.col("payload"))
        )
    )
