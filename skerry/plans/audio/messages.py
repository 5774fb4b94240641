"""Serialization, parsing and validation of the audio topic's JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.dates import epoch_microseconds
from skerry.functions.payloads import parse_json_object, decode_utf8
from skerry.operators.relational import with_pushdown_barrier

AUDIO_TOPIC = "audio"

# Message types and field names of the wire format.
CHUNK_TYPE = "audioChunk"
MARKER_TYPE = "endOfStream"
_PAYLOAD_FIELDS = "userId: string, type: string, data: string, order: string"

CHUNK = "chunk"
END = "end"
IGNORED = "ignored"
REJECTED = "rejected"

_ORDER_PATTERN = r"\A[0-9]{1,18}\z"


def chunk_payload(user_id: Column, data: Column, order: Column) -> Column:
    """Build the UTF-8 JSON payload for one chunk."""
    return _build_payload(user_id, CHUNK_TYPE, data.alias("data"), order.alias("order"))


def marker_payload(user_id: Column) -> Column:
    """Build the UTF-8 JSON payload for a recording's end marker."""
    return _build_payload(user_id, MARKER_TYPE)


def _build_payload(user_id: Column, message_type: str, *fields: Column) -> Column:
    return F.to_json(
        F.struct(user_id.alias("userId"), F.lit(message_type).alias("type"), *fields)
    ).cast("binary")


def route(messages: DataFrame) -> DataFrame:
    """Validate and classify the audio messages in a batch or streaming DataFrame.

    Adds ``outcome`` (``chunk``, ``end``, ``ignored`` for any other type, or ``rejected``), the
    ``reason`` for a rejection, and the ``user_id``, ``chunk_order`` and ``chunk_data`` of valid messages.
    """
    return _route_messages(messages, messages.columns)


def parse_audio_events(messages: DataFrame) -> DataFrame:
    """Parse topic messages and return the valid chunks and markers in the replay event schema."""
    return routed_to_events(_route_messages(messages, ["seq", "received_at"]))


def routed_to_events(routed: DataFrame) -> DataFrame:
    """Convert the output of :func:`route` to the events that :func:`parse_audio_events` returns."""
    return routed.filter(F.col("outcome").isin(CHUNK, END)).select(
        "user_id",
        "seq",
        epoch_microseconds(F.col("received_at")).alias("received_us"),
        "chunk_order",
        "chunk_data",
    )


def _route_messages(messages: DataFrame, keep_cols: list[str]) -> DataFrame:
    text = decode_utf8(F.col("payload"))
    body = F.col("body")
    reason = F.col("reason")
    audio = messages.filter(F.col("topic") == AUDIO_TOPIC)
    parsed = audio.select(
        *keep_cols,
        text.isNull().alias("unreadable"),
        parse_json_object(text, _PAYLOAD_FIELDS).alias("body"),
    )

    is_chunk = body["type"] == CHUNK_TYPE
    validation_error = (
        F.when(F.col("unreadable"), "bad_encoding")
        .when(body.isNull(), "bad_json")
        .when(body["userId"].isNull(), "no_user")
        .when(
            is_chunk & (body["order"].isNull() | ~body["order"].rlike(_ORDER_PATTERN)),
            "bad_order",
        )
        .when(is_chunk & body["data"].isNull(), "no_data")
    )
    outcome = (
        F.when(reason.isNotNull(), REJECTED)
        .when(is_chunk, CHUNK)
        .when(body["type"] == MARKER_TYPE, END)
    )
    validated = with_pushdown_barrier(parsed).withColumn("reason", validation_error)
    return validated.select(
        *keep_cols,
        outcome.otherwise(IGNORED).alias("outcome"),
        reason,
        F.when(reason.isNull(), body["userId"]).alias("user_id"),
        F.when(reason.isNull() & is_chunk, body["order"].try_cast("bigint")).alias(
            "chunk_order"
        ),
        F.when(reason.isNull() & is_chunk, body["data"]).alias("chunk_data"),
    )
