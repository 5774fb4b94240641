"""Decode upload notifications and summarise the documents they reference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.payloads import decode_base64, parse_json_object, decode_utf8
from skerry.operators.lookup import Lookup
from skerry.operators.relational import with_pushdown_barrier
from skerry.operators.summaries import summarize_standalone

UPLOADS_TOPIC = "documents"
PDF = "application/pdf"
SUMMARIZED = "summarized"

# Schemas of the message envelope and the notification it wraps.
_ENVELOPE_FIELDS = "message: struct<data: string>"
_NOTIFICATION_FIELDS = "bucket: string, name: string, contentType: string"

_OBJECT_KEY = ("bucket_name", "object_name")
_MOST_VALUES_PUSHED = 1_000


def object_uri(bucket: Column, name: Column, scheme: str = "gs") -> Column:
    """Build the URI of a stored object. No URL encoding is applied."""
    return F.concat(F.lit(f"{scheme}://"), bucket, F.lit("/"), name)


def decode_notifications(
    messages: DataFrame, keep: Sequence[str] = ("seq",), scheme: str = "gs"
) -> DataFrame:
    """Decode batch or streaming notifications from JSON envelopes with base64-encoded JSON in ``message.data``.

    If any layer is malformed, ``decoded`` is false and the notification fields are null.
    """
    envelope = parse_json_object(decode_utf8(F.col("payload")), _ENVELOPE_FIELDS)
    uploads = messages.filter(F.col("topic") == UPLOADS_TOPIC)
    decoded = uploads.select(
        *keep, decode_utf8(decode_base64(envelope["message"]["data"])).alias("content")
    )
    parsed = with_pushdown_barrier(decoded).select(
        *keep, parse_json_object(F.col("content"), _NOTIFICATION_FIELDS).alias("notice")
    )
    notification = F.col("notice")
    return with_pushdown_barrier(parsed).select(
        *keep,
        notification.isNotNull().alias("decoded"),
        notification["bucket"].alias("bucket_name"),
        notification["name"].alias("object_name"),
        notification["contentType"].alias("content_type"),
        object_uri(notification["bucket"], notification["name"], scheme).alias(
            "object_uri"
        ),
        notification["contentType"].eqNullSafe(PDF).alias("is_pdf"),
    )


def process_notifications(
    notifications: DataFrame, objects: DataFrame, max_sentences: int = 3
) -> DataFrame:
    """Add ``outcome``, ``object_id`` and ``summary`` to decoded notifications.

    The outcome is ``malformed``, ``not_pdf``, ``not_found`` or ``summarized``. ``objects`` must be a
    file-backed table with each object's extracted text in ``body``. Each object is summarised once, even
    if several notifications reference it.
    """
    object_lookup = _locate(notifications, objects)
    summaries = summarize_standalone(
        _fetch_object_texts(objects, object_lookup), "object_id", "body", max_sentences
    )
    pdf_summaries = object_lookup.join(summaries).select(
        *_OBJECT_KEY, F.lit(True).alias("is_pdf"), "object_id", "summary"
    )
    outcome = (
        F.when(~F.col("decoded"), "malformed")
        .when(~F.col("is_pdf"), "not_pdf")
        .when(F.col("object_id").isNull(), "not_found")
        .otherwise(SUMMARIZED)
    )
    return (
        Lookup(pdf_summaries, [*_OBJECT_KEY, "is_pdf"])
        .join(notifications, "left")
        .withColumn("outcome", outcome)
    )


def _locate(notifications: DataFrame, objects: DataFrame) -> Lookup:
    """Look up the object ID and data ``file`` of each referenced PDF without reading the text column."""
    pdf_keys = Lookup(
        notifications.filter("is_pdf").select(*_OBJECT_KEY).distinct(), _OBJECT_KEY
    )
    candidates = _push_down_in_filter(
        objects, "object_name", pdf_keys.table.select("object_name")
    )
    matched = pdf_keys.join(
        candidates.select(*_OBJECT_KEY, "object_id", "_metadata.file_path"), "left_semi"
    )
    deduplicated = matched.groupBy(*_OBJECT_KEY).agg(
        F.min("object_id").alias("object_id"),
        F.min_by("file_path", "object_id").alias("file"),
    )
    return Lookup(deduplicated, ["object_id"])


def _fetch_object_texts(objects: DataFrame, object_lookup: Lookup) -> DataFrame:
    """Read the text of the matched objects, using file pruning and predicate pushdown to limit the scan."""
    filtered_by_file = _push_down_in_filter(
        objects, "_metadata.file_path", object_lookup.table.select("file")
    )
    filtered_by_id = _push_down_in_filter(
        filtered_by_file, "object_id", object_lookup.table.select("object_id")
    )
    return object_lookup.join(filtered_by_id.select("object_id", "body"), "left_semi")


def _push_down_in_filter(
    objects: DataFrame, column: str, values_df: DataFrame
) -> DataFrame:
    """Push down an IN filter unless there are too many values. The subsequent join ensures correctness either way."""
    values = [value for (value,) in values_df.distinct().head(_MOST_VALUES_PUSHED + 1)]
    return (
        objects.filter(F.col(column).isin(values))
        if len(values) <= _MOST_VALUES_PUSHED
        else objects
    )
