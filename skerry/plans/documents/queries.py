"""Text analysis and upload notification queries for the ``bucket_objects`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.operators.entities import find_mentions
from skerry.operators.summaries import summarize
from skerry.plans.documents.names import build_entity_dictionary
from skerry.plans.documents.uploads import decode_notifications
from skerry.sources.datasets import load_table, load_tables


def upload_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored upload notification into bucket, object name, content type and URI."""
    return decode_notifications(load_table(spark, data_dir, "topic_messages"))


def summaries(spark: SparkSession, data_dir: str, max_sentences: int = 3) -> DataFrame:
    """Return an extractive summary of each document."""
    return summarize(
        load_table(spark, data_dir, "bucket_objects"),
        "object_id",
        "body",
        max_sentences,
    )


def entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the employees, departments and stations mentioned in each document."""
    entity_dictionary = build_entity_dictionary(
        *load_tables(spark, data_dir, "employees", "departments", "bike_trips")
    )
    return find_mentions(
        load_table(spark, data_dir, "bucket_objects"),
        "object_id",
        "body",
        entity_dictionary,
    )
