"""Partitioning, clustering and lookups over the ``crimes`` table of a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skerry.plans.crimes.warehouse import TIME_COLUMN, find_incidents, write_incidents
from skerry.sources.datasets import load_table
from skerry.sources.monthly import partition_stats
from skerry.workspace import scratch_database

_LOOKUP_TIMESTAMP = datetime(2006, 2, 14, 4, 15, tzinfo=timezone.utc)


def partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incidents partitioned by month and return per-partition statistics."""
    table = _scratch_table_name(spark)
    write_incidents(load_table(spark, data_dir, "crimes"), table)
    return partition_stats(spark, table, TIME_COLUMN)


def clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incidents partitioned by month and clustered by type, and read them back."""
    return write_incidents(
        load_table(spark, data_dir, "crimes"),
        _scratch_table_name(spark),
        clustered=True,
    )


def timestamp_lookup(
    spark: SparkSession, data_dir: str, timestamp: datetime = _LOOKUP_TIMESTAMP
) -> DataFrame:
    """Write the incidents partitioned by month and return those at ``timestamp``."""
    return find_incidents(
        write_incidents(
            load_table(spark, data_dir, "crimes"), _scratch_table_name(spark)
        ),
        timestamp,
    )


def clustered_lookup(
    spark: SparkSession,
    data_dir: str,
    timestamp: datetime = _LOOKUP_TIMESTAMP,
    primary_type: str = "INTIMIDATION",
) -> DataFrame:
    """Write the clustered table and return the incidents of ``primary_type`` at ``timestamp``."""
    return find_incidents(clustered_table(spark, data_dir), timestamp, primary_type)


def _scratch_table_name(spark: SparkSession) -> str:
    return f"{scratch_database(spark, 'incidents')}.crimes"
