"""Write and query the incident table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from skerry.sources.monthly import filter_by_timestamp, with_part_month, write_monthly

TIME_COLUMN = "occurred_at"


def write_incidents(
    incidents: DataFrame, table: str, *, clustered: bool = False
) -> DataFrame:
    """Write incidents to a table partitioned by month, overwriting any existing one, and return the table.

    If ``clustered``, each partition is sorted by type and time, so Parquet statistics let scans skip other types.
    """
    write_monthly(
        with_part_month(incidents, TIME_COLUMN),
        table,
        ["primary_type", TIME_COLUMN] if clustered else [],
    )
    return incidents.sparkSession.table(table)


def find_incidents(
    incidents: DataFrame, timestamp: datetime, primary_type: str | None = None
) -> DataFrame:
    """Filter incidents by timestamp and optionally by type. A partitioned table is pruned to that month."""
    return filter_by_timestamp(
        incidents,
        TIME_COLUMN,
        timestamp,
        **({} if primary_type is None else {"primary_type": primary_type}),
    )
