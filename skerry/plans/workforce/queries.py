"""Workforce report queries over the employee tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from skerry.sources.catalog import describe_database, register_parquet
from skerry.sources.datasets import load_table, load_tables, table_path
from skerry.workspace import scratch_database
