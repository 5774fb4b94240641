"""Helpers for managing databases, tables and views in the Spark catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.parsing import quoted
from skerry.sources.literal import literal_table
from skerry.sources.storage import qualify_path

_DESCRIBE_SCHEMA = "table_name string, column_name string, column_no int, data_type string, table_rows bigint"


def quote_qualified_name(name: str) -> str:
    """Quote each part of a ``database.table`` name for use in SQL."""
    return ".".join(quoted(part) for part in name.split("."))


def quote_string_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, in the warehouse directory unless ``location`` is set."""
    location_clause = f" LOCATION {quote_string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(name)}{location_clause}"
    )


def create_database_for_table(spark: SparkSession, table: str) -> None:
    """Create the database of a qualified ``database.table`` name if it does not exist."""
    database, _, _ = table.rpartition(".")
    if database:
        create_database(spark, database)


def register_parquet(spark: SparkSession, table: str, path: str) -> None:
    """Register existing Parquet data as an external table, without copying it."""
    create_database_for_table(spark, table)
    spark.catalog.createTable(table, path=qualify_path(spark, path), source="parquet")


def replace_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a persistent view."""
    create_database_for_table(spark, view)
    spark.sql(f"CREATE OR REPLACE VIEW {quote_qualified_name(view)} AS {query}")


def replace_table(df: DataFrame, table: str) -> None:
    """Save ``df`` as a Parquet table in the catalog, overwriting any existing table."""
    create_database_for_table(df.sparkSession, table)
    df.write.saveAsTable(table, format="parquet", mode="overwrite")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table and view names in a database, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {quote_qualified_name(database)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def describe_database(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per table and column in a database, with the column type and table row count."""
    descriptions = [
        _describe_table(spark.table(quote_qualified_name(f"{database}.{name}")), name)
        for name in list_tables(spark, database)
    ]
    return (
        reduce(DataFrame.unionByName, descriptions)
        if descriptions
        else literal_table(spark, [], _DESCRIBE_SCHEMA)
    )


def _describe_table(df: DataFrame, table_name: str) -> DataFrame:
    column_structs = [
        F.struct(
            F.lit(column.lower()).alias("column_name"),
            F.lit(ordinal).alias("column_no"),
            F.lit(data_type).alias("data_type"),
        )
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    row_count_df = df.agg(F.count("*").alias("table_rows"))
    return row_count_df.select(
        F.lit(table_name.lower()).alias("table_name"),
        F.inline(F.array(*column_structs)),
        "table_rows",
    )
