"""Enforce primary key and length constraints, which Parquet tables declare but do not enforce."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators.lookup import Lookup
from skerry.sources.catalog import (
    create_database_for_table,
    quote_qualified_name,
    quote_string_literal,
)
from skerry.workspace import pin

_PRIMARY_KEY_PROPERTY = "skerry.primaryKey"
_CHAR_TYPE_PATTERN = re.compile(r"(?:var)?char\((\d+)\)")
_EXISTING_ROW_POSITION = -1


def find_key_violations(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """The values of ``key`` that hold a null or occur more than once; none for a sound primary key.

    Each comes with ``n_rows``, any aggregates given as ``evidence``, ``has_null`` and ``is_repeated``.
    """
    key_counts_df = df.groupBy(*key_cols).agg(F.count("*").alias("n_rows"), *extra_aggs)
    flagged_df = key_counts_df.withColumns(
        {"has_null": _any_null(key_cols), "is_repeated": F.col("n_rows") > 1}
    )
    return flagged_df.filter(F.col("has_null") | F.col("is_repeated"))


def create_keyed_table(
    spark: SparkSession, table: str, schema_ddl: str, key_cols: Sequence[str]
) -> None:
    """Create a table and its database from a DDL schema such as ``"id BIGINT, name VARCHAR(30)"``.

    The primary key is stored as a table property for :func:`insert_with_constraints` to read.
    An existing table is left unchanged.
    """
    create_database_for_table(spark, table)
    properties = (
        f"'{_PRIMARY_KEY_PROPERTY}' = {quote_string_literal(','.join(key_cols))}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_qualified_name(table)} ({schema_ddl}) USING parquet TBLPROPERTIES ({properties})"
    )


def insert_with_constraints(df: DataFrame, table: str) -> None:
    """Append valid rows to a keyed table, and rejected rows to ``<table>_refused`` with a reason.

    The reasons are ``null_key``, ``too_long``, ``key_exists``, and ``repeated_key`` for all but one
    of the incoming rows that share a new key. Values are never truncated. Assumes a single writer.
    """
    spark = df.sparkSession
    existing_df = spark.table(table)
    key_cols = _get_primary_key(spark, table)
    length_checks = [
        F.when(F.length(name) > limit, "too_long")
        for name, limit in _get_length_limits(spark, table).items()
    ]
    typed_df = df.select(
        [F.col(field.name).cast(field.dataType) for field in existing_df.schema]
    )
    checked_df = typed_df.withColumn(
        "reason", F.coalesce(F.when(_any_null(key_cols), "null_key"), *length_checks)
    )
    flagged_df = _flag_key_conflicts(checked_df, existing_df, key_cols)
    flagged_df.filter(F.col("reason").isNotNull()).write.saveAsTable(
        f"{table}_refused", format="parquet", mode="append"
    )
    flagged_df.filter(F.col("reason").isNull()).drop("reason").write.insertInto(table)


def _flag_key_conflicts(
    checked_df: DataFrame, existing_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Set ``reason`` on rows whose key conflicts with an existing row or an earlier incoming row."""
    incoming_df = pin(checked_df.withColumn("_row", F.monotonically_increasing_id()))
    incoming_keys_df = incoming_df.filter(F.col("reason").isNull()).select(
        *key_cols, "_row"
    )
    conflicts_df = (
        incoming_keys_df.unionByName(
            existing_df.select(*key_cols, F.lit(_EXISTING_ROW_POSITION).alias("_row"))
        )
        .groupBy(*key_cols)
        .agg(F.min("_row").alias("_owner"), F.max("_row").alias("_last_claim"))
        .filter(F.col("_owner") != F.col("_last_claim"))
    )
    first_row_id = F.col("_owner")
    conflict_reason = F.when(first_row_id == _EXISTING_ROW_POSITION, "key_exists").when(
        first_row_id != F.col("_row"), "repeated_key"
    )
    joined_df = Lookup(conflicts_df, key_cols).join(incoming_df, "left")
    return joined_df.withColumn("reason", F.coalesce("reason", conflict_reason)).select(
        *checked_df.columns
    )


def _any_null(column_names: Sequence[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in column_names))


def _get_primary_key(spark: SparkSession, table: str) -> list[str]:
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {quote_qualified_name(table)}").collect()
    )
    if _PRIMARY_KEY_PROPERTY not in properties:
        raise ValueError(
            f"table {table} has no primary key; create it with create_keyed_table"
        )
    return properties[_PRIMARY_KEY_PROPERTY].split(",")


def _get_length_limits(spark: SparkSession, table: str) -> dict[str, int]:
    columns = spark.sql(f"DESCRIBE TABLE {quote_qualified_name(table)}").collect()
    matches = {
        column.col_name: _CHAR_TYPE_PATTERN.fullmatch(column.data_type)
        for column in columns
    }
    return {name: int(match[1]) for name, match in matches.items() if match}
