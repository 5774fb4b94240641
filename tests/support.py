"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.session import BROADCAST_BYTES, HOT_KEY_ROWS
from skerry.sources.literal import literal_table

# These settings force small test tables through the code paths intended for very large tables.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "-1",
    HOT_KEY_ROWS: "60",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def data_folder(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def evaluate_expression(
    spark: SparkSession, expression: Column, value_type: str, values: Iterable
) -> list:
    """Load ``values`` into a column named ``value`` and return the result of ``expression`` for each row."""
    df = literal_table(spark, [(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(expression).collect()]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect the values of one column in DataFrame order."""
    return [row[column_name] for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:8]} vs {expected_rows[:8]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    expected = connection.sql(sql)
    types = [
        _SPARK_TYPE_NAMES.get(name, name)
        for name in (str(dtype).lower() for dtype in expected.types)
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} vs {list(zip(expected.columns, types))}"
    assert_same_rows(df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the DataFrame's largest output partition."""
    return max(
        Counter(
            collect_column(df.select(F.spark_partition_id().alias("task")), "task")
        ).values()
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
