"""DataFrame helpers for relational operations that need more than one Spark call."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any columns missing from ``df``. Matching is case-insensitive, as in Spark."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing]
    if missing:
        raise ValueError(
            f"missing columns: {', '.join(missing)} (the table has: {', '.join(df.columns)})"
        )


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``, ignoring case."""
    existing = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing:
        name += "_"
    return name


def except_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike ``DataFrame.drop``, raise an error if one does not exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows, nulls last. The other columns break ties, so the result is deterministic."""
    sort_cols = [*order_by, *(name for name in df.columns if name not in order_by)]
    return df.orderBy(*map(F.asc_nulls_last, sort_cols)).limit(n)


def counts_with_total(
    df: DataFrame,
    keys: Sequence[str | Column],
    count_col: str,
    total_col: str = "total",
) -> DataFrame:
    """Return the row count per key as ``count_col`` and the overall row count as ``total_col``.

    The total is a scalar subquery over the same aggregate, so the input is scanned once.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias(count_col))
    return counts.withColumn(total_col, counts.select(F.sum(count_col)).scalar())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that downstream filters reuse computed columns. Rows are unchanged.

    The optimizer pushes a filter below a projection by inlining the projected expressions, which
    parses every row several times. It cannot push anything below the generator used here.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
