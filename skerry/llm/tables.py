"""DataFrame helpers for document tables that avoid name collisions with the caller's columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skerry.operators.lookup import Lookup
from skerry.operators.relational import unique_column_name

# A word is a run of characters other than ASCII whitespace, matching ``bytes.split`` exactly.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def row_identity(key: str, *content_cols: str) -> Column:
    """Build a compact join key for matching results back to their rows, even if keys are null or duplicated."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(*content_cols).alias("digest"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where an array function would evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers, embedded in the query plan as a single SQL literal."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column with the same name."""
    name = unique_column_name("fields", df)
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def with_lookup_column(
    df: DataFrame, name: str, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add column ``name`` by looking up ``key`` in a (unique key, value) table. Unmatched rows get null."""
    key_col = unique_column_name("on", df)
    value_col = unique_column_name("value", df)
    joined = Lookup(lookup_df.toDF(key_col, value_col), [key_col]).join(
        df.withColumn(key_col, key), "left"
    )
    return joined.withColumn(name, F.col(value_col)).drop(key_col, value_col)


def anti_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column DataFrame ``keys_df``."""
    key_col = unique_column_name("on", df)
    return (
        Lookup(keys_df.toDF(key_col).distinct(), [key_col])
        .join(df.withColumn(key_col, key), "left_anti")
        .drop(key_col)
    )


def collect_distinct(df: DataFrame, max_values: int) -> list:
    """Collect a single-column DataFrame's distinct values, ascending with null last. Raise if over ``max_values``."""
    distinct = df.toDF("value").distinct()
    values = [
        row.value
        for row in distinct.orderBy(F.asc_nulls_last("value")).take(max_values + 1)
    ]
    if len(values) > max_values:
        raise ValueError(
            f"{df.columns[0]} has more than {max_values:,} distinct values"
        )
    return values


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
