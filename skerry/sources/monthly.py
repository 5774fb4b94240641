"""Catalog tables partitioned by calendar month and optionally clustered within each month.

Partition pruning requires a filter on the partition column itself, so these tables include ``part_month``
(``yyyyMM``, null for rows with a null date) and the filters in this module add a predicate on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from skerry.functions.dates import to_year_month, month_number_of, utc_date
from skerry.functions.parsing import quoted
from skerry.operators.relational import require_columns, unique_column_name
from skerry.sources.catalog import create_database_for_table, quote_qualified_name

PART_MONTH = "part_month"


def with_part_month(df: DataFrame, time_column: str) -> DataFrame:
    """Add the partition column. Timezone-aware timestamps are assigned to their UTC month."""
    time_expr = F.col(quoted(time_column))
    return df.withColumn(
        PART_MONTH,
        to_year_month(
            utc_date(time_expr) if _has_timezone(df, time_column) else time_expr
        ),
    )


def write_monthly(
    df: DataFrame, table: str, cluster_by: Sequence[str] = (), *, arranged: bool = False
) -> None:
    """Save ``df`` partitioned by its ``part_month`` column, fully overwriting any existing table."""
    create_database_for_table(df.sparkSession, table)
    output_df = df if arranged else _repartition_by_month(df, cluster_by)
    output_df.write.saveAsTable(
        table, format="parquet", mode="overwrite", partitionBy=PART_MONTH
    )


def save_query(
    spark: SparkSession,
    query: str,
    table: str,
    time_column: str,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Create or overwrite a month-partitioned table with the result of a SQL query, and return the table.

    Raises before writing if a specified column is missing or ``time_column`` is not a date or timestamp.
    """
    result = spark.sql(query)
    require_columns(result, [time_column, *cluster_by])
    if not isinstance(
        _get_column_type(result, time_column),
        (DateType, TimestampType, TimestampNTZType),
    ):
        raise TypeError(f"{time_column} is no date or timestamp")
    write_monthly(with_part_month(result, time_column), table, cluster_by)
    return spark.table(table)


def replace_months(
    df: DataFrame, table: str, cluster_by: Sequence[str] = (), *, arranged: bool = False
) -> None:
    """Overwrite the month partitions present in ``df``, leaving all other partitions untouched.

    The table is created if it does not exist. New files are committed only after all are written, and an
    interrupted run can be recovered by rerunning it. Set ``arranged`` to skip the shuffle when ``df`` is
    already partitioned and clustered as needed, for example when it was read from monthly files.
    """
    spark = df.sparkSession
    create_database_for_table(spark, table)
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {quote_qualified_name(table)} ({df.schema.toDDL()}) USING parquet PARTITIONED BY ({PART_MONTH})"
        )
    output_df = df.select(*map(quoted, spark.table(table).columns))
    if not arranged:
        output_df = _repartition_by_month(output_df, cluster_by)
    # insertInto ignores this option and would truncate the table, and a session config is shared across threads.
    target = (
        f"{quote_qualified_name(table)} WITH ('partitionOverwriteMode' = 'dynamic')"
    )
    spark.sql(f"INSERT OVERWRITE TABLE {target} SELECT * FROM {{rows}}", rows=output_df)


def partition_stats(spark: SparkSession, table: str, time_column: str) -> DataFrame:
    """Return the row count, time range, file count and size in bytes of each month partition."""
    file_stats = (
        spark.table(table)
        .groupBy(PART_MONTH, "_metadata.file_path", "_metadata.file_size")
        .agg(
            F.count("*").alias("total_rows"),
            F.min(time_column).alias("first_at"),
            F.max(time_column).alias("last_at"),
        )
    )
    return file_stats.groupBy(PART_MONTH).agg(
        F.sum("total_rows").alias("total_rows"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("total_bytes"),
    )


def filter_by_timestamp(
    df: DataFrame, time_column: str, instant: datetime, **equality_filters: object
) -> DataFrame:
    """Return the rows where ``time_column`` equals ``instant`` and all ``equality_filters`` match.

    A naive ``instant`` is treated as UTC. On a month-partitioned table, only the matching partition is read.
    """
    if instant.tzinfo:
        instant = instant.astimezone(timezone.utc).replace(tzinfo=None)
    timestamp_literal = instant.isoformat() + (
        "Z" if _has_timezone(df, time_column) else ""
    )
    filtered_df = df.filter(
        F.col(time_column)
        == F.lit(timestamp_literal).cast(df.schema[time_column].dataType)
    )
    if PART_MONTH in df.columns:
        filtered_df = filtered_df.filter(
            F.col(PART_MONTH) == month_number_of(instant)
        ).drop(PART_MONTH)
    for column, value in equality_filters.items():
        filtered_df = filtered_df.filter(F.col(column) == value)
    return filtered_df


def filter_by_months(
    df: DataFrame, date_column: str, months: Iterable[int | None]
) -> DataFrame:
    """Filter to ``months`` with a predicate that can be pushed down on any table. None selects null dates."""

    def build_month_predicate(month: int | None) -> Column:
        if PART_MONTH in df.columns:
            return F.col(PART_MONTH).eqNullSafe(month)
        if month is None:
            return F.col(date_column).isNull()
        month_start = date(*divmod(month, 100), 1)
        return F.col(date_column).between(month_start, F.last_day(F.lit(month_start)))

    return df.filter(reduce(or_, map(build_month_predicate, months), F.lit(False)))


def _get_column_type(df: DataFrame, column: str) -> DataType:
    return df.select(quoted(column)).schema[0].dataType


def _has_timezone(df: DataFrame, time_column: str) -> bool:
    return isinstance(_get_column_type(df, time_column), TimestampType)


def _repartition_by_month(df: DataFrame, cluster_by: Sequence[str]) -> DataFrame:
    """Repartition by month to limit the file count while letting a large month span multiple tasks.

    When clustering, the input partition ID is the last range key, so even a heavily skewed value is split.
    """
    if not cluster_by:
        return df.hint("rebalance", PART_MONTH)
    sort_columns = [PART_MONTH, *map(quoted, cluster_by)]
    salt_column = unique_column_name("split", df)
    repartitioned_df = df.withColumn(
        salt_column, F.spark_partition_id()
    ).repartitionByRange(*sort_columns, salt_column)
    return repartitioned_df.drop(salt_column).sortWithinPartitions(*sort_columns)
