"""Running totals and row numbers over groups that are too large for one task.

A window function sorts each group in a single task. These operators first split the rows into range
partitions of similar size along the sort order. Each partition computes a local running total, which
is then offset by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.workspace import pin

RANGE_ID = "_slice"


def with_range_id(
    df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None = None
) -> DataFrame:
    """Add a range partition ID that is non-decreasing along ``order_by``.

    Ties in ``order_by`` are broken by input partition ID. Spark samples the range boundaries, so the
    result is pinned to keep the IDs stable across downstream reads and retries.
    """
    partition_args = [num_partitions] if num_partitions else []
    partitioned = df.withColumn(RANGE_ID, F.spark_partition_id()).repartitionByRange(
        *partition_args, *order_by, RANGE_ID
    )
    return pin(partitioned.withColumn(RANGE_ID, F.spark_partition_id()))


def with_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str | Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the sum of ``amount`` over the preceding rows that share the same ``keys``."""
    partitioned = with_range_id(df, [*keys, *order_by]).withColumn(
        "_group", F.struct(F.lit(0), *keys)
    )

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], sort_cols: Sequence[str | Column]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    # Only a partition's first group can have rows in earlier partitions, so each has at most one offset.
    offsets = (
        partitioned.groupBy("_group", RANGE_ID)
        .agg(F.sum(amount).alias("_total"))
        .select(
            "_group",
            RANGE_ID,
            sum_preceding(F.col("_total"), ["_group"], [RANGE_ID]).alias("_offset"),
        )
        .filter(F.col("_offset") != 0)
    )
    local_sums = partitioned.withColumn(
        output_col, sum_preceding(amount, [RANGE_ID, *keys], order_by)
    )
    joined = local_sums.join(F.broadcast(offsets), ["_group", RANGE_ID], "left")
    return joined.select(
        *df.columns,
        (F.col(output_col) + F.coalesce("_offset", F.lit(0))).alias(output_col),
    )


def with_row_index(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the zero-based row number within each group of ``keys``."""
    return with_exclusive_running_sum(df, output_col, F.lit(1), order_by, keys)
