"""Deterministic sampling with hard limits on row count and total size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.operators.lookup import Lookup

_LEVELS_PER_HALVING = 16
_HASH_RANGE = 2**52


def bounded_sample(
    df: DataFrame,
    key: Column,
    size: Column,
    max_rows: int,
    max_size: int,
    stratum: Column | None = None,
) -> DataFrame:
    """Sample at most ``max_rows`` rows with a total ``size`` of at most ``max_size`` from each stratum.

    A stratum within both limits is returned in full. Otherwise the hash of ``key`` assigns each row a level,
    with higher levels being rarer, and levels are included in descending order while they fit. A level that
    exceeds a limit on its own, as when many rows share a key, is skipped. Only per-level aggregates are
    shuffled, and the sample does not depend on partitioning.
    """
    uniform_hash = (F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE)) + 1) / _HASH_RANGE
    with_levels = df.select(
        F.struct("*").alias("row"),
        F.struct(F.lit(0) if stratum is None else stratum).alias("stratum"),
        F.floor(-F.log2(uniform_hash) * _LEVELS_PER_HALVING).alias("level"),
        size.alias("size"),
    )

    def within_limits(row_count: Column, total_size: Column) -> Column:
        return (row_count <= max_rows) & (total_size <= max_size)

    level_window = Window.partitionBy("stratum").orderBy(F.desc("level"))
    selected_levels = (
        with_levels.groupBy("stratum", "level")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
        .filter(within_limits(F.col("rows"), F.col("size")))
        .withColumn(
            "fits",
            within_limits(
                F.sum("rows").over(level_window), F.sum("size").over(level_window)
            ),
        )
        .filter("fits")
        .select("stratum", "level")
    )
    return (
        Lookup(selected_levels, ["stratum", "level"]).join(with_levels).select("row.*")
    )
