"""Skew-aware joins between a large DataFrame and a lookup table of unknown size."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from skerry.functions.parsing import quoted
from skerry.operators.relational import unique_column_name
from skerry.session import get_broadcast_threshold, get_hot_key_threshold
from skerry.workspace import pin

logger = logging.getLogger(__name__)

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_FIELD_BYTES = 16
_MAX_SALTED_KEYS = 100_000


class Lookup:
    """A lookup table with few rows per key, materialized once and sized to choose a join strategy.

    If it fits within ``spark.skerry.broadcastBytes``, it is broadcast and the other side is not shuffled.
    Otherwise the other side's keys are counted, and both sides are shuffled with the hot keys salted.
    Adaptive query execution (AQE) is not enough here: it splits a skewed join only if neither side comes
    directly from an aggregation, and most lookup tables do.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = pin(table)
        self.keys = list(keys)
        self.row_count, size_bytes = self.table.agg(
            F.count("*"), F.sum(_estimate_row_bytes(table))
        ).first()
        self.is_broadcast = (size_bytes or 0) <= get_broadcast_threshold(
            table.sparkSession
        )
        if not self.is_broadcast:
            logger.info(
                "the lookup table on %s has %s bytes and is shuffled, not broadcast",
                self.keys,
                size_bytes,
            )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Return ``rows.join(table, keys, how)`` for an inner, left, left semi or left anti join.

        Unless the table is broadcast, ``rows`` is scanned twice, so pin it first if it is expensive to compute.
        """
        if how not in _JOIN_TYPES:
            raise ValueError(
                f"a lookup join is one of {', '.join(_JOIN_TYPES)}, not {how!r}"
            )
        if self.is_broadcast:
            return rows.join(F.broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` to reduce skew.

    No key sends much more than ``spark.skerry.hotKeyRows`` rows to a single task. ``rows`` is scanned
    twice, and no part of ``table`` is ever broadcast.
    """
    hash_col, salt_count_col, salt_col = (
        unique_column_name(base, rows, table) for base in ("key", "salts", "salt")
    )
    hot_keys = F.broadcast(_find_hot_keys(rows, keys).toDF(hash_col, salt_count_col))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn(hash_col, F.xxhash64(*keys)).join(
            hot_keys, hash_col, "left"
        )
        return joined.withColumn(salt_col, salt).drop(hash_col, salt_count_col)

    salt_count = F.coalesce(salt_count_col, F.lit(1))
    key_casts = {
        name: F.col(name).try_cast(rows.schema[name].dataType) for name in keys
    }
    salted = with_salt(rows, F.spark_partition_id() % salt_count)
    replicated = with_salt(
        table.withColumns(key_casts), F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(salt_col)


def _estimate_row_bytes(table: DataFrame) -> Column:
    size_bytes = F.lit(_FIELD_BYTES * (len(table.columns) + 1)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            size_bytes += F.coalesce(
                F.octet_length(F.col(quoted(field.name)).cast("string")), F.lit(0)
            )
    return size_bytes


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hash of each hot key and the number of salt buckets it needs.

    The result is capped so that it can be broadcast. Any key beyond the cap is still joined, unsalted,
    and accounts for less than ``1 / _MAX_SALTED_KEYS`` of the rows.
    """
    key_counts = rows.groupBy(F.xxhash64(*keys).alias("_key")).count()
    salt_count = F.ceil(F.col("count") / get_hot_key_threshold(rows.sparkSession)).cast(
        "int"
    )
    hot_keys = key_counts.select("_key", salt_count.alias("_salts")).filter(
        F.col("_salts") > 1
    )
    return pin(hot_keys.orderBy(F.desc("_salts")).limit(_MAX_SALTED_KEYS))
