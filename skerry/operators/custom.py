"""Apply user-defined Python functions to a column in Arrow batches.

Functions receive plain Python values and are never called with null. They are pickled and sent to the
executors, so an imported function's module must be available there too. Any exception fails the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from skerry.operators.arrow_rows import (
    map_rows,
    python_values,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

_MAX_KEYS_PER_TASK = 200_000


def map_values(
    df: DataFrame,
    input_col: str,
    func: Callable[[Any], Any],
    result_type: DataType | str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to each value of ``input_col``, preserving nulls."""
    arrow_type = to_arrow_type(_parse_data_type(result_type))

    @F.arrow_udf(result_type)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else func(value) for value in python_values(values)],
            arrow_type,
        )

    return df.withColumn(output_col, apply(input_col))


def flat_map_values(
    df: DataFrame,
    input_col: str,
    func: Callable[[Any], Iterable[Any]],
    element_type: DataType | str,
    output_col: str,
    position: str = "position",
) -> DataFrame:
    """Replace ``input_col`` with the exploded results of ``func`` and their zero-based ``position``."""
    mapped_df = map_values(
        df,
        input_col,
        lambda value: list(func(value)),
        ArrayType(_parse_data_type(element_type)),
        "_values",
    )
    return mapped_df.select(
        *df.drop(input_col).columns, F.posexplode("_values").alias(position, output_col)
    )


def reduce_by_key(
    df: DataFrame,
    key_col: str,
    value_col: str,
    reducers: Mapping[str, Callable[[Any, Any], Any]],
) -> DataFrame:
    """Reduce the non-null values of ``value_col`` by ``key_col``, producing one column per reducer.

    Reducers must be associative and commutative. Each task performs a map-side combine first, so even
    a heavily skewed key contributes only about one row per task to the shuffle.
    """
    combiners = list(reducers.values())

    def combine(left: tuple, right: tuple) -> tuple:
        return left[0], *(
            func(a, b) for func, a, b in zip(combiners, left[1:], right[1:])
        )

    def combine_unsorted(rows: Iterator[tuple]) -> Iterator[tuple]:
        accumulators: dict[Any, tuple] = {}
        for row in rows:
            accumulators[row[0]] = (
                combine(accumulators[row[0]], row) if row[0] in accumulators else row
            )
            if len(accumulators) >= _MAX_KEYS_PER_TASK:
                yield from accumulators.values()
                accumulators.clear()
        yield from accumulators.values()

    def combine_sorted(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (reduce(combine, group) for _, group in groupby(rows, itemgetter(0)))

    values_df = df.where(F.col(value_col).isNotNull()).select(
        key_col, *(F.col(value_col).alias(name) for name in reducers)
    )
    partial_agg_df = map_rows(values_df, combine_unsorted, values_df.schema)
    return map_rows(
        partial_agg_df.repartition(key_col).sortWithinPartitions(key_col),
        combine_sorted,
        values_df.schema,
    )


def _parse_data_type(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
