"""Apply a Python generator to the rows of each partition, for transformations that SQL cannot express."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 4096


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through ``func`` as tuples.

    Output is flushed whenever an input batch is exhausted. Spark caps input batches by byte size, so
    memory usage stays bounded even if individual values are large.
    """
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches_read = 0

        def iter_rows() -> Iterator[tuple]:
            nonlocal batches_read
            for batch in batches:
                batches_read += 1
                yield from zip(*map(python_values, batch.columns))

        for _, results in groupby(func(iter_rows()), lambda _: batches_read):
            for rows in batched(results, _ROWS_PER_BATCH):
                yield from pa.table(
                    [list(column) for column in zip(*rows)], schema=arrow_schema
                ).to_batches()

    return df.mapInArrow(process_partition, schema)


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using NumPy where lossless to avoid ``to_pylist``'s per-value overhead."""
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if (
        pa.types.is_integer(column.type)
        or pa.types.is_floating(column.type)
        or pa.types.is_boolean(column.type)
    ):
        values = (
            column.fill_null(pa.scalar(0).cast(column.type))
            .to_numpy(zero_copy_only=False)
            .astype(object)
        )
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return column.to_pylist()
