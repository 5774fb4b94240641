"""Helpers for running NumPy code on small batches of texts inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Value = TypeVar("Value")

SLICE_BYTES = 2**18
_BYTES_PER_ROW = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


class WorkerSingleton(Generic[Value]):
    """A value built lazily from a broadcast ``factory(*args)``, once per Python worker, and reused across its tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Value], *args: object
    ) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(partial(factory, *args))}
        )

    @classmethod
    def of(cls, spark: SparkSession, value: Value) -> WorkerSingleton[Value]:
        """Wrap an existing value."""
        return cls(spark, lambda: value)

    @property
    def value(self) -> Value:
        """This worker's instance, initialized on first access."""
        state = self._shared.value
        if "value" not in state:
            _release_freed_memory()
            state["value"] = pickle.loads(state["recipe"])()
            del state["recipe"]
            _release_freed_memory()
        return state["value"]


def encode_utf8(text: str | Column) -> Column:
    """Cast a text column to bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive slices of whole texts, about ``slice_bytes`` each. A longer text gets its own slice."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    start = 0
    while start < len(texts):
        consumed_bytes = cumulative_bytes[start - 1] if start else 0
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_bytes, consumed_bytes + slice_bytes, side="right"
                )
            ),
        )
        yield texts[start:stop].to_numpy(zero_copy_only=False).tolist()
        start = stop


def map_texts(
    func: Callable[..., pa.Array | np.ndarray | list],
    return_type: str,
    text: str | Column,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` per slice, passing texts as bytes and extra columns as NumPy arrays.

    The UDF is marked non-deterministic only to stop the optimizer from evaluating it twice.
    """
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results, start = [pa.array([], arrow_type)], 0
        for texts in iter_text_slices(columns[0], slice_bytes):
            result = func(
                texts,
                *(column.slice(start, len(texts)).to_numpy() for column in columns[1:]),
            )
            results.append(
                result.cast(arrow_type)
                if isinstance(result, pa.Array)
                else pa.array(result, arrow_type)
            )
            start += len(texts)
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, spark_type).asNondeterministic()(
        encode_utf8(text), *extra_cols
    )


def map_text_batches(
    texts: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size suited to rows that contain whole texts."""
    _limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(func, schema)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows`` rows, keeping each key in one table."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if buffered_rows >= target_rows and last_key_start:
            yield pa.Table.from_batches([*buffer[:-1], batch.slice(0, last_key_start)])
            buffer = [batch.slice(last_key_start)]
            buffered_rows = len(batch) - last_key_start
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With whole documents, each task would hold several 64 MiB batches
    off-heap, in both the JVM and the Python worker.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_freed_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across stages. The Arrow and system allocators would otherwise each retain their peak
    allocation from earlier stages, and neither can reuse memory held by the other.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
