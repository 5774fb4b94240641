"""Tokenize a corpus into shards of raw token ids, with a minimal perfect hash index over its keys.

Texts are range-partitioned by key in a single shuffle. Each task tokenizes its partition and streams it
to one shard. The index is hash-partitioned, so each index partition is built in its own task from
a bounded number of keys. See ``token_files`` for the file layout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from skerry.llm import token_files
from skerry.llm.arrays import split_by_weight
from skerry.llm.pretokens import PIECE_SLICE_BYTES, PieceEncoder, read_tokenizer
from skerry.llm.tables import get_shuffle_partitions
from skerry.llm.tasks import (
    WorkerSingleton,
    map_text_batches,
    iter_text_slices,
    encode_utf8,
)
from skerry.llm.token_files import StoreFiles, TokenFiles, index_name, shard_name
from skerry.operators.ordering import with_row_index
from skerry.sources import storage
from skerry.workspace import pin

_KEYS_FILE = "keys.parquet"
_KEYS_PER_INDEX_PART = 250_000
_TOKENS_PER_BATCH = 2**21


class TokenStore:
    """Distributed reader for a token store. ``files.get(key)`` fetches one document without a Spark job."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.files = TokenFiles.open(storage.qualify_path(spark, folder))

    def keys(self) -> DataFrame:
        """Return the ``key`` and ``copy`` of every stored document."""
        return self._spark.read.parquet(f"{self.files.folder}/{_KEYS_FILE}")

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Fetch the documents identified by the ``key`` and ``copy`` columns, omitting any that are not found.

        The result has ``key``, ``copy``, ``start`` (the document's global token offset in the store),
        ``n_tokens`` and ``ids``. ``ids`` is an array or, if ``packed`` is set, a binary value holding
        little-endian 32-bit integers.
        """
        folder = self.files.folder
        id_type = np.dtype(self.files.id_type)
        shard_starts = WorkerSingleton.of(
            self._spark, np.cumsum([0, *self.files.shard_tokens])
        )

        def read_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_id = TaskContext.get().partitionId()
            for batch in chain.from_iterable(map(_split_by_token_budget, batches)):
                offsets = batch["offset"].to_numpy()
                lengths = batch["n_tokens"].to_numpy()
                with StoreFiles(folder).open(shard_name(shard_id)) as file:
                    flat_ids = token_files.read_ids(file, id_type, offsets, lengths)
                ids = _group_ids_by_document(flat_ids, lengths, packed)
                token_columns = {
                    "start": offsets + shard_starts.value[shard_id],
                    "n_tokens": lengths,
                    "ids": ids,
                }
                yield pa.record_batch(
                    {"key": batch["key"], "copy": batch["copy"], **token_columns}
                )

        locations = self._locate(keys).repartitionById(
            len(self.files.shard_tokens), "shard"
        )
        columns_ddl = f"copy bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
        return locations.sortWithinPartitions("offset").mapInArrow(
            read_shard, _schema_with_key(keys, columns_ddl)
        )

    def _locate(self, keys: DataFrame) -> DataFrame:
        folder = self.files.folder

        def lookup_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = None
            for batch in batches:
                if index is None:
                    with StoreFiles(folder).open(
                        index_name(TaskContext.get().partitionId())
                    ) as file:
                        index = pa.BufferReader(file.read())
                found, records = token_files.lookup_records(
                    index, batch["name"].to_numpy(zero_copy_only=False)
                )
                matched = batch.filter(found)
                lengths = records["n_tokens"].astype(np.int64)
                locations = {
                    "shard": records["shard"],
                    "offset": records["offset"],
                    "n_tokens": lengths,
                }
                yield pa.record_batch(
                    {"key": matched["key"], "copy": matched["copy"], **locations}
                )

        lookup_keys = _repartition_by_index_part(
            keys.select("key", F.col("copy").cast("bigint")), self.files.index_parts
        )
        return lookup_keys.mapInArrow(
            lookup_locations,
            _schema_with_key(
                keys, "copy bigint, shard int, offset bigint, n_tokens bigint"
            ),
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 2**28,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the token ids in ascending ``key`` order.

    A null or empty text is stored as just ``end_id``. Keys must be integers or strings; nulls sort last.
    Rows with duplicate keys are all stored contiguously and numbered from 0 in ``copy``; a hot key can
    span several shards. Each shard covers up to roughly ``shard_bytes`` of text. ``folder`` must not
    exist yet, and the store is readable once its manifest is written. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(docs.sparkSession, folder)
    texts = docs.select(F.col(key).alias("key"), encode_utf8(text).alias("text"))
    if not isinstance(texts.schema["key"].dataType, (IntegralType, StringType)):
        raise TypeError(f"column {key} must hold integers or strings")
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    tokenizer_spec = read_tokenizer(tokenizer)
    id_type = np.promote_types(
        PieceEncoder(tokenizer_spec).id_type, np.min_scalar_type(end_id)
    ).newbyteorder("<")

    num_rows, text_bytes = texts.agg(F.count("*"), F.sum(F.length("text") + 1)).first()
    num_shards = max(
        min(get_shuffle_partitions(spark), num_rows),
        math.ceil((text_bytes or 1) / shard_bytes),
    )
    num_index_parts = max(
        min(get_shuffle_partitions(spark), num_rows),
        math.ceil((num_rows or 1) / _KEYS_PER_INDEX_PART),
    )
    locations = pin(
        _write_shards(
            texts,
            folder,
            num_shards,
            WorkerSingleton(spark, PieceEncoder, tokenizer_spec),
            id_type,
            end_id,
        )
    )
    index_entries = pin(with_row_index(locations, "copy", ["shard", "offset"], ["key"]))
    index_entries.select("key", "copy").write.parquet(f"{folder}/{_KEYS_FILE}")
    _write_index(index_entries, folder, num_index_parts)

    token_counts = dict(locations.groupBy("shard").sum("n_tokens").collect())
    shard_tokens = [token_counts.get(shard_id, 0) for shard_id in range(num_shards)]
    manifest = {
        "id_type": id_type.str,
        "end_id": end_id,
        "shard_tokens": shard_tokens,
        "index_parts": num_index_parts,
    }
    storage.write_json_atomic(spark, f"{folder}/{token_files.MANIFEST_FILE}", manifest)
    return TokenStore(spark, folder)


def _write_shards(
    texts: DataFrame,
    folder: str,
    num_shards: int,
    encoder: WorkerSingleton[PieceEncoder],
    id_type: np.dtype,
    end_id: int,
) -> DataFrame:
    """Write the shards and return each row's location. A retried task rewrites the same bytes to the same path."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        with StoreFiles(folder).create(shard_name(shard_id)) as file:
            for batch in batches:
                length_chunks = []
                for text_slice in iter_text_slices(batch["text"], PIECE_SLICE_BYTES):
                    ids, offsets = encoder.value.encode(text_slice)
                    file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
                    length_chunks.append(np.diff(offsets) + 1)
                lengths = np.concatenate(length_chunks)
                ends = tokens_written + np.cumsum(lengths)
                tokens_written = ends[-1]
                locations = {
                    "shard": np.full(len(ends), shard_id, np.int32),
                    "offset": ends - lengths,
                    "n_tokens": lengths,
                }
                yield pa.record_batch({"key": batch["key"], **locations})

    # The input partition id only breaks ties between byte-identical rows.
    sort_keys = [F.asc_nulls_last("key"), F.col("digest")]
    partitioned = texts.withColumns(
        {"digest": F.xxhash64("text"), "split": F.spark_partition_id()}
    )
    partitioned = partitioned.repartitionByRange(
        num_shards, *sort_keys, "split"
    ).sortWithinPartitions(*sort_keys)
    schema = _schema_with_key(texts, "shard int, offset bigint, n_tokens bigint")
    return map_text_batches(partitioned.select("key", "text"), write_shard, schema)


def _write_index(index_entries: DataFrame, folder: str, num_partitions: int) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = []
        records = [np.empty(0, token_files.RECORD_DTYPE)]
        for batch in batches:
            names.extend(batch["name"].to_numpy(zero_copy_only=False))
            records.append(np.zeros(len(batch), token_files.RECORD_DTYPE))
            for field in ("shard", "offset", "n_tokens"):
                records[-1][field] = batch[field].to_numpy()
        with StoreFiles(folder).create(
            index_name(TaskContext.get().partitionId())
        ) as file:
            token_files.write_index(file, names, np.concatenate(records))
        yield pa.record_batch({"keys": [len(names)]})

    _repartition_by_index_part(index_entries, num_partitions).mapInArrow(
        write_partition, "keys bigint"
    ).collect()


def _repartition_by_index_part(keys: DataFrame, num_partitions: int) -> DataFrame:
    """Add the index lookup key ``name`` and repartition so that Spark partition ids match index partition ids."""
    with_name = keys.withColumn("name", F.concat_ws(":", "copy", "key").cast("binary"))
    return with_name.repartitionById(
        num_partitions, F.pmod(F.xxhash64("name"), F.lit(num_partitions)).cast("int")
    )


def _schema_with_key(df: DataFrame, columns_ddl: str) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, {columns_ddl}"


def _split_by_token_budget(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for row_slice in split_by_weight(
            batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
        )
    )


def _group_ids_by_document(
    ids: np.ndarray, lengths: np.ndarray, packed: bool
) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    ids_int32 = ids.astype("<i4")
    if packed:
        return pa.Array.from_buffers(
            pa.binary(),
            len(lengths),
            [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids_int32)],
        )
    return pa.ListArray.from_arrays(offsets, ids_int32)
