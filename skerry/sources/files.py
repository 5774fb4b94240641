"""Readers for JSON Lines and whole binary files."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skerry.operators.arrow_rows import register_pickle_by_value
from skerry.sources import storage
from skerry.sources.literal import literal_table
from skerry.workspace import pin

register_pickle_by_value(__name__)

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2**22
_BYTES_PER_TASK = 2**27
_FILES_PER_TASK = 10_000
_FOLDERS_PER_TASK = 100
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines, failing the job on any record that does not match ``schema``."""
    return spark.read.json(path, schema, mode="FAILFAST")


def read_whole_files(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> DataFrame:
    """Recursively read files matching ``pattern`` as ``path``, ``modificationTime``, ``length`` and ``content``.

    The glob pattern filters file names during listing, so other files are never opened. As in Spark's
    readers, empty files and names starting with a dot or an underscore are skipped.

    Listing is distributed: each directory is listed by a single task, and results are never collected to
    the driver. This requires a directory that Arrow can open. Any other path falls back to Spark's
    ``binaryFile`` reader, which holds the entire listing in one process.
    """
    root = storage.qualify_path(spark, directory).removesuffix("/") + "/"
    if not _is_arrow_folder(root):
        return (
            spark.read.format("binaryFile")
            .options(pathGlobFilter=pattern, recursiveFileLookup=True)
            .load(directory)
        )
    files = _list_files_recursively(spark, root, storage.glob_to_regex(spark, pattern))
    num_files, total_bytes = files.agg(
        F.count("*"), F.zeroifnull(F.sum("length"))
    ).first()
    repartitioned_df = _repartition_by_path(
        files, num_files, num_files / _FILES_PER_TASK + total_bytes / _BYTES_PER_TASK
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return repartitioned_df.mapInArrow(partial(_read_files, root), schema)


def _list_files_recursively(
    spark: SparkSession, root: str, name_regex: str
) -> DataFrame:
    """List files breadth-first. Paths are relative to ``root``, and directory paths end with a slash."""
    list_dirs = partial(_list_folders, root, name_regex)
    is_dir = F.col("path").endswith("/")
    directories = literal_table(spark, [("",)], "path string")
    num_dirs = 1
    files_by_level = []
    while num_dirs:
        repartitioned_df = _repartition_by_path(
            directories, num_dirs, num_dirs / _FOLDERS_PER_TASK
        )
        entries = pin(
            repartitioned_df.mapInArrow(
                list_dirs, "path string, modified bigint, length bigint"
            )
        )
        files_by_level.append(entries.filter(~is_dir))
        directories = entries.filter(is_dir).select("path")
        num_dirs = directories.count()
    modification_time = F.timestamp_millis("modified").alias("modificationTime")
    return reduce(DataFrame.unionByName, files_by_level).select(
        "path", modification_time, "length"
    )


def _repartition_by_path(
    entries: DataFrame, num_entries: int, estimated_tasks: float
) -> DataFrame:
    num_tasks = max(
        entries.sparkSession.sparkContext.defaultParallelism, math.ceil(estimated_tasks)
    )
    return entries.repartition(max(1, min(num_entries, num_tasks)), "path")


def _list_folders(
    root: str, name_regex: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = _resolve_file_system(root)
    for directory in (path for batch in batches for path in batch["path"].to_pylist()):
        listing = file_system.get_file_info(fs.FileSelector(base_path + directory))
        for entries in batched(filter(_is_visible, listing), _ENTRIES_PER_BATCH):
            names = [entry.base_name for entry in entries]
            dir_mask = [not entry.is_file for entry in entries]
            columns = {
                "path": [
                    directory + name + "/" * is_dir
                    for name, is_dir in zip(names, dir_mask)
                ],
                "modified": [(entry.mtime_ns or 0) // 10**6 for entry in entries],
                "length": [entry.size or 0 for entry in entries],
            }
            yield pa.record_batch(columns).filter(
                pc.or_(dir_mask, pc.match_substring_regex(names, name_regex))
            )


def _is_visible(entry: fs.FileInfo) -> bool:
    is_dir_or_nonempty = entry.type == fs.FileType.Directory or (
        entry.is_file and entry.size > 0
    )
    return is_dir_or_nonempty and not _HIDDEN_NAME_PATTERN.fullmatch(entry.base_name)


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield file contents in batches of a few megabytes, so a task never holds many large files in memory."""
    file_system, base_path = _resolve_file_system(root)

    def read_bytes(path: str) -> bytes:
        with file_system.open_input_file(base_path + path) as file:
            return file.read()

    for batch in batches:
        lengths = batch["length"].to_numpy()
        start_indices = np.unique(
            (np.cumsum(lengths) - lengths) // _BYTES_PER_BATCH, return_index=True
        )[1]
        for start, end in pairwise([*start_indices.tolist(), len(batch)]):
            files = batch[start:end]
            paths = files["path"].to_pylist()
            qualified_files = files.set_column(
                0, "path", pa.array([root + path for path in paths])
            )
            yield qualified_files.append_column(
                "content", pa.array(map(read_bytes, paths), pa.binary())
            )


def _is_arrow_folder(root: str) -> bool:
    try:
        file_system, base_path = _resolve_file_system(root)
        return file_system.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    file_system, base_path = fs.FileSystem.from_uri(
        quote(root, safe=":/@").replace("s3a://", "s3://", 1)
    )
    return file_system, base_path.removesuffix("/") + "/"
