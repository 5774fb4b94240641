"""Helpers for simulating incremental file arrival and injecting failures in streaming tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skerry.streaming.tables import AppendTable


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def append_files(folder: Path, table: pa.Table, files: int = 1) -> str:
    """Append a table's rows to a folder as numbered Parquet files with increasing modification times."""
    folder.mkdir(exist_ok=True)
    start_index = len(list(folder.iterdir()))
    rows_per_file = -(-len(table) // files)
    for index in range(start_index, start_index + files):
        path = folder / f"{index:03d}.parquet"
        pq.write_table(
            table.slice((index - start_index) * rows_per_file, rows_per_file), path
        )
        os.utime(path, (1e9 + index, 1e9 + index))
    return str(folder)


@contextmanager
def crash_after_writing(table: str, failing_batch: int) -> Iterator[None]:
    """Inject a failure after a batch is written to a table but before it is checkpointed, and expect the query to fail."""
    original_write = AppendTable.write

    def write_and_crash(self, df, batch):
        original_write(self, df, batch)
        if self.folder.endswith(table) and batch == failing_batch:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(AppendTable, "write", write_and_crash)
        yield
