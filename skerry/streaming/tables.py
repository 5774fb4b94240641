"""Parquet tables with idempotent micro-batch writes.

Spark retries the last batch after a crash. Both table types write each batch to its own directory,
which a retry overwrites, so no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skerry.operators.lookup import Lookup
from skerry.sources.literal import literal_table
from skerry.sources.storage import exists, find, total_bytes

_CHANGE_SETS_PER_SNAPSHOT = 8
_MAX_CHANGE_SETS = 256
_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table partitioned by ``batch``."""

    spark: SparkSession
    folder: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the partition for ``batch_id``, overwriting any previous attempt."""
        writer = df.select(*StructType.fromDDL(self.schema).names).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._path(batch_id), "overwrite"
        )

    def batches(self) -> list[int]:
        """Return the IDs of all committed batches in ascending order."""
        markers = find(self.spark, self.folder, "batch=*/_SUCCESS")
        return sorted(
            int(marker.rpartition("batch=")[2].partition("/")[0]) for marker in markers
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return exists(self.spark, f"{self._path(batch_id)}/_SUCCESS")

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            total_bytes(self.spark, self._path(batch_id)) for batch_id in batch_ids
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return literal_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*map(self._path, batch_ids))
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only its changed rows.

    Reads return the latest version of each key. Change sets are compacted into a new snapshot once
    they reach half the size of the last one, which bounds write amplification, or after at most 256
    batches. The stream never reads or lists batches older than the latest two snapshots again, so
    they may be expired.

    Files are sorted by a hash bucket of the first key column, so reading a few keys skips most of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).names
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, deleted boolean, bucket int"
        )
        self._snapshots = AppendTable(
            spark, f"{path}/snapshots", f"{schema}, deleted boolean, bucket int"
        )

    def write(
        self, upserts: DataFrame, batch_id: int, deletes: DataFrame | None = None
    ) -> None:
        """Write a batch's full change set. Keys in ``upserts`` must be unique and absent from ``deletes``."""
        changes = upserts.withColumn("deleted", F.lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self._keys, F.lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.write(
            changes.withColumn("bucket", self._bucket()).sortWithinPartitions("bucket"),
            batch_id,
        )

        snapshot_ids, change_ids = self._parts(before=batch_id + 1)
        check_compaction = (
            change_ids and len(change_ids) % _CHANGE_SETS_PER_SNAPSHOT == 0
        )
        if check_compaction and (
            len(change_ids) >= _MAX_CHANGE_SETS
            or 2 * self._changes.size(change_ids) >= self._snapshots.size(snapshot_ids)
        ):
            snapshot_df = self.read(before=batch_id + 1).withColumns(
                {"deleted": F.lit(False), "bucket": self._bucket()}
            )
            partitioned_df = snapshot_df.repartitionByRange("bucket", *self._keys)
            self._snapshots.write(
                partitioned_df.sortWithinPartitions("bucket"), batch_id
            )

    def versions(self, before: int) -> DataFrame:
        """Return current rows and some superseded versions. Unlike ``read``, this allows pushdown of any filter."""
        return (
            self._stored(*self._parts(before))
            .filter(~F.col("deleted"))
            .select(*self._columns)
        )

    def read(
        self, before: int | None = None, matching: Lookup | None = None
    ) -> DataFrame:
        """Read the current state, or the state ``before`` a batch; ``matching`` filters on the first key column."""
        snapshot_ids, change_ids = self._parts(before)
        df = self._stored(snapshot_ids, change_ids)
        if matching:
            buckets = [
                bucket
                for (bucket,) in matching.table.select(self._bucket())
                .distinct()
                .collect()
            ]
            if len(buckets) < _NUM_BUCKETS:
                df = df.filter(
                    f"bucket IS NULL OR bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
                )
            df = matching.join(df, "left_semi")
        if len(snapshot_ids) + len(change_ids) > 1:
            value_cols = [name for name in self._columns if name not in self._keys]
            latest = F.max_by(F.struct(*value_cols, "deleted"), "batch").alias("latest")
            df = df.groupBy(*self._keys).agg(latest).select(*self._keys, "latest.*")
        return df.filter(~F.col("deleted")).select(*self._columns)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self._keys[0]), F.lit(_NUM_BUCKETS))

    def _stored(self, snapshot_ids: list[int], change_ids: list[int]) -> DataFrame:
        return self._snapshots.read_batches(snapshot_ids).unionByName(
            self._changes.read_batches(change_ids)
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Scan backwards for the batch IDs of the latest usable snapshot, if any, and subsequent change sets."""
        latest_id = (
            max(self._changes.batches(), default=-1) if before is None else before - 1
        )
        change_ids = []
        for batch_id in range(latest_id, -1, -1):
            if self._snapshots.has(batch_id):
                return [batch_id], change_ids
            if self._changes.has(batch_id):
                change_ids.append(batch_id)
        return [], change_ids
