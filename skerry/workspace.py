"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from skerry.sources.catalog import create_database
from skerry.sources.storage import qualify_path

_SINGLE_PROCESS_MASTER = re.compile(r"local(\[.*\])?")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-process session may go without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir
        and current_dir.startswith(
            qualify_path(spark, configured_dir).rstrip("/") + "/"
        )
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _SINGLE_PROCESS_MASTER.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skerry-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{unique_name(prefix)}"


def scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create an empty database in the shared directory and return its name."""
    name = unique_name(prefix)
    create_database(spark, name, location=f"{shared_folder(spark)}/{name}")
    return name


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, usable as a directory or database name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, materializing its rows and truncating its lineage."""
    shared_folder(df.sparkSession)
    # Checkpointing preserves column expression IDs. Assign new ones so the result can be joined to its source.
    return df.toDF(*df.columns).checkpoint()
