"""File inventory with sizes and checksums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.sources.files import read_whole_files


def checksum_files(
    spark: SparkSession, input_dir: str, pattern: str = "*"
) -> DataFrame:
    """Return the name, size and SHA-256 of each file under ``input_dir`` whose name matches ``pattern``."""
    return read_whole_files(spark, input_dir, pattern).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
