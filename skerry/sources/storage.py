"""File listing and metadata file I/O on any Hadoop-compatible file system. This module never deletes files."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{},]")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to an RE2 regex that matches the same names as Spark's readers."""
    return rf"(?s)\A(?:{spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()})\z"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under ``directory`` that match a glob pattern, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON object from a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Atomically write a small JSON file, failing if ``path`` already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
