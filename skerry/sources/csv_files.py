"""Read and write CSV files while preserving field values exactly."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skerry.operators.relational import union_all
from skerry.sources.storage import escape_glob, find, is_file

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_OUTPUT_FILE_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary")


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: str | None = None,
    *,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Recursively read all CSV files at ``paths``. Empty fields are read as null.

    A record or header that does not match ``schema`` fails the job. Without a schema, all columns are strings.

    Set ``multiline`` if quoted fields may contain line breaks. A record then ends at an unquoted line
    separator, and a quote opens a quoted field only as its first character. Each file may use LF or CRLF.
    A file with multiline records must use one separator consistently, and Spark reads it in a single
    task. All other files remain splittable. Classifying the files requires an extra scan.
    """

    def read_files(input_paths: str | list[str], line_sep: str | None) -> DataFrame:
        reader = spark.read.options(
            **_DIALECT, mode="FAILFAST", recursiveFileLookup=True, enforceSchema=False
        )
        return reader.csv(
            input_paths,
            schema,
            header=header,
            multiLine=line_sep is not None,
            lineSep=line_sep,
        )

    file_groups = _group_files_by_line_separator(spark, paths) if multiline else {}
    if len(file_groups) <= 1:
        return read_files(paths, next(iter(file_groups), None))
    return union_all(
        read_files(files, line_sep) for line_sep, files in file_groups.items()
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: bool = True,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    quote_all: bool = False,
) -> None:
    """Write ``df`` as CSV files whose names sort in row order, overwriting previous output at ``path``.

    Spark's overwrite mode clears any directory, so a path containing anything but CSV output is rejected.
    ``single_file`` coalesces to one partition, so use it only for results known to be small.
    ``quote_all`` prevents a leading U+FEFF in a headerless file from being read as a byte order mark.
    """
    _require_safe_overwrite(df.sparkSession, path, partition_by)
    writer = (df.coalesce(1) if single_file else df).write.partitionBy(*partition_by)
    writer.options(**_DIALECT).csv(
        path, mode="overwrite", header=header, quoteAll=quote_all
    )


def _group_files_by_line_separator(
    spark: SparkSession, paths: str | list[str]
) -> dict[str | None, list[str]]:
    """Group files by their first record's line separator, using None for files with one record per line.

    By default the parser auto-detects the first line separator it sees, even inside a quoted field, and
    can then silently merge records.
    """
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    line = F.col("value")
    file_path = F.col("_metadata.file_path")
    is_complete = ~line.contains('"') | line.rlike(_COMPLETE_RECORD_PATTERN)
    is_single_line = (
        is_complete
        & F.instr(line, "\r").isin(0, F.length(line))
        & ~line.rlike(r"\A(?!\r\z)[\x00- ]+\z")
    )
    is_crlf = line.endswith("\r")
    file_stats = (
        lines.groupBy(file_path)
        .agg(F.bool_and(is_single_line), F.bool_and(is_crlf), F.bool_or(is_crlf))
        .collect()
    )

    mixed_files = [
        path
        for path, all_single_line, all_crlf, any_crlf in file_stats
        if any_crlf and not all_crlf and not all_single_line
    ]
    crlf_files = (
        _find_crlf_files(lines.filter(file_path.isin(mixed_files)))
        if mixed_files
        else set()
    )
    file_groups = defaultdict(list)
    for path, all_single_line, all_crlf, _ in sorted(file_stats):
        line_sep = "\r\n" if all_crlf or path in crlf_files else "\n"
        file_groups[None if all_single_line else line_sep].append(
            escape_glob(unquote(path))
        )
    return file_groups


def _find_crlf_files(lines: DataFrame) -> set[str]:
    """Return the files whose first record ends with CRLF.

    That record ends on the first line if it is complete, or otherwise on the next line that closes a quote.
    """
    line = F.col("value")
    indexed_lines = lines.select(
        line,
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    indexed_lines = indexed_lines.toDF("value", "file", "split", "row")

    def take_first_lines(df: DataFrame, limit: int) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("file").orderBy("split", "row")
        )
        return df.withColumn("number", row_number).filter(F.col("number") <= limit)

    closing_lines = indexed_lines.filter(
        F.concat(F.lit('"'), line).rlike(_COMPLETE_RECORD_PATTERN)
    )
    candidates = take_first_lines(
        take_first_lines(indexed_lines, 1)
        .union(take_first_lines(closing_lines, 2))
        .drop("number")
        .distinct(),
        2,
    )
    record_ends = take_first_lines(
        candidates.filter(
            (F.col("number") == 2) | line.rlike(_COMPLETE_RECORD_PATTERN)
        ),
        1,
    )
    return {
        path
        for (path,) in record_ends.filter(line.endswith("\r")).select("file").collect()
    }


def _require_safe_overwrite(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    partition_prefixes = tuple(f"{column}=" for column in partition_by)
    names = (entry.rpartition("/")[2] for entry in find(spark, path, "*"))
    unexpected_names = [
        name
        for name in names
        if not _OUTPUT_FILE_PATTERN.fullmatch(name)
        and not name.startswith(partition_prefixes)
    ]
    if unexpected_names or is_file(spark, path):
        raise FileExistsError(
            f"{path} is not an earlier CSV output and will not be replaced"
        )
