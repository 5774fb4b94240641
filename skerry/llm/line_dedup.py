"""Deduplicate runs of lines across a corpus using winnowing, in pure Spark SQL.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) fingerprints each window just long enough to be a run
with its minimum line hash. Identical windows select the same line, so all occurrences of a run are
guaranteed to share a fingerprint. Positions are joined on fingerprint, and matches are extended in both
directions to enumerate the short runs containing them. Each run is compared only with its earliest
occurrence, avoiding pairwise comparisons. Long duplicates are covered by overlapping short runs.

The search shuffles only hashes and line numbers. One side of each join is pre-aggregated, and skewed
keys (lines shared by very many documents) are salted.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.llm.tables import let, row_identity, with_lookup_column
from skerry.operators.lookup import salted_join
from skerry.workspace import pin


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate runs from ``text_col`` and record their 0-based line numbers in ``removed_lines``.

    A run is a sequence of consecutive lines with at least ``min_lines`` lines or ``min_chars`` characters.
    It is removed if the same run starts earlier, either under a smaller key or in the same document.
    Lines are split on ``\\n`` and trimmed before comparison. Blank lines are ignored when comparing, and
    are removed along with the preceding line. The first occurrence of every line is always kept.

    Null and empty texts are unchanged. Null keys sort last, and ties are broken by the hash of the text.
    Rows with the same key and text are treated as one document and get the same result.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be at least 1")
    row_id = row_identity(key_col, text_col)
    lines = docs.select(
        row_id.alias("row"), _hash_lines(F.col(text_col)).alias("lines")
    ).select("row", "lines.*")
    lines = pin(
        lines.withColumn(
            "chosen",
            _window_minima(F.col("hashes"), F.col("sizes"), min_lines, min_chars),
        )
    )
    runs = pin(
        _build_candidate_runs(
            _find_repeated_fingerprints(lines, min_lines), min_lines, min_chars
        )
    )

    annotated = with_lookup_column(
        docs, "removed_lines", row_id, _find_duplicate_lines(runs)
    )
    removed_lines = F.col("removed_lines")
    deduped_text = F.when(removed_lines.isNull(), F.col(text_col)).otherwise(
        _remove_lines(F.col(text_col), removed_lines)
    )
    return annotated.withColumns(
        {
            text_col: deduped_text,
            "removed_lines": F.coalesce(removed_lines, F.array().cast("array<int>")),
        }
    )


def _hash_lines(text: Column) -> Column:
    """Return the ``hashes``, ``sizes`` and ``numbers`` of non-blank lines; ``numbers`` ends with the line count."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("size"),
            line_number.alias("number"),
        )

    def transpose(non_blank: Column, line_count: Column) -> Column:
        line_numbers = F.array_append(non_blank["number"], line_count)
        return F.struct(
            non_blank["hash"].alias("hashes"),
            non_blank["size"].alias("sizes"),
            line_numbers.alias("numbers"),
        )

    def drop_blank_lines(lines: Column) -> Column:
        return let(
            F.filter(lines, lambda line: line["size"] > 0),
            lambda non_blank: transpose(non_blank, F.size(lines)),
        )

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.trim(line, F.lit(string.whitespace))
    )
    return let(F.transform(trimmed, hash_line), drop_blank_lines)


def _is_run(
    sizes: Column, start: Column, length: Column, min_lines: int, min_chars: int
) -> Column:
    num_chars = F.aggregate(
        F.slice(sizes, start, length), F.lit(0), lambda total, size: total + size
    )
    in_bounds = (start >= 1) & (start + length - 1 <= F.size(sizes))
    return F.when(
        in_bounds, (length >= min_lines) | (num_chars >= min_chars)
    ).otherwise(False)


def _window_minima(
    hashes: Column, sizes: Column, min_lines: int, min_chars: int
) -> Column:
    """Return the distinct 1-based positions of the minimum hash in the shortest run starting at each line."""

    def find_min_position(start: Column) -> Column:
        lengths = F.lit(list(range(1, min_lines + 1)))
        window_size = F.get(
            F.filter(
                lengths,
                lambda length: _is_run(sizes, start, length, min_lines, min_chars),
            ),
            0,
        )
        return let(
            F.slice(hashes, start, window_size),
            lambda run: start - 1 + F.array_position(run, F.array_min(run)),
        )

    min_positions = F.transform(
        hashes, lambda _, index: find_min_position(index + 1).cast("int")
    )
    return F.array_distinct(
        F.filter(min_positions, lambda position: position.isNotNull())
    )


def _find_repeated_fingerprints(lines: DataFrame, min_lines: int) -> DataFrame:
    """The fingerprints that occur more than once, each with the lines around it and its ``position`` among them."""
    position = F.col("position")
    start = F.greatest(position - min_lines + 1, F.lit(1))
    length = position + min_lines - start
    fingerprints = lines.withColumn("position", F.explode("chosen")).select(
        "row",
        F.element_at("hashes", position).alias("fingerprint"),
        F.slice("hashes", start, length).alias("hashes"),
        F.slice("sizes", start, length).alias("sizes"),
        F.slice("numbers", start, length + 1).alias("numbers"),
        (position - start + 1).alias("position"),
    )
    repeated = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return salted_join(fingerprints, repeated, ["fingerprint"], "left_semi")


def _build_candidate_runs(
    fingerprints: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the hash and line range of every run of up to ``min_lines`` lines that contains a fingerprint."""
    max_offset = F.lit(min_lines - 1)
    extended = fingerprints.withColumn(
        "back", F.explode(F.sequence(F.lit(0), max_offset))
    )
    extended = extended.withColumn(
        "forth", F.explode(F.sequence(F.lit(0), max_offset - F.col("back")))
    )
    start = F.col("position") - F.col("back")
    length = F.col("back") + 1 + F.col("forth")
    return extended.filter(
        _is_run(F.col("sizes"), start, length, min_lines, min_chars)
    ).select(
        "row",
        F.xxhash64(F.slice("hashes", start, length)).alias("run"),
        F.element_at("numbers", start).alias("first"),
        (F.element_at("numbers", start + length) - 1).alias("last"),
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return the line numbers of runs that have an earlier occurrence, for each document that has any."""
    sort_key = F.struct(
        F.isnull("row.key").alias("unkeyed"), "row.key", "row.digest", "first"
    )
    occurrence_bounds = runs.groupBy("run").agg(
        F.min(sort_key).alias("earliest"), F.max(sort_key).alias("latest")
    )
    repeated = occurrence_bounds.filter("earliest != latest").drop("latest")
    duplicates = salted_join(runs, repeated, ["run"], "inner").filter(
        sort_key != F.col("earliest")
    )
    line_numbers = duplicates.select(
        "row", F.explode(F.sequence("first", "last")).alias("number")
    )
    return line_numbers.groupBy("row").agg(F.sort_array(F.collect_set("number")))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
