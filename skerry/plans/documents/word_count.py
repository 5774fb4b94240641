"""Word count jobs that read text files and write text or CSV output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators.words import count_words
from skerry.sources.csv_files import read_csv, write_csv


def write_word_counts_text(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write word counts to a new directory as unordered ``word: count`` lines and return the written lines."""
    counts = count_words(spark.read.text(input_path), "value")
    counts.select(F.concat_ws(": ", "word", "count")).write.text(output_path)
    return spark.read.text(output_path).toDF("line")


def write_word_counts_csv(
    spark: SparkSession, input_path: str, output_path: str, *, single_file: bool = False
) -> DataFrame:
    """Write word counts as CSV, most frequent first, overwriting existing CSV output; return the written rows.

    Most words occur once, so the word is a secondary sort key to avoid skewing them all into one file.
    """
    sort_keys = [F.desc("count"), "word"]
    write_csv(
        count_words(spark.read.text(input_path), "value").orderBy(*sort_keys),
        output_path,
        single_file=single_file,
    )
    return read_csv(spark, output_path, "word string, count bigint")
