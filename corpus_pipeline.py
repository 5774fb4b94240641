"""Corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. All but the last preserve the input schema, including extra columns, and
never modify row values. Every stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py --data DATA --output OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skerry.llm.decontamination import drop_contaminated
from skerry.llm.mixing import mix_sources
from skerry.llm.quality import drop_low_quality
from skerry.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    build_default_mixture,
    store_and_verify,
)
from skerry.llm.simhash import drop_near_duplicates
from skerry.session import build_session
from skerry.sources.datasets import load_table
from skerry.workspace import scratch_folder


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null, empty, short, repetitive and implausible texts. Duplicate rows are kept or dropped together."""
    return drop_low_quality(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicates, duplicate rows and texts with no words, keeping the smallest id (nulls last)."""
    return drop_near_duplicates(docs, MAX_BIT_DISTANCE, SHINGLE_WORDS)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated by the data directory's benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample each source (including null) to its word budget, preserving ids. Rows with no words are dropped."""
    return mix_sources(docs, build_default_mixture(docs))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write each row's token ids to a new ``store``, then read back and return their locations and checksums.

    ``copy`` numbers rows that share an id, null ids sort last, and a null text encodes to just the EOS token.
    """
    return store_and_verify(docs, store or scratch_folder(spark, "tokens"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_sound_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("source_mixing", mix_to_target_weights),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's result.

    Each stage's result is written as Parquet under the stage name and read back, so executor loss never
    recomputes an earlier stage. These tables and the token ``store`` are written under the new directory
    ``output``, which defaults to a location in the shared scratch directory.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = {"store": f"{output}/store"} if stage is write_token_ids else {}
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a data folder's documents into a token store."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the stages' tables and the store",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.output)


if __name__ == "__main__":
    main()
