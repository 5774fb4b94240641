"""Command-line interface for corpus jobs: one subcommand per query, plus one that writes a token store."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skerry.llm import queries
from skerry.llm.token_store import write_token_store
from skerry.session import build_session

_QUERIES = (
    queries.toxicity_scores,
    queries.document_languages,
    queries.benchmark_contamination,
    queries.near_duplicates,
    queries.document_token_counts,
    queries.mixture_plan,
    queries.quality_verdicts,
    queries.texts_without_repeated_runs,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"skerry {args.command}", args.master
    )
    if "query" in args:
        args.query(spark, args.data).write.parquet(args.output)
    else:
        write_token_store(
            spark.read.parquet(args.input), args.output, args.tokenizer, args.end_id
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skerry.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder with one <table>.parquet per table"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )

    subparser = subparsers.add_parser(
        "write-tokens", help="Encode documents into a token store."
    )
    subparser.add_argument(
        "--input", required=True, help="rows of doc_id and text, as Parquet"
    )
    subparser.add_argument("--output", required=True, help="new folder for the store")
    subparser.add_argument(
        "--tokenizer",
        help="tokenizers file; by default the byte-level one in TOKENIZER_DIR",
    )
    subparser.add_argument(
        "--end-id", type=int, default=0, help="id that closes each document"
    )
    return parser
