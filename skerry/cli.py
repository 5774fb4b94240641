"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skerry import plans
from skerry.ml.evaluation import evaluate_stored
from skerry.ml.features import WordsOf
from skerry.ml.registry import ModelRegistry
from skerry.plans.audio.publishing import publish_recordings
from skerry.plans.crimes import warehouse
from skerry.plans.delays import training
from skerry.plans.documents.inventory import checksum_files
from skerry.plans.documents.word_count import (
    write_word_counts_csv,
    write_word_counts_text,
)
from skerry.plans.flights import dashboard, loading
from skerry.plans.flights.standard import standardize
from skerry.plans.flowers import models
from skerry.plans.notes import corpus
from skerry.plans.notes.addresses import import_texts_and_uris
from skerry.plans.workforce.database_report import write_workforce_report
from skerry.session import build_session
from skerry.sources import jdbc, monthly
from skerry.streaming.audio import AudioRouter, AudioSubscriber
from skerry.streaming.runner import Pace, read_stream
from skerry.streaming.scoring import score_requests
from skerry.streaming.subscriptions import Subscription
from skerry.streaming.totals import live_punctuality, running_word_counts
from skerry.streaming.uploads import UploadSummarizer

Args = argparse.Namespace
Option = tuple[str, dict[str, Any]]
Job = Callable[[SparkSession, Args], None]

_JOBS: list[tuple[Job, Sequence[Option], bool]] = []
_MAX_DISPLAY_ROWS = 50
_SPECIES_TRAINERS = {
    "tree": models.train_tree,
    "logistic": models.train_logistic,
    "photo": models.train_photos,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skerry").setLevel(logging.INFO)
    spark_conf = (
        {"spark.sql.catalogImplementation": "hive"} if args.uses_catalog else {}
    )
    spark_conf.update(setting.split("=", 1) for setting in args.conf)
    args.job(
        SparkSession.getActiveSession()
        or build_session(f"skerry {args.command}", args.master, spark_conf),
        args,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skerry", description="Loads, reports, streams and classifiers on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for job, options, uses_catalog in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, uses_catalog=uses_catalog)
        for name, kwargs in options:
            subparser.add_argument(name, **kwargs)
    return parser


def _register_job(*options: Option, uses_catalog: bool = False) -> Callable[[Job], Job]:
    """Register a function as a subcommand. ``uses_catalog`` enables the persistent Hive catalog."""

    def register(job: Job) -> Job:
        _JOBS.append((job, options, uses_catalog))
        return job

    return register


def _required_option(name: str, description: str, **kwargs: Any) -> Option:
    return name, {"help": description, "required": True, **kwargs}


def _optional_option(name: str, description: str, **kwargs: Any) -> Option:
    return name, {"help": description, **kwargs}


def _connection_options(prefix: str = "") -> list[Option]:
    return [
        _required_option(f"--{prefix}url", "JDBC address"),
        _optional_option(
            f"--{prefix}schema", "schema or database that holds the tables"
        ),
        _optional_option(
            f"--{prefix}properties",
            "JSON file with the user, password and other JDBC options",
            type=Path,
        ),
    ]


def _build_database(
    url: str, schema: str | None, properties_path: Path | None, num_connections: int
) -> jdbc.Database:
    return jdbc.Database(
        url,
        json.loads(properties_path.read_text()) if properties_path else {},
        schema,
        num_connections,
    )


def _build_trigger_config(args: Args) -> Pace:
    return Pace(args.seconds, args.files_per_batch, args.bytes_per_batch)


def _show_tables(tables: Mapping[str, DataFrame]) -> None:
    for title, df in tables.items():
        print(title)
        df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each plan package's ``queries`` module, keyed by ``package.function``."""
    reports = {}
    for package in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{package.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                reports[f"{package.name}.{name}"] = function
    return reports


_REPORTS = _discover_reports()
_TABLE_OPTION = _required_option("--table", "catalog table, as database.table")
_MULTILINE_OPTION = _optional_option(
    "--multiline", "quoted fields may hold line breaks", action="store_true"
)
_OUTPUT_OPTION = _optional_option(
    "--output",
    "new folder for the result as Parquet; without it the first rows are printed",
)
_CONNECTIONS_OPTION = _optional_option(
    "--connections", "connections per table", type=int, default=8
)
_TOPIC_OPTION = _required_option("--topic", "topic folder")
_STREAM_OPTIONS = (
    _required_option(
        "--output", "folder for the tables and the progress; use it again to resume"
    ),
    _optional_option(
        "--seconds",
        "how long to listen; by default until nothing is waiting",
        type=float,
    ),
    _optional_option("--files-per-batch", "the most files to take at once", type=int),
    _optional_option(
        "--bytes-per-batch", "or else the most bytes to take at once", type=int
    ),
)
_REGISTRY_OPTION = _required_option("--registry", "folder of the stored models")
_MODEL_OPTIONS = (_REGISTRY_OPTION, _required_option("--name", "model name"))
_VERSION_OPTION = _optional_option("--version", "by default the highest", type=int)
_RAW_FLIGHTS_OPTION = _required_option("--input", "raw flights as Parquet")


@_register_job(
    (
        "name",
        {
            "help": "one of: %(choices)s",
            "choices": list(_REPORTS),
            "metavar": "SUBJECT.REPORT",
        },
    ),
    _required_option("--data", "folder with one <table>.parquet per table"),
    _OUTPUT_OPTION,
)
def report(spark: SparkSession, args: Args) -> None:
    """Run a report on the tables in a data directory."""
    _write_or_show(_REPORTS[args.name](spark, args.data), args.output)


@_register_job(
    _required_option("--input", "folder of yyyyMM CSV files"),
    _TABLE_OPTION,
    _optional_option("--year", "load only this year's files", type=int),
    _MULTILINE_OPTION,
    uses_catalog=True,
)
def load_flights(spark: SparkSession, args: Args) -> None:
    """Load monthly flight files into a table, overwriting the matching month partitions."""
    loading.load_monthly_files(
        spark, args.input, args.table, args.year, multiline=args.multiline
    )


@_register_job(
    _required_option("--input", "CSV files with a header"),
    _TABLE_OPTION,
    _MULTILINE_OPTION,
    _OUTPUT_OPTION,
    uses_catalog=True,
)
def trial_load(spark: SparkSession, args: Args) -> None:
    """Load CSV files with schema inference and list the inferred types."""
    _write_or_show(
        loading.load_with_inferred_schema(
            spark, args.input, args.table, multiline=args.multiline
        ),
        args.output,
    )


@_register_job(
    _required_option("--input", "folder of yyyyMM CSV files"),
    _required_option(
        "--database", "database for the raw table, the view and the chart numbers"
    ),
    _MULTILINE_OPTION,
    uses_catalog=True,
)
def build_dashboard(spark: SparkSession, args: Args) -> None:
    """Load monthly flight files and materialize the punctuality dashboard metrics."""
    dashboard.build_dashboard(
        spark, args.input, args.database, multiline=args.multiline
    )


@_register_job(
    _required_option("--input", "incidents as Parquet"),
    _TABLE_OPTION,
    _optional_option(
        "--clustered", "sort each month by kind of incident", action="store_true"
    ),
    _OUTPUT_OPTION,
    uses_catalog=True,
)
def store_incidents(spark: SparkSession, args: Args) -> None:
    """Write incidents to a table partitioned by month and list its partitions."""
    warehouse.write_incidents(
        spark.read.parquet(args.input), args.table, clustered=args.clustered
    )
    _write_or_show(
        monthly.partition_stats(spark, args.table, warehouse.TIME_COLUMN), args.output
    )


@_register_job(
    _required_option("--sql", "query over catalog tables"),
    _TABLE_OPTION,
    _required_option(
        "--time",
        "date or timestamp column of the result, by whose month it is partitioned",
    ),
    _optional_option(
        "--cluster-by", "columns to sort each month by", nargs="+", default=[]
    ),
    uses_catalog=True,
)
def save_query(spark: SparkSession, args: Args) -> None:
    """Save the result of a SQL query as a table partitioned by month."""
    monthly.save_query(spark, args.sql, args.table, args.time, args.cluster_by)


@_register_job(
    _TABLE_OPTION,
    _required_option(
        "--at",
        "instant in ISO form; UTC unless it names a zone",
        type=datetime.fromisoformat,
    ),
    _optional_option("--kind", "kind of incident"),
    _OUTPUT_OPTION,
    uses_catalog=True,
)
def find_incidents(spark: SparkSession, args: Args) -> None:
    """Find incidents at a given timestamp, scanning only that month's partition."""
    _write_or_show(
        warehouse.find_incidents(spark.table(args.table), args.at, args.kind),
        args.output,
    )


@_register_job(
    _required_option("--input", "text files"),
    _required_option(
        "--output", "new folder for the counts; CSV may replace earlier CSV"
    ),
    _optional_option(
        "--format",
        "unordered 'word: count' lines, or sorted CSV",
        choices=["lines", "csv"],
        default="lines",
    ),
    _optional_option("--single-file", "write the CSV as one file", action="store_true"),
)
def count_words(spark: SparkSession, args: Args) -> None:
    """Count the words in text files."""
    if args.format == "csv":
        write_word_counts_csv(
            spark, args.input, args.output, single_file=args.single_file
        )
    else:
        write_word_counts_text(spark, args.input, args.output)


@_register_job(
    _required_option("--input", "folder of files"),
    _optional_option("--pattern", "file names to read", default="*"),
    _OUTPUT_OPTION,
)
def scan_files(spark: SparkSession, args: Args) -> None:
    """List the sizes and checksums of stored files."""
    _write_or_show(checksum_files(spark, args.input, args.pattern), args.output)


@_register_job(
    *_connection_options(),
    _CONNECTIONS_OPTION,
    _required_option("--output", "new folder for the report"),
    _optional_option(
        "--as-of",
        "day for the managers' years in post; by default today",
        type=date.fromisoformat,
    ),
)
def workforce_report(spark: SparkSession, args: Args) -> None:
    """Write the full workforce report from a relational database."""
    database = _build_database(args.url, args.schema, args.properties, args.connections)
    _show_tables(
        {"figures": write_workforce_report(spark, database, args.output, args.as_of)}
    )


@_register_job(
    *_connection_options("source-"),
    *_connection_options("target-"),
    _CONNECTIONS_OPTION,
    _required_option("--export", "folder for the files"),
)
def copy_database(spark: SparkSession, args: Args) -> None:
    """Copy all tables between relational databases via staging files, and verify the copy."""
    source = _build_database(
        args.source_url, args.source_schema, args.source_properties, args.connections
    )
    target = _build_database(
        args.target_url, args.target_schema, args.target_properties, args.connections
    )
    _show_tables({"tables": jdbc.copy_database(spark, source, target, args.export)})


@_register_job(
    *_connection_options(),
    _CONNECTIONS_OPTION,
    _required_option("--output", "new folder for the export"),
)
def export_database(spark: SparkSession, args: Args) -> None:
    """Export the data and schema of every table in a relational database to files."""
    jdbc.export_database(
        spark,
        _build_database(args.url, args.schema, args.properties, args.connections),
        args.output,
    )


@_register_job(
    *_connection_options(),
    _CONNECTIONS_OPTION,
    _required_option("--input", "folder of an export"),
    _OUTPUT_OPTION,
)
def restore_database(spark: SparkSession, args: Args) -> None:
    """Restore an export, including keys, NOT NULL constraints and string lengths, and list the restored columns."""
    database = _build_database(args.url, args.schema, args.properties, args.connections)
    jdbc.restore_database(spark, args.input, database)
    _write_or_show(database.describe(spark), args.output)


@_register_job(
    *_connection_options(),
    _required_option("--sql", "SELECT statement in the database's own dialect"),
    _OUTPUT_OPTION,
)
def query_database(spark: SparkSession, args: Args) -> None:
    """Push a query down to a relational database and fetch only its result."""
    _write_or_show(
        _build_database(args.url, args.schema, args.properties, 1).read_query(
            spark, args.sql
        ),
        args.output,
    )


@_register_job(
    _required_option("--input", "pieces as Parquet"),
    _TOPIC_OPTION,
    _required_option("--user", "column that names the sender"),
    _required_option("--data", "column that holds a piece"),
    _required_option("--order-by", "columns that order a sender's pieces", nargs="+"),
)
def publish_audio(spark: SparkSession, args: Args) -> None:
    """Publish each user's audio as numbered chunks, followed by an end marker."""
    publish_recordings(
        spark.read.parquet(args.input), args.topic, args.user, args.data, args.order_by
    )


@_register_job(
    _TOPIC_OPTION,
    *_STREAM_OPTIONS,
    _optional_option(
        "--ttl-minutes", "drop chunks that have waited longer", type=float
    ),
)
def subscribe_audio(spark: SparkSession, args: Args) -> None:
    """Reassemble recordings from the audio topic."""
    ttl = None if args.ttl_minutes is None else timedelta(minutes=args.ttl_minutes)
    AudioSubscriber(spark, args.output, ttl).listen(
        args.topic, _build_trigger_config(args)
    )


@_register_job(_TOPIC_OPTION, *_STREAM_OPTIONS)
def route_audio(spark: SparkSession, args: Args) -> None:
    """Route audio messages to the accepted or dead-letter output."""
    AudioRouter(spark, args.output).listen(args.topic, _build_trigger_config(args))


@_register_job(_TOPIC_OPTION, *_STREAM_OPTIONS)
def archive_topic(spark: SparkSession, args: Args) -> None:
    """Archive every message in a topic exactly once; each output directory is a separate subscription."""
    Subscription(spark, args.topic, args.output).pull(_build_trigger_config(args))


@_register_job(
    _TOPIC_OPTION,
    _required_option("--objects", "stored files with their text, as Parquet"),
    *_STREAM_OPTIONS,
)
def summarize_uploads(spark: SparkSession, args: Args) -> None:
    """Summarize each PDF referenced by an upload notification."""
    UploadSummarizer(spark, args.objects, args.output).listen(
        args.topic, _build_trigger_config(args)
    )


@_register_job(
    _required_option("--input", "folder where notes arrive as Parquet"),
    *_STREAM_OPTIONS,
)
def stream_word_counts(spark: SparkSession, args: Args) -> None:
    """Maintain running word counts over a stream of notes."""
    running_word_counts(spark, args.input, args.output, _build_trigger_config(args))


@_register_job(
    _required_option("--input", "folder where raw flights arrive as Parquet"),
    *_STREAM_OPTIONS,
)
def stream_punctuality(spark: SparkSession, args: Args) -> None:
    """Maintain punctuality metrics by day and airline over a stream of flights."""
    live_punctuality(spark, args.input, args.output, _build_trigger_config(args))


@_register_job(
    _RAW_FLIGHTS_OPTION,
    *_MODEL_OPTIONS,
    _required_option("--day", "day to score", type=date.fromisoformat),
    _OUTPUT_OPTION,
)
def train_delay_model(spark: SparkSession, args: Args) -> None:
    """Train and register the arrival delay model, print its weights and metrics, and score one day."""
    flights_df = standardize(spark.read.parquet(args.input))
    registry = ModelRegistry(spark, args.registry)
    model = training.train_and_register(flights_df, registry, args.name)
    _show_tables(registry.reports(args.name))
    _write_or_show(training.score_day(flights_df, model, args.day), args.output)


@_register_job(
    _RAW_FLIGHTS_OPTION,
    *_MODEL_OPTIONS,
    _optional_option("--budget", "models to fit", type=int, default=6),
)
def search_delay_model(spark: SparkSession, args: Args) -> None:
    """Tune the arrival delay model and register the best candidate."""
    flights_df = standardize(spark.read.parquet(args.input))
    registry = ModelRegistry(spark, args.registry)
    _show_tables(
        {
            "trials": training.tune_and_register(
                flights_df, registry, args.name, args.budget
            )
        }
    )


@_register_job(
    _required_option("--input", "CSV files of text and label"),
    _TABLE_OPTION,
    uses_catalog=True,
)
def import_notes(spark: SparkSession, args: Args) -> None:
    """Import labelled texts as a table."""
    corpus.import_notes(spark, args.input, args.table)


@_register_job(
    _required_option("--input", "CSV files of a text or an address, and a label"),
    _required_option("--objects", "stored files with their text, as Parquet"),
    _TABLE_OPTION,
    uses_catalog=True,
)
def import_addresses(spark: SparkSession, args: Args) -> None:
    """Import labelled texts as a table, fetching those referenced by URI."""
    records_df = import_texts_and_uris(
        spark, args.input, spark.read.parquet(args.objects), args.table
    )
    _show_tables({"records": records_df.groupBy("outcome").count()})


@_register_job(
    _required_option("--input", "CSV files of text and label"),
    *_MODEL_OPTIONS,
    _optional_option("--budget", "models to fit", type=int, default=3),
    _OUTPUT_OPTION,
)
def train_text_model(spark: SparkSession, args: Args) -> None:
    """Tune and register a classifier on labelled texts, then predict their categories."""
    registry = ModelRegistry(spark, args.registry)
    predictions_df = corpus.train_and_predict_categories(
        corpus.read_notes(spark, args.input), registry, args.name, args.budget
    )
    _show_tables(registry.reports(args.name))
    _write_or_show(predictions_df, args.output)


@_register_job(
    _required_option("--input", "specimens as Parquet"),
    _required_option("--kind", "kind of model", choices=list(_SPECIES_TRAINERS)),
    *_MODEL_OPTIONS,
    _OUTPUT_OPTION,
)
def train_species_model(spark: SparkSession, args: Args) -> None:
    """Train and register a species model, print its reports, and score the specimens."""
    registry = ModelRegistry(spark, args.registry)
    predictions_df = _SPECIES_TRAINERS[args.kind](
        spark.read.parquet(args.input), registry, args.name
    )
    _show_tables(registry.reports(args.name))
    _write_or_show(predictions_df, args.output)


@_register_job(
    _required_option("--input", "rows to score, as Parquet"),
    *_MODEL_OPTIONS,
    _VERSION_OPTION,
    _OUTPUT_OPTION,
)
def predict(spark: SparkSession, args: Args) -> None:
    """Score a table with a registered model."""
    model = ModelRegistry(spark, args.registry).load(args.name, args.version)
    _write_or_show(model.predict(spark.read.parquet(args.input)), args.output)


@_register_job(
    _required_option("--input", "labelled rows as Parquet"),
    *_MODEL_OPTIONS,
    _VERSION_OPTION,
    _required_option("--output", "new folder"),
)
def evaluate_model(spark: SparkSession, args: Args) -> None:
    """Evaluate a registered model on a table and write its accuracy, classification report and confusion matrix."""
    registry = ModelRegistry(spark, args.registry)
    examples_df = spark.read.parquet(args.input)
    _show_tables(
        {
            "classes": evaluate_stored(
                registry, args.name, examples_df, args.output, args.version
            ).per_class()
        }
    )


@_register_job(
    _required_option("--input", "folder where requests arrive as Parquet"),
    *_MODEL_OPTIONS,
    *_STREAM_OPTIONS,
)
def stream_predictions(spark: SparkSession, args: Args) -> None:
    """Score streaming requests, each with a request_id and a text model's input column or an 'instance' feature array."""
    registry = ModelRegistry(spark, args.registry)
    features = registry.load(args.name).features
    array_col = None if isinstance(features, WordsOf) else "instance"
    feature_schema = (
        "instance array<double>" if array_col else f"{features.name} string"
    )
    requests_df = read_stream(
        spark,
        args.input,
        f"request_id bigint, {feature_schema}",
        _build_trigger_config(args),
    )
    score_requests(
        requests_df,
        registry,
        args.name,
        args.output,
        _build_trigger_config(args),
        positional=array_col,
    )


@_register_job(_REGISTRY_OPTION)
def list_models(spark: SparkSession, args: Args) -> None:
    """Print the registered models and their versions."""
    for name, version in ModelRegistry(spark, args.registry).versions():
        print(name, version)


@_register_job(
    *_MODEL_OPTIONS, _optional_option("--version", "by default all versions", type=int)
)
def drop_model(spark: SparkSession, args: Args) -> None:
    """Remove a model from the registry."""
    ModelRegistry(spark, args.registry).drop(args.name, args.version)
