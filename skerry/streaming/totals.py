"""Streaming aggregations that upsert running totals into a table.

No watermark is set, because records must be counted however late they arrive. State is one row per
group, stored on disk in RocksDB, and each batch writes only the groups that it updated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skerry.operators.words import count_words
from skerry.plans.flights.loading import RAW_FLIGHTS_SCHEMA
from skerry.plans.flights.punctuality import compute_punctuality
from skerry.plans.flights.standard import standardize
from skerry.session import using_settings
from skerry.streaming.runner import Pace, await_stream, read_stream, start_stream
from skerry.streaming.tables import UpsertTable

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def upsert_aggregates(
    aggregates: DataFrame, keys: Sequence[str], output: str, trigger: Pace = Pace()
) -> UpsertTable:
    """Run a streaming aggregation, upserting its changed groups into a table in ``output``."""
    spark = aggregates.sparkSession
    table = UpsertTable(
        spark, f"{output}/totals", aggregates.schema.toNullable().toDDL(), keys
    )
    with using_settings(
        spark,
        {key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()},
    ):
        query = start_stream(
            aggregates.writeStream.outputMode("update").foreachBatch(table.write),
            output,
            trigger,
        )
    await_stream(query, trigger)
    return table


def running_word_counts(
    spark: SparkSession, notes: str, output: str, trigger: Pace = Pace()
) -> UpsertTable:
    """Count the words in the ``content`` column of Parquet files streamed from ``notes``."""
    notes_df = read_stream(spark, notes, "content string", trigger)
    return upsert_aggregates(
        count_words(notes_df, "content"), ["word"], output, trigger
    )


def live_punctuality(
    spark: SparkSession, flights: str, output: str, trigger: Pace = Pace()
) -> UpsertTable:
    """Aggregate punctuality by day and airline over raw flight records streamed from ``flights``."""
    keys = ["fl_date", "unique_carrier"]
    flights_df = standardize(read_stream(spark, flights, RAW_FLIGHTS_SCHEMA, trigger))
    return upsert_aggregates(
        compute_punctuality(flights_df, *keys), keys, output, trigger
    )
