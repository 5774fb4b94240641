from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skerry.sources.catalog import create_database, describe_database, replace_table
from skerry.sources.literal import literal_table
from skerry.sources.monthly import (
    partition_stats,
    replace_months,
    filter_by_timestamp,
    save_query,
    with_part_month,
    write_monthly,
)
from skerry.workspace import unique_name
from tests.support import assert_same_rows, physical_plan, collect_rows


def make_monthly_df(spark, rows):
    return with_part_month(literal_table(spark, rows, "day date, load int"), "day")


def test_describe_database_excludes_temp_views(spark, tmp_path):
    database = unique_name("test")
    create_database(spark, database, location=f"{tmp_path}/it's here")
    assert describe_database(spark, database).isEmpty()
    spark.range(1).createOrReplaceTempView("passing")
    replace_table(
        literal_table(spark, [(1, None)] * 2, "Id bigint, day date"), f"{database}.Days"
    )
    expected = [("days", "id", 1, "bigint", 2), ("days", "day", 2, "date", 2)]
    assert_same_rows(describe_database(spark, database), expected)


def test_replace_months_overwrites_only_affected_partitions_and_is_idempotent(
    spark, database
):
    table = f"{database}.t"
    january = date(2015, 1, 9)
    february = date(2015, 2, 9)
    march = date(2015, 3, 9)
    replace_months(
        make_monthly_df(spark, [(january, 1), (february, 1), (february, 1), (None, 1)]),
        table,
    )
    unchanged_files = {
        file
        for file in spark.table(table).inputFiles()
        if "part_month=201502" not in file
    }
    for _ in range(2):
        replace_months(
            make_monthly_df(spark, [(february, 2), (march, 2)]).select(
                "part_month", "load", "day"
            ),
            table,
        )

    assert_same_rows(
        spark.table(table).drop("part_month"),
        [(january, 1), (february, 2), (march, 2), (None, 1)],
    )
    assert len(unchanged_files) == 2 and unchanged_files < set(
        spark.table(table).inputFiles()
    )
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_write_monthly_overwrites_entire_table(spark, database):
    write_monthly(make_monthly_df(spark, [(date(2015, 1, 9), 1)]), f"{database}.t")
    write_monthly(make_monthly_df(spark, [(date(2015, 2, 9), 2)]), f"{database}.t")
    (file,) = spark.table(f"{database}.t").inputFiles()
    size = Path(urlparse(file).path).stat().st_size
    partitions = partition_stats(spark, f"{database}.t", "day")
    assert collect_rows(partitions) == [
        (201502, 1, date(2015, 2, 9), date(2015, 2, 9), 1, size)
    ]


@pytest.mark.parametrize("write", [write_monthly, replace_months])
def test_clustering_sorts_each_file_and_splits_skewed_key(
    spark, database, as_if_huge, write
):
    skewed_key = F.when(F.col("id") % 2 == 0, 50).otherwise(F.col("id") * 37 % 100)
    df = spark.range(4000, numPartitions=8).select(
        F.lit(date(2015, 1, 1)).alias("day"), skewed_key.alias("kind")
    )
    write(with_part_month(df, "day"), f"{database}.t", ["kind"])

    files = spark.table(f"{database}.t").inputFiles()
    keys_per_file = [
        pq.ParquetFile(urlparse(file).path).read()["kind"].to_pylist() for file in files
    ]
    stored_keys = [
        key
        for file_keys in sorted(keys_per_file, key=lambda keys: (keys[0], keys[-1]))
        for key in file_keys
    ]
    assert stored_keys == sorted(stored_keys) and len(stored_keys) == 4000
    assert max(map(len, keys_per_file)) <= 1000


def test_timestamp_filter_prunes_to_utc_month_partition(spark, database):
    timestamp = datetime(2006, 3, 1, tzinfo=timezone.utc)
    rows = [
        (timestamp, "a"),
        (timestamp, "b"),
        (timestamp - timedelta(seconds=1), "a"),
        (None, "a"),
    ]
    write_monthly(
        with_part_month(literal_table(spark, rows, "at timestamp, kind string"), "at"),
        f"{database}.t",
    )

    filtered = filter_by_timestamp(
        spark.table(f"{database}.t"),
        "at",
        timestamp.astimezone(timezone(timedelta(hours=-5))),
        kind="a",
    )
    assert collect_rows(filtered, "kind") == [("a",)]
    scan = physical_plan(filtered).partition("PartitionFilters")[2]
    assert "= 200603)" in scan.partition("PushedFilters")[0]


def test_save_query_partitions_by_month_and_writes_nothing_on_invalid_arguments(
    spark, database
):
    query = "SELECT date_add(DATE '2015-01-31', int(id)) AS `the day`, id AS `_split` FROM range(2)"
    table = f"{database}.days"
    invalid_cases = (
        ("day", [], ValueError),
        ("the day", ["x"], ValueError),
        ("_split", [], TypeError),
    )
    for time_column, cluster_by, error in invalid_cases:
        with pytest.raises(error):
            save_query(spark, query, table, time_column, cluster_by)
    assert not spark.catalog.tableExists(table)
    for _ in range(2):
        saved = save_query(spark, query, table, "THE DAY", ["_split"])
    assert_same_rows(
        saved, [(date(2015, 1, 31), 0, 201501), (date(2015, 2, 1), 1, 201502)]
    )
