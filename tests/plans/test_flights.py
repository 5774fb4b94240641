import re
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skerry.plans.flights import queries, sql
from skerry.plans.flights.dashboard import (
    DashboardFilters,
    build_dashboard,
    compare_filter_presets,
)
from skerry.plans.flights.loading import (
    overwrite_monthly_partitions,
    load_monthly_files,
    load_with_inferred_schema,
)
from skerry.plans.flights.standard import publish_standard_view, standardize
from skerry.plans.flights.summary import refresh_monthly_summary, write_monthly_summary
from skerry.sources.csv_files import write_csv
from skerry.sources.datasets import load_table
from skerry.sources.monthly import filter_by_months
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    physical_plan,
    collect_rows,
)


@pytest.fixture
def raw(spark, odd_dir):
    return load_table(spark, odd_dir, "flights_raw")


@pytest.fixture
def deliver(raw, tmp_path):
    def write_file(name, *records, tail=""):
        lines = [
            raw.columns,
            *([record.get(column, "") for column in raw.columns] for record in records),
        ]
        (tmp_path / name).write_text(
            "".join(",".join(line) + "\n" for line in lines) + tail
        )

    write_file(
        "201501.csv",
        {
            "flight_id": "1",
            "flight_date": "2015-01-31",
            "dep_time": "0930",
            "dep_delay": " -3.00 ",
        },
    )
    write_file(
        "201601.csv", {"flight_id": "2", "flight_date": "2016-01-01", "dep_delay": "NA"}
    )
    return write_file


def test_load_reads_one_year_or_all_years_without_duplicates(
    spark, deliver, tmp_path, database
):
    table = f"{database}_new.flights"
    assert collect_rows(
        load_monthly_files(spark, str(tmp_path), table, year=2015), "flight_id"
    ) == [(1,)]
    loaded = load_monthly_files(spark, str(tmp_path), table)
    expected = [(1, "0930", " -3.00 ", 201501), (2, None, "NA", 201601)]
    assert_same_rows(
        loaded.select("flight_id", "dep_time", "dep_delay", "part_month"), expected
    )
    with pytest.raises(FileNotFoundError, match="no flight files for 2014"):
        load_monthly_files(spark, str(tmp_path), table, year=2014)


@pytest.mark.parametrize(
    "bad_line", ["3,2015-01-02\n", "3,soon" + "," * 25 + "\n", "3" + "," * 27 + "\n"]
)
def test_malformed_record_fails_load_and_leaves_table_unchanged(
    spark, deliver, tmp_path, database, bad_line
):
    load_monthly_files(spark, str(tmp_path), f"{database}.flights")
    deliver(
        "201501.csv", {"flight_id": "9", "flight_date": "2015-01-01"}, tail=bad_line
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        load_monthly_files(spark, str(tmp_path), f"{database}.flights")
    assert_same_rows(
        spark.table(f"{database}.flights").select("flight_id"), [(1,), (2,)]
    )


def test_load_with_inferred_schema_stores_detected_types(
    spark, deliver, tmp_path, database
):
    report = load_with_inferred_schema(
        spark, f"{tmp_path}/201501.csv", f"{database}.trial"
    )
    detected_types = dict(collect_rows(report, "column_name", "detected_type"))
    columns = ["flight_date", "dep_time", "dep_delay", "origin"]
    assert [detected_types[name] for name in columns] == [
        "date",
        "integer",
        "float",
        "string",
    ]
    assert collect_rows(spark.table(f"{database}.trial"), *columns) == [
        (date(2015, 1, 31), 930, -3.0, None)
    ]


def test_view_reflects_table_updates_and_supports_strict_mode(
    spark, deliver, tmp_path, database
):
    table = f"{database}.raw"
    view = f"{database}.flights"
    load_monthly_files(spark, str(tmp_path), table, year=2015)
    assert collect_rows(
        publish_standard_view(spark, table, view, strict=True), "dep_delay", "taxi_out"
    ) == [(-3.0, None)]
    load_monthly_files(spark, str(tmp_path), table, year=2016)
    with pytest.raises(PySparkException, match="not a number: NA"):
        spark.table(view).collect()
    assert_same_rows(
        publish_standard_view(spark, table, view).select("dep_delay"),
        [(-3.0,), (None,)],
    )


def test_dashboard_builds_end_to_end_and_is_idempotent(
    spark, raw, odd_dir, tmp_path, database
):
    write_csv(raw, f"{tmp_path}/delivery")
    for _ in range(2):
        charts = build_dashboard(spark, str(tmp_path), database, multiline=True)
    assert_matches_sql(charts, connect_duckdb(odd_dir), sql.CHART_METRICS)


def test_dashboard_rebuild_excludes_months_missing_from_input(
    spark, raw, tmp_path, database
):
    for input_df, expected_count in (
        (raw, 600),
        (raw.filter("flight_date = DATE '2015-06-01'"), 75),
    ):
        write_csv(input_df, f"{tmp_path}/delivery")
        charts = build_dashboard(spark, str(tmp_path), database, multiline=True)
        assert collect_rows(charts.filter("chart = 'scorecard'"), "flights") == [
            (expected_count,)
        ]


def test_month_filter_is_pushed_down_to_scan(spark, raw, database):
    partitioned = standardize(overwrite_monthly_partitions(raw, f"{database}.raw"))
    layouts = (
        (standardize(raw), r"PushedFilters: \[Or\(.*flight_date"),
        (partitioned, r"PartitionFilters: \[\("),
    )
    for flights, pushdown_pattern in layouts:
        filtered = filter_by_months(flights, "fl_date", [201512, None])
        assert filtered.count() == 225 and re.search(
            pushdown_pattern, physical_plan(filtered)
        )


@pytest.mark.parametrize("as_view", [False, True])
def test_date_range_filter_prunes_partitions(spark, raw, database, as_view):
    table = overwrite_monthly_partitions(raw, f"{database}.raw")
    flights = (
        publish_standard_view(spark, f"{database}.raw", f"{database}.flights")
        if as_view
        else standardize(table)
    )
    summer_filter = DashboardFilters(dates=(date(2015, 6, 1), date(2015, 8, 31)))
    assert summer_filter.apply(flights).count() == 150
    partition_filters = re.search(
        r"PartitionFilters: \[(.*?)\]",
        physical_plan(compare_filter_presets(flights, {"summer": summer_filter})),
    )[1]
    assert ">= 201506" in partition_filters and "<= 201508" in partition_filters


def test_empty_filter_list_matches_no_rows(spark, odd_dir):
    metrics = compare_filter_presets(
        queries.standard_flights(spark, odd_dir),
        {"nobody": DashboardFilters(airlines=[])},
    )
    assert collect_rows(metrics) == [("nobody", 0, 0, None)]


def test_incremental_refresh_matches_full_rebuild_and_preserves_unchanged_partitions(
    spark, odd_dir, database
):
    flights = queries.standard_flights(spark, odd_dir)
    table = f"{database}.summary"
    in_initial_load = F.coalesce(F.col("fl_date") < date(2015, 12, 16), F.lit(False))
    write_monthly_summary(flights.filter(in_initial_load), table)
    unchanged_files = {
        file
        for file in spark.table(table).inputFiles()
        if "part_month=201512" not in file
    }
    for _ in range(2):
        refresh_monthly_summary(flights, flights.filter(~in_initial_load), table)

    summary = spark.table(table).select(
        "part_month", "unique_carrier", "flights", "on_time", "avg_arr_delay"
    )
    assert_matches_sql(summary, connect_duckdb(odd_dir), sql.MONTHLY_SUMMARY)
    assert unchanged_files < set(summary.inputFiles())


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.carrier_on_time, 2),
        (queries.on_time_scorecard, 3),
        (queries.best_worst_routes, 3),
        (queries.carrier_drilldown, 4),
        (queries.dashboard_filter, 5),
    ],
)
def test_reports_scan_once_and_prune_columns(spark, data_dir, query, columns):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", physical_plan(query(spark, data_dir))
    )
    assert len(scanned_columns.split(",")) == columns
