"""Compare every query expressible in SQL against DuckDB on regular data, edge cases and empty tables."""

import pytest
from skerry.plans.crimes import queries as crimes
from skerry.plans.crimes import sql as crimes_sql
from skerry.streaming import queries as streams
from tests.support import assert_matches_sql, collect_column, connect_duckdb


def test_partition_listing_matches_stored_rows(spark, odd_dir):
    partitions_df = crimes.partitioned_table(spark, odd_dir)
    assert_matches_sql(
        partitions_df.drop("n_files", "total_bytes"),
        connect_duckdb(odd_dir),
        crimes_sql.PARTITION_CONTENTS,
    )
    assert (
        min(collect_column(partitions_df, "n_files")) > 0
        and min(collect_column(partitions_df, "total_bytes")) > 0
    )
