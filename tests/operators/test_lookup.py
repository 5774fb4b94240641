import pytest
from pyspark.sql import functions as F

from skerry.operators.lookup import Lookup
from skerry.session import BROADCAST_BYTES, using_settings
from skerry.sources.literal import literal_table
from tests.support import assert_same_rows, max_partition_rows, collect_rows


@pytest.fixture
def rows(spark):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id"))
    return spark.range(1200, numPartitions=12).withColumn("key", skewed_key)


@pytest.fixture
def table(spark):
    lookup_rows = [(0, "hot"), (1, "one"), (1, "again"), (None, "null"), (-5, "unused")]
    return literal_table(spark, lookup_rows, "key int, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(rows, table, at_any_scale, how):
    assert_same_rows(
        Lookup(table, ["key"]).join(rows, how),
        collect_rows(rows.join(table, "key", how)),
    )


def test_hot_key_is_spread_across_partitions(rows, table, as_if_huge):
    assert max_partition_rows(rows.join(table, "key")) >= 600
    assert max_partition_rows(Lookup(table, ["key"]).join(rows)) <= 300


def test_broadcast_threshold_uses_bytes_not_row_count(spark, table):
    with using_settings(spark, {BROADCAST_BYTES: "1000"}):
        assert Lookup(table, ["key"]).is_broadcast
        assert not Lookup(
            table.withColumn("name", F.repeat("name", 100)), ["key"]
        ).is_broadcast
        assert not Lookup(
            table.withColumn("name", F.array_repeat("name", 100)), ["key"]
        ).is_broadcast


def test_rejects_join_types_that_would_duplicate_salted_lookup_rows(rows, table):
    with pytest.raises(ValueError, match="full"):
        Lookup(table, ["key"]).join(rows, "full")


def test_preserves_columns_that_conflict_with_salt_column_names(
    rows, table, as_if_huge
):
    conflicting_df = rows.withColumns(
        {name: F.lit(name) for name in ("_key", "_SALT", "_salts", "_salts_")}
    )
    assert_same_rows(
        Lookup(table, ["key"]).join(conflicting_df),
        collect_rows(conflicting_df.join(table, "key")),
    )
