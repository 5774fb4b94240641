import pytest
from pyspark.sql import functions as F

from skerry.operators.relational import (
    with_pushdown_barrier,
    counts_with_total,
    except_columns,
    first_rows,
)
from skerry.sources.literal import literal_table
from tests.support import assert_same_rows, physical_plan, collect_rows


def test_except_columns_rejects_unknown_column(spark):
    df = literal_table(spark, [], "a int, b int, c int")
    assert except_columns(df, ["B"]).columns == ["a", "c"]
    with pytest.raises(ValueError, match="missing columns: d"):
        except_columns(df, ["b", "d"])


def test_first_rows_sorts_nulls_last_and_breaks_ties_by_remaining_columns(spark):
    df = literal_table(
        spark, [("z", 1), ("a", None), (None, 1), ("b", 1)], "name string, rank int"
    )
    assert collect_rows(first_rows(df, 3, ["rank"])) == [("b", 1), ("z", 1), (None, 1)]


def test_counts_with_total(spark):
    counts_df = counts_with_total(
        spark.range(10).select(F.nullif(F.col("id") % 3, F.lit(0)).alias("key")),
        ["key"],
        "n",
    )
    assert_same_rows(counts_df, [(None, 4, 10), (1, 3, 10), (2, 3, 10)])


def test_pushdown_barrier_prevents_duplicate_expression_evaluation(spark):
    digests_df = spark.range(5).select(
        F.md5(F.col("id").cast("string")).alias("digest")
    )
    assert physical_plan(digests_df.filter("digest > '5'")).count("md5(") == 2
    assert (
        physical_plan(with_pushdown_barrier(digests_df).filter("digest > '5'")).count(
            "md5("
        )
        == 1
    )
