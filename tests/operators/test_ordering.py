import random
from collections import Counter

from pyspark.sql import functions as F

from skerry.operators.ordering import (
    RANGE_ID,
    with_range_id,
    with_row_index,
    with_exclusive_running_sum,
)
from skerry.sources.literal import literal_table
from tests.support import assert_same_rows, collect_column


def test_exclusive_running_sum_matches_sequential_reference(spark, at_any_scale):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", None, f"k{step}"]), step, rng.randint(-2, 5))
        for step in range(600)
    ]
    totals, expected = Counter(), []
    for key, step, amount in rows:
        expected.append((key, step, amount, totals[key]))
        totals[key] += amount
    df = literal_table(spark, rows, "key string, step int, amount int").repartition(5)
    assert_same_rows(
        with_exclusive_running_sum(df, "before", F.col("amount"), ["step"], ["key"]),
        expected,
    )


def test_duplicate_rows_are_spread_across_ranges_and_get_unique_indices(
    spark, as_if_huge
):
    duplicates_df = spark.range(800, numPartitions=8).select(
        (F.col("id") * 0).alias("value")
    )
    assert (
        max(
            Counter(
                collect_column(with_range_id(duplicates_df, ["value"]), RANGE_ID)
            ).values()
        )
        <= 200
    )
    assert sorted(
        collect_column(with_row_index(duplicates_df, "place", ["value"]), "place")
    ) == list(range(800))
