from collections import Counter

import pytest

from skerry.ml.examples import SPLIT_COL, clean_texts, with_split
from skerry.sources.datasets import load_table
from tests.support import assert_same_rows, collect_column, collect_rows


@pytest.mark.parametrize(
    "fractions",
    [
        {"train": 0.8, "validation": 0.1, "test": 0.1},
        {"train": 0.2, "test": 0.8},
        {"train": 1.0},
        {"a": 1.0, "b": 0.0},
    ],
)
def test_split_sizes_match_fractions(spark, fractions):
    sizes = Counter(
        collect_column(with_split(spark.range(10_000), "id", fractions), SPLIT_COL)
    )
    assert set(sizes) == {name for name, fraction in fractions.items() if fraction}
    assert all(
        abs(sizes[name] - fraction * 10_000) <= 200
        for name, fraction in fractions.items()
    )


def test_split_assignment_depends_only_on_key_and_seed(spark):
    baseline = collect_rows(with_split(spark.range(500), "id"))
    assert_same_rows(
        with_split(spark.range(900).repartition(7), "id").filter("id < 500"), baseline
    )
    assert collect_rows(with_split(spark.range(500), "id", seed=1)) != baseline


@pytest.mark.parametrize(
    "fractions", [{"train": 0.8, "test": 0.1}, {"train": 1.5, "test": -0.5}, {}]
)
def test_fractions_must_sum_to_one(spark, fractions):
    with pytest.raises(ValueError, match="sum to 1"):
        with_split(spark.range(1), "id", fractions)


def test_clean_texts_is_idempotent(spark, odd_dir):
    columns = ("text_id", "content", "label")
    cleaned_df = clean_texts(load_table(spark, odd_dir, "labelled_texts"), *columns)
    assert_same_rows(
        clean_texts(cleaned_df, *columns).select(*columns),
        collect_rows(cleaned_df, *columns),
    )
