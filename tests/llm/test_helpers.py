from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skerry.llm.arrays import sum_counts_by_key, value_counts
from skerry.llm.characters import NgramHasher
from skerry.llm.logistic import SparseRows, fit_logistic, sigmoid
from skerry.llm.sampling import bounded_sample
from skerry.llm.tables import collect_distinct
from skerry.llm.tasks import iter_text_slices, rebatch_by_key
from tests.support import collect_rows


@pytest.fixture(scope="module")
def hasher():
    return NgramHasher((1, 3), bits=31)


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé9 .\n🙂", max_size=20), min_size=1, max_size=4))
def test_ngrams_are_counted_per_normalized_text(hasher, texts):
    features = hasher.counts([text.encode() for text in texts])
    for text, counts in zip(texts, np.split(features.values, features.offsets[1:-1])):
        normalized = regex.sub(r"[^\p{L}\p{N}]+", " ", f" {text.lower()} ")
        ngram_counts = Counter(
            normalized[start : start + n]
            for n in (1, 3)
            for start in range(len(normalized) - n + 1)
        )
        assert sorted(counts) == sorted(ngram_counts.values())


def test_fit_logistic_converges_to_near_zero_gradient():
    rng = np.random.default_rng(0)
    dense_features = rng.normal(size=(300, 4))
    sample_weights = rng.uniform(0.5, 2, 300)
    labels = rng.random(300) < sigmoid(dense_features @ [2, -1, 0, 0.5] - 1)
    features = SparseRows(
        np.arange(0, 1201, 4), np.tile([0, 2, 3, 5], 300), dense_features.ravel()
    )
    weights, intercept = fit_logistic(features, labels, sample_weights, 7, penalty=2.0)
    residuals = sample_weights * (sigmoid(features.times(weights) + intercept) - labels)
    assert (
        np.abs(
            [
                *(features.transposed_times(residuals, 7) + 2.0 * weights),
                residuals.sum(),
            ]
        ).max()
        < 0.1
    )


@given(st.lists(st.binary(max_size=900)))
def test_slices_preserve_texts_and_exceed_size_limit_only_for_single_text(texts):
    slices = list(iter_text_slices(pa.array(texts, pa.binary()), 600))
    assert [text for text_slice in slices for text in text_slice] == texts
    assert all(
        len(text_slice) == 1 or sum(map(len, text_slice)) <= 600
        for text_slice in slices
    )


@given(st.lists(st.integers(0, 9), min_size=1).map(sorted), st.integers(1, 5))
def test_rebatch_by_key_does_not_split_keys_across_batches(keys, batch_size):
    batches = pa.table({"key": keys}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 3)
    ]
    assert [key for batch in rebatched for key in batch] == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


@given(st.lists(st.lists(st.integers(-5, 20))), st.integers(1, 30))
def test_sum_counts_by_key_preserves_totals_for_any_key_limit(batches, max_keys):
    partial_sums = list(
        sum_counts_by_key(
            (np.stack(value_counts(np.array(batch, np.int64))) for batch in batches),
            max_keys,
        )
    )
    assert sum(
        (Counter(dict(counts.T.tolist())) for counts in partial_sums), Counter()
    ) == sum(map(Counter, batches), Counter())
    assert all((np.diff(keys) > 0).all() for keys, _ in partial_sums) and all(
        len(keys) > max_keys for keys, _ in partial_sums[:-1]
    )


def test_bounded_sample_respects_stratum_limits_and_is_independent_of_partitioning(
    spark,
):
    stratum = (
        F.when(F.col("id") < 20, None)
        .when(F.col("id") < 5000, "light")
        .otherwise("heavy")
    )
    size = F.when(stratum == "heavy", 50).otherwise(1)
    df = spark.range(9000).select("id", stratum.alias("kind"), size.alias("size"))
    sample, repartitioned_sample = (
        sorted(
            collect_rows(
                bounded_sample(
                    input_df, F.col("id"), F.col("size"), 200, 2000, F.col("kind")
                )
            )
        )
        for input_df in (df, df.repartition(3))
    )
    counts = Counter(kind for _, kind, _ in sample)
    assert (
        sample == repartitioned_sample
        and counts[None] == 20
        and 170 < counts["light"] <= 200
        and 30 < counts["heavy"] <= 40
    )


def test_bounded_sample_respects_limits_with_skewed_keys(spark):
    df = spark.range(5000).selectExpr(
        "id % 10 AS kind", "IF(id < 200, id, 200 + id % 10) AS key"
    )
    sample = bounded_sample(df, F.col("key"), F.lit(1), 50, 50, F.col("kind"))
    counts = Counter(kind for kind, _ in collect_rows(sample))
    assert len(counts) == 10 and max(counts.values()) <= 50


def test_collect_distinct_raises_instead_of_truncating_over_limit(spark):
    with pytest.raises(ValueError, match="more than 9 distinct"):
        collect_distinct(spark.range(10), 9)
