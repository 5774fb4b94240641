import math
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skerry.llm.mixing import Mixture, mix_sources, plan_mixture, assign_cyclic_weights
from skerry.sources.literal import literal_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_rows

MIXTURE = Mixture(
    {"large": 1, "middle": 2, "small": 5, None: 0.9, "absent": 9},
    budget=0.9,
    max_copies=3,
)


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(0)
    sources = (
        ["large"] * 3000
        + ["middle"] * 900
        + ["small"] * 40
        + [None] * 800
        + ["unweighted"] * 60
    )
    rows = [
        (doc_id, source, math.ceil(rng.lognormvariate(5, 1)))
        for doc_id, source in enumerate(sources)
    ]
    return literal_table(spark, rows, "doc_id bigint, source string, tokens int")


@pytest.fixture(scope="module")
def plan(sized):
    rows_by_source = defaultdict(list)
    for row in plan_mixture(sized, MIXTURE, F.col("tokens")).collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


@given(
    st.lists(st.tuples(st.integers(0, 500), st.integers(1, 3)), min_size=1, max_size=8),
    st.floats(0, 3),
)
def test_targets_match_iterative_redistribution_from_capped_sources(sources, budget):
    sizes, weights = (dict(enumerate(column)) for column in zip(*sources))
    expected, uncapped = {}, set(sizes)
    while uncapped:
        remaining_budget = budget * sum(sizes.values()) - sum(
            2 * sizes[source] for source in sizes.keys() - uncapped
        )
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {source for source in uncapped if shares[source] > 2 * sizes[source]}
        expected |= shares | {source: 2 * sizes[source] for source in over_cap}
        uncapped = uncapped - over_cap if over_cap else set()
    assert Mixture(weights, budget).targets(sizes) == pytest.approx(expected, abs=1e-9)


def test_sampling_rates_are_exponential_in_size_and_meet_targets(plan):
    for source in ("large", "middle", None):
        rows = plan[source]
        tilt = next(math.log(row.rate) / row.size for row in rows if row.rate < 3)
        assert [row.rate for row in rows] == pytest.approx(
            [min(3, math.exp(tilt * row.size)) for row in rows]
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=2e-6
        )
    assert (
        max(row.rate for row in plan["large"])
        < 1
        < min(row.rate for row in plan["middle"])
    )
    assert {row.copies for row in plan["small"]} == {3} and {
        row.copies for row in plan["unweighted"]
    } == {0}


def test_rounding_rates_to_copy_counts_preserves_targets(plan):
    for rows in plan.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-3
        )
        assert sum(row.copies for row in rows) == pytest.approx(
            sum(row.rate for row in rows), rel=0.03
        )
        assert rows[0].source_size == sum(row.size for row in rows)


def test_plan_is_deterministic_regardless_of_partitioning(sized, plan, as_if_huge):
    repartitioned_plan = plan_mixture(sized.repartition(5), MIXTURE, F.col("tokens"))
    assert sorted(repartitioned_plan.collect()) == sorted(
        row for rows in plan.values() for row in rows
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = literal_table(
        spark, zip(["b", None, "🙂", "B", "\uffff", "", "b"]), "source string"
    )
    assert assign_cyclic_weights(sources, (3, 1, 2)) == {
        "": 3,
        "B": 1,
        "b": 2,
        "\uffff": 3,
        "🙂": 1,
        None: 2,
    }


def test_edge_case_rows_are_replicated_as_planned_without_python_udfs(
    spark, at_any_scale
):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows())).withColumn(
        "copies", F.lit("mine")
    )
    mixture = Mixture({"web": 1, "books": 140, None: 1}, budget=1.0)
    plan_rows = collect_rows(
        plan_mixture(docs, mixture), "doc_id", "text", "size", "copies"
    )
    assert len(plan_rows) == len(make_edge_case_rows())
    assert all(
        size == len((text or "").encode().split()) and (size or not copies)
        for _, text, size, copies in plan_rows
    )
    assert len({row for row in plan_rows if row[0] == 904}) == 1

    mixed = mix_sources(docs, mixture)
    assert mixed.columns == docs.columns and "Python" not in physical_plan(mixed)
    expected = [
        (doc_id, text, "mine")
        for doc_id, text, _, copies in plan_rows
        for _ in range(copies)
    ]
    assert_same_rows(mixed.select("doc_id", "text", "copies"), expected)
    assert_conflicting_columns_preserved(mixed)


def test_mixture_rejects_invalid_arguments():
    for args in (
        ({"a": -1},),
        ({"a": math.nan},),
        ({"a": 1}, -1.0),
        ({"a": 1}, 1.0, 0),
    ):
        with pytest.raises(ValueError, match="weights"):
            Mixture(*args)
