import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from skerry.llm.components import connected_components, compute_star_edges
from skerry.llm.pigeonhole import (
    ProbePlanner,
    allocate_thresholds,
    group_bits,
    find_near_duplicate_edges,
    choose_partition_count,
)
from skerry.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from skerry.sources.literal import literal_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    max_partition_rows,
    collect_rows,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(hashes, max_distance):
    return [
        (left, right)
        for left, right in combinations(hashes, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_hashes(
    num_clusters, samples_per_cluster, bits, max_flips, seed=0
):
    rng, hashes = random.Random(seed), set()
    for _ in range(num_clusters):
        centre = rng.getrandbits(64)
        hashes |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
            for _ in range(samples_per_cluster)
        }
    return np.array(sorted(hashes), np.uint64)


@given(st.text("aAbÉé \t\n\x0b\xa0\x1c", max_size=40))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=40))
def test_star_edges_preserve_connectivity(edges):
    nodes, roots = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = find_connected_components(range(-20, 21), edges)
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_handles_long_chain_and_hub_across_tasks(
    spark, as_if_huge
):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    roots = connected_components(literal_table(spark, edges, "a bigint, b bigint"))
    assert_same_rows(
        roots,
        [
            *((node, 0) for node in range(1, 300)),
            *((leaf, 1000) for leaf in range(1001, 2000)),
        ],
    )


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 2
    partitions = group_bits(np.where(group_ids[:, None] == group_ids, -0.5, 0.01), 2)
    assert sorted(partitions) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_larger_corpora_use_fewer_bit_partitions():
    assert [
        choose_partition_count(count, 2) for count in (0, 10**6, 10**9, 10**13)
    ] == [3, 3, 2, 1]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_thresholds_minimize_cost_under_sum_constraint(distance):
    costs = (
        np.random.default_rng(distance)
        .integers(0, 100, (3, 4, 50))
        .cumsum(axis=1)
        .astype(float)
    )
    thresholds, total_cost = allocate_thresholds(costs, distance)
    valid_allocations = [
        allocation
        for allocation in product(range(4), repeat=3)
        if sum(allocation) == distance + 1
    ]
    assert (thresholds.sum(axis=0) == distance - 3 + 1).all()
    assert (
        total_cost
        == np.min(
            [
                costs[range(3), allocation].sum(axis=0)
                for allocation in valid_allocations
            ],
            axis=0,
        )
    ).all()
    assert (
        total_cost
        == np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(axis=(0, 1))
    ).all()


def test_planner_avoids_hot_bucket_and_skips_probing_when_all_are_hot():
    partitions = group_bits(np.eye(64), 3)
    bucket_counts = pa.table(
        {"part": [0, 1, 2], "key": [0, 0, 0], "count": [10**6] * 3}
    )
    only_first_bucket_hot = sum(1 << bit for bit in partitions[1] + partitions[2])
    planner = ProbePlanner(partitions, bucket_counts, 10**6, 2)
    thresholds, is_dense = planner.thresholds(
        np.array([2**64 - 1, only_first_bucket_hot, 0], np.uint64)
    )
    assert (
        np.sort(thresholds.T).tolist() == [[0, 0, 0], [-1, 0, 1], [-1, -1, -1]]
        and thresholds[0, 1] == -1
    )
    assert is_dense.tolist() == [False, False, True]


@pytest.mark.parametrize(
    ("distance", "parts"),
    [(0, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 2), (3, 4), (4, 3)],
)
def test_pairs_within_distance_share_a_bucket_despite_inaccurate_estimates(
    distance, parts
):
    hashes = generate_clustered_hashes(4, 30, range(0, 64, 7), 3)
    partitions = group_bits(np.eye(64), parts)
    rng, bucket_counts = random.Random(1), []
    for part, bits in enumerate(partitions):
        for key in (
            np.unique(hashes & np.uint64(sum(1 << bit for bit in bits)))
            .view(np.int64)
            .tolist()
        ):
            bucket_counts.append(
                {"part": part, "key": key, "count": 10 ** rng.randint(0, 6)}
            )
    planner = ProbePlanner(
        partitions, pa.Table.from_pylist(bucket_counts), len(hashes), distance
    )
    entries = pa.Table.from_batches(planner.entries(hashes)).to_pandas()
    joined = entries[entries.probing].merge(entries[entries.stored], on="bucket")
    candidate_pairs = {
        frozenset(pair) for pair in zip(joined.fingerprint_x, joined.fingerprint_y)
    }
    assert candidate_pairs >= set(
        map(
            frozenset,
            find_pairs_within_distance(hashes.view(np.int64).tolist(), distance),
        )
    )


@pytest.mark.parametrize("distance", [2, 3])
def test_sparse_edges_yield_same_components_as_all_pairs(spark, distance):
    dense_cluster = generate_clustered_hashes(1, 2500, range(0, 64, 3), 5)
    small_clusters = generate_clustered_hashes(60, 5, range(64), 3, seed=1)
    hashes = np.concatenate([dense_cluster, small_clusters]).view(np.int64).tolist()
    edges = collect_rows(
        find_near_duplicate_edges(
            literal_table(spark, zip(hashes), "fingerprint bigint"), distance
        )
    )
    assert find_connected_components(hashes, edges) == find_connected_components(
        hashes, find_pairs_within_distance(hashes, distance)
    )
    assert len(edges) < 3 * len(hashes)


def test_near_duplicate_groups_match_brute_force(spark, at_any_scale):
    edits = product(range(5), range(8))
    near_duplicates = [
        (
            100 * seed + edit,
            f"{generate_text(seed, 600)} {generate_text(edit, edit)}".title(),
        )
        for seed, edit in edits
    ]
    rows = [*near_duplicates, *make_edge_case_rows(), (None, generate_text(0, 600))]
    hashes = [reference_simhash(row[1]) for row in rows]
    roots = find_connected_components(
        hashes, find_pairs_within_distance(set(hashes), 2)
    )
    assert 10 < len(set(roots.values())) < len(roots)

    def compute_expected(doc_id, doc_hash):
        members = [
            row[0]
            for row, other_hash in zip(rows, hashes)
            if roots[other_hash] == roots[doc_hash]
        ]
        return (
            doc_id,
            f"{doc_hash:016x}",
            min((member for member in members if member is not None), default=None),
            len(members),
        )

    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        groups,
        [compute_expected(row[0], doc_hash) for row, doc_hash in zip(rows, hashes)],
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, at_any_scale):
    duplicates = [
        (3, generate_text("tied").upper()),
        (None, generate_text("repeated")),
        (7, generate_text(7)),
        (7, generate_text(7).upper()),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*make_edge_case_rows(), *duplicates, (None, generate_text("no id"))]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [900, 903, 904, 3, 905, None, None, 906, 907, -(2**63), 2**63 - 1, 7]
    assert sorted(collect_column(deduplicated, "doc_id"), key=repr) == sorted(
        expected, key=repr
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_large_duplicate_group_is_spread_across_partitions(spark, as_if_huge):
    docs = spark.range(6000, numPartitions=8).selectExpr(
        "id AS doc_id", "string(greatest(id, 4000)) AS text"
    )
    groups = find_near_duplicate_groups(docs)
    assert groups.where("component_id = 0").count() == 4001
    assert max_partition_rows(groups) < 3000
