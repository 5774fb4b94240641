import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skerry.llm.families import compute_cluster_ids, find_redundant_members
from skerry.llm.kneser_ney import compute_ngram_probabilities
from skerry.llm.perplexity import (
    SortedHashArrays,
    compute_document_perplexities,
    compute_ngram_costs,
    compute_ngram_keys,
)
from skerry.llm.quality import (
    METRIC_COLUMNS,
    drop_low_quality,
    evaluate_quality,
    measure,
)
from skerry.sources.literal import literal_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_ngrams(text, order):
    padded = b"\xff" * (order - 1) + text + b"\xfe"
    return [padded[start : start + order] for start in range(len(text) + 1)]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        counts = {
            order: Counter(
                ngram for text in texts for ngram in extract_ngrams(text, order)
            )
        }
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
        self.discounts = {n: self.estimate(Counter(counts[n].values())) for n in counts}
        self.followers = defaultdict(Counter)
        for ngram, count in (
            entry for order_counts in counts.values() for entry in order_counts.items()
        ):
            self.followers[ngram[:-1]][ngram[-1]] = count

    @staticmethod
    def estimate(count_of_counts):
        discounts = [0.0]
        for count in (1, 2, 3):
            scale = count_of_counts[1] / max(
                count_of_counts[1] + 2 * count_of_counts[2], 1
            )
            discount = (
                count
                - (count + 1)
                * scale
                * count_of_counts[count + 1]
                / count_of_counts[count]
                if count_of_counts[count]
                else 0
            )
            discounts.append(discount if 0 < discount < count else count / 2)
        return discounts

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        next_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        backoff_prob = self.probability(ngram[1:])
        if not next_counts:
            return backoff_prob
        discounted_count = (
            next_counts[ngram[-1]] - discounts[min(next_counts[ngram[-1]], 3)]
        )
        return (
            discounted_count
            + sum(discounts[min(count, 3)] for count in next_counts.values())
            * backoff_prob
        ) / next_counts.total()


@given(
    st.lists(st.text("ab é#|\n\r\t\x0b\xa0\x1c", max_size=60), min_size=1, max_size=5)
)
def test_quality_metrics_match_reference_implementation(texts):
    actual = measure([text.encode() for text in texts]).to_pylist()
    assert [tuple(counts.values()) for counts in actual] == list(
        map(plain_counts, texts)
    )


@given(
    st.dictionaries(st.integers(0, 2**63 - 1), st.integers(1, 1000)),
    st.lists(st.integers(0, 2**63 - 1)),
)
def test_sorted_hash_arrays_match_dict_lookup(entries, extra_keys):
    arrays = SortedHashArrays(
        np.array(list(entries), np.int64), np.array(list(entries.values()), np.int32)
    )
    lookup_keys = [*extra_keys, *entries]
    values, missing_indices = arrays.find(np.array(lookup_keys, np.int64))
    assert values.tolist() == [entries.get(key, 0) for key in lookup_keys]
    assert missing_indices.tolist() == [
        i for i, key in enumerate(lookup_keys) if key not in entries
    ]


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark):
    training_rows = [
        (0, int.from_bytes(ngram), 1, 0)
        for ngram in extract_ngrams(generate_text(1, 400).encode(), 3)
    ]
    contexts = [
        (model, int.from_bytes(bigram))
        for model in (0, 1)
        for bigram in (b"ka", b"!a", b"??")
    ]
    query_rows = [
        (model, context * 256 + byte, 0, 1)
        for model, context in contexts
        for byte in range(256)
    ]
    ngrams = literal_table(
        spark,
        training_rows + query_rows,
        "model bigint, gram bigint, count bigint, uses bigint",
    )
    ngram_counts = (
        ngrams.groupBy("model", "gram").sum("count", "uses").toDF(*ngrams.columns)
    )
    probabilities = compute_ngram_probabilities(ngram_counts, 3).filter("uses > 0")
    totals = (
        probabilities.groupBy("model", F.shiftright("gram", 8))
        .sum("probability")
        .collect()
    )
    assert [row[2] for row in totals] == pytest.approx([1.0] * 6)


def test_perplexities_match_reference_model_regardless_of_broadcast_limit(spark):
    texts = [b"", *(generate_text(seed, 40, "south").encode() for seed in range(12))]
    texts.append(texts[-1])
    keys, offsets = compute_ngram_keys(texts, np.zeros(len(texts), np.int64), 5)
    folds = (keys[offsets[:-1]] >> 40).tolist()
    assert set(folds) == {0, 1}
    models = [
        ReferenceNgramModel(
            [text for text, text_fold in zip(texts, folds) if text_fold != fold], 5
        )
        for fold in (0, 1)
    ]
    expected = [
        (
            text.decode(),
            math.exp(
                -np.mean(
                    [
                        math.log(models[fold].probability(ngram))
                        for ngram in extract_ngrams(text, 5)
                    ]
                )
            ),
        )
        for text, fold in zip(texts, folds)
    ]

    docs = literal_table(
        spark,
        [(text.decode(), "south") for text in texts],
        "text string, language string",
    )
    costs = compute_ngram_costs(
        docs, lambda batch: np.ones(len(batch), bool), 5, F.col("text")
    )
    full_broadcast, partial_broadcast, no_broadcast = (
        sorted(
            collect_rows(
                compute_document_perplexities(docs, costs, 5, limit, F.col("text"))
            )
        )
        for limit in (10**6, 500, 0)
    )
    assert full_broadcast == partial_broadcast == no_broadcast
    assert full_broadcast == [
        (text, pytest.approx(perplexity, rel=1e-4))
        for text, perplexity in sorted(expected)
    ]


def test_perplexity_bounds_are_computed_per_language(spark):
    # Synthetic low-quality texts: random letters, symbol-heavy words, the wrong language, and boilerplate.
    rng = random.Random(0)
    boilerplate = generate_text("stock", 60, "east")
    low_quality_texts = [
        " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(80)),
        generate_text("symbols").replace(" ", "### "),
        generate_text("foreign", 80, "south"),
        boilerplate,
    ]
    clean_rows = [
        (seed, generate_text(seed, 300, language), language)
        for language in ("north", "south")
        for seed in range(40)
    ]
    clean_rows += [
        (seed, f"{generate_text(seed, 900)} {boilerplate}", "north")
        for seed in range(40, 60)
    ]
    evaluated = evaluate_quality(
        documents(spark, [*clean_rows, *enumerate(low_quality_texts, 100)])
    ).collect()
    rejected = {row.doc_id: row for row in evaluated if not row.kept}
    assert sorted(rejected) == [100, 101, 102, 103] and not any(
        row.base_failed for row in evaluated
    )
    assert all(
        rejected[doc_id].perplexity > rejected[doc_id].max_perplexity
        for doc_id in (100, 101, 102)
    )
    assert rejected[103].perplexity < rejected[103].min_perplexity
    assert len({row.max_perplexity for row in evaluated}) == 2


def test_keeps_all_rows_when_one_third_are_duplicates(spark):
    rows = [(seed, generate_text(max(seed, 30), 200)) for seed in range(90)]
    assert drop_low_quality(documents(spark, rows)).count() == 90


def test_keeps_clean_texts_when_duplicates_and_low_quality_texts_dominate(spark):
    clean_rows = [(seed, generate_text(seed, 300, "south")) for seed in range(60)]
    duplicates = [
        (doc_id, generate_text("copied", 100, "south")) for doc_id in range(1000, 4000)
    ]
    low_quality_rows = [
        (-seed, generate_text(-seed, 100, "south").replace(" ", "### "))
        for seed in range(1, 40)
    ]
    filtered = drop_low_quality(
        documents(spark, clean_rows + duplicates + low_quality_rows)
    )
    assert_same_rows(filtered.select("doc_id", "text"), clean_rows + duplicates)


def test_perplexities_are_unaffected_by_duplicates_and_unrelated_documents(
    spark, at_any_scale
):
    def collect_perplexities(docs):
        return dict(
            collect_rows(
                evaluate_quality(docs).filter("doc_id < 30"), "doc_id", "perplexity"
            )
        )

    clean_rows = [
        (seed, generate_text(seed, 80, "south"), "south") for seed in range(30)
    ]
    duplicates = [(100 + seed, text, "south") for seed, text, _ in clean_rows[:10]]
    mislabelled = [(200 + seed, clean_rows[-1][1], "north") for seed in range(20)]
    unrelated_docs = spark.range(1000, 31_000).selectExpr(
        "id", "string(id)", "'east'", "'web'"
    )
    noisy_docs = documents(spark, clean_rows + duplicates + mislabelled).union(
        unrelated_docs
    )
    assert collect_perplexities(noisy_docs) == collect_perplexities(
        documents(spark, clean_rows)
    )


def test_cluster_representative_is_smallest_eligible_member(spark):
    text = generate_text("family", 900)
    rows = [
        (1, f"{text}#", 0),
        (2, text, 0),
        (3, text, 0),
        (3, text, 0),
        (4, text, 1),
        (5, generate_text("single"), 0),
    ]
    assert len(set(compute_cluster_ids([row[1].encode() for row in rows[:2]]))) == 1
    docs = literal_table(spark, rows, "member bigint, text string, language bigint")
    assert collect_rows(
        find_redundant_members(
            docs,
            lambda texts: np.array([b"#" not in text_bytes for text_bytes in texts]),
        )
    ) == [(3,)]


def test_computes_metrics_and_quality_flags_for_edge_case_rows(spark):
    half_repeated = " ".join([*map(str, range(15)), *map(str, range(45))])
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 49)),
        (2, generate_text(2, 50)),
        (3, half_repeated),
        (4, f"{half_repeated} 0 1 2"),
    ]
    evaluated = evaluate_quality(with_conflicting_columns(documents(spark, rows)))

    def compute_expected(text):
        counts = plain_counts(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        return *counts, failed, not failed

    actual = evaluated.select("doc_id", *METRIC_COLUMNS, "base_failed", "kept")
    assert_same_rows(actual, [(row[0], *compute_expected(row[1])) for row in rows])


def test_rows_with_same_doc_id_are_filtered_independently(spark, as_if_huge):
    rows = [*make_edge_case_rows(), (905, "too short", "north", "web")]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select(*docs.columns[:4]),
        [row for row in rows if plain_counts(row[1])[0] >= 50],
    )
    assert_conflicting_columns_preserved(filtered)
