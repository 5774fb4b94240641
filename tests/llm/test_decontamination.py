import random

import numpy as np
import pytest

from skerry.llm import passage_search
from skerry.llm.characters import TextNormalizer
from skerry.llm.decontamination import drop_contaminated, with_benchmark_matches
from skerry.llm.passage_search import MatchSettings, PassageIndex
from skerry.sources.literal import literal_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan

BENCHMARK_ITEMS = [
    generate_text(f"item {item_id}", num_words, "south").rstrip(".")
    for item_id, num_words in enumerate((12, 30, 90))
]


def benchmark(spark, rows):
    return literal_table(spark, rows, "item_id bigint, text string")


def prefix_edit_distances(pattern, text):
    """Return each pattern prefix's minimum edit distance to a substring of ``text``, empty prefix first."""
    min_costs = costs = list(range(len(pattern) + 1))
    for char in text:
        prev_costs, costs = costs, [0]
        for i, pattern_char in enumerate(pattern):
            costs.append(
                min(
                    prev_costs[i] + (pattern_char != char),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
        min_costs = list(map(min, min_costs, costs))
    return np.array(min_costs)


def matching_passage_distances(item, text, settings):
    min_length = max(
        min(len(item), settings.excerpt_chars, settings.passage_chars),
        settings.min_chars,
    )
    for start in range(len(item) - min_length + 1):
        distances = prefix_edit_distances(
            item[start : start + settings.passage_chars], text
        )[min_length:]
        yield from distances[
            distances <= settings.edit_budget(min_length + np.arange(len(distances)))
        ]


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "x" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [2**19, 40])
@pytest.mark.parametrize(
    "settings",
    [MatchSettings(passage_chars=64), MatchSettings(4, 0.2, 40, 20), MatchSettings()],
)
def test_search_finds_exactly_the_passages_within_edit_budget(
    settings, hits_at_once, monkeypatch
):
    monkeypatch.setattr(passage_search, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)

    def generate_string(max_length, min_length=0):
        return "".join(rng.choices("abc", k=rng.randint(min_length, max_length)))

    items = [generate_string(90, 15) for _ in range(6)]
    texts = [
        generate_string(30)
        + apply_random_edits(rng.choice(items), rng.randint(0, 12), rng)
        + generate_string(4)
        for _ in range(70)
    ]
    expected = {
        (row, item_id): edits
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for edits in sorted(
            matching_passage_distances(item, text, settings), reverse=True
        )
    }
    matches = PassageIndex([item.encode() for item in items], settings).search(
        [text.encode() for text in texts]
    )
    min_edits = {
        match[:2]: match.edits
        for match in sorted(matches, key=lambda match: -match.edits)
    }
    assert min_edits == expected and 10 < len(expected) < 70


@pytest.mark.parametrize(
    ("length", "edits"), [(64, 0), (64, 5), (80, 7), (128, 0), (128, 12)]
)
def test_search_finds_excerpt_regardless_of_offset_or_context(length, edits):
    item = generate_text("excerpted", 90).replace(" ", "").replace(".", "")[:256]
    rng = random.Random(length)
    excerpts = [
        apply_random_edits(item[start : start + length], edits, rng)
        for start in range(len(item) - length + 1)
    ]
    texts = [
        f"{generate_text(seed, seed % 9)} {excerpt} {generate_text(-seed, 9)}".encode()
        for seed, excerpt in enumerate(excerpts)
    ]
    index = PassageIndex([item.encode()], MatchSettings())
    matches = index.search(texts)
    assert [match.row for match in matches] == list(range(len(texts))) and max(
        match.edits for match in matches
    ) <= edits
    assert all(
        index.search([texts[match.row]]) == [match._replace(row=0)]
        for match in matches[::7]
    )


def test_alignment_band_covers_max_insertions_or_deletions():
    item = generate_text("drift", 40).replace(" ", "").replace(".", "")[:128]
    variants = [
        item[:9] + "x" * 12 + item[9:],
        item[:60] + item[72:],
        item[12:],
        item[:-12],
        item[13:],
    ]
    excerpt_index, full_item_index = (
        PassageIndex([item.encode()], MatchSettings(excerpt_chars=min_length))
        for min_length in (64, 128)
    )
    for offset in range(32):
        texts = [("y" * offset + variant).encode() for variant in variants]
        assert [match.row for match in full_item_index.search(texts)] == [0, 1, 2, 3]
        assert [match.row for match in excerpt_index.search(texts)] == [0, 1, 2, 3, 4]


def test_candidate_filter_prunes_unrelated_text_before_alignment():
    index = PassageIndex([item.encode() for item in BENCHMARK_ITEMS], MatchSettings())
    assert (
        len(
            index.candidates(
                TextNormalizer().fold(
                    [generate_text(seed, 300, "south").encode() for seed in range(50)]
                )
            )
        )
        <= 2
    )


def test_match_spans_use_original_text_offsets(spark):
    uppercase_text = BENCHMARK_ITEMS[1].upper().replace(" ", " --\n")
    excerpt = BENCHMARK_ITEMS[2][150:420]
    repeated_text = (
        f"İß🙂 ... {BENCHMARK_ITEMS[0]}! {generate_text(1)} ({BENCHMARK_ITEMS[0]})"
    )
    texts = [
        repeated_text,
        uppercase_text,
        f"{generate_text(2)} {excerpt}",
        BENCHMARK_ITEMS[1][:60],
        BENCHMARK_ITEMS[1][60:150],
        BENCHMARK_ITEMS[1][:58],
    ]
    matched_df = with_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(BENCHMARK_ITEMS))
    )
    spans = [
        [
            (match.item_id, row.text[match.start : match.end], match.edits)
            for match in row.matches
        ]
        for row in sorted(matched_df.collect())
    ]
    assert spans[:2] == [[(0, BENCHMARK_ITEMS[0], 0)] * 2, [(1, uppercase_text, 0)]]
    assert spans[3:] == [[(1, texts[3], 4)], [(1, texts[4], 0)], []]
    assert [item_id for item_id, _, _ in spans[2]] == [2]
    assert "Exchange" not in physical_plan(matched_df)


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_handles_edge_case_rows_and_items_in_single_or_multiple_blocks(
    spark, block_bytes
):
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[0]),
        (5, None),
        (6, ""),
        (7, "one"),
    ]
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[0]),
        (905, f"{generate_text('long', 120_000)} {BENCHMARK_ITEMS[1]}"),
        *[(1, f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *contaminated_rows])
    )
    matched_df = with_benchmark_matches(
        docs, benchmark(spark, items), block_bytes=block_bytes
    )
    expected = [
        *((row[0], []) for row in make_edge_case_rows()),
        (None, [None, 0]),
        (905, [1]),
        (1, [1, 2]),
        (1, [1, 2]),
    ]
    assert_same_rows(matched_df.select("doc_id", "matches.item_id"), expected)
    assert_conflicting_columns_preserved(matched_df)


def test_drops_only_contaminated_rows_and_none_for_empty_benchmark(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (905, BENCHMARK_ITEMS[0])]
    ).selectExpr("*", "'mine' AS matches")
    clean_df = drop_contaminated(docs, benchmark(spark, enumerate(BENCHMARK_ITEMS)))
    assert_same_rows(clean_df, [(*row, "mine") for row in make_edge_case_rows()])
    assert drop_contaminated(docs, benchmark(spark, [])).count() == docs.count()


def test_rejects_edit_budget_not_guaranteed_by_qgram_lemma():
    with pytest.raises(ValueError, match="lemma"):
        MatchSettings(q=8, error_rate=0.2)
