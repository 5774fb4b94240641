import random

import pytest

from skerry.llm.line_dedup import remove_repeated_runs
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_rows


def deduplicate_lines_brute_force(texts, min_lines, min_chars):
    """Remove repeated line runs by comparing runs of every length directly, without fingerprints."""
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_number, line.strip())
            for line_number, line in enumerate(lines)
            if line.strip()
        ]
        line_numbers = [*(line_number for line_number, _ in non_blank), len(lines)]
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(line for _, line in non_blank[first : last + 1])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed.update(range(line_numbers[first], line_numbers[last + 1]))
                seen.add(run)
        yield doc_id, "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        ), sorted(removed)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 100), (3, 20), (5, 32)])
def test_winnowing_finds_every_repeated_run(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = [
        *"abcd" * 4,
        "",
        " \t",
        " a\r",
        "medium line",
        "another one",
        "a line that is long enough",
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(60)]
    cleaned = remove_repeated_runs(
        documents(spark, enumerate(texts)), min_lines, min_chars
    )
    expected = deduplicate_lines_brute_force(texts, min_lines, min_chars)
    assert_same_rows(cleaned.select("doc_id", "text", "removed_lines"), expected)
    assert "Python" not in physical_plan(cleaned)


def test_common_passage_is_kept_only_in_first_document(spark, as_if_huge):
    rows = [
        (doc_id, f"Home\n{doc_id}\n{generate_text('shared', 60)}\nend {doc_id}")
        for doc_id in range(300)
    ]
    cleaned = remove_repeated_runs(documents(spark, rows))
    deduplicated_rows = [
        (doc_id, f"Home\n{doc_id}\nend {doc_id}") for doc_id in range(1, 300)
    ]
    assert_same_rows(cleaned.select("doc_id", "text"), [rows[0], *deduplicated_rows])


def test_removes_repeated_suffix_from_long_document(spark):
    lines = [f"line {i}" for i in range(30_000)]
    cleaned = remove_repeated_runs(
        documents(spark, [(1, "\n".join(lines + lines[:20_000]))])
    )
    assert collect_rows(cleaned, "text") == [("\n".join(lines),)]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text("repeated")),
        (5, f"{generate_text(5)}\nx"),
        (5, f"{generate_text(5)}\ny"),
    ]
    cleaned = remove_repeated_runs(with_conflicting_columns(documents(spark, rows)))
    assert_conflicting_columns_preserved(cleaned)
    other_docs = cleaned.filter("doc_id IS DISTINCT FROM 5").select(
        "doc_id", "text", "removed_lines"
    )
    assert_same_rows(
        other_docs,
        [*((row[0], row[1], []) for row in make_edge_case_rows()), (None, "", [0])],
    )
    assert_same_rows(
        cleaned.filter("doc_id = 5").select("removed_lines"), [([],), ([0],)]
    )
