"""Tests for URL filtering. All URLs and pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from skerry.llm.url_filter import (
    RULE_SCHEMA,
    TemplateSettings,
    classify_urls,
    contains_any_term,
)
from skerry.sources.literal import literal_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate_expression, physical_plan

RULES = [
    ("net", "/", "block"),
    ("Example.NET", "/en/", "allow"),
    ("a.test", "/b", "block"),
    ("test", "/bcd", "allow"),
    ("test", "/bcde", "allow"),
    ("tie.test", None, "allow"),
    ("tie.test", "", "block"),
    ("tie.test", "", "block"),
    (None, "/", "block"),
    ("org", "/", None),
]


def run_url_filter(spark, pages, rules=(), **settings):
    pages_df = with_conflicting_columns(
        literal_table(spark, pages, "url string, bad boolean")
    )
    return classify_urls(
        pages_df, literal_table(spark, rules, RULE_SCHEMA), TemplateSettings(**settings)
    )


def test_parses_edge_case_urls_and_matches_rules(spark):
    deep_path = "/x" * 50_000
    expected = [
        (
            "https://WWW.Example.net/en/A?q=/de/#x",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?u=http://x.net/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("://net/a\nb", "net", "/a\nb", "net/", "block"),
        ("x://É.ORG/", "É.org", "/", None, "allow"),
        ("x://a.test/bcd", "a.test", "/bcd", "a.test/b", "block"),
        ("x://a.test/bcde", "a.test", "/bcde", "test/bcde", "allow"),
        ("x://tie.test", "tie.test", "", "tie.test", "block"),
        (f"x://deep.net{deep_path}", "deep.net", deep_path, "net/", "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(
        spark, [(row[0], None) for row in expected], RULES, max_depth=2
    )
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_conflicting_columns_preserved(result_df)
    assert "Python" not in physical_plan(result_df)


def test_templates_generalise_merge_and_propagate_labels_to_unlabelled_pages(
    spark, at_any_scale
):
    pages = [(f"x://shop.test/item/{i}", False) for i in range(90)]
    pages += [(f"x://shop.test/help/{i}/", False) for i in range(10)]
    pages += [(f"x://shop.test/go/{slug}", True) for slug in "abcdefghijkl"]
    pages += [(f"x://shop.test/forum/t{i}.html", i % 2 == 0) for i in range(20)]
    pages += [(f"x://shop.test/new/{i:032x}", None) for i in range(10)]
    pages += [("x://one.test/only", True), ("x://other.test/go/a", None)]
    pages += [("x://shop.test/go/unseen", None), ("x://shop.test/go/safe", None)]
    rows_by_url = {
        row.url: row
        for row in run_url_filter(
            spark, pages, [("shop.test", "/go/safe", "allow")]
        ).collect()
    }

    def get_classification(url):
        return (
            rows_by_url[f"x://{url}"].template,
            pytest.approx(rows_by_url[f"x://{url}"].purity),
            rows_by_url[f"x://{url}"].verdict,
        )

    assert get_classification("shop.test/item/7") == ("/item|*/{n}", 1 / 102, "allow")
    assert get_classification("shop.test/help/7/") == ("/item|*/{n}", 1 / 102, "allow")
    assert get_classification("shop.test/go/unseen") == ("/go/*", 13 / 14, "block")
    assert get_classification("shop.test/go/safe") == ("/go/*", 13 / 14, "allow")
    assert get_classification("shop.test/forum/t2.html") == (
        "/forum/t{n}.html",
        1 / 2,
        "allow",
    )
    assert get_classification(f"shop.test/new/{3:032x}") == (
        "/new/{id}",
        1 / 2,
        "allow",
    )
    assert get_classification("one.test/only") == ("/*", 2 / 3, "allow")
    assert get_classification("other.test/go/a") == ("/*/*", 1 / 2, "allow")


def test_contains_any_term_matches_whole_words_only(spark):
    pages = ["<p>Best CASINO</p>", "alphabets", "a.b", "axb", None]
    has_term = contains_any_term(F.col("value"), ["casino", "bets", "a.b"])
    assert evaluate_expression(spark, has_term, "string", pages) == [
        True,
        False,
        True,
        False,
        None,
    ]
