import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skerry.functions.text import (
    has_content,
    ordered_concat,
    split_sentences,
    split_literal,
    words,
)
from skerry.sources.literal import literal_table
from tests.support import evaluate_expression


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aZ_9 '-\néÉß²İя中٣́ \U0001f600"), min_size=20, max_size=40))
def test_word_tokenization_matches_python_regex(spark, texts):
    assert evaluate_expression(spark, words(F.col("value")), "string", texts) == [
        re.findall(r"\w+", t.lower()) for t in texts
    ]


def test_sentences_split_on_line_breaks_and_punctuation_followed_by_space(spark):
    text = "One. Two!  3.5 kg?\tstill\r\n\t Four \t\r... \nFive"
    expected = ["One.", "Two!", "3.5 kg?\tstill", "Four", "Five"]
    assert evaluate_expression(
        spark, split_sentences(F.col("value")), "string", [text, "?!", None]
    ) == [expected, [], None]


def test_has_content(spark):
    texts = [" \t\r\n", "", None, " ", "."]
    assert evaluate_expression(spark, has_content(F.col("value")), "string", texts) == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_split_literal_does_not_treat_separator_as_regex(spark):
    assert evaluate_expression(
        spark, split_literal(F.col("value"), "."), "string", ["a..b.", ""]
    ) == [["a", "", "b", ""], [""]]


def test_ordered_concat_sorts_by_position_and_skips_nulls(spark):
    df = literal_table(
        spark, [(10, "c"), (2, "b"), (3, None), (1, "a")], "place int, piece string"
    )
    assert (
        df.agg(ordered_concat(F.col("place"), F.col("piece"), "-")).first()[0]
        == "a-b-c"
    )
