import re

import pytest

from skerry.operators import summaries
from skerry.operators.entities import find_mentions
from skerry.operators.summaries import summarize
from skerry.operators.words import count_words, score_sentiment
from skerry.session import BROADCAST_BYTES, using_settings
from skerry.sources.datasets import load_table
from skerry.sources.literal import literal_table
from tests.support import assert_same_rows, physical_plan, collect_rows


def make_text_df(spark, *texts):
    return literal_table(spark, enumerate(texts), "id int, text string")


def test_word_count_runs_in_jvm_with_partial_aggregation(spark):
    counts_df = count_words(
        make_text_df(spark, "Étion don't a_b x²", "DON", None), "text"
    )
    assert_same_rows(
        counts_df, [("étion", 1), ("don", 2), ("t", 1), ("a_b", 1), ("x²", 1)]
    )
    plan = physical_plan(counts_df)
    assert "partial_count" in plan and "Python" not in plan


def test_sentiment_matches_whole_words_case_insensitively(spark, at_any_scale):
    lexicon_df = literal_table(
        spark,
        [("Good", 1), ("good", 1), ("bad", -1), ("awful", -2)],
        "word string, weight int",
    )
    scored_df = score_sentiment(
        make_text_df(spark, "GOOD good goodly", "good, bad", "not awful", None),
        "id",
        "text",
        lexicon_df,
    )
    assert_same_rows(
        scored_df,
        [
            (0, 2, 2, "positive"),
            (1, 2, 0, "neutral"),
            (2, 1, -2, "negative"),
            (3, 0, 0, "neutral"),
        ],
    )


def test_summary_prefers_rare_repeated_words_and_preserves_sentence_order(
    spark, at_any_scale
):
    corpus_df = make_text_df(
        spark,
        "The. The heron. The the. Otter otter!",
        "The. The! The?",
        "The end",
        "--",
        None,
    )
    expected = [
        (0, 4, "The heron.\nOtter otter!"),
        (1, 3, "The.\nThe!"),
        (2, 1, "The end"),
        (3, 0, ""),
        (4, 0, ""),
    ]
    assert_same_rows(summarize(corpus_df, "id", "text", max_sentences=2), expected)


def test_summary_does_not_truncate_long_input(spark):
    corpus_df = make_text_df(spark, "Filler. " * 20_000 + "Heron.", "Filler.")
    assert summarize(corpus_df, "id", "text", 1).filter("id = 0").first() == (
        0,
        20_001,
        "Heron.",
    )


def test_summary_is_unchanged_when_only_common_words_are_broadcast(
    spark, data_dir, monkeypatch
):
    objects_df = load_table(spark, data_dir, "bucket_objects")
    expected = collect_rows(summarize(objects_df, "object_id", "body"))
    monkeypatch.setattr(summaries, "_MOST_COMMON_WORDS", 1000)
    with using_settings(spark, {BROADCAST_BYTES: "30000"}):
        partial_broadcast_df = summarize(objects_df, "object_id", "body")
    assert_same_rows(partial_broadcast_df, expected)
    plan = physical_plan(partial_broadcast_df)
    assert "BroadcastHashJoin [word" in plan and "SortMergeJoin [word" in plan


def test_summary_rejects_zero_max_sentences(spark):
    with pytest.raises(ValueError):
        summarize(make_text_df(spark), "id", "text", 0)


def test_finds_overlapping_nested_and_long_mentions(spark, at_any_scale):
    long_name = " ".join(f"w{i}" for i in range(200))
    entities = [
        ("place", "Ash"),
        ("place", "ASH!"),
        ("place", "ash ash"),
        ("firm", "Ash-Ash"),
        ("firm", long_name),
    ]
    entities_df = literal_table(
        spark,
        [*entities, ("firm", "--"), ("firm", None)],
        "entity_type string, name string",
    )
    texts_df = make_text_df(
        spark, "ash, ash.\nAsh", "ásh w0 w1", f"see {long_name}", None
    )
    expected = [
        (0, "place", "ash", 3),
        (0, "place", "ash ash", 2),
        (0, "firm", "ash ash", 2),
    ]
    assert_same_rows(
        find_mentions(texts_df, "id", "text", entities_df),
        [*expected, (2, "firm", long_name, 1)],
    )


def test_find_mentions_with_broadcast_entities_scans_once_without_shuffling_text(
    spark, data_dir
):
    entities_df = literal_table(
        spark, [("place", "the of")], "entity_type string, name string"
    )
    plan = physical_plan(
        find_mentions(
            load_table(spark, data_dir, "documents"), "doc_id", "text", entities_df
        )
    )
    assert plan.count("FileScan") == 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", plan) == [
        ("doc_id", "entity")
    ]
