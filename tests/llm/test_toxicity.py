"""Tests for the toxicity classifier. All insults are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skerry.llm.toxicity import (
    ToxicitySettings,
    log_count_ratios,
    score_toxicity,
    train_toxicity,
)
from skerry.sources.literal import literal_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_column, physical_plan, collect_rows

INSULTS = ("grubwhistle", "snorkfudge")
TRAINING_ROWS = [
    (
        doc_id,
        f"{generate_text(doc_id)} {INSULTS[doc_id % 2] if doc_id % 5 == 0 else ''} {generate_text(-doc_id)}",
    )
    for doc_id in range(200)
]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(documents(spark, TRAINING_ROWS), labels(spark, LABELS))


def test_log_count_ratios_match_naive_bayes_and_drop_low_evidence_buckets():
    toxic_counts = np.array([9 * 10**8, 10**8, 10**7, 1])
    clean_counts = np.array([2 * 10**8, 18 * 10**8, 2 * 10**7, 0])
    buckets, ratios = log_count_ratios(
        np.arange(4), toxic_counts, clean_counts, ToxicitySettings()
    )
    assert buckets.tolist() == [0, 1] and ratios == pytest.approx(
        np.log([9, 1 / 9]), rel=1e-3
    )


def test_detects_single_insult_regardless_of_case_or_text_length(spark, model):
    long_text = generate_text("long", 120_000)
    texts = [
        generate_text("new"),
        long_text,
        "You GRUBWHISTLES!",
        f"{generate_text('new')} snorkfudge",
        f"{long_text} snorkfudge",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert collect_column(scored_df, "predicted") == [0, 0, 1, 1, 1]
    assert (
        "Exchange" not in physical_plan(scored_df)
        and physical_plan(scored_df).count("ArrowEvalPython") == 1
    )


def test_scores_all_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).withColumn("score", F.lit("mine"))
    scored_df = score_toxicity(docs_df, model)
    results = [(0 < row.score < 0.5, row.predicted) for row in scored_df.collect()]
    assert results == [(True, 0)] * docs_df.count()
    assert_conflicting_columns_preserved(scored_df)


def test_model_is_unaffected_by_duplicates_invalid_labels_and_partitioning(
    spark, model, as_if_huge
):
    duplicates = [(doc_id, TRAINING_ROWS[0][1]) for doc_id in range(1000, 1100)]
    extra_labels = [
        *((doc_id, doc_id % 2) for doc_id, _ in duplicates),
        (0, 1),
        (None, 1),
        (900, None),
        (904, 7),
        (5000, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*duplicates, *TRAINING_ROWS, *make_edge_case_rows()])
    ).repartition(3)
    retrained_model = train_toxicity(
        docs_df.withColumn("toxic", F.lit(1)), labels(spark, LABELS + extra_labels)
    )
    assert (
        np.array_equal(retrained_model.weights, model.weights)
        and retrained_model.intercept == model.intercept
    )


def test_model_trained_on_small_sample_predicts_correct_labels(spark):
    settings = ToxicitySettings(sample_rows=80, sample_features=600)
    sampled_model = train_toxicity(
        documents(spark, TRAINING_ROWS), labels(spark, LABELS), settings
    )
    assert (
        collect_rows(
            score_toxicity(documents(spark, TRAINING_ROWS), sampled_model),
            "doc_id",
            "predicted",
        )
        == LABELS
    )


@pytest.mark.parametrize(
    ("given", "score"),
    [([], 1 / 3), ([(0, 1), (5, 1)], 5 / 7), ([(0, 1), (1, 0)], 1 / 2)],
)
def test_insufficient_examples_yield_constant_score(spark, given, score):
    docs_df = documents(spark, TRAINING_ROWS[:6])
    scored_df = score_toxicity(docs_df, train_toxicity(docs_df, labels(spark, given)))
    assert collect_column(scored_df, "score") == pytest.approx([score] * 6)
