from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from skerry.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    identify_language,
    make_codewords,
    train_language_model,
)
from tests.llm import corpora
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model(spark):
    sizes = {"north": 300, "south": 40, "east": 5}
    rows = [
        (seed, generate_text(seed, 60, language), language)
        for language, size in sizes.items()
        for seed in range(size)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *make_edge_case_rows(), (1, "123", "digits")])
    )
    return train_language_model(
        docs, LanguageSettings(sample_rows=150, sample_bytes=90_000)
    )


def make_language_model(num_languages):
    codewords = make_codewords(num_languages)
    bit_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    return LanguageModel(
        LanguageSettings(),
        [f"{i:03d}" for i in range(num_languages)],
        codewords,
        bit_weights,
        [],
        [],
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (150, 16)]
)
def test_decode_corrects_bit_errors_below_half_min_hamming_distance(
    languages, distance
):
    model = make_language_model(languages)
    assert (
        min((left != right).sum() for left, right in combinations(model.codewords, 2))
        >= distance
    )
    flips = np.where(np.arange(model.codewords.shape[1]) < (distance - 1) // 2, -1, 1)
    margins = (
        3.0
        * model.codewords
        * np.random.default_rng(0).permuted(np.tile(flips, (languages, 1)), axis=1)
    )
    assert model.decode(margins).field("lang_pred").to_pylist() == model.languages


def test_high_margin_bit_outweighs_low_margin_bits_unless_its_weight_is_zero():
    model = make_language_model(4)
    first, second = model.codewords[:2]
    confident_bit = np.flatnonzero(first != second)[0]
    margins = np.where(first == second, 5.0 * first, 0.1 * first)
    margins[confident_bit] = 4.0 * second[confident_bit]
    assert model.decode(margins[None]).field("lang_pred").to_pylist() == ["001"]
    masked_model = replace(
        model, trust=model.trust * (np.arange(len(first)) != confident_bit)
    )
    assert masked_model.decode(margins[None]).field("lang_pred").to_pylist() == ["000"]


def test_tie_resolves_to_first_language_and_is_flagged_ambiguous():
    model = make_language_model(4)
    (prediction,) = model.decode(
        5.0 * (model.codewords[[1]] + model.codewords[[2]])
    ).to_pylist()
    assert prediction == {
        "lang_pred": "001",
        "score": pytest.approx(0.5),
        "ambiguous": True,
    }


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    rows = [
        (seed, generate_text(-seed, 12, language).upper(), language)
        for language in SYLLABLES
        for seed in range(1, 30)
    ]
    rows.append(
        (
            0,
            f"{generate_text(1, 2000, 'south')} {generate_text(2, 60_000, 'east')}",
            "east",
        )
    )
    assert model.languages == sorted(SYLLABLES)
    for row in identify_language(documents(spark, rows), model).collect():
        assert row.lang_pred == row.lang and 0.9 < row.score <= 1 and not row.ambiguous


def test_training_deduplicates_texts(spark):
    sizes = {"north": 20, "south": 20, "east": 1}
    rows = [
        (seed, generate_text(seed, 20, language), language)
        for language, size in sizes.items()
        for seed in range(size)
    ]
    duplicates = [
        (doc_id, generate_text(0, 20, language), language)
        for language in sizes
        for doc_id in range(100, 300)
    ]
    baseline, with_duplicates = (
        train_language_model(documents(spark, corpus), LanguageSettings(sample_rows=90))
        for corpus in (rows, rows + duplicates)
    )
    assert with_duplicates.languages == sorted(sizes) and np.array_equal(
        with_duplicates.weights, baseline.weights
    )


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (1, "12 + 3 🙂")])
    )
    predictions = identify_language(identify_language(docs, model), model)
    assert predictions.columns == [*docs.columns, "lang_pred", "score", "ambiguous"]
    for row in predictions.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)
    corpora.assert_conflicting_columns_preserved(predictions)


@pytest.mark.parametrize(
    ("language", "answer"),
    [("north", ("north", 1.0, False)), (None, ("und", 0.0, True))],
)
def test_handles_single_language_or_unlabelled_corpus(spark, language, answer):
    docs = documents(spark, [(1, generate_text(1), language)])
    assert collect_rows(
        identify_language(docs, train_language_model(docs)),
        "lang_pred",
        "score",
        "ambiguous",
    ) == [answer]
