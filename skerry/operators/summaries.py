"""Extractive summarization: select sentences whose words are frequent in a document and rare in the corpus.

Based on H. P. Luhn, "The Automatic Creation of Literature Abstracts" (1958), with TF-IDF
weights. Weights are integers, so tie-breaking is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skerry.functions.text import split_sentences, words
from skerry.operators.lookup import Lookup
from skerry.workspace import pin

_MOST_COMMON_WORDS = 500_000


def document_frequencies(df: DataFrame, text: str) -> DataFrame:
    """Count the ``documents`` that contain each ``word``.

    Words found in only one document, the bulk of any vocabulary, are omitted and have an implied count
    of 1. An empty token is added to every non-null text, so the maximum count is the corpus size.
    """
    counts = (
        _explode_distinct_words(df, text)
        .groupBy("word")
        .agg(F.count("*").alias("documents"))
    )
    return counts.filter(F.col("documents") > 1)


def summarize(
    df: DataFrame,
    key: str,
    text: str,
    max_sentences: int = 3,
    frequencies: Lookup | None = None,
) -> DataFrame:
    """Return each document's ``n_sentences`` and a ``summary`` of its top sentences, in order, one per line.

    A word's weight is its term frequency times ``floor(log2(corpus size / document frequency))``.
    A sentence's score is the mean weight of its words, and ties go to the earlier sentence.
    ``frequencies`` holds the :func:`document_frequencies` of the corpus, which defaults to ``df``.
    ``key`` must be unique and non-null.
    """
    frequencies = frequencies or Lookup(document_frequencies(df, text), ["word"])
    return _select_top_sentences(
        df, key, text, max_sentences, lambda uses: _with_weights(uses, key, frequencies)
    )


def summarize_standalone(
    df: DataFrame, key: str, text: str, max_sentences: int = 3
) -> DataFrame:
    """Summarize each document independently, like :func:`summarize` but without corpus statistics.

    A word's weight is ``(term frequency - 1) * max(word length - 3, 0)``. Short words are the most
    common in most languages, so length is a proxy for inverse document frequency.
    """
    other_occurrences = F.count("*").over(Window.partitionBy(key, "word")) - 1
    weight = other_occurrences * F.greatest(F.length("word") - 3, F.lit(0))
    return _select_top_sentences(
        df, key, text, max_sentences, lambda uses: uses.withColumn("weight", weight)
    )


def _select_top_sentences(
    df: DataFrame,
    key: str,
    text: str,
    max_sentences: int,
    add_weights: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if max_sentences < 1:
        raise ValueError("a summary needs at least one sentence")
    # Every grouping below includes the document key, so they all reuse this one shuffle.
    texts = df.select(key, text).filter(F.col(key).isNotNull()).repartition(key)
    weighted = add_weights(_tokenize_sentences(texts, key, text))
    scored = weighted.groupBy(key, "sentence_no", "length").agg(
        (F.sum("weight") / F.col("length")).alias("score")
    )
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("score"), "sentence_no")))[
        "sentence_no"
    ]
    top_sentences = scored.groupBy(key).agg(
        F.count("*").alias("n_sentences"),
        F.slice(ranked, 1, max_sentences).alias("best"),
    )

    selected = F.filter(
        split_sentences(F.col(text)), lambda _, index: F.array_contains("best", index)
    )
    return texts.join(top_sentences, key, "left").select(
        key,
        F.zeroifnull("n_sentences").alias("n_sentences"),
        F.concat_ws("\n", selected).alias("summary"),
    )


def _explode_distinct_words(df: DataFrame, text: str) -> DataFrame:
    return df.select(
        F.explode(F.array_append(F.array_distinct(words(F.col(text))), "")).alias(
            "word"
        )
    )


def _tokenize_sentences(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Return one row per token, with its position (``word_no``) and its sentence's index and ``length``."""
    sentences = texts.select(
        key, F.posexplode(split_sentences(F.col(text))).alias("sentence_no", "sentence")
    )
    tokenized = sentences.withColumn("words", words(F.col("sentence"))).withColumn(
        "length", F.size("words")
    )
    # Every sentence has a token. posexplode_outer only stops Spark from tokenizing again to check that.
    return tokenized.select(
        key,
        "sentence_no",
        "length",
        F.posexplode_outer("words").alias("word_no", "word"),
    )


def _with_weights(uses: DataFrame, key: str, frequencies: Lookup) -> DataFrame:
    """Add a TF-IDF ``weight`` to each token. Zero-weight tokens are dropped unless they start a sentence.

    If the vocabulary is too large to broadcast, the common words, which cover nearly all tokens, are
    still broadcast. Only the rare tokens go through a shuffle join.
    """
    totals = frequencies.table.agg(
        F.max("documents").alias("corpus"), F.sum("documents").alias("entries")
    )
    corpus_size, total_frequency = totals.fillna(1).first()
    inverse_frequency = F.call_function(
        "div", F.lit(corpus_size), F.coalesce("documents", F.lit(1))
    )
    idf = F.length(F.bin(inverse_frequency)) - 1

    def add_weights(joined: DataFrame) -> DataFrame:
        filtered = joined.withColumn("rarity", idf).filter(
            (inverse_frequency > 1) | (F.col("word_no") == 0)
        )
        return filtered.withColumn(
            "weight", F.sum("rarity").over(Window.partitionBy(key, "word"))
        )

    if frequencies.is_broadcast:
        return add_weights(frequencies.join(uses, "left"))
    common_words = Lookup(
        frequencies.table.filter(
            F.col("documents") >= total_frequency / _MOST_COMMON_WORDS
        ),
        ["word"],
    )
    rare_tokens = pin(common_words.join(uses, "left_anti"))
    # Do not also repartition the rare tokens by key: Spark 4.1 can plan around the shared partitioning
    # of a union's two sides and then lose it at runtime.
    return add_weights(common_words.join(uses)).unionByName(
        add_weights(frequencies.join(rare_tokens, "left"))
    )
