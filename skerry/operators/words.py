"""Word counts and lexicon-based sentiment scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.functions.text import words
from skerry.operators.lookup import Lookup


def count_words(df: DataFrame, text: str) -> DataFrame:
    """Return the ``count`` of each ``word`` in a batch or streaming DataFrame.

    Partial aggregation before the shuffle prevents skew from very frequent words.
    """
    return (
        df.select(F.explode(words(F.col(text))).alias("word")).groupBy("word").count()
    )


def score_sentiment(
    df: DataFrame, key: str, text: str, lexicon: DataFrame
) -> DataFrame:
    """Return each document's lexicon ``hits``, their total weight as ``score``, and its sign as ``sentiment``.

    ``lexicon`` has the columns ``word`` and ``weight`` and may be of any size. Matching is whole-word and
    case-insensitive, and negation is not handled. Duplicate lexicon entries use the maximum weight.
    """
    weights = Lookup(
        lexicon.groupBy(F.lower("word").alias("word")).agg(
            F.max("weight").alias("weight")
        ),
        ["word"],
    )
    tokens = df.select(key, F.explode_outer(words(F.col(text))).alias("word"))
    score = F.coalesce(F.sum("weight"), F.lit(0))
    sentiment = (
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    )
    return (
        weights.join(tokens, "left")
        .groupBy(key)
        .agg(
            F.count("weight").alias("hits"),
            score.alias("score"),
            sentiment.alias("sentiment"),
        )
    )
