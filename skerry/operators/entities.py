"""Dictionary-based entity matching that scales to name lists of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.text import words
from skerry.operators.lookup import Lookup
from skerry.workspace import pin


def find_mentions(df: DataFrame, key: str, text: str, names: DataFrame) -> DataFrame:
    """Count ``mentions`` per document, ``entity_type`` and ``entity``.

    ``names`` has the columns ``entity_type`` and ``name``. An entity is a tokenized name joined with
    spaces, and a mention is any occurrence of that token sequence, so matching ignores case and
    punctuation. Overlapping and nested mentions are all counted.

    Tokens are first joined to distinct (first word, name length) pairs rather than to the names
    themselves, so a first name shared by a million people yields only one candidate phrase per length.
    """
    entity = F.array_join(words(F.col("name")), " ").alias("entity")
    distinct_names = names.select("entity_type", "name").distinct()
    entities = Lookup(
        distinct_names.select("entity_type", entity)
        .filter(F.col("entity") != "")
        .distinct(),
        ["entity"],
    )
    tokens = F.split("entity", " ")
    prefixes = Lookup(
        entities.table.select(
            tokens[0].alias("word"), F.size(tokens).alias("length")
        ).distinct(),
        ["word"],
    )

    phrases = (
        _extract_phrases_broadcast
        if prefixes.is_broadcast
        else _extract_phrases_shuffle
    )(df, key, text, prefixes)
    phrase_counts = phrases.groupBy(key, "entity").agg(F.count("*").alias("mentions"))
    if not entities.is_broadcast:
        phrase_counts = pin(phrase_counts)
    return entities.join(phrase_counts).select(key, "entity_type", "entity", "mentions")


def _extract_phrases_broadcast(
    df: DataFrame, key: str, text: str, prefixes: Lookup
) -> DataFrame:
    """Extract candidate phrases in a single scan of the documents, using a broadcast join."""
    tokenized = df.select(key, words(F.col(text)).alias("words"))
    # posexplode_outer is used only to stop Spark from tokenizing each text again for an emptiness check.
    matches = prefixes.join(
        tokenized.select("*", F.posexplode_outer("words").alias("start", "word"))
    )
    return matches.select(
        key, _ngram_at(F.col("words"), F.col("start"), F.col("length")).alias("entity")
    )


def _extract_phrases_shuffle(
    df: DataFrame, key: str, text: str, prefixes: Lookup
) -> DataFrame:
    """Extract candidate phrases when even the prefix lookup is too large to broadcast."""
    matches = prefixes.join(
        df.select(key, F.posexplode(words(F.col(text))).alias("start", "word"))
    )
    spans = matches.groupBy(key).agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )
    candidate_docs = (
        df.select(key, text).join(spans, key).withColumn("words", words(F.col(text)))
    )
    phrases = F.transform(
        "spans", lambda span: _ngram_at(F.col("words"), span["start"], span["length"])
    )
    return candidate_docs.select(key, F.explode(phrases).alias("entity"))


def _ngram_at(tokens: Column, start: Column, length: Column) -> Column:
    return F.when(
        start + length <= F.size(tokens),
        F.array_join(F.slice(tokens, start + 1, length), " "),
    )
