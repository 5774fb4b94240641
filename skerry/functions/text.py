"""Word tokenization, sentence splitting and ordered string concatenation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \w does not match accented letters, so use explicit Unicode classes.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
_SENTENCE_BREAK_PATTERN = r"[\r\n ](?<=[\r\n]|[.!?] )"


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters, numbers and underscores, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def split_sentences(text: Column) -> Column:
    """Split text into trimmed sentences at line breaks and terminal punctuation, dropping any with no words."""
    sentences = F.filter(
        F.split(text, _SENTENCE_BREAK_PATTERN),
        lambda sentence: sentence.rlike(WORD_PATTERN),
    )
    return F.transform(sentences, lambda sentence: F.btrim(sentence, F.lit(" \t")))


def has_content(text: Column) -> Column:
    """Check whether text contains anything besides spaces, tabs and line breaks. Returns false for null."""
    return text.isNotNull() & text.rlike(r"[^ \t\r\n]")


def split_literal(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping empty strings."""
    return F.split(text, re.escape(separator))


def ordered_concat(position: Column, value: Column, separator: str = "") -> Column:
    """Aggregate a group's non-null values into one string, ordered by ``position``.

    Only values included in the result are buffered, so memory per group is bounded by its output size.
    """
    entry = F.when(
        value.isNotNull(), F.struct(position.alias("position"), value.alias("piece"))
    )
    return F.array_join(F.sort_array(F.collect_list(entry))["piece"], separator)
