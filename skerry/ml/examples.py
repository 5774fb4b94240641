"""Audit, clean, weight and split labelled examples."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.text import has_content
from skerry.operators.lookup import Lookup
from skerry.operators.relational import counts_with_total

SPLIT_COL = "split_name"
TRAIN_VALIDATION_TEST = {"train": 0.8, "validation": 0.1, "test": 0.1}

_HASH_RANGE = 2**53


def with_split(
    df: DataFrame,
    key_col: str,
    fractions: Mapping[str, float] = TRAIN_VALIDATION_TEST,
    seed: int = 0,
) -> DataFrame:
    """Add ``split_name``, assigning each row to a split in ``fractions`` by hashing ``key_col`` and ``seed``.

    Unlike ``randomSplit``, assignments are stable across reruns, file layout changes and added rows.
    """
    if any(fraction < 0 for fraction in fractions.values()) or not math.isclose(
        sum(fractions.values()), 1
    ):
        raise ValueError(
            f"split fractions must be non-negative and sum to 1, not {dict(fractions)}"
        )
    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), key_col), F.lit(_HASH_RANGE))
        / _HASH_RANGE
    )
    *split_names, last_split = fractions
    split_cases = [
        F.when(hash_fraction < bound, name)
        for name, bound in zip(split_names, accumulate(fractions.values()))
    ]
    return df.withColumn(SPLIT_COL, F.coalesce(*split_cases, F.lit(last_split)))


def in_split(name: str) -> Column:
    """Return whether a row belongs to the named split."""
    return F.col(SPLIT_COL) == name


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows with a balanced class ``weight``: equal totals per class and a mean of 1."""
    class_counts = Lookup(
        df.filter(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(F.count("*").alias("_members")),
        [label_col],
    )
    total_rows = class_counts.table.agg(F.sum("_members")).first()[0] or 0
    weight = F.try_divide(F.lit(total_rows), class_counts.row_count * F.col("_members"))
    return class_counts.join(df).withColumn("weight", weight).drop("_members")


def audit_labels(df: DataFrame, label_col: str, min_examples: int) -> DataFrame:
    """Return the ``examples`` count and ``share`` per ``label``, flagging ``too_few`` below ``min_examples``."""
    counts_df = counts_with_total(df, [F.col(label_col).alias("label")], "examples")
    example_count = F.col("examples")
    return counts_df.select(
        "label",
        example_count,
        (example_count / F.col("total")).alias("share"),
        (example_count < min_examples).alias("too_few"),
    )


def is_valid_example(text_col: str, label_col: str) -> Column:
    """Return whether both the text and the label contain non-whitespace characters."""
    return has_content(F.col(text_col)) & has_content(F.col(label_col))


def clean_texts(
    df: DataFrame, key_col: str, text_col: str, label_col: str
) -> DataFrame:
    """Deduplicate the valid text-label pairs, keeping each pair's minimum key and its count as ``copies``."""
    grouped = df.filter(is_valid_example(text_col, label_col)).groupBy(
        text_col, label_col
    )
    return grouped.agg(
        F.min(key_col).alias(key_col), F.count("*").alias("copies")
    ).select(key_col, text_col, label_col, "copies")
