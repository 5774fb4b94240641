"""Text processing queries over the ``labelled_texts`` table in a data directory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.ml.examples import audit_labels, clean_texts
from skerry.ml.registry import ModelRegistry
from skerry.operators.custom import flat_map_values, map_values
from skerry.operators.relational import union_all
from skerry.operators.words import score_sentiment
from skerry.plans.flowers.models import MINIMUM_PHOTOS_PER_SPECIES
from skerry.plans.notes.corpus import (
    MINIMUM_TEXTS_PER_LABEL,
    categorize,
    train_text_model,
)
from skerry.sources.datasets import load_table
from skerry.sources.literal import literal_table

# Sentiment weights by word, from most positive to most negative.
SENTIMENT_LEXICON = {
    "love": 3,
    "great": 2,
    "happy": 2,
    "good": 1,
    "bad": -1,
    "sad": -2,
    "awful": -2,
    "hate": -3,
}

_WORD_PATTERN = re.compile(r"\w+")


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notes with invalid and duplicate rows removed."""
    return clean_texts(_load_notes(spark, data_dir), "text_id", "content", "label")


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the note and specimen photo training sets."""
    photos = load_table(spark, data_dir, "flowers").filter(
        F.col("photo_vector").isNotNull()
    )
    audits = {
        "texts": audit_labels(
            _load_notes(spark, data_dir), "label", MINIMUM_TEXTS_PER_LABEL
        ),
        "photos": audit_labels(photos, "species", MINIMUM_PHOTOS_PER_SPECIES),
    }
    return union_all(
        audit.select(F.lit(dataset).alias("dataset"), "*")
        for dataset, audit in audits.items()
    )


def sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lexicon-based sentiment score for each note."""
    lexicon = literal_table(
        spark, SENTIMENT_LEXICON.items(), "word string, weight bigint"
    )
    return score_sentiment(_load_notes(spark, data_dir), "text_id", "content", lexicon)


def normalized_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each note to lowercase, space-separated words using a Python map function."""

    def normalize(text: str) -> str:
        return " ".join(_WORD_PATTERN.findall(text.lower()))

    return map_values(
        _load_notes(spark, data_dir), "content", normalize, "string", "mapped"
    ).select("text_id", "mapped")


def words_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each note into one row per word using a Python flat-map function."""

    def tokenize(text: str) -> list[str]:
        return _WORD_PATTERN.findall(text.lower())

    notes = _load_notes(spark, data_dir).select("text_id", "content")
    return flat_map_values(
        notes, "content", tokenize, "string", "word", position="word_no"
    )


def document_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabelled stored documents with a model trained on the notes."""
    model, _ = train_text_model(
        _load_notes(spark, data_dir),
        ModelRegistry.in_scratch(spark),
        "subjects",
        budget=1,
    )
    return categorize(
        load_table(spark, data_dir, "bucket_objects"), "object_id", "body", model
    )


def _load_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labelled_texts")
