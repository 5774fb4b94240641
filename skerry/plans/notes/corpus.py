"""Load labelled texts from CSV files and train a text classifier on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.functions.text import WORD_PATTERN
from skerry.ml.auto import auto_train
from skerry.ml.classifier import COPIES_COL, Classifier
from skerry.ml.examples import SPLIT_COL, clean_texts, with_split
from skerry.ml.features import WordsOf
from skerry.ml.registry import ModelRegistry
from skerry.ml.search import TEXT_CANDIDATES
from skerry.sources.catalog import replace_table
from skerry.sources.csv_files import read_csv
from skerry.workspace import pin

MINIMUM_TEXTS_PER_LABEL = 1000

_NOTE_FIELDS = "content string, label string"


def read_notes(spark: SparkSession, path: str, *, numbered: bool = False) -> DataFrame:
    """Read ``text_id``, ``content`` and ``label`` from headerless, multiline CSV files.

    Each record contains text and a label, preceded by an ID if ``numbered``. Otherwise the ID is a hash of
    the text and label, so a note is assigned to the same split regardless of its source file.
    """
    if numbered:
        return read_csv(
            spark, path, f"text_id bigint, {_NOTE_FIELDS}", header=False, multiline=True
        )
    notes = read_csv(spark, path, _NOTE_FIELDS, header=False, multiline=True)
    return notes.select(F.xxhash64("content", "label").alias("text_id"), "*")


def import_notes(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Overwrite ``table`` with all records from two-column CSV files and return it."""
    replace_table(read_notes(spark, path).drop("text_id"), table)
    return spark.table(table)


def train_text_model(
    notes: DataFrame, registry: ModelRegistry, name: str, budget: int = 3, seed: int = 0
) -> tuple[Classifier, DataFrame]:
    """Clean and split the notes, then select and save a text classifier. Return the model and the examples.

    Notes are deduplicated before splitting, so no (text, label) pair leaks from the training set into the
    test set. Dropped row counts are saved with the model in the ``cleaning`` report.
    """
    examples = pin(
        with_split(
            clean_texts(notes, "text_id", "content", "label"), "text_id", seed=seed
        )
    )
    unweighted_examples = examples.withColumn(COPIES_COL, F.lit(1))
    model = auto_train(
        unweighted_examples,
        WordsOf("content"),
        "label",
        registry,
        name,
        candidates=TEXT_CANDIDATES,
        budget=budget,
        minimum_per_label=MINIMUM_TEXTS_PER_LABEL,
        reports={"cleaning": _build_cleaning_report(notes, examples)},
    )
    return model, examples


def train_and_predict_categories(
    notes: DataFrame, registry: ModelRegistry, name: str, budget: int = 3, seed: int = 0
) -> DataFrame:
    """Run :func:`train_text_model` and return each example's label, split and prediction."""
    model, examples = train_text_model(notes, registry, name, budget, seed)
    return model.predict(examples).select(
        "text_id", "label", SPLIT_COL, model.prediction
    )


def categorize(df: DataFrame, key: str, text_col: str, model: Classifier) -> DataFrame:
    """Return each text's predicted ``category`` and ``confidence``. Both are null for a text without words."""
    (feature_col,) = model.features.columns
    input_df = df.select(
        key,
        F.when(F.col(text_col).rlike(WORD_PATTERN), F.col(text_col)).alias(feature_col),
    )
    return (
        model.predict(input_df)
        .select(key, model.prediction, model.confidence())
        .toDF(key, "category", "confidence")
    )


def _build_cleaning_report(notes: DataFrame, examples: DataFrame) -> DataFrame:
    input_count = F.col("rows_read")
    valid_count = F.col("sound")
    example_count = F.col("examples")
    counts = examples.agg(
        F.sum("copies").alias("sound"), F.count("*").alias("examples")
    )
    return counts.withColumn("rows_read", notes.select(F.count("*")).scalar()).select(
        input_count,
        (input_count - valid_count).alias("broken"),
        (valid_count - example_count).alias("duplicates"),
        example_count,
    )
