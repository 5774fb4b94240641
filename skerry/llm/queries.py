"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.llm.decontamination import with_benchmark_matches
from skerry.llm.language_id import identify_language, train_language_model
from skerry.llm.line_dedup import remove_repeated_runs
from skerry.llm.mixing import Mixture, plan_mixture, assign_cyclic_weights
from skerry.llm.quality import evaluate_quality
from skerry.llm.simhash import find_near_duplicate_groups
from skerry.llm.tables import create_literal_df, word_count
from skerry.llm.token_counts import count_tokens
from skerry.llm.token_store import write_token_store
from skerry.llm.toxicity import score_toxicity, train_toxicity
from skerry.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    classify_urls,
    contains_any_term,
)
from skerry.sources.datasets import load_table, load_tables
from skerry.workspace import pin, scratch_folder

CONTEXT_TOKENS = 512
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Words typical of gambling, drug-selling, adult and link-farm pages.
SPAM_TERMS = (
    "casino",
    "bets",
    "betting",
    "jackpot",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "backlinks",
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the ``held_out`` fold (one of five) are excluded from training."""
    docs, labels = load_tables(spark, data_dir, "documents", "labels")
    scored = score_toxicity(
        docs, train_toxicity(docs, labels.filter(_assign_fold(5) != 0))
    )
    return scored.select(
        "doc_id", _assign_fold(5).eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` fold (one of four) is excluded from training."""
    docs = load_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.filter(_assign_fold(4) != 2))
    )
    return predictions.select(
        "doc_id",
        _assign_fold(4).eqNullSafe(2).alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, and list the matched items and their positions."""
    matched = with_benchmark_matches(
        *load_tables(spark, data_dir, "documents", "benchmark")
    )
    return matched.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's offset, length and checksum."""
    return store_and_verify(
        load_table(spark, data_dir, "documents"), scratch_folder(spark, "tokens")
    )


def store_and_verify(docs: DataFrame, store_dir: str) -> DataFrame:
    """Write a token store, fetch every document through its index, and checksum the token IDs."""
    store = write_token_store(docs, store_dir)
    fetched = store.fetch(store.keys(), packed=True)
    return fetched.select(
        F.col("key").alias("doc_id"),
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        "copy",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(
        load_table(spark, data_dir, "documents"), MAX_BIT_DISTANCE, SHINGLE_WORDS
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mixture."""
    sizes = pin(
        load_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    plan = plan_mixture(sizes, build_default_mixture(sizes), F.col("size"))
    n_sampled = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled.alias("taken"),
        "source",
        "rate",
        "copies",
    )


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with a 1.5x word budget, cyclic source weights 3, 1, 2, and at most two copies per document."""
    return Mixture(assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_copies=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and perplexity, and whether it passes the quality rules."""
    return evaluate_quality(load_table(spark, data_dir, "documents"))


def texts_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus from each document, and report the removed lines."""
    cleaned = remove_repeated_runs(load_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed. Pages are unlabelled, so templates are learned from spam terms."""
    pages = load_table(spark, data_dir, "pages")
    labelled = pin(
        pages.select(
            "page_id", "url", contains_any_term(F.col("html"), SPAM_TERMS).alias("bad")
        )
    )
    classified = classify_urls(
        labelled, create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def _assign_fold(n_folds: int) -> Column:
    """Hash each ID to a deterministic fold below ``n_folds``. Rows with a null ID are never trained on or held out."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
