"""Species classification queries over the ``flowers`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.concurrency import map_concurrently
from skerry.functions.numbers import ratio_or_zero
from skerry.ml.classifier import deduplicate_examples
from skerry.ml.evaluation import evaluate_classes, evaluate_stored, verify_registry
from skerry.ml.examples import with_class_weights
from skerry.ml.features import NamedNumbers
from skerry.ml.metrics import class_scores
from skerry.ml.registry import ModelRegistry
from skerry.plans.flowers import models
from skerry.plans.flowers.models import LABEL, MEASUREMENTS
from skerry.sources.datasets import load_table
from skerry.workspace import scratch_folder


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced class weight of each labelled specimen."""
    specimens = _load_specimens(spark, data_dir).select("flower_id", LABEL)
    return with_class_weights(specimens, LABEL).select("flower_id", LABEL, "weight")


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree on 20% of the specimens, register it, and return its species predictions."""
    return models.train_tree(
        _load_specimens(spark, data_dir),
        ModelRegistry.in_scratch(spark),
        "species_tree",
    )


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's predicted species and probability from a class-balanced logistic regression."""
    return models.train_logistic(
        _load_specimens(spark, data_dir), ModelRegistry.in_scratch(spark), "species"
    )


def logistic_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-species precision, recall and F1 of the class-balanced logistic regression on its training set."""
    examples = deduplicate_examples(
        _load_specimens(spark, data_dir), MEASUREMENTS, LABEL
    )
    return (
        evaluate_classes(models.fit_logistic(examples), examples)
        .per_class()
        .withColumnRenamed("label", LABEL)
    )


def stored_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on specimens without a photo, then reload and evaluate it per species on the rest."""
    examples = models.filter_valid_specimens(_load_specimens(spark, data_dir))
    registry = ModelRegistry.in_scratch(spark)
    has_photo = F.col("photo_vector").isNotNull()
    registry.save(
        models.fit_logistic(examples.filter(~has_photo), balanced=False), "species"
    )
    evaluation = evaluate_stored(
        registry,
        "species",
        examples.filter(has_photo),
        scratch_folder(spark, "evaluation"),
    )
    scores = class_scores(evaluation.confusion).withColumnRenamed("label", LABEL)
    return scores.withColumn(
        "accuracy",
        scores.select(ratio_or_zero(F.sum("correct"), F.sum("support"))).scalar(),
    )


def photo_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each photo's species using the best of several candidate models."""
    return models.train_photos(
        _load_specimens(spark, data_dir),
        ModelRegistry.in_scratch(spark),
        "species_photo",
    )


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, overwrite and drop models in a registry, then verify the remaining versions."""
    examples = models.filter_valid_specimens(_load_specimens(spark, data_dir))
    registry = ModelRegistry.in_scratch(spark)
    feature_sets = [
        NamedNumbers(("sepal_length", "sepal_width")),
        MEASUREMENTS,
        NamedNumbers(("petal_length",)),
    ]
    sepal_model, full_model, petal_model = map_concurrently(
        spark,
        lambda features: models.fit_logistic(examples, features, balanced=False),
        feature_sets,
    )
    saved_models = {
        ("species", 1): sepal_model,
        ("species", 2): full_model,
        ("trial", 1): full_model,
    }
    for (name, version), model in saved_models.items():
        registry.save(model, name, version)
    registry.save(petal_model, "species", 1)
    registry.drop("trial")
    return verify_registry(
        registry, saved_models | {("species", 1): petal_model}, examples
    )


def _load_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flowers")
