"""Species classifiers. Each job saves its model and reports to the registry, then predicts with the saved model."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skerry.ml.auto import auto_train
from skerry.ml.classifier import Classifier, deduplicate_examples, train
from skerry.ml.evaluation import evaluate_classes
from skerry.ml.examples import SPLIT_COL, in_split, with_split
from skerry.ml.features import NamedNumbers, NumberArray
from skerry.ml.registry import ModelRegistry
from skerry.ml.search import NUMERIC_CANDIDATES

LABEL = "species"
MEASUREMENTS = NamedNumbers(
    ("sepal_length", "sepal_width", "petal_length", "petal_width")
)
PHOTO = NumberArray("photo_vector", 16)
MINIMUM_PHOTOS_PER_SPECIES = 100

# Maximum tree depth supported by MLlib.
_MAX_TREE_DEPTH = 30


def filter_valid_specimens(specimens: DataFrame) -> DataFrame:
    """Return the specimens that have a species label and four finite measurements."""
    return specimens.filter(F.col(LABEL).isNotNull() & MEASUREMENTS.usable())


def fit_logistic(
    specimens: DataFrame,
    features: NamedNumbers = MEASUREMENTS,
    *,
    balanced: bool = True,
) -> Classifier:
    """Fit a multinomial logistic regression for up to ten iterations, using class weights if ``balanced``."""
    return train(
        specimens,
        features,
        LABEL,
        LogisticRegression(family="multinomial", maxIter=10),
        balanced=balanced,
    )


def train_tree(
    specimens: DataFrame,
    registry: ModelRegistry,
    name: str,
    train_ratio: float = 0.2,
    seed: int = 0,
    max_bins: int = 128,
) -> DataFrame:
    """Train an unpruned decision tree on a split of the valid specimens, test on the rest, and predict both splits.

    The tree considers fewer than ``max_bins`` thresholds per feature and has a maximum depth of 30. The default
    ``max_bins`` exceeds the number of distinct lengths at 0.1 cm precision; increase it for finer measurements.
    """
    examples = with_split(
        filter_valid_specimens(specimens),
        "flower_id",
        {"train": train_ratio, "test": 1 - train_ratio},
        seed,
    )
    deduplicated_df = deduplicate_examples(
        examples, MEASUREMENTS, LABEL, keep=[SPLIT_COL]
    )
    estimator = DecisionTreeClassifier(
        maxDepth=_MAX_TREE_DEPTH, maxBins=max_bins, seed=seed
    )
    tree = train(
        deduplicated_df.filter(in_split("train")), MEASUREMENTS, LABEL, estimator
    )
    evaluation = evaluate_classes(tree, deduplicated_df.filter(in_split("test")))
    registry.save(tree, name, version=1, reports={"accuracy": evaluation.overall()})
    return (
        registry.load(name, version=1)
        .predict(examples)
        .select("flower_id", LABEL, SPLIT_COL, tree.prediction)
    )


def train_logistic(
    specimens: DataFrame, registry: ModelRegistry, name: str
) -> DataFrame:
    """Fit a class-balanced logistic regression on all labelled specimens and predict every specimen."""
    examples = deduplicate_examples(specimens, MEASUREMENTS, LABEL)
    fitted_model = fit_logistic(examples)
    registry.save(
        fitted_model, name, reports=evaluate_classes(fitted_model, examples).reports()
    )
    model = registry.load(name, version=1)
    predictions = model.predict(specimens)
    return predictions.select(
        "flower_id", LABEL, model.prediction, model.confidence().alias("predicted_prob")
    )


def train_photos(
    specimens: DataFrame,
    registry: ModelRegistry,
    name: str,
    budget: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Run model selection on the photo vectors and classify every photo. Unlabelled photos get a null split."""
    photos = with_split(specimens.filter(PHOTO.usable()), "flower_id", seed=seed)
    has_label = F.col(LABEL).isNotNull()
    model = auto_train(
        photos.filter(has_label),
        PHOTO,
        LABEL,
        registry,
        name,
        candidates=NUMERIC_CANDIDATES,
        budget=budget,
        minimum_per_label=MINIMUM_PHOTOS_PER_SPECIES,
    )
    split = F.when(has_label, F.col(SPLIT_COL)).alias(SPLIT_COL)
    return model.predict(photos).select("flower_id", LABEL, split, model.prediction)
