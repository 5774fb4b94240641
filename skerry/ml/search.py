"""Automatic model selection: fit candidates within a budget and select the best by validation score."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from skerry.concurrency import map_concurrently
from skerry.ml.classifier import Classifier, TrainingSet, deduplicate_examples
from skerry.ml.evaluation import accuracies
from skerry.ml.examples import in_split
from skerry.ml.features import Features

logger = logging.getLogger(__name__)

Scorer = Callable[[Sequence[Classifier], DataFrame], Sequence[float | None]]


class Candidate:
    """An estimator class and its hyperparameters."""

    def __init__(self, kind: type[Estimator], **settings: object) -> None:
        self.kind, self.settings = kind, settings

    def estimator(self) -> Estimator:
        """Create a new estimator with these hyperparameters."""
        return self.kind(**self.settings)

    def __str__(self) -> str:
        return f"{self.kind.__name__}({', '.join(f'{name}={value}' for name, value in self.settings.items())})"


# Cheap, general-purpose models come first because only the first `budget` candidates are fitted.
NUMERIC_CANDIDATES = (
    Candidate(LogisticRegression, regParam=0.0001, maxIter=25),
    Candidate(NaiveBayes, modelType="gaussian"),
    Candidate(DecisionTreeClassifier, maxDepth=5, maxBins=64, seed=0),
    Candidate(LogisticRegression, regParam=0.01, maxIter=25),
    Candidate(
        DecisionTreeClassifier, maxDepth=8, maxBins=64, minInstancesPerNode=20, seed=0
    ),
    Candidate(RandomForestClassifier, numTrees=8, maxDepth=6, maxBins=64, seed=0),
    Candidate(LogisticRegression, regParam=0.001, elasticNetParam=1.0, maxIter=50),
    Candidate(RandomForestClassifier, numTrees=50, maxDepth=10, maxBins=64, seed=0),
)
TEXT_CANDIDATES = (
    Candidate(NaiveBayes, modelType="complement", smoothing=1.0),
    Candidate(NaiveBayes, modelType="multinomial", smoothing=0.3),
    Candidate(LogisticRegression, regParam=0.003, elasticNetParam=0.8, maxIter=15),
    Candidate(NaiveBayes, modelType="multinomial", smoothing=1.0),
    Candidate(LogisticRegression, regParam=0.0003, elasticNetParam=0.8, maxIter=40),
    Candidate(LogisticRegression, regParam=0.05, maxIter=40),
)


@dataclass(frozen=True)
class Trial:
    """A fitted candidate and its validation score. Trials are numbered from 1."""

    number: int
    settings: str
    classifier: Classifier
    score: float | None


def search(
    examples: DataFrame,
    features: Features,
    label_col: str,
    candidates: Sequence[Candidate],
    budget: int,
    scorer: Scorer = accuracies,
    classes: Sequence[str] | None = None,
) -> list[Trial]:
    """Fit the first ``budget`` candidates on the ``train`` split and evaluate them on ``validation``.

    The fits run concurrently and share one encoded training set. The ``test`` split is never read.
    """
    if not 1 <= budget <= len(candidates):
        raise ValueError(
            f"the budget must allow at least one fit, and there are only {len(candidates)} candidates"
        )
    selected_candidates = candidates[:budget]
    with TrainingSet(
        examples.filter(in_split("train")), features, label_col, classes=classes
    ) as training_set:
        classifiers = map_concurrently(
            examples.sparkSession,
            lambda candidate: training_set.fit(candidate.estimator()),
            selected_candidates,
        )
    scores = scorer(
        classifiers,
        deduplicate_examples(
            examples.filter(in_split("validation")), features, label_col
        ),
    )
    for candidate, score in zip(selected_candidates, scores):
        logger.info("%s scores %s on the validation rows", candidate, score)
    return [
        Trial(number, str(candidate), classifier, score)
        for number, (candidate, classifier, score) in enumerate(
            zip(selected_candidates, classifiers, scores), start=1
        )
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest score, choosing the first in case of a tie."""
    return max(
        trials, key=lambda trial: -math.inf if trial.score is None else trial.score
    )
