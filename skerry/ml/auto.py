"""End-to-end automated training: audit the labels, search the candidates, then evaluate and save the best model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skerry.ml.classifier import Classifier, deduplicate_examples
from skerry.ml.evaluation import evaluate_classes
from skerry.ml.examples import SPLIT_COL, audit_labels, in_split
from skerry.ml.features import Features
from skerry.ml.registry import ModelRegistry
from skerry.ml.search import Candidate, select_best_trial, search
from skerry.sources.literal import literal_table

_TRIALS_SCHEMA = (
    "candidate_no int, settings string, validation_accuracy double, chosen boolean"
)


def auto_train(
    examples: DataFrame,
    features: Features,
    label: str,
    registry: ModelRegistry,
    name: str,
    *,
    candidates: Sequence[Candidate],
    budget: int,
    minimum_per_label: int,
    reports: Mapping[str, DataFrame] | None = None,
) -> Classifier:
    """Select the best model, save it to the registry, and return the reloaded model.

    ``examples`` must have a ``split_name`` column. The model is saved with ``labels`` (the class balance),
    ``trials``, its ``accuracy``, ``class_report`` and ``confusion`` on the test split, and any extra ``reports``.
    """
    deduplicated = deduplicate_examples(examples, features, label, keep=[SPLIT_COL])
    trials = search(deduplicated, features, label, candidates, budget)
    best_trial = select_best_trial(trials)
    trial_rows = [
        (trial.number, trial.settings, trial.score, trial is best_trial)
        for trial in trials
    ]
    all_reports = {
        **(reports or {}),
        "labels": audit_labels(examples, label, minimum_per_label),
        "trials": literal_table(examples.sparkSession, trial_rows, _TRIALS_SCHEMA),
        **evaluate_classes(
            best_trial.classifier, deduplicated.filter(in_split("test"))
        ).reports(),
    }
    registry.save(best_trial.classifier, name, reports=all_reports)
    return registry.load(name, version=1)
