"""File-based registry of named, versioned models and their training reports.

The layout is ``<root>/<name>/<version>/<revision>/``. Overwriting or dropping a version appends a new
revision. A revision is committed by its manifest, which is written last. A crash therefore leaves the
previous model intact, and a model's files are never deleted while another job is loading them.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from skerry.concurrency import map_concurrently
from skerry.ml.classifier import Classifier
from skerry.ml.features import features_from_document
from skerry.sources.storage import write_json_atomic, find, read_json
from skerry.workspace import scratch_folder

logger = logging.getLogger(__name__)

_MANIFEST_FILE = "manifest.json"
_MODEL_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class ModelNotFoundError(LookupError):
    """Raised when the requested model or version is not in the registry."""


class ModelRegistry:
    """A model registry rooted at one directory. All state is in storage, so any session can open it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> ModelRegistry:
        """Create an empty registry in the shared scratch directory."""
        return cls(spark, scratch_folder(spark, "models"))

    def save(
        self,
        classifier: Classifier,
        name: str,
        version: int = 1,
        reports: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Save a model and its reports, replacing only the given version."""
        revision_dir, reports = self._next_revision(name, version), reports or {}
        writers = {"pipeline": classifier.pipeline.write()}
        writers.update(
            {
                f"reports/{report_name}": df.write.format("parquet")
                for report_name, df in reports.items()
            }
        )
        map_concurrently(
            self.spark,
            lambda subpath: writers[subpath].save(f"{revision_dir}/{subpath}"),
            writers,
        )
        manifest = {
            "features": classifier.features.to_document(),
            "label": classifier.label,
            "classes": list(classifier.classes),
            "reports": list(reports),
        }
        write_json_atomic(self.spark, f"{revision_dir}/{_MANIFEST_FILE}", manifest)
        logger.info("stored model %s version %d in %s", name, version, revision_dir)

    def load(self, name: str, version: int | None = None) -> Classifier:
        """Load a model, defaulting to its highest version."""
        revision_dir, manifest = self._stored(name, version)
        features = features_from_document(manifest["features"])
        pipeline = PipelineModel.load(f"{revision_dir}/pipeline")
        return Classifier(features, manifest["label"], manifest["classes"], pipeline)

    def reports(self, name: str, version: int | None = None) -> dict[str, DataFrame]:
        """Load the reports saved with a model."""
        revision_dir, manifest = self._stored(name, version)
        return {
            report_name: self.spark.read.parquet(
                f"{revision_dir}/reports/{report_name}"
            )
            for report_name in manifest["reports"]
        }

    def versions(self) -> list[tuple[str, int]]:
        """Return all registered ``(name, version)`` pairs, sorted."""
        return sorted(self._listed("*"))

    def drop(self, name: str, version: int | None = None) -> None:
        """Soft-delete one version of a model, or all by default. A missing model or version is a no-op."""
        for _, stored_version in self._listed(_validate_model_name(name)):
            if version in (None, stored_version):
                write_json_atomic(
                    self.spark,
                    f"{self._next_revision(name, stored_version)}/{_MANIFEST_FILE}",
                    {"dropped": True},
                )

    def _stored(self, name: str, version: int | None) -> tuple[str, dict[str, Any]]:
        active_versions = self._listed(_validate_model_name(name))
        matching_keys = [key for key in active_versions if version in (None, key[1])]
        if not matching_keys:
            raise ModelNotFoundError(
                f"no model {name!r}{'' if version is None else f' version {version}'} in {self.root}"
            )
        return active_versions[max(matching_keys)]

    def _listed(
        self, name_glob: str
    ) -> dict[tuple[str, int], tuple[str, dict[str, Any]]]:
        """Return the directory and manifest of each version's latest revision, excluding dropped versions."""
        latest_dirs = {}
        for path in sorted(
            find(self.spark, self.root, f"{name_glob}/[0-9]*/*/{_MANIFEST_FILE}")
        ):
            *_, name, version, _, _ = path.split("/")
            latest_dirs[name, int(version)] = path.removesuffix(f"/{_MANIFEST_FILE}")
        manifests = {
            key: read_json(self.spark, f"{revision_dir}/{_MANIFEST_FILE}")
            for key, revision_dir in latest_dirs.items()
        }
        return {
            key: (latest_dirs[key], manifest)
            for key, manifest in manifests.items()
            if "dropped" not in manifest
        }

    def _next_revision(self, name: str, version: int) -> str:
        if version < 1:
            raise ValueError("model versions count from 1")
        version_dir = f"{self.root}/{_validate_model_name(name)}/{version}"
        existing_revisions = [
            int(path.rpartition("/")[2].partition("-")[0])
            for path in find(self.spark, version_dir, "[0-9]*-*")
        ]
        return f"{version_dir}/{max(existing_revisions, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}"


def _validate_model_name(name: str) -> str:
    if not _MODEL_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a model name consists of letters, digits, '_', '.' and '-', not {name!r}"
        )
    return name
