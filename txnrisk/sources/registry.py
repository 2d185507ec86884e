"""Champion records and a file-based registry of immutable, numbered model versions.

Each version is staged in a unique directory and committed by renaming a small pointer file into place,
so an interrupted registration is never visible to readers.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from txnrisk.sources import files

RECORD_FILE = "champion.json"
TEST_METRICS_FILE = "test_metrics.json"
CHAMPION_SCHEMA = (
    "champion_model_name string, champion_model_path string, run_id string, selected_trial_number bigint, "
    "validation_objective_pr_auc double, deployment_threshold double, threshold_source string, "
    "false_negative_cost bigint, false_positive_cost bigint, selection_reason string"
)


def read_champion_record(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON record at ``path`` as one row, with nulls for missing fields. Raise if the file does not exist."""
    path = files.require_path(spark, path, "champion record")
    return spark.read.json(path, CHAMPION_SCHEMA, multiLine=True, mode="FAILFAST")


def load_champion_record(spark: SparkSession, path: str) -> Row:
    """Return the record at ``path`` as a ``Row``. Raise ``ValueError`` if it has no deployment threshold."""
    record = read_champion_record(spark, path).first()
    if record is None or record.deployment_threshold is None:
        raise ValueError(f"The champion record at {path} has no deployment_threshold")
    return record


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of model versions stored in ``folder``, numbered from 1."""

    spark: SparkSession
    folder: str

    def _pointer(self, version: int) -> str:
        return files.join_path(self.folder, "versions", f"{version}.json")

    def versions(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        names = files.list_names(self.spark, files.join_path(self.folder, "versions"))
        return sorted(
            int(name.removesuffix(".json"))
            for name in names
            if name.removesuffix(".json").isdigit()
        )

    def model_folder(self, version: int | None = None) -> str:
        """Return the model directory that scoring jobs load for ``version``, defaulting to the latest."""
        pointer_path = self._pointer(
            max(self.versions(), default=1) if version is None else version
        )
        record = files.read_json(
            self.spark, files.require_path(self.spark, pointer_path, "model version")
        )
        return files.join_path(self.folder, "models", record["model"])

    def new_draft(self) -> str:
        """Return a unique staging directory path for a new version."""
        return files.join_path(self.folder, "models", uuid.uuid4().hex)

    def publish(self, staging_dir: str) -> int:
        """Publish a staged model as the next version and return the version number."""
        pointer_path = files.join_path(staging_dir, "pointer.json")
        files.write_json(
            self.spark, pointer_path, {"model": staging_dir.rpartition("/")[2]}
        )
        version = max(self.versions(), default=0) + 1
        while not files.publish(self.spark, pointer_path, self._pointer(version)):
            files.require_path(
                self.spark, self._pointer(version), "competing model version"
            )
            version += 1
        return version
