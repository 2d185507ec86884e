"""Tests for saved and registered models: deployment thresholds, versions and test metrics."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pytest

from tests.samples import NAN, generate_transaction_rows, write_rows
from txnrisk.models.catalog import MODELS
from txnrisk.plans import champion
from txnrisk.sources.run_log import RunLog
from txnrisk.streaming.alerts import alert_stream

MODELS_BY_KIND = {
    "baseline": MODELS["dummy_stratified"],
    "density_ratio": MODELS["local_outlier_factor"],
    "gaussian": MODELS["gaussian_naive_bayes"],
    "kernel_boundary": MODELS["one_class_svm"],
    "linear": MODELS["linear_svm"],
    "mllib": MODELS["decision_tree"],
    "neighbor_vote": MODELS["knn_classifier"],
    "network": MODELS["neural_network"].with_settings(max_epochs=3),
    "trees": MODELS["isolation_forest"].with_settings(n_estimators=10),
}
ROWS = generate_transaction_rows(300)
ROWS[0][5], ROWS[7][2] = NAN, None


@pytest.fixture(scope="module")
def raw_path(spark, tmp_path_factory) -> str:
    return write_rows(spark, tmp_path_factory.mktemp("raw"), "card_transactions", ROWS)


@pytest.fixture(scope="module")
def registry(spark, small_dir, raw_path, tmp_path_factory) -> Path:
    """Create a registry with version 1 (threshold 0.0001, test metrics) and version 2 (threshold 0.6, no metrics)."""
    base_dir = tmp_path_factory.mktemp("releases")
    (base_dir / "metrics.json").write_text(
        json.dumps({"threshold": 0.0001, "recall": 0.75, "business_cost": 900})
    )
    for threshold, metrics_path in (0.0001, str(base_dir / "metrics.json")), (
        0.6,
        None,
    ):
        record = {
            "champion_model_name": "stored",
            "deployment_threshold": threshold,
            "threshold_source": "by hand",
        }
        (base_dir / "record.json").write_text(json.dumps(record))
        paths = (
            str(base_dir / "record.json"),
            raw_path,
            str(base_dir / "registry"),
            str(base_dir / "log"),
        )
        champion.register_champion(spark, small_dir, *paths, metrics_path)
    with pytest.raises(FileNotFoundError, match="metrics"):
        champion.register_champion(
            spark, small_dir, *paths, str(base_dir / "absent.json")
        )
    return base_dir / "registry"


def test_registered_versions_report_metadata_and_test_metrics(
    spark, registry, tmp_path
):
    assert champion.model_info(spark, str(registry), 1).collect() == [
        ("stored", None, None, 0.0001, "by hand", None)
    ]
    assert (
        champion.model_info(spark, str(registry.parent / "record.json"))
        .first()
        .deployment_threshold
        == 0.6
    )
    (tmp_path / "bare.json").write_text('{"champion_model_name": "stored"}')
    with pytest.raises(ValueError, match="deployment_threshold"):
        champion.model_info(spark, str(tmp_path / "bare.json"))
    versions_df = champion.list_versions(spark, str(registry))
    metrics = versions_df.select(
        "model_version", "final_test_recall", "final_test_business_cost"
    ).collect()
    assert metrics == [(1, 0.75, 900), (2, None, None)]
    logged_metrics_df = (
        RunLog(spark, str(registry.parent / "log"))
        .metrics()
        .select("metric_name", "metric_value")
    )
    assert dict(logged_metrics_df.collect())["final_test_recall"] == 0.75
