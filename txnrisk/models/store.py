"""Saving and loading models.

A model folder holds Parquet tables and a ``model.json`` manifest with the model type and an optional score scale and
threshold. A folder with only a ``serving_trees`` table is loaded as a boosted model, whose scaler is the
``serving_features`` table in the same folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from txnrisk.models.anomaly import OneClassSvmModel
from txnrisk.models.base import Model, ScaledModel
from txnrisk.models.baselines import BaselineModel
from txnrisk.models.gaussian import GaussianModel
from txnrisk.models.linear import LinearModel
from txnrisk.models.mllib import MllibModel
from txnrisk.models.neighbors import LocalOutlierFactorModel, NearestNeighborsModel
from txnrisk.models.network import NetworkModel
from txnrisk.models.trees import TreeEnsemble
from txnrisk.operators.scaling import Scaler
from txnrisk.sources import files
from txnrisk.sources.tables import table_path

_MANIFEST = "model.json"
_MODEL_TYPES: dict[str, type[Model]] = {
    "baseline": BaselineModel,
    "density_ratio": LocalOutlierFactorModel,
    "gaussian": GaussianModel,
    "kernel_boundary": OneClassSvmModel,
    "linear": LinearModel,
    "mllib": MllibModel,
    "neighbor_vote": NearestNeighborsModel,
    "network": NetworkModel,
    "trees": TreeEnsemble,
}


def save_model(
    spark: SparkSession, model: Model, folder: str, scaler: Scaler | None = None
) -> str:
    """Save a model and, if given, its feature scaler. Returns ``folder``."""
    scale = None
    if isinstance(model, ScaledModel):
        scale = model.write(spark, folder)
        model = model.model
    kind = {model_class: name for name, model_class in _MODEL_TYPES.items()}[
        type(model)
    ]
    if scaler is not None:
        scaler.save(spark, folder)
    manifest = {"kind": kind, "details": model.write(spark, folder), "scale": scale}
    files.write_json(spark, files.join_path(folder, _MANIFEST), manifest)
    return folder


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    path = files.join_path(folder, _MANIFEST)
    return (
        files.read_json(spark, path)
        if files.exists(spark, path)
        else {"kind": "trees", "details": {}}
    )


def model_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether a model is saved directly in ``folder``."""
    marker_paths = files.join_path(folder, _MANIFEST), table_path(
        folder, "serving_trees"
    )
    return any(files.exists(spark, path) for path in marker_paths)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a saved model. Raises if the folder does not contain one."""
    manifest = _read_manifest(spark, folder)
    model = _MODEL_TYPES[manifest["kind"]].read(spark, folder, **manifest["details"])
    return (
        ScaledModel.read(spark, folder, model=model, **manifest["scale"])
        if manifest.get("scale")
        else model
    )


def save_threshold(
    spark: SparkSession, folder: str, threshold: float, source: str
) -> None:
    """Record the decision threshold and how it was chosen in a saved model's manifest."""
    manifest = _read_manifest(spark, folder) | {
        "threshold": {"value": threshold, "source": source}
    }
    files.write_json(spark, files.join_path(folder, _MANIFEST), manifest)


def load_threshold(spark: SparkSession, folder: str) -> tuple[float, str] | None:
    """Return a saved model's decision threshold and its source, or None if it has no threshold."""
    threshold = _read_manifest(spark, folder).get("threshold")
    return threshold and (threshold["value"], threshold["source"])


def load_scaler_if_exists(spark: SparkSession, folder: str) -> Scaler | None:
    """Load the model's scaler if it exists. Intended for jobs that only need one for unscaled input."""
    return (
        Scaler.load(spark, folder)
        if files.exists(spark, table_path(folder, "serving_features"))
        else None
    )
