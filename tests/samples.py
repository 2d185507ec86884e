"""Small synthetic test datasets and simple, unoptimised reference implementations."""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from txnrisk.columns import FEATURES_COLUMN, KEY_COLUMN, LABEL_COLUMN
from txnrisk.session import create_local_df
from txnrisk.sources.tables import SCHEMAS, table_path
from txnrisk.vectors import to_vectors

NAN, INF = float("nan"), float("inf")


def generate_classification_data(
    num_rows: int, num_features: int = 6, fraud_share: float = 0.15, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate two overlapping Gaussian classes, with fraud rows shifted along the first three features."""
    rng = np.random.default_rng(seed)
    labels = (rng.random(num_rows) < fraud_share).astype(np.int32)
    features = rng.normal(size=(num_rows, num_features))
    features[:, :3] += 1.5 * labels[:, None]
    return features, labels


def create_features_df(
    spark: SparkSession, features: np.ndarray, labels: Sequence[int] | None = None
) -> DataFrame:
    """Create a DataFrame with key, label and features columns, using the row index as the key."""
    features = np.asarray(features, np.float64).reshape(len(features), -1)
    labels = np.zeros(len(features)) if labels is None else labels
    columns = {
        KEY_COLUMN: np.arange(len(features)),
        LABEL_COLUMN: np.asarray(labels, np.int32),
        FEATURES_COLUMN: to_vectors(features),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_by_key(df: DataFrame, column: str) -> np.ndarray:
    """Collect a column into a NumPy array, sorted by the key column."""
    return np.array(
        df.select(KEY_COLUMN, column).toArrow().sort_by(KEY_COLUMN)[column].to_pylist()
    )


def capture_stages(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[list, object]:
    """Run ``action`` and return the metrics of its Spark stages along with its result."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    store = sc._jsc.sc().statusStore()
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ], result


def generate_transaction_rows(count: int, seed: int = 0) -> list[list]:
    """Generate labelled transaction rows with no missing values."""
    features, labels = generate_classification_data(count, 28, seed=seed)
    rng = np.random.default_rng(seed)
    times = rng.integers(0, 10**6, count)
    amounts = rng.exponential(50, count).round(2)
    return [
        [3 * n, n % 4, float(times[n]), *features[n], amounts[n], labels[n]]
        for n in range(count)
    ]


def write_rows(
    spark: SparkSession, output_dir: Path, table_name: str, rows: Iterable[Sequence]
) -> str:
    """Write one of the standard tables as a single Parquet file and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_local_df(spark, rows, SCHEMAS[table_name]).toArrow(),
        table_path(output_dir, table_name),
    )
    return table_path(output_dir, table_name)


def read_csv_report(report_dir: Path) -> list[dict]:
    """Read the rows of all CSV files under a directory as dicts of strings, in file order."""
    return [
        row
        for file in sorted(report_dir.rglob("*.csv"))
        for row in csv.DictReader(io.StringIO(file.read_text()))
    ]


def reference_auc_metrics(
    labels: np.ndarray, scores: np.ndarray
) -> tuple[float, float]:
    """Compute ROC AUC and average precision directly from their definitions."""
    positive_scores = scores[labels == 1]
    negative_scores = scores[labels == 0]
    roc_auc = np.mean(
        [
            (negative_scores < score).mean() + (negative_scores == score).mean() / 2
            for score in positive_scores
        ]
    )
    return roc_auc, np.mean(
        [labels[scores >= score].mean() for score in positive_scores]
    )


def brute_force_neighbors(
    queries: np.ndarray, points: np.ndarray, k: int, skip_self: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest neighbors by comparing all pairs."""
    distances = np.array(
        [np.sqrt(((points - query) ** 2).sum(axis=1)) for query in queries]
    )
    if skip_self:
        np.fill_diagonal(distances, np.inf)
    neighbor_indices = distances.argsort(axis=1, kind="stable")[
        :, : min(k, len(points) - skip_self)
    ]
    return neighbor_indices, np.take_along_axis(distances, neighbor_indices, axis=1)
