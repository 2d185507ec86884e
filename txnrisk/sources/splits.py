"""Read and write train, validation and test splits along with their fitted scaler."""

from __future__ import annotations

from pyspark.sql import SparkSession

from txnrisk.columns import KEY_COLUMN, LABEL_COLUMN, PROCESSED_COLUMNS, SPLIT_COLUMN
from txnrisk.operators.scaling import Scaler
from txnrisk.operators.splitting import Splits
from txnrisk.sources import files
from txnrisk.sources.reports import write_table

_FEATURE_FIELDS = ", ".join(f"{name} double" for name in PROCESSED_COLUMNS)
_SCHEMA = (
    f"{KEY_COLUMN} bigint, {_FEATURE_FIELDS}, {LABEL_COLUMN} int, {SPLIT_COLUMN} string"
)


def splits_path(base_dir: str, split_name: str | None = None) -> str:
    """Return the path of the splits table or of one split's partition, which is itself a readable Parquet table."""
    return files.join_path(
        base_dir, "splits", *([f"{SPLIT_COLUMN}={split_name}"] if split_name else [])
    )


def write_splits(splits: Splits, base_dir: str) -> Splits:
    """Write the scaler and splits, with one column per feature, and return splits backed by the written table."""
    splits.scaler.save(splits.table.sparkSession, base_dir)
    return Splits(
        write_table(splits.table, splits_path(base_dir), [SPLIT_COLUMN]), splits.scaler
    )


def read_splits(spark: SparkSession, base_dir: str) -> Splits:
    """Read stored splits. Selecting one with ``part`` prunes the other partitions."""
    df = spark.read.schema(_SCHEMA).parquet(
        files.require_path(spark, splits_path(base_dir), "stored splits")
    )
    return Splits(df, Scaler.load(spark, base_dir))
