"""Run streaming queries with exactly-once micro-batch output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.sources import files
from txnrisk.sources.reports import write_table

# State grows with the number of requests, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    follow: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, cached to avoid recomputing it for each sink.

    The query stops after processing the available files unless ``follow`` is set. On restart, Spark
    replays the uncommitted batch with the same batch ID, so ``write_batch`` must be idempotent.
    """

    def persist_and_write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(persist_and_write)
    )
    # A query copies the session config at startup, so set defaults temporarily without overriding user settings.
    conf = df.sparkSession.conf
    defaults = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if conf.get(key, None) is None
    }
    try:
        for key, value in defaults.items():
            conf.set(key, value)
        return (writer if follow else writer.trigger(availableNow=True)).start()
    finally:
        for key in defaults:
            conf.unset(key)


def write_micro_batch(
    df: DataFrame, output_path: str, table_name: str, batch_id: int
) -> None:
    """Write a micro-batch by overwriting its own table partition, so retries are idempotent."""
    write_table(df, files.join_path(output_path, table_name, f"portion={batch_id}"))


def read_micro_batches(
    spark: SparkSession, output_path: str, table_name: str
) -> DataFrame:
    """Read all micro-batches that a stream has written to ``table_name``."""
    return spark.read.parquet(
        files.require_path(
            spark, files.join_path(output_path, table_name), "stream output"
        )
    ).drop("portion")
