"""Spark session utilities: shared storage, size-checked broadcasts and package distribution to workers."""

from __future__ import annotations

import io
import os
import pickle
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.sources import files

MAX_BROADCAST_BYTES = 1 << 30
MAX_BROADCAST_KEYS = 1 << 20

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = (
        SparkSession.builder.appName("txnrisk")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # The next two settings reduce the fixed overhead of building an expression and running a training pass.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(
            "spark.python.unix.domain.socket.enabled", str(os.name == "posix").lower()
        )
        .config(map=settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="txnrisk-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return files.join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, then hint a broadcast join if it is small or a sort-merge join if not."""
    checkpointed_df = materialize(keys_df)
    return checkpointed_df.hint(
        "broadcast" if checkpointed_df.count() <= MAX_BROADCAST_KEYS else "merge"
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        # A package imported from an archive was submitted with --py-files and is already on the workers.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            path = new_scratch_path(spark, package_dir.name) + ".zip"
            files.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(path)
        _contexts_with_package.add(sc)


def broadcast_state(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast fitted state to the Python workers, after checking its pickled size against ``MAX_BROADCAST_BYTES``."""
    size_bytes = len(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
    if size_bytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{type(value).__name__} takes {size_bytes} bytes; the limit is {MAX_BROADCAST_BYTES}"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


def get_min_parallelism(spark: SparkSession) -> int:
    """Return the minimum number of tasks for a compute-heavy stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame, reused: bool = False) -> DataFrame:
    """Repartition a scan that has too few partitions to use all cores, checkpointing the result if ``reused`` is set.

    Scans that already have enough partitions are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= num_cores:
        return df
    return (
        materialize(df.repartition(num_cores)) if reused else df.repartition(num_cores)
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Sequence
) -> list:
    """Apply ``func`` to a small number of items, one thread each, so their Spark jobs are submitted concurrently."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
