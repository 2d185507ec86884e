"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``FileNotFoundError`` with ``description`` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")
    return str(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint of ``path``, so a resumed job can detect rewritten input."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    parts = (
        status.getPath().toString(),
        status.getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )
    return ":".join(map(str, parts))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write one record as an indented JSON file."""
    write_bytes(
        spark, path, (json.dumps(record, indent=2, allow_nan=False) + "\n").encode()
    )


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by ``write_json``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Mark ``path`` as owned by this library, allowing reruns to overwrite it, and return it.

    Raises ``FileExistsError`` if the path already exists without an ownership marker.
    """
    parent_dir, separator, name = str(path).rstrip("/").rpartition("/")
    marker_path = f"{parent_dir}{separator}.{name}.txnrisk"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by this library and is left alone; choose another place"
            )
        write_bytes(spark, marker_path, b"")
    return str(path)


def publish(spark: SparkSession, staging_path: str, target_path: str) -> bool:
    """Rename a staged file to ``target_path``. Return False if the target already exists."""
    fs, source = _get_fs_and_path(spark, staging_path)
    _, target = _get_fs_and_path(spark, target_path)
    fs.mkdirs(target.getParent())
    return not fs.exists(target) and fs.rename(source, target)
