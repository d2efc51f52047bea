"""File system utilities that work on any storage accessible to Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for ``path``; PySpark has no public wrapper."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def commit(spark: SparkSession, folder: str) -> None:
    """Write a commit marker to ``folder``. The file is empty, so it cannot be partially written."""
    write_bytes(spark, f"{folder}/{_COMMIT_MARKER}", b"")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the marker written by :func:`commit`."""
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def list_committed_numbers(spark: SparkSession, prefix: str) -> list[int]:
    """Return the numeric suffixes of committed directories matching ``<prefix>-<number>``."""
    markers = glob_paths(spark, f"{prefix}-*/{_COMMIT_MARKER}")
    return [int(marker.split("/")[-2].rpartition("-")[2]) for marker in markers]


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory and delete it when the context exits."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, e.g. to publish a fully written directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"{source} could not be renamed to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 512 << 20) -> bytes:
    """Read a single file, raising ``ValueError`` if it is larger than ``max_bytes``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(
            f"{path} holds {size} bytes, more than the {max_bytes} allowed"
        )
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a small JSON document."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))
