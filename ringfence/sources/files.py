"""Helpers for small files and completion markers on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


class IncompleteOutputError(RuntimeError):
    """Raised when an output directory is missing or only partially written."""


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.isDirectory(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or of all files under that directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite the file at ``path``."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create the file at ``path`` by renaming a temporary file. An existing file may be left in place."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, content)
    fs, hadoop_path = locate(spark, path)
    if not fs.rename(locate(spark, temp_path)[1], hadoop_path) and not fs.exists(
        hadoop_path
    ):
        raise OSError(f"could not create {path}")


def create_file_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if none exists and return whether it was created. Exactly one concurrent caller succeeds.

    This guarantee holds on mounted directories, HDFS, and object stores whose connector supports conditional creates.
    """
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.getUri().getScheme() == "file":
        # For local files, Hadoop uses a non-atomic check-then-create.
        return spark._jvm.java.io.File(hadoop_path.toUri().getPath()).createNewFile()
    try:
        fs.create(hadoop_path, False).close()
    except Py4JJavaError:
        if not fs.exists(hadoop_path):
            raise
        return False
    return True


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value that fits in driver memory, such as a model, as a single JSON document."""
    write_bytes(
        spark,
        path,
        json.dumps(value, ensure_ascii=False, indent=1, default=str).encode(),
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to record that ``folder`` is fully written."""
    write_bytes(spark, f"{folder}/{COMPLETE_MARKER}", b"")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the marker written by :func:`mark_complete`."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")
