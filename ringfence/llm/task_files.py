"""Direct file I/O from tasks, in a directory shared by all executors."""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles

FETCH_BYTES = 16 << 20


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve ``uri`` to a file system and a path within it."""
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(uri)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Open a stream for an atomic write, so readers never see a partial file even if a task fails or runs twice."""
    fs, path = locate(uri)
    fs.create_dir(os.path.dirname(path))
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)


def memory_map(uri: str) -> pa.Buffer:
    """Memory-map an immutable file, so workers on the same host share its pages and load them on demand.

    Locally mounted files are mapped in place. Remote files are first downloaded to the executor's SparkFiles directory.
    """
    fs, path = locate(uri)
    if not isinstance(fs, LocalFileSystem):
        cache_path = os.path.join(
            SparkFiles.getRootDirectory(), hashlib.sha256(uri.encode()).hexdigest()
        )
        if not os.path.exists(cache_path):
            with fs.open_input_file(path) as source, publishing(cache_path) as sink:
                shutil.copyfileobj(source, sink, FETCH_BYTES)
        path = cache_path
    with pa.memory_map(path) as mapped:
        return mapped.read_buffer()


@contextmanager
def private_folder(parent: str) -> Iterator[tuple[FileSystem, str]]:
    """Create a temporary directory under ``parent`` for one task attempt and delete it on exit."""
    fs, path = locate(f"{parent}/task-{uuid.uuid4().hex}")
    fs.create_dir(path)
    try:
        yield fs, path
    finally:
        fs.delete_dir(path)
