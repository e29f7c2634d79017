"""Per-step training checkpoints that allow another process to resume an iterative fit."""

from __future__ import annotations

import io
import re
from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from ringfence.sources.files import list_child_names, publish_bytes, read_bytes

_SNAPSHOT_FILE_PATTERN = re.compile(r"step=([0-9]+)\.npz")


class SnapshotStore:
    """Per-step snapshots of model-sized arrays, written atomically to ``folder``. A no-op if no folder is set.

    Writes run in the background during the next step. Use as a context manager to wait for the last write on exit.
    """

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self.spark = spark
        self.folder = folder
        self._writer = ThreadPoolExecutor(1)
        self._writing: Future | None = None

    def __enter__(self) -> SnapshotStore:
        return self

    def __exit__(self, *_: object) -> None:
        self._writer.shutdown()
        self._wait()

    def newest(self) -> dict[str, np.ndarray] | None:
        """Load the arrays from the latest snapshot, or return ``None`` if none exists."""
        file_names = list_child_names(self.spark, self.folder) if self.folder else []
        steps = [
            int(match[1])
            for match in map(_SNAPSHOT_FILE_PATTERN.fullmatch, file_names)
            if match
        ]
        return (
            dict(np.load(io.BytesIO(read_bytes(self.spark, self._path(max(steps))))))
            if steps
            else None
        )

    def save(self, step: int, arrays: Mapping[str, ArrayLike]) -> None:
        """Asynchronously write ``arrays`` as the snapshot for ``step``."""
        if self.folder:
            np.savez(buffer := io.BytesIO(), **arrays)
            self._wait()
            self._writing = self._writer.submit(
                publish_bytes, self.spark, self._path(step), buffer.getvalue()
            )

    def _wait(self) -> None:
        if self._writing:
            self._writing.result()

    def _path(self, step: int) -> str:
        return f"{self.folder}/step={step}.npz"
