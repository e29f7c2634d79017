"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ringfence.sources.files import locate

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or f"{urlparse(configured_dir).path.rstrip('/')}/" not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringfence-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """:func:`materialize` ``df`` and collect ``aggregates`` as observed metrics to avoid a second job."""
    observation = Observation()
    metrics = (
        aggregate.alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    )
    return materialize(df.observe(observation, *metrics)), list(
        observation.get.values()
    )


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """:func:`materialize` ``df`` and delete its upstream shuffle files.

    Spark otherwise retains them until garbage collection, so a job with several large steps needs disk space for
    all of their shuffle files at once.
    """
    materialized_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized_df


def materialize_to_parquet(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`materialize`, but write compressed Parquet so that reads benefit from column pruning."""
    return _stored(df, new_scratch_path(df.sparkSession, prefix), partition_by)


class IterationStateTable:
    """The state of an iterative job, stored as in :func:`materialize_to_parquet` with only the latest version retained."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._own_folder: str | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Write ``state_df`` before deleting the previous version, which it may depend on."""
        spark = state_df.sparkSession
        previous_dir = self._own_folder
        self._own_folder = new_scratch_path(spark, self._purpose)
        materialized_df = _stored(state_df, self._own_folder)
        if previous_dir:
            file_system, path = locate(spark, previous_dir)
            file_system.delete(path, True)
        return materialized_df


def _stored(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
