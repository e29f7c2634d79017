"""Helpers to start streaming queries and upsert each micro-batch into a keyed table exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ringfence.scratch import materialize
from ringfence.sources.keyed_table import KeyedTable

_STREAM_DEFAULTS = {
    # State holds days of keys, so it is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Commit only the changed keys in each micro-batch; full snapshots are uploaded in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained stateful operators because a watermark could drop rows between them and downstream
    # operators see every upstream update. These queries have no watermark and keep only the maximum.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # A task usually gets a few thousand keys per batch, so its packed sums fit in memory without sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # State eviction can wait for new data; a no-data micro-batch would only add an empty revision.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_START_LOCK = threading.Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointing inside ``output_dir`` so the checkpoint and output stay in sync.

    A query copies the session config on startup, so defaults for unset keys are applied only while it starts.
    """
    writer = writer.option("checkpointLocation", f"{output_dir}/_checkpoint")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _START_LOCK:
        unset_keys = [
            key for key in _STREAM_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STREAM_DEFAULTS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def upsert_batches(
    changes: DataFrame,
    table: KeyedTable,
    interval: str | None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    only_if: Callable[[], bool] = lambda: True,
    otherwise: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Upsert each micro-batch of the stateful stream ``changes`` into ``table``, using the batch ID as the revision.

    The stream must be the table's only writer. Evaluating a batch commits its state, so every batch, including a
    replayed one, is evaluated exactly once. If ``finish`` is given and ``only_if()`` is true for the batch, it is
    materialized and passed to ``finish``, which may read it repeatedly. If not, it is passed to ``otherwise`` without
    being materialized, so that transform must read the whole batch exactly once.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_revision(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(
                (
                    finish(materialize(batch_df))
                    if finish and only_if()
                    else otherwise(batch_df)
                ),
                batch_id,
            )

    writer = changes.writeStream.outputMode("update").foreachBatch(apply_batch)
    return start(changes.sparkSession, writer, table.folder, interval)
