"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringfence.functions.keys import fingerprint
from ringfence.streaming.expiry import TIMER_COLUMNS


def deduplicate_stream(
    stream_df: DataFrame, with_timers: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Drop duplicate rows, per retention period if ``with_timers`` is given. Only fingerprints are kept in state.

    Streaming deduplication has no map-side combine, so each Arrow batch is deduplicated before the shuffle.
    This prevents a heavily duplicated row from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.Table.from_struct_array(batch["_row"]).append_column(
                "index", pa.array(np.arange(len(batch)))
            )
            first_occurrences = fingerprints.group_by(
                ["high", "low"], use_threads=False
            ).aggregate([("index", "min")])
            yield batch.take(first_occurrences["index_min"].combine_chunks())

    fingerprinted_df = stream_df.withColumn("_row", fingerprint(stream_df.columns))
    locally_deduplicated_df = fingerprinted_df.mapInArrow(
        deduplicate_batches, fingerprinted_df.schema
    )
    if with_timers is None:
        return locally_deduplicated_df.dropDuplicates(["_row"]).drop("_row")
    return (
        with_timers(locally_deduplicated_df)
        .dropDuplicates(["_row", *TIMER_COLUMNS])
        .drop("_row")
    )
