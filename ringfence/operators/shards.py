"""Sharded vector cache for iterative training algorithms that make multiple passes over the data.

Rows are hash-partitioned into shards of bounded size and cached as packed matrices, which avoids per-row
conversion on each pass. A lost shard is recomputed from the input, which callers must materialize first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, pmod

from ringfence.functions.matrices import slice_batches, pack_rows, to_matrix
from ringfence.operators.skew import salt_bucket_count

MAX_SHARD_ROWS = 32_000
SPARE_SHARDS = 2
FAN_IN = 32

_SHARD_SCHEMA = "shard bigint, n_rows bigint, values binary"
_RESULT_SCHEMA = "shard bigint, values binary"


@dataclass(frozen=True)
class Shards:
    """A table of ``n_rows`` vectors, packed into ``count`` matrices."""

    packed: DataFrame
    count: int
    n_rows: int

    def total(self, map_func: Callable[[np.ndarray, int], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``map_func(matrix, shard_id)`` over all shards.

        Results are tree-reduced in shard order, so the sum is bitwise reproducible and neither the driver
        nor any task receives more than ``FAN_IN`` results.
        """

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, n_rows, values in zip(*batch.columns):
                    matrix = np.frombuffer(values.as_buffer()).reshape(
                        n_rows.as_py(), -1
                    )
                    result = np.asarray(map_func(matrix, shard_id.as_py()), np.float64)
                    yield pa.record_batch(
                        {"shard": [shard_id.as_py()], "values": [result.tobytes()]}
                    )

        results = self.packed.mapInArrow(map_shards, _RESULT_SCHEMA)
        n_results = self.count
        while n_results > FAN_IN:
            grouped = results.groupBy(floor(col("shard") / FAN_IN))
            results = grouped.applyInArrow(_sum_shard_group, _RESULT_SCHEMA)
            n_results = math.ceil(n_results / FAN_IN)
        return _sum_results(results.toArrow())


def shard_count(n_rows: int) -> int:
    """Return the shard count: one per ``MAX_SHARD_ROWS`` rows plus two, so small tables are sharded like large ones."""
    return math.ceil(n_rows / MAX_SHARD_ROWS) + SPARE_SHARDS


@contextmanager
def sharded(rows: DataFrame, vector: Column) -> Iterator[Shards]:
    """Cache ``vector`` in shards for the duration of a ``with`` block.

    Shard assignment and row order depend only on the ``row_id`` hash, not on the cluster or input partitioning.
    """
    n_rows = rows.count()
    n_shards = shard_count(n_rows)
    packed = (
        rows.withColumns(
            {"shard": pmod("row_id", lit(n_shards)).cast("int"), "vector": vector}
        )
        .select("shard", "row_id", "vector")
        .repartitionById(min(n_shards, salt_bucket_count(rows.sparkSession)), "shard")
        .groupBy("shard")
        .applyInArrow(_pack_shard, _SHARD_SCHEMA)
        .persist()
    )
    try:
        yield Shards(packed, n_shards, n_rows)
    finally:
        packed.unpersist()


def _pack_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
    """Pack vectors in ``row_id`` order, writing each directly to its sorted position to avoid a second copy."""
    positions = np.argsort(np.argsort(rows["row_id"].to_numpy(), kind="stable"))
    matrix = np.empty((len(rows), len(rows["vector"][0])))
    for batch in slice_batches(rows.to_batches()):
        batch_positions, positions = np.split(positions, [len(batch)])
        matrix[batch_positions] = to_matrix(batch["vector"])
    return pa.table(
        {
            "shard": [key[0].as_py()],
            "n_rows": [len(matrix)],
            "values": pack_rows(matrix.reshape(1, -1)),
        }
    )


def _sum_results(results: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(values.as_buffer())
        for values in results.sort_by("shard")["values"]
    )


def _sum_shard_group(key: tuple[pa.Scalar], results: pa.Table) -> pa.Table:
    return pa.table(
        {"shard": [key[0].as_py()], "values": [_sum_results(results).tobytes()]}
    )
