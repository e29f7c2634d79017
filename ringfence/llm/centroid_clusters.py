"""Exact k-means over integer-quantized embeddings, with results that do not depend on partitioning.

Vectors are packed into blocks once and never shuffled. Each iteration sends the centroids to the tasks, which use
distance bounds to skip computations (:mod:`ringfence.llm.ns_bounds`) and emit only the per-cluster deltas from
reassigned vectors. Skewed cluster sizes therefore add no cost. Blocks are checkpointed to shared storage after every
iteration, so losing an executor only reruns that executor's tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    forall,
    inline,
    lit,
    sha2,
    size,
)

from ringfence.functions.constants import create_local_dataframe
from ringfence.functions.matrices import to_matrix
from ringfence.llm.arrays import to_binary_array, from_binary_array, to_list_array
from ringfence.llm.frames import Columns, map_batches
from ringfence.llm.ns_bounds import (
    IterationState,
    bounds_dtype,
    reassign_clusters,
    squared_distances_to,
)
from ringfence.scratch import IterationStateTable

# Keep blocks small, because Spark reads and transfers rows in batches of several thousand.
BLOCK_BYTES = 16 << 10
BLOCKS_PER_PASS = 128

_BLOCKS_SCHEMA = "ids array<long>, points binary, bounds binary"
_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long"
_CLUSTERS_SCHEMA = "cluster int, centroid array<long>, size long, inertia long"


@dataclass(frozen=True)
class KMeans:
    """K-means parameters for vectors of length ``dimensions``, with each component x quantized to floor(scale * x).

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each vector stores at most
    ``max_bounds`` lower bounds, one per centroid group. More bounds use more space and save distance computations,
    without affecting the result.
    """

    clusters: int
    dimensions: int
    rounds: int = 20
    scale: int = 256
    seed: int = 0
    max_bounds: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimensions, self.scale, self.max_bounds) < 1
            or self.rounds < 0
        ):
            raise ValueError(
                "clusters, dimensions, scale and max_bounds must be positive, and rounds not negative"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """Each vector's ``vec_id``, ``cluster`` and squared ``distance``, and each cluster's centroid, size and inertia.

    ``distances_computed`` holds the number of distances evaluated in each assignment step, after pruning.
    """

    members: DataFrame
    clusters: DataFrame
    inertia: int
    distances_computed: tuple[int, ...]


def cluster_embeddings(vectors_df: DataFrame, settings: KMeans) -> ClusteringResult:
    """Run k-means on the ``embedding`` column.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each
    centroid to the floored mean of its vectors. Empty clusters keep their centroid. A final assignment step follows.

    Vectors that are null, have the wrong length or contain null, NaN or infinity are dropped. Rows are not
    deduplicated, and ids may be null or repeated; null ids sort last when choosing initial centroids. With fewer
    vectors than clusters there is one centroid per vector, and empty input produces none. Other columns are ignored.
    Raises an error if components are large enough that squared distances could overflow 64 bits.
    """
    spark = vectors_df.sparkSession
    valid_df = _filter_valid_vectors(vectors_df, settings)
    centroid_history = [_init_centroids(valid_df, settings)]
    if len(centroid_history[0]) == 0:
        return ClusteringResult(
            create_local_dataframe(spark, [], _ASSIGNMENTS_SCHEMA),
            create_local_dataframe(spark, [], _CLUSTERS_SCHEMA),
            0,
            (),
        )

    n_groups = min(len(centroid_history[0]), settings.max_bounds)
    layout = _BlockLayout(settings, bounds_dtype(n_groups, settings.rounds))
    state_table = IterationStateTable("k-means")
    blocks_df = map_batches(valid_df, layout.pack, _BLOCKS_SCHEMA)
    totals, distance_counts = (
        np.zeros((len(centroid_history[0]), 1 + settings.dimensions), np.int64),
        [],
    )
    while True:
        blocks_df = state_table.advance(
            _assign_clusters(
                blocks_df, layout, IterationState.after(centroid_history, n_groups)
            )
        )
        *deltas, n_distances = _sum_cluster_deltas(blocks_df, totals.size + 1)
        totals += np.reshape(deltas, totals.shape)
        distance_counts.append(int(n_distances))
        sizes, sums = totals[:, :1], totals[:, 1:]
        means = np.where(sizes > 0, sums // np.maximum(sizes, 1), centroid_history[-1])
        if len(centroid_history) > settings.rounds or np.array_equal(
            means, centroid_history[-1]
        ):
            break
        centroid_history.append(means)

    assignments_df = state_table.advance(
        _unpack_assignments(blocks_df, layout, centroid_history[-1])
    )
    inertias = dict(assignments_df.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [
        (i, centroid, totals[i, 0], inertias.get(i, 0))
        for i, centroid in enumerate(centroid_history[-1])
    ]
    return ClusteringResult(
        assignments_df,
        create_local_dataframe(spark, rows, _CLUSTERS_SCHEMA),
        sum(inertias.values()),
        tuple(distance_counts),
    )


@dataclass(frozen=True)
class _BlockLayout:
    """Binary layout of the vectors and distance bounds in a block."""

    settings: KMeans
    record: np.dtype

    def pack(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        points = _quantize(to_matrix(batch["embedding"]), self.settings).astype("<i4")
        points_per_block = math.ceil(
            BLOCK_BYTES / (points[0].nbytes + self.record.itemsize)
        )
        offsets = np.append(np.arange(0, len(points), points_per_block), len(points))
        packed_points = to_binary_array(points.ravel(), offsets * points.shape[1])
        yield [
            to_list_array(batch["vec_id"], offsets),
            packed_points,
            self.packed(np.zeros(len(points), self.record), offsets),
        ]

    def packed(self, bounds: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return to_binary_array(bounds.view(np.uint8), offsets * self.record.itemsize)

    def passes(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sub-batches of blocks with their unpacked points, bounds and per-block offsets."""
        for start in range(0, len(batch), BLOCKS_PER_PASS):
            blocks = batch.slice(start, BLOCKS_PER_PASS)
            points = from_binary_array(blocks["points"], "<i4")[0].reshape(
                -1, self.settings.dimensions
            )
            bounds, offsets = from_binary_array(blocks["bounds"], self.record)
            yield blocks, points.astype(np.int64), bounds.copy(), offsets


def _filter_valid_vectors(vectors_df: DataFrame, settings: KMeans) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return typed_df.filter((size("embedding") == settings.dimensions) & is_finite)


def _quantize(vectors: np.ndarray, settings: KMeans) -> np.ndarray:
    if (
        np.abs(vectors).max(initial=0)
        > math.sqrt(2**60 / settings.dimensions) / settings.scale
    ):
        raise OverflowError(
            f"a component of {np.abs(vectors).max()} is too large for the scale {settings.scale}"
        )
    return np.floor(settings.scale * vectors).astype(np.int64)


def _init_centroids(valid_df: DataFrame, settings: KMeans) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256)
    sorted_df = valid_df.select(sort_key.alias("draw"), "embedding").orderBy(
        asc_nulls_last("draw"), "embedding"
    )
    return _quantize(
        np.array([row.embedding for row in sorted_df.head(settings.clusters)]), settings
    )


def _assign_clusters(
    blocks_df: DataFrame, layout: _BlockLayout, iteration: IterationState
) -> DataFrame:
    """Run one assignment step and return the updated blocks.

    The first block of each sub-batch stores sparse deltas of the cluster sizes and sums in ``cells``. One extra cell at
    the end holds the number of distances computed.
    """

    def assign_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for blocks, points, bounds, offsets in layout.passes(batch):
            prev_clusters = bounds["cluster"].copy()
            n_distances = reassign_clusters(points, bounds, iteration)
            reassigned = np.flatnonzero(
                (bounds["cluster"] != prev_clusters) | (iteration.number == 0)
            )
            contributions = np.column_stack(
                [np.ones_like(reassigned), points[reassigned]]
            )
            deltas = np.zeros(
                (len(iteration.centroids), contributions.shape[1]), np.int64
            )
            np.add.at(deltas, bounds["cluster"][reassigned], contributions)
            if iteration.number > 0:
                np.subtract.at(deltas, prev_clusters[reassigned], contributions)
            values = np.append(deltas, n_distances)
            cells = pa.StructArray.from_arrays(
                [np.flatnonzero(values), values[values != 0]], ["cell", "value"]
            )
            cell_offsets = np.append(0, np.full(len(blocks), len(cells)))
            yield [
                blocks["ids"],
                blocks["points"],
                layout.packed(bounds, offsets),
                to_list_array(cells, cell_offsets),
            ]

    schema = f"{_BLOCKS_SCHEMA}, cells array<struct<cell: long, value: long>>"
    return map_batches(
        blocks_df.select("ids", "points", "bounds"), assign_batch, schema
    )


def _sum_cluster_deltas(blocks_df: DataFrame, n_cells: int) -> np.ndarray:
    cell_sums = (
        blocks_df.select(inline("cells"))
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    values = np.zeros(n_cells, np.int64)
    values[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return values


def _unpack_assignments(
    blocks_df: DataFrame, layout: _BlockLayout, centroids: np.ndarray
) -> DataFrame:
    def unpack_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for blocks, points, bounds, _ in layout.passes(batch):
            clusters = bounds["cluster"].copy()
            yield [
                blocks["ids"].flatten(),
                clusters,
                squared_distances_to(points, centroids[clusters]),
            ]

    return map_batches(
        blocks_df.select("ids", "points", "bounds"), unpack_batch, _ASSIGNMENTS_SCHEMA
    )
