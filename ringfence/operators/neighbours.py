"""Nearest-neighbour search between two tables of embeddings that may both be large.

The space is partitioned by two levels of k-d trees. A tree built on a bounded sample of the candidates defines
task-sized cells, and each task builds a tree on all candidates in its cell, with a few dozen per leaf. A query first
searches its own cell to get an upper bound on the distance to its k-th neighbour, then searches the cells and leaves
within ``reach`` times that distance.

A ``reach`` of 1 gives exact results. Neighbours rarely lie directly across a cell boundary, so 0.5 still gives a recall
of about 95% or more while searching a small fraction of the cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from ringfence.functions.constants import create_local_dataframe
from ringfence.functions.kd_tree import KdTree, find_nearest_neighbours
from ringfence.functions.matrices import to_matrix
from ringfence.operators.ranking import top_per_group
from ringfence.operators.vectors import MatrixStep, apply_step
from ringfence.scratch import materialize

REACH = 0.5
MAX_SAMPLE = 500_000
SAMPLE_PER_CELL = 8
BLOCK_ROWS = 50_000
_TILE = ("cell", "probe_block", "case_block")
_MATCHES = "session_key string, neighbour_key string, distance double"


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int = 5, reach: float = REACH
) -> DataFrame:
    """Find ``count`` neighbours per query, with their exact ``distance`` and ``neighbour_rank``.

    Both inputs must have a unique ``session_key`` and an ``embedding``. Self-matches are excluded.
    """
    # Keep only ``count`` candidates per distinct embedding, plus one in case the query itself is among them.
    candidates = top_per_group(
        candidates.select("session_key", "embedding"),
        ["embedding"],
        ["session_key"],
        count + 1,
        "copy",
    )
    candidates = materialize(candidates.drop("copy"))
    n_candidates = candidates.count()
    if n_candidates == 0:
        return _top_k_matches(
            create_local_dataframe(queries.sparkSession, [], _MATCHES), count
        )

    tree = _build_partition_tree(candidates, n_candidates)
    candidates = materialize(_with_cell(candidates, tree))
    queries = materialize(_with_cell(queries.select("session_key", "embedding"), tree))
    local_matches = materialize(
        _top_k_matches(
            _search(
                queries.withColumn("radius", lit(math.inf)), candidates, count, reach
            ),
            count,
        )
    )

    kth_distances = local_matches.filter(col("neighbour_rank") == count).select(
        "session_key", "distance"
    )
    radius = coalesce("distance", lit(math.inf))
    with_radius = queries.join(kth_distances, "session_key", "left").select(
        *queries.columns, radius.alias("radius")
    )
    probes = materialize(
        with_radius.mapInArrow(
            partial(_probe_neighbour_cells, tree, reach), with_radius.schema
        )
    )
    return _top_k_matches(
        local_matches.drop("neighbour_rank").union(
            _search(probes, candidates, count, reach)
        ),
        count,
    )


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_per_group(
        matches, ["session_key"], ["distance", "neighbour_key"], count, "neighbour_rank"
    )


def _build_partition_tree(candidates: DataFrame, n_candidates: int) -> KdTree:
    """Build a k-d tree with about ``BLOCK_ROWS / 2`` candidates per cell.

    The sample only determines the splits; every candidate still maps to a cell.
    """
    n_buckets = min(
        math.ceil(2 * n_candidates / BLOCK_ROWS) * SAMPLE_PER_CELL, MAX_SAMPLE
    )
    key_hash = xxhash64("session_key")
    sample = candidates.groupBy(pmod(key_hash, lit(n_buckets))).agg(
        min_by("embedding", key_hash).alias("drawn")
    )
    return KdTree(
        np.unique(to_matrix(sample.select("drawn").toArrow()["drawn"]), axis=0),
        SAMPLE_PER_CELL,
    )


def _with_cell(rows: DataFrame, tree: KdTree) -> DataFrame:
    step = MatrixStep(
        lambda points: [points, tree.locate(points)],
        "embedding array<double>, cell bigint",
    )
    return apply_step(rows, ["embedding"], step)


def _probe_neighbour_cells(
    tree: KdTree, reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and cell within ``reach`` times its radius, excluding the query's own cell."""
    for batch in batches:
        query_cells = batch["cell"].to_numpy()
        for cell, indices in tree.cells_within(
            to_matrix(batch["embedding"]), reach * batch["radius"].to_numpy()
        ):
            probes = batch.take(indices[query_cells[indices] != cell])
            yield probes.set_column(
                batch.schema.get_field_index("cell"),
                "cell",
                pa.repeat(cell, len(probes)),
            )


def _search(
    probes: DataFrame, candidates: DataFrame, count: int, reach: float
) -> DataFrame:
    """Match probes against the candidates in the same cell. Large cells are tiled into blocks of bounded size."""
    cell_rows = probes.select("cell", lit(True).alias("is_probe")).union(
        candidates.select("cell", lit(False))
    )
    block_counts = cell_rows.groupBy("cell").agg(
        ceil(count_if("is_probe") / BLOCK_ROWS).alias("probe_blocks"),
        ceil(count_if(~col("is_probe")) / BLOCK_ROWS).alias("case_blocks"),
    )
    # Safe to broadcast: there is at most one row per cell, and there are fewer cells than sampled candidates.
    block_counts = broadcast(
        block_counts.filter((col("probe_blocks") > 0) & (col("case_blocks") > 0))
    )

    def group_by_tile(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        # Both sides share lineage with block_counts, so re-alias the columns to avoid ambiguity in the cogroup.
        return (
            rows.join(block_counts, "cell")
            .withColumn(
                f"{side}_block", pmod(xxhash64("session_key"), f"{side}_blocks")
            )
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
            )
            .select(
                *(
                    col(name).alias(name)
                    for name in (*_TILE, *rows.drop("cell").columns)
                )
            )
            .groupBy(*_TILE)
        )

    def match_tile(probe_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_neighbours(probe_rows, candidate_rows, count + 1, reach)

    matches = (
        group_by_tile(probes, "probe", "case")
        .cogroup(group_by_tile(candidates, "case", "probe"))
        .applyInArrow(match_tile, _MATCHES)
    )
    return matches.filter(col("session_key") != col("neighbour_key"))


def _search_neighbours(
    probes: pa.Table, candidates: pa.Table, count: int, reach: float
) -> pa.Table:
    probe_indices = candidate_indices = np.empty(0, np.int64)
    distances = np.empty(0)
    if len(probes) and len(candidates):
        candidates = candidates.sort_by("session_key")
        probe_points = to_matrix(probes["embedding"])
        candidate_points = to_matrix(candidates["embedding"])
        knn_indices, knn_distances = find_nearest_neighbours(
            probe_points, candidate_points, count, probes["radius"].to_numpy(), reach
        )
        probe_indices, ranks = np.nonzero(np.isfinite(knn_distances))
        candidate_indices = knn_indices[probe_indices, ranks]
        distances = knn_distances[probe_indices, ranks]
    probe_keys = probes["session_key"].take(probe_indices)
    neighbour_keys = candidates["session_key"].take(candidate_indices)
    return pa.table(
        {
            "session_key": probe_keys,
            "neighbour_key": neighbour_keys,
            "distance": distances,
        }
    )
