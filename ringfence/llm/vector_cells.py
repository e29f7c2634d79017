"""Partition groups of unit vectors into nested balls (cells) of bounded size and find candidate cell pairs.

This implements the upper levels of a dual-tree traversal as joins. Each level splits oversized cells around centres
sampled from their points, expands each cell pair into its child pairs, and prunes pairs whose centre distance exceeds
the sum of both covering radii and the search radius. The remaining pairs are assigned to tiles, so a cell is shuffled
once per block of partner cells rather than once per partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from ringfence.functions.matrices import find_nearest_centroid, to_matrix
from ringfence.llm.classes import skew_safe_lookup_join
from ringfence.llm.cover_tree import TOLERANCE
from ringfence.llm.frames import Columns, map_groups
from ringfence.operators.ranking import top_per_group
from ringfence.scratch import materialize_and_clean_shuffles

MAX_CHILDREN = 16
BLOCK_CELLS = 8
SPHERE_DIAMETER = 2.0


def split_into_cells(
    points: DataFrame, search_radius: float, max_cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split each ``cell`` of distinct ``unit`` vectors, keyed by ``node``, until none exceeds ``max_cell_size``.

    Returns the points with their final cells, and the cell pairs ``a``, ``b`` in each ``group`` that may contain points
    within ``search_radius`` of each other. Each pair appears once, and every cell is paired with itself.
    """
    points = points.withColumns(
        {"parent": col("cell"), "distance": lit(SPHERE_DIAMETER)}
    )
    cells = materialize_and_clean_shuffles(_summarise_cells(points))
    pairs = cells.select(*(col("cell").alias(name) for name in ("group", "a", "b")))
    while not (
        oversized_cells := cells.filter(col("size") > max_cell_size).select(
            "cell", "size"
        )
    ).isEmpty():
        points = materialize_and_clean_shuffles(
            _split(points, oversized_cells, max_cell_size)
        )
        cells = materialize_and_clean_shuffles(_summarise_cells(points))
        pairs = materialize_and_clean_shuffles(
            _child_pairs(pairs, cells, search_radius)
        )
    return points.drop("parent", "distance"), pairs


def assign_to_tiles(pairs: DataFrame) -> DataFrame:
    """Return one row per ``tile`` and ``cell``, with the ``partners`` to compare that cell against in the tile.

    Each group's cells are hashed into blocks of about ``BLOCK_CELLS``. A tile covers the ``pairs`` between two blocks.
    Each pair is listed once, under its cell ``a``.
    """
    a, b = col("a"), col("b")
    block_counts = (
        pairs.filter(a == b)
        .groupBy("group")
        .agg(ceil(count("*") / BLOCK_CELLS).alias("n_blocks"))
    )
    block_ids = [pmod(xxhash64(side), "n_blocks") for side in (a, b)]
    tile = xxhash64("group", least(*block_ids), greatest(*block_ids)).alias("tile")
    cell = explode(array_distinct(array(a, b))).alias("cell")
    tile_cells = skew_safe_lookup_join(pairs, block_counts, "group", "a").select(
        tile, cell, a, b
    )
    return tile_cells.groupBy("tile", "cell").agg(
        collect_list(when(col("cell") == a, b)).alias("partners")
    )


def _summarise_cells(points: DataFrame) -> DataFrame:
    return points.groupBy("cell", "parent").agg(
        count("*").alias("size"),
        min_by("unit", "distance").alias("centre"),
        F.max("distance").alias("radius"),
    )


def _split(
    points: DataFrame, oversized_cells: DataFrame, max_cell_size: int
) -> DataFrame:
    """Assign each point in ``oversized_cells`` to the nearest child centre. Any other cell is its own only child."""
    with_size = skew_safe_lookup_join(
        points.withColumn("parent", col("cell")),
        oversized_cells,
        "cell",
        "node",
        "left",
    )
    to_reassign = with_size.filter(isnotnull("size"))
    n_partitions = ceil(col("size") / max_cell_size)
    sampled = top_per_group(
        to_reassign, ["cell"], [xxhash64("cell", "node")], MAX_CHILDREN, "rank"
    )
    centres = sampled.filter(col("rank") <= 2 * n_partitions)

    # Hash-partition each oversized cell and replicate its centres to every partition.
    members = to_reassign.withColumns(
        {"rank": lit(0), "part": pmod(xxhash64("node"), n_partitions)}
    )
    partitioned = members.unionByName(
        centres.withColumn("part", explode(sequence(lit(0), n_partitions - 1)))
    )
    passthrough_schema = points.drop("cell", "distance").schema

    def assign_to_centres(batch: pa.RecordBatch) -> Iterator[Columns]:
        is_centre = batch["rank"].to_numpy() > 0
        member_rows = batch.filter(~is_centre)
        centre_rows = batch.filter(is_centre).sort_by("rank")
        if len(member_rows):
            nearest, distance = find_nearest_centroid(
                to_matrix(member_rows["unit"]), to_matrix(centre_rows["unit"])
            )
            # Assign each centre to itself, even if rounding puts another at distance 0, so every split makes progress.
            member_indices, centre_indices = np.nonzero(
                member_rows["node"].to_numpy()[:, None]
                == centre_rows["node"].to_numpy()
            )
            nearest[member_indices] = centre_indices
            yield [
                *member_rows.select(passthrough_schema.names).columns,
                nearest,
                distance,
            ]

    reassigned = map_groups(
        partitioned,
        ["cell", "part"],
        assign_to_centres,
        f"{passthrough_schema.toNullable().toDDL()}, child int, distance double",
    )
    reassigned = reassigned.withColumn("cell", xxhash64("parent", "child")).drop(
        "child"
    )
    return reassigned.unionByName(with_size.filter(isnull("size")).drop("size"))


def _child_pairs(pairs: DataFrame, cells: DataFrame, search_radius: float) -> DataFrame:
    children = cells.select("parent", struct("cell", "centre", "radius"))
    pairs = pairs.join(children.toDF("a", "a_child"), "a").join(
        children.toDF("b", "b_child"), "b"
    )
    left, right = col("a_child"), col("b_child")
    squared_diffs = zip_with(
        left["centre"], right["centre"], lambda x, y: (x - y) * (x - y)
    )
    centre_distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    is_canonical_pair = (col("a") != col("b")) | (left["cell"] <= right["cell"])
    candidates = pairs.filter(
        is_canonical_pair
        & (
            centre_distance
            <= left["radius"] + right["radius"] + (search_radius + TOLERANCE)
        )
    )
    return candidates.select("group", left["cell"].alias("a"), right["cell"].alias("b"))
