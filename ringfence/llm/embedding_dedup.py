"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Vectors with the same direction are deduplicated into one point. Each label's points are partitioned into cells of
bounded size (:mod:`ringfence.llm.vector_cells`), so even a label covering a third of the table causes no skew. Each
cell's cover tree is built once. A task receives a tile of a few cells and traverses the trees of each unpruned pair.

No pair is missed. Pruning efficiency depends on the data: no exact index helps when vectors are uniformly distributed
over many dimensions. The work per label is then quadratic in its size, although it stays balanced across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from ringfence.functions.matrices import to_matrix
from ringfence.llm.classes import skew_safe_lookup_join, with_component_id
from ringfence.llm.cover_tree import (
    CoverTree,
    build_cover_tree,
    cosine_to_distance,
    find_close_pairs,
)
from ringfence.llm.frames import Columns, bind_once, map_groups
from ringfence.llm.vector_cells import assign_to_tiles, split_into_cells
from ringfence.scratch import materialize_and_clean_shuffles

CELL_SIZE = 2048
# Arrays in a serialized cell: the cover tree's fields, plus the node id and row count of each point.
CELL_ARRAY_DTYPES = {
    "points": "<f8",
    "start": "<i8",
    "size": "<i8",
    "radius": "<f8",
    "first_child": "<i8",
    "node": "<i8",
    "copies": "<i8",
}


def find_embedding_duplicates(
    vectors: DataFrame, min_cosine: float = 0.93, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether the row has that id).

    Two rows are linked if they share a non-null ``label`` and the double-precision cosine similarity of their
    ``embedding`` is at least ``min_cosine``. Vectors that are null, empty or zero, or contain a null, NaN or infinity,
    are never linked, nor are vectors of different dimensions. Duplicate rows link to each other. Null ids sort last.
    Other columns are ignored, empty input gives an empty result, and ``cell_size`` does not affect the result.
    """

    def summarize_links(tile: pa.RecordBatch) -> Iterator[Columns]:
        for left, right, adjacency in _compare_cell_pairs(tile, min_cosine):
            left_roots, right_roots = _find_component_roots(adjacency)
            yield _get_linked_points(
                left, adjacency, right["copies"], left["node"][left_roots]
            )
            if left is not right:
                yield _get_linked_points(
                    right, adjacency.T, left["copies"], left["node"][right_roots]
                )

    row_digests, points, tiles = _index(vectors, min_cosine, cell_size)
    links = materialize_and_clean_shuffles(
        map_groups(tiles, ["tile"], summarize_links, "node long, near long, root long")
    )
    link_counts = links.groupBy("node").agg((F.sum("near") - 1).alias("n_links"))
    nodes = points.select("node", "first_id", "digest").join(link_counts, "node")
    components = with_component_id(
        nodes, links.select(col("node").alias("a"), col("root").alias("b"))
    )

    component_id = coalesce("component_id", "vec_id").cast("long")
    return skew_safe_lookup_join(
        row_digests, components, "digest", "vec_id", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    vectors: DataFrame, min_cosine: float = 0.93, cell_size: int = CELL_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Find the links defined by :func:`find_embedding_duplicates`, with exact duplicates collapsed.

    Returns the linked pairs ``a`` < ``b`` of representatives, and each valid ``vec_id`` with its ``representative``,
    the smallest id with the same label and direction. Both are empty if there are no valid vectors.
    """

    def list_pairs(tile: pa.RecordBatch) -> Iterator[Columns]:
        for left, right, adjacency in _compare_cell_pairs(tile, min_cosine):
            left_indices, right_indices = np.nonzero(
                np.triu(adjacency, 1) if left is right else adjacency
            )
            yield [left["node"][left_indices], right["node"][right_indices]]

    row_digests, points, tiles = _index(vectors, min_cosine, cell_size)
    pairs = map_groups(tiles, ["tile"], list_pairs, "one long, other long")
    for side in ("one", "other"):
        pairs = pairs.join(
            points.select("node", "first_id").toDF(side, f"{side}_id"), side
        )
    representatives = points.select("digest", col("first_id").alias("representative"))
    return (
        pairs.select(
            least("one_id", "other_id").alias("a"),
            greatest("one_id", "other_id").alias("b"),
        ),
        skew_safe_lookup_join(row_digests, representatives, "digest", "vec_id").drop(
            "digest"
        ),
    )


def _index(
    vectors: DataFrame, min_cosine: float, cell_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``digest``, one point per digest, and each tile's serialized cells with their ``partners``."""
    if not -1 <= min_cosine < 1 or cell_size < 1:
        raise ValueError(
            "min_cosine must be at least -1 and below 1, and cell_size positive"
        )
    normalized = vectors.select(
        "vec_id",
        "label",
        _l2_normalize(col("embedding").cast("array<double>")).alias("unit"),
    )
    digest = struct(
        *(xxhash64(lit(half), "label", "unit").alias(half) for half in ("high", "low"))
    )
    hashed = materialize_and_clean_shuffles(
        normalized.withColumn(
            "digest", when(isnotnull("label") & isnotnull("unit"), digest)
        )
    )

    points = (
        hashed.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("unit").alias("unit"),
            first(xxhash64("label", size("unit"))).alias("cell"),
        )
    )
    points = materialize_and_clean_shuffles(
        points.withColumn("node", monotonically_increasing_id())
    )
    cell_points, cell_pairs = split_into_cells(
        points.drop("digest", "first_id"),
        float(cosine_to_distance(min_cosine)),
        cell_size,
    )

    schema = ", ".join(["cell long", *(f"{name} binary" for name in CELL_ARRAY_DTYPES)])
    cells = map_groups(cell_points, ["cell"], _serialize_cell, schema)
    return (
        hashed.select("vec_id", "digest"),
        points,
        assign_to_tiles(cell_pairs).join(cells.hint("merge"), "cell"),
    )


def _l2_normalize(vector: Column) -> Column:
    """Scale ``vector`` to unit length, or return null if it cannot be normalized.

    The vector is first divided by its maximum absolute value so that squaring cannot overflow.
    """

    def divide(values: Column, divisor: Column) -> Column:
        return bind_once(divisor, lambda bound: transform(values, lambda x: x / bound))

    def l2_norm(values: Column) -> Column:
        return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))

    def normalize(max_abs: Column) -> Column:
        is_valid = (max_abs > 0) & (max_abs < np.inf)
        return when(
            is_valid,
            bind_once(
                divide(vector, max_abs), lambda scaled: divide(scaled, l2_norm(scaled))
            ),
        )

    return bind_once(
        array_max(transform(vector, lambda x: coalesce(F.abs(x), lit(np.inf)))),
        normalize,
    )


def _serialize_cell(cell: pa.RecordBatch) -> Iterator[Columns]:
    tree, order = build_cover_tree(to_matrix(cell["unit"]))
    arrays = tree._asdict() | {
        name: cell[name].to_numpy()[order] for name in ("node", "copies")
    }
    yield [
        cell["cell"][:1],
        *(
            [arrays[name].astype(dtype).tobytes()]
            for name, dtype in CELL_ARRAY_DTYPES.items()
        ),
    ]


def _deserialize_cell(
    tile: pa.RecordBatch, row: int
) -> tuple[dict[str, np.ndarray], CoverTree]:
    arrays = {
        name: np.frombuffer(tile[name][row].as_py(), dtype)
        for name, dtype in CELL_ARRAY_DTYPES.items()
    }
    arrays["points"] = arrays["points"].reshape(len(arrays["node"]), -1)
    return arrays, CoverTree(*(arrays[name] for name in CoverTree._fields))


def _compare_cell_pairs(
    tile: pa.RecordBatch, min_cosine: float
) -> Iterator[tuple[dict, dict, np.ndarray]]:
    """Yield both cells' arrays and the adjacency matrix of their points for each cell pair.

    When a cell is paired with itself, both sides are the same object.
    """
    cells = {
        cell: _deserialize_cell(tile, row)
        for row, cell in enumerate(tile["cell"].to_pylist())
    }
    for (left, left_tree), partners in zip(
        cells.values(), tile["partners"].to_pylist()
    ):
        for right, right_tree in map(cells.get, partners):
            adjacency = find_close_pairs(left_tree, right_tree, min_cosine)
            if left is right:
                adjacency = adjacency | adjacency.T | np.eye(len(adjacency), dtype=bool)
            yield left, right, adjacency


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of ``adjacency`` with the lowest row index in its component, or -1 if unlinked."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots


def _get_linked_points(
    cell: dict, adjacency: np.ndarray, other_row_counts: np.ndarray, roots: np.ndarray
) -> Columns:
    """Return the node id, neighboring row count (``near``) and component root of each linked point in ``cell``."""
    has_link = adjacency.any(axis=1)
    return [
        cell["node"][has_link],
        np.einsum("ij,j->i", adjacency[has_link], other_row_counts),
        roots[has_link],
    ]
