"""Tests for cover trees and embedding deduplication, compared with brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from ringfence.functions.constants import create_local_dataframe
from ringfence.llm.cover_tree import (
    TOLERANCE,
    build_cover_tree,
    cosine_to_distance,
    find_close_pairs,
)
from ringfence.llm.embedding_dedup import find_embedding_duplicates, find_similar_pairs
from ringfence.llm.vector_cells import BLOCK_CELLS, assign_to_tiles, split_into_cells
from tests.llm.corpus import (
    find_connected_components,
    min_non_null_id,
    force_key_salting,
)

SCHEMA = "vec_id long, embedding array<double>, label int, unit string, cell string"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0, 0.0],
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [1.0, -math.inf, 1.0],
]


def generate_unit_vectors(seed, size, dimensions, spread=0.2):
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(12, dimensions))
    points = centres[rng.integers(12, size=size)] + rng.normal(
        size=(size, dimensions)
    ) * spread * rng.random((size, 1))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def table(spark, rows):
    return create_local_dataframe(
        spark, [(*row, "junk", "junk") for row in rows], SCHEMA
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, order = build_cover_tree(generate_unit_vectors(1, 300, 3))
    assert sorted(order) == list(range(300))
    for node in np.flatnonzero(tree.size > 1):
        children = tree.one_level_down(np.array([node]))
        start = tree.start[node]
        max_child_radius = 2.0 ** (math.ceil(math.log2(tree.radius[node])) - 1)
        centres = tree.points[tree.start[children]]
        assert (
            tree.start[children[0]] == start
            and tree.size[children].sum() == tree.size[node]
        )
        assert (
            cosine_to_distance(
                tree.points[start : start + tree.size[node]] @ centres[0]
            ).max()
            <= tree.radius[node] + TOLERANCE
        )
        assert (
            tree.radius[children].max()
            <= max_child_radius
            < cosine_to_distance(centres @ centres.T)[
                np.triu_indices(len(centres), 1)
            ].min()
        )


@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.93, 0.999])
def test_find_close_pairs_matches_brute_force(dimensions, min_cosine):
    left, right, singleton = (
        build_cover_tree(generate_unit_vectors(size, size, dimensions, 0.6))[0]
        for size in (200, 150, 1)
    )
    for tree_a, tree_b in (
        (left, right),
        (left, left),
        (singleton, right),
        (left, singleton),
    ):
        assert np.array_equal(
            find_close_pairs(tree_a, tree_b, min_cosine),
            tree_a.points @ tree_b.points.T >= min_cosine,
        )


@pytest.mark.parametrize("cell_size", [2048, 20], ids=["plain", "crowded"])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, cell_size):
    if cell_size < 2048:
        force_key_salting(monkeypatch)
    vectors = [
        (vector.tolist(), int(i % 5 == 0))
        for i, vector in enumerate(3 * generate_unit_vectors(2, 250, 3))
    ]
    vectors += [vectors[3]] * 30 + [
        ([1e200, 2e200, 0.0], 7),
        ([1e-200, 2e-200, -0.0], 7),
        ([1.0, 2.0], 7),
    ]
    vectors += [(vector, 0) for vector in INVALID_EMBEDDINGS * 2] + [
        (vectors[3][0], None)
    ] * 2
    rows = [(i, *row) for i, row in enumerate(vectors)]
    rows += [rows[9], (None, *vectors[11]), (None, None, None)]

    def is_similar(row_a, row_b):
        (_, x, label_a), (_, y, label_b) = row_a, row_b
        if (
            label_a is None
            or label_a != label_b
            or x in INVALID_EMBEDDINGS
            or y in INVALID_EMBEDDINGS
            or len(x) != len(y)
        ):
            return False
        return np.divide(x, math.hypot(*x)) @ np.divide(y, math.hypot(*y)) >= 0.93

    edges = [
        (a, b)
        for a, row_a in enumerate(rows)
        for b, row_b in enumerate(rows[:a])
        if is_similar(row_a, row_b)
    ]
    degrees = Counter(vertex for edge in edges for vertex in edge)
    expected = []
    for i, component in enumerate(find_connected_components(len(rows), edges)):
        component_id = min_non_null_id(rows[member][0] for member in component)
        expected.append(
            (rows[i][0], degrees[i], component_id, rows[i][0] == component_id)
        )
    assert Counter(
        map(
            tuple,
            find_embedding_duplicates(table(spark, rows), 0.93, cell_size).collect(),
        )
    ) == Counter(expected)


def test_similar_pairs_use_representative_ids(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [2.0, 0.0], 0),
        (3, [1.0, 0.3], 0),
        (4, [1.0, 0.7], 0),
        (5, [1.0, 0.0], 1),
    ]
    pairs, members = find_similar_pairs(table(spark, rows))
    assert sorted(map(tuple, pairs.collect())) == [(1, 3), (3, 4)]
    assert dict(members.collect()) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}


def test_splits_large_group_and_prunes_distant_cell_pairs(spark):
    points = [
        (i, 0, vector.tolist())
        for i, vector in enumerate(generate_unit_vectors(3, 600, 3))
    ]
    assignments, pairs = split_into_cells(
        create_local_dataframe(
            spark, points, "node long, cell long, unit array<double>"
        ),
        0.1,
        60,
    )
    cell_sizes = Counter(row.cell for row in assignments.collect())
    assert cell_sizes.total() == 600 and max(cell_sizes.values()) <= 60
    assert len(cell_sizes) <= pairs.count() < len(cell_sizes) ** 2 / 4


def test_tiles_cover_each_pair_once_and_replicate_cells_once_per_block(spark):
    n_cells = 10 * BLOCK_CELLS
    pairs = [(0, a, b) for b in range(n_cells) for a in range(b + 1)] + [(1, -1, -1)]
    assignments = assign_to_tiles(
        create_local_dataframe(spark, pairs, "group long, a long, b long")
    ).collect()
    tile_cells = {(row.tile, row.cell) for row in assignments}
    assert sorted((row.cell, b) for row in assignments for b in row.partners) == sorted(
        pair[1:] for pair in pairs
    )
    assert all((row.tile, b) in tile_cells for row in assignments for b in row.partners)
    assert (
        max(Counter(row.cell for row in assignments).values()) <= n_cells / BLOCK_CELLS
    )
    assert max(Counter(row.tile for row in assignments).values()) <= 4 * BLOCK_CELLS


def test_empty_input_returns_empty_results(spark):
    assert find_embedding_duplicates(table(spark, [])).isEmpty()
    assert all(result.isEmpty() for result in find_similar_pairs(table(spark, [])))
