"""Tests for k-means with distance-bound pruning, compared with a brute-force reference implementation."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringfence.functions.constants import create_local_dataframe
from ringfence.llm.centroid_clusters import KMeans, cluster_embeddings
from ringfence.llm.ns_bounds import IterationState, bounds_dtype, reassign_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance string"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0, 4.0],
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [1.0, -math.inf, 1.0],
]


def table(spark, rows):
    return create_local_dataframe(
        spark, [(*row, "junk", "junk") for row in rows], SCHEMA
    ).coalesce(3)


def squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def reference_kmeans(rows, config):
    """Run brute-force k-means and return each valid row's (ID, cluster, squared distance) and the final centroids."""

    def is_valid(vector):
        return len(vector or []) == config.dimensions and all(
            x is not None and math.isfinite(x) for x in vector
        )

    def sampling_key(index):
        vec_id, vector = rows[index]
        return (
            "z"
            if vec_id is None
            else sha256(f"{config.seed}:{vec_id}".encode()).hexdigest()
        ), vector

    rows = [row for row in rows if is_valid(row[1])]
    points = np.array(
        [[math.floor(config.scale * x) for x in vector] for _, vector in rows]
    )
    centroids = points[sorted(range(len(rows)), key=sampling_key)[: config.clusters]]
    for _ in range(config.rounds):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = (
                points[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    distances = squared_distances(points, centroids)
    return [
        (row[0], row_distances.argmin(), row_distances.min())
        for row, row_distances in zip(rows, distances)
    ], centroids


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 10**6),
    st.integers(1, 9),
    st.integers(1, 9),
    st.sampled_from([2, 30, 10**8]),
)
def test_bounds_never_prune_nearest_centroid(seed, n_centroids, n_groups, spread):
    rng = np.random.default_rng(seed)
    n_groups = min(n_groups, n_centroids)
    points = rng.integers(-spread, spread, (80, 2))
    history = [rng.integers(-spread, spread, (n_centroids, 2))]
    bounds = np.zeros(len(points), bounds_dtype(n_groups, 12))
    for _ in range(12):
        reassign_clusters(points, bounds, IterationState.after(history, n_groups))
        assert np.array_equal(
            bounds["cluster"], squared_distances(points, history[-1]).argmin(axis=1)
        )
        max_shift = rng.choice([1, 1 + spread // 8])
        history.append(
            history[-1] + rng.integers(-max_shift, max_shift + 1, (n_centroids, 2))
        )


def test_oscillating_centroids_need_no_distance_recomputation():
    points = np.array([[0, 0], [2, 1], [100, 0], [99, 3]])
    initial_centroids = np.array([[0, 0], [100, 0]])
    history = [initial_centroids]
    bounds = np.zeros(4, bounds_dtype(2, 40))
    assert reassign_clusters(points, bounds, IterationState.after(history, 2)) > 0
    # The cumulative drift would exceed the distance between the centroids after a few iterations.
    for iteration in range(1, 40):
        history.append(initial_centroids + [0, 20 * (iteration % 2)])
        assert reassign_clusters(points, bounds, IterationState.after(history, 2)) == 0
    assert bounds["cluster"].tolist() == [0, 0, 1, 1]


@pytest.mark.parametrize(
    ("max_bounds", "saving"), [(64, 5), (3, 3)], ids=["per centroid", "per group"]
)
def test_clusters_match_reference_with_fewer_distance_computations(
    spark, max_bounds, saving
):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(9, 3))[rng.integers(9, size=900)]
        + rng.normal(size=(900, 3)) * 0.2
    ).tolist()
    rows = list(
        enumerate(
            [*vectors, *[vectors[0]] * 450, *INVALID_EMBEDDINGS, [-0.0, 0.0, -1e-9]]
        )
    )
    rows += [rows[5], (7, vectors[8]), (None, vectors[9]), (None, None)]
    config = KMeans(clusters=12, dimensions=3, rounds=6, seed=2, max_bounds=max_bounds)
    expected_members, expected_centroids = reference_kmeans(rows, config)

    result = cluster_embeddings(table(spark, rows), config)
    assert Counter(map(tuple, result.members.collect())) == Counter(expected_members)
    assert result.inertia == sum(distance for *_, distance in expected_members)
    for cluster, centroid, size, inertia in result.clusters.collect():
        distances = [
            distance
            for _, assigned_cluster, distance in expected_members
            if assigned_cluster == cluster
        ]
        assert (centroid, size, inertia) == (
            expected_centroids[cluster].tolist(),
            len(distances),
            sum(distances),
        )
    assert result.distances_computed[-1] < result.distances_computed[0] / saving


def test_duplicate_initial_centroids_leave_later_cluster_empty_and_unchanged(spark):
    result = cluster_embeddings(
        table(spark, [(1, [-0.5]), (2, [-0.5]), (None, [1.0])]), KMeans(5, 1, scale=3)
    )
    assert sorted(map(tuple, result.clusters.collect())) == [
        (0, [-2], 2, 0),
        (1, [-2], 0, 0),
        (2, [3], 1, 0),
    ]


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS], ids=["empty", "unusable"])
def test_returns_no_clusters_without_valid_vectors(spark, vectors):
    result = cluster_embeddings(table(spark, enumerate(vectors)), KMeans(4, 3))
    assert (
        result.members.isEmpty() and result.clusters.isEmpty() and result.inertia == 0
    )


def test_rejects_vectors_that_overflow_exact_distances(spark):
    with pytest.raises(OverflowError, match="too large"):
        cluster_embeddings(table(spark, [(1, [1e30])]), KMeans(1, 1))
