"""A balanced k-d tree aligned with the data's principal axes, with support for batched queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAF_POINTS = 48


class KdTree:
    """A k-d tree that splits ``points`` at the median until each leaf holds at most ``leaf_size`` points.

    The root is node 1 and node ``n`` has children ``2n`` and ``2n + 1``. Cells are identified by leaf node ID.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self._origin = points.mean(axis=0)
        self._basis = np.linalg.eigh(
            (points - self._origin).T @ (points - self._origin)
        )[1]
        self._depth = ((len(points) - 1) // leaf_size).bit_length()
        self._axes, self._cuts = np.zeros(1 << self._depth, np.int64), np.zeros(
            1 << self._depth
        )

        stack = [(1, self._rotate(points))]
        while stack:
            node, node_points = stack.pop()
            if node < len(self._cuts) and len(node_points):
                axis = self._axes[node] = node_points.var(axis=0).argmax()
                self._cuts[node] = np.median(node_points[:, axis])
                right_mask = node_points[:, axis] > self._cuts[node]
                stack += (2 * node, node_points[~right_mask]), (
                    2 * node + 1,
                    node_points[right_mask],
                )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point."""
        rotated = self._rotate(points)
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                rotated[np.arange(len(points)), self._axes[nodes]] > self._cuts[nodes]
            )
        return nodes

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf within the search radius of any of ``points``, with the indices of those points."""
        rotated = self._rotate(points)
        # Each entry holds a node, the indices of the points in range, and their per-axis distances to its bounds.
        stack = [(1, np.arange(len(points)), np.zeros_like(rotated))]
        while stack:
            node, rows, axis_distances = stack.pop()
            if node >= len(self._cuts):
                yield node, rows
                continue
            axis = self._axes[node]
            split_offset = rotated[rows, axis] - self._cuts[node]
            for child, signed_distance in (
                (2 * node, split_offset),
                (2 * node + 1, -split_offset),
            ):
                child_distances = axis_distances.copy()
                child_distances[:, axis] = np.maximum(
                    axis_distances[:, axis], signed_distance
                )
                in_range = np.linalg.norm(child_distances, axis=1) <= radii[rows]
                if in_range.any():
                    stack.append((child, rows[in_range], child_distances[in_range]))

    def _rotate(self, points: np.ndarray) -> np.ndarray:
        # Unlike a BLAS matmul, einsum gives a point identical coordinates regardless of the rest of the batch.
        return np.einsum(
            "ri,io->ro", np.ascontiguousarray(points) - self._origin, self._basis
        )


def find_nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, count: int, radii: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of ``count`` approximate nearest neighbours in ``points`` for each query.

    Each query searches its own leaf, then the leaves within ``reach`` times the smaller of its radius and its
    current k-th neighbour distance. Missing neighbours have infinite distance.
    """
    tree = KdTree(points, LEAF_POINTS)
    point_leaves, query_leaves = tree.locate(points), tree.locate(queries)
    order = np.argsort(point_leaves, kind="stable")
    point_leaves = point_leaves[order]
    nearest = np.zeros((len(queries), count), np.int64)
    distances = np.full((len(queries), count), np.inf)

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        members = order[slice(*np.searchsorted(point_leaves, [leaf, leaf + 1]))]
        candidate_distances = np.hstack(
            [distances[rows], pair_distances(queries[rows], points[members])]
        )
        top_k = np.argpartition(candidate_distances, count - 1, axis=1)[:, :count]
        nearest[rows] = np.take_along_axis(
            np.hstack([nearest[rows], np.tile(members, (len(rows), 1))]), top_k, axis=1
        )
        distances[rows] = np.take_along_axis(candidate_distances, top_k, axis=1)

    for leaf in np.unique(query_leaves):
        search_leaf(leaf, np.flatnonzero(query_leaves == leaf))
    for leaf, rows in tree.cells_within(
        queries, reach * np.minimum(radii, distances.max(axis=1))
    ):
        search_leaf(leaf, rows[query_leaves[rows] != leaf])
    return nearest, distances


def pair_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between ``queries`` and a small set of ``points``."""
    return np.sqrt(
        sum(
            np.square(q_coords[:, None] - p_coords)
            for q_coords, p_coords in zip(queries.T, points.T)
        )
    )
