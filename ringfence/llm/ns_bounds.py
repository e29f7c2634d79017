"""The k-means assignment step for a block of integer vectors, using ns-bounds (Newling and Fleuret 2016).

Each vector stores an upper bound on the distance to its assigned centroid and a lower bound per group of the other
centroids. Each bound records the iteration at which it was last exact, and is loosened by the centroids' net
displacement since then. A centroid that returns to an earlier position therefore adds no slack, whereas its cumulative
drift would keep growing.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class IterationState(NamedTuple):
    """The centroids and displacement history that a task needs at iteration ``number``.

    ``displacement[t, j]`` is the distance from centroid ``j`` at iteration ``t`` to its current position. Group ``g``
    holds the centroids ``groups[g]:groups[g + 1]``, and ``group_displacement`` is the maximum displacement per group.
    """

    number: int
    centroids: np.ndarray
    groups: np.ndarray
    displacement: np.ndarray
    group_displacement: np.ndarray

    @classmethod
    def after(cls, history: Sequence[np.ndarray], n_groups: int) -> IterationState:
        """Build the state for assigning vectors to the latest centroids in ``history``."""
        centroids = history[-1]
        group_offsets = np.arange(n_groups + 1) * len(centroids) // n_groups
        displacement = np.array(
            [np.linalg.norm(centroids - previous, axis=1) for previous in history]
        )
        return cls(
            len(history) - 1,
            centroids,
            group_offsets,
            displacement,
            np.maximum.reduceat(displacement, group_offsets[:-1], 1),
        )


def bounds_dtype(n_groups: int, n_steps: int) -> np.dtype:
    """Return the structured dtype for a vector's ``cluster``, its bounds, and the iteration each bound was set at."""
    step_dtype = np.min_scalar_type(n_steps)
    assignment_fields = [
        ("cluster", "<i4"),
        ("upper", "<f8"),
        ("upper_step", step_dtype),
    ]
    return np.dtype(
        [
            *assignment_fields,
            ("lower", "<f4", (n_groups,)),
            ("lower_step", step_dtype, (n_groups,)),
        ]
    )


def squared_distances_to(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the exact squared distance from each point to the centroid in the same row."""
    differences = points - centroids
    return np.einsum("ij,ij->i", differences, differences)


def reassign_clusters(
    points: np.ndarray, bounds: np.ndarray, state: IterationState
) -> int:
    """Assign each of the 64-bit ``points`` to its nearest centroid, updating ``bounds`` in place.

    Ties go to the lowest centroid index. All-zero bounds force a full scan. Returns the number of distances computed.
    """
    group_ids = np.arange(len(state.groups) - 1)
    lower = bounds["lower"] - state.group_displacement[bounds["lower_step"], group_ids]
    upper = (
        bounds["upper"] + state.displacement[bounds["upper_step"], bounds["cluster"]]
    )
    rescan_rows = np.flatnonzero(lower.min(axis=1) <= upper)
    rescan_bounds = bounds[rescan_rows]
    n_distances = _rescan_groups(
        points[rescan_rows], rescan_bounds, lower[rescan_rows], state
    )
    bounds[rescan_rows] = rescan_bounds
    return n_distances


def _rescan_groups(
    points: np.ndarray, bounds: np.ndarray, lower: np.ndarray, state: IterationState
) -> int:
    """Tighten the upper bounds to exact distances, then scan each group not pruned by its loosened ``lower`` bound."""

    def update_lower_bounds(
        rows: np.ndarray, groups: np.ndarray | int, distances: np.ndarray
    ) -> None:
        # Rounding down in float32 leaves a margin larger than the accumulated float64 rounding error.
        lower[rows, groups] = bounds["lower"][rows, groups] = np.nextafter(
            distances.astype(np.float32), -np.inf
        )
        bounds["lower_step"][rows, groups] = state.number

    clusters = bounds["cluster"]
    sq_norms = np.einsum("ij,ij->i", points, points)
    best_sq_dist = squared_distances_to(points, state.centroids[clusters])
    n_distances = len(points)
    for group, (start, stop) in enumerate(zip(state.groups, state.groups[1:])):
        rows = np.flatnonzero(lower[:, group] <= np.sqrt(best_sq_dist))
        group_centroids = state.centroids[start:stop]
        sq_dists = (
            sq_norms[rows, None]
            - 2 * (points[rows] @ group_centroids.T)
            + np.square(group_centroids).sum(axis=1)
        )
        n_distances += sq_dists.size

        nearest = start + sq_dists.argmin(axis=1)
        min_sq_dist = sq_dists.min(axis=1)
        should_reassign = (min_sq_dist < best_sq_dist[rows]) | (
            (min_sq_dist == best_sq_dist[rows]) & (nearest < clusters[rows])
        )
        reassigned = rows[should_reassign]
        previous_group = (
            np.searchsorted(state.groups, clusters[reassigned], "right") - 1
        )
        previous_distance = np.sqrt(best_sq_dist[reassigned])
        clusters[reassigned], best_sq_dist[reassigned] = (
            nearest[should_reassign],
            min_sq_dist[should_reassign],
        )

        is_assigned = clusters[rows, None] == np.arange(start, stop)
        update_lower_bounds(
            rows, group, np.sqrt(np.where(is_assigned, np.inf, sq_dists).min(axis=1))
        )
        update_lower_bounds(
            reassigned,
            previous_group,
            np.minimum(lower[reassigned, previous_group], previous_distance),
        )
    bounds["upper"], bounds["upper_step"] = np.sqrt(best_sq_dist), state.number
    return n_distances
