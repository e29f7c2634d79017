"""Cover trees over unit vectors (Beygelzimer et al. 2006), with a dual-tree traversal to find all close pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ringfence.llm.arrays import group_indices_by_value, concat_ranges

# Distances derived from cosines have a floating-point error of about 1e-8. Bounds are padded by this tolerance so
# that pairs near the threshold are always checked against their own cosine similarity.
TOLERANCE = 1e-6


class CoverTree(NamedTuple):
    """Array-backed cover tree. Node ``i`` covers ``size[i]`` consecutive ``points``, starting at ``start[i]``.

    The first point is the node's centre, and all others are within ``radius[i]`` of it. Its children are the nodes in
    ``range(first_child[i], first_child[i + 1])``. Node 0 is the root, and each leaf holds a single point.
    """

    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    def one_level_down(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of ``nodes``, treating a leaf as its own child."""
        n_children = self.first_child[nodes + 1] - self.first_child[nodes]
        return concat_ranges(
            np.where(n_children > 0, self.first_child[nodes], nodes),
            np.maximum(n_children, 1),
        )

    def covered(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated indices of the points under each of ``nodes``."""
        return concat_ranges(self.start[nodes], self.size[nodes])


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray | float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_cover_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree over up to a few thousand unit vectors; return it and the permutation applied to ``points``.

    If a node fits in a ball of radius ``2 ** k``, its children fit in ``2 ** (k - 1)`` and their centres are further
    apart than that. The first child inherits its parent's centre. Levels at which a node would not split are skipped.
    """
    distances = cosine_to_distance(points @ points.T)
    order = np.arange(len(points))
    spans = [(0, len(points))]
    radii = []
    first_child = []
    for start, size in spans:
        members = order[start : start + size].copy()
        radii.append(distances[members[0], members[1:]].max(initial=0))
        first_child.append(len(spans))
        if size > 1:
            for child in _split_into_balls(members, distances, radii[-1]):
                order[start : start + len(child)] = child
                spans.append((start, len(child)))
                start += len(child)
    return (
        CoverTree(
            points[order],
            *np.transpose(spans),
            np.array(radii),
            np.array([*first_child, len(spans)]),
        ),
        order,
    )


def find_close_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> np.ndarray:
    """Return a boolean matrix of the (``left``, ``right``) point pairs with cosine similarity >= ``min_cosine``.

    Both trees are traversed together. Node pairs whose balls are too far apart are pruned, and pairs that lie entirely
    within the distance threshold are accepted without comparing individual points.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.int64)
    is_close = np.zeros((len(left.points), len(right.points)), bool)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        left_ids = left.one_level_down(left_nodes)
        right_ids = right.one_level_down(right_nodes)
        cosines = (
            left.points[left.start[left_ids]] @ right.points[right.start[right_ids]].T
        )
        rows, columns = _find_candidate_ball_pairs(
            cosines,
            left.radius[left_ids],
            right.radius[right_ids],
            max_distance + TOLERANCE,
        )
        left_ids = left_ids[rows]
        right_ids = right_ids[columns]
        cosines = cosines[rows, columns]

        both_leaves = (left.size[left_ids] == 1) & (right.size[right_ids] == 1)
        all_close = (
            cosine_to_distance(cosines)
            + left.radius[left_ids]
            + right.radius[right_ids]
            <= max_distance - TOLERANCE
        )
        accepted = np.where(both_leaves, cosines >= min_cosine, all_close)
        right_nodes = np.repeat(right_ids[accepted], left.size[left_ids[accepted]])
        is_close[
            np.repeat(left.covered(left_ids[accepted]), right.size[right_nodes]),
            right.covered(right_nodes),
        ] = True

        # Push each internal left node with its unresolved right nodes. All left leaves are batched into one entry.
        left_ids = left_ids[~both_leaves & ~all_close]
        right_ids = right_ids[~both_leaves & ~all_close]
        for _, pairs in group_indices_by_value(
            np.where(left.size[left_ids] == 1, 0, left_ids)
        ):
            stack.append((np.unique(left_ids[pairs]), np.unique(right_ids[pairs])))
    return is_close


def _find_candidate_ball_pairs(
    cosines: np.ndarray,
    left_radii: np.ndarray,
    right_radii: np.ndarray,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ball pairs separated by at most ``max_distance``.

    Using the larger radius for both balls gives a cosine threshold per row and per column, which avoids most distance
    computations.
    """
    row_thresholds, column_thresholds = (
        1 - (max_distance + 2 * radii) ** 2 / 2 - TOLERANCE
        for radii in (left_radii, right_radii)
    )
    rows, columns = np.divmod(
        np.flatnonzero(
            (cosines >= row_thresholds[:, None]) | (cosines >= column_thresholds)
        ),
        len(right_radii),
    )
    in_range = (
        cosine_to_distance(cosines[rows, columns])
        <= max_distance + left_radii[rows] + right_radii[columns]
    )
    return rows[in_range], columns[in_range]


def _split_into_balls(
    members: np.ndarray, distances: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Greedily split ``members`` into balls whose radius is the next power of two below ``radius``, centre first."""
    child_radius = (
        2.0 ** (math.ceil(math.log2(radius) - TOLERANCE) - 1)
        if radius > TOLERANCE
        else -1
    )
    while len(members):
        is_covered = distances[members[0], members] <= child_radius
        is_covered[0] = True
        yield members[is_covered]
        members = members[~is_covered]
