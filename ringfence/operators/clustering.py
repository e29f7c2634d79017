"""K-means on embeddings, and measures of how well clusters hold together."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ringfence.functions.constants import create_local_dataframe
from ringfence.functions.matrices import (
    sum_by_group,
    find_nearest_centroid,
    squared_distances,
)
from ringfence.operators.shards import Shards, shard_count, sharded
from ringfence.session import map_concurrently
from ringfence.settings import ClusterSettings

CANDIDATE_COUNTS = (5, 10, 15, 20, 25, 30)


@dataclass(frozen=True, eq=False)
class ClusterTotals:
    """Per centroid, over the points nearest to it: their count, squared distances and offsets from it."""

    centroids: np.ndarray
    n_rows: np.ndarray
    squared_error: np.ndarray
    offsets: np.ndarray

    @property
    def occupied(self) -> list[int]:
        """The ids of the clusters that have points."""
        return np.flatnonzero(self.n_rows).tolist()

    @property
    def means(self) -> np.ndarray:
        """Each cluster's mean point; the centroid itself if it has none."""
        return self.centroids + self.offsets / np.maximum(self.n_rows, 1)[:, None]

    @property
    def variances(self) -> np.ndarray:
        """The mean squared distance of each cluster's points from their mean."""
        shift = np.square(self.means - self.centroids).sum(axis=1)
        return np.maximum(self.squared_error / np.maximum(self.n_rows, 1) - shift, 0.0)


def fit_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """Up to ``count`` k-means centroids of ``embedding``, sorted; fewer if the points are fewer.

    ``points`` is materialized and has a ``row_id``, by which it is laid out so that it starts alike on any cluster.
    """
    n_rows = points.count()
    if n_rows == 0:
        return np.empty((0, 0))
    laid_out = points.repartition(shard_count(n_rows), "row_id").sortWithinPartitions(
        "row_id"
    )
    vectors = laid_out.select(array_to_vector("embedding").alias("features"))
    return np.unique(KMeans(k=count, seed=seed).fit(vectors).clusterCenters(), axis=0)


def cluster_totals(points: Shards, centroids: np.ndarray) -> ClusterTotals:
    """Assign every point to its nearest centroid and add up per cluster, in one pass."""

    def measure(matrix: np.ndarray, _shard: int) -> np.ndarray:
        clusters, distances = find_nearest_centroid(matrix, centroids)
        per_point = np.column_stack(
            [np.ones(len(matrix)), distances**2, matrix - centroids[clusters]]
        )
        return sum_by_group(per_point, clusters, len(centroids))

    shape = (len(centroids), centroids.shape[1] + 2)
    totals = points.total(measure).reshape(shape) if points.n_rows else np.zeros(shape)
    return ClusterTotals(
        centroids, totals[:, 0].astype(np.int64), totals[:, 1], totals[:, 2:]
    )


def move_centroids(
    points: Shards, centroids: np.ndarray, iterations: int = 20
) -> ClusterTotals:
    """Lloyd's iterations from the given centroids, which keep their ids. One without points stays put."""
    totals = cluster_totals(points, centroids)
    for _ in range(iterations):
        if np.allclose(totals.means, totals.centroids, rtol=1e-14, atol=1e-14):
            break
        totals = cluster_totals(points, totals.means)
    return totals


def silhouette_sums(points: Shards, totals: ClusterTotals) -> np.ndarray:
    """Per cluster, the sum of its points' silhouettes under squared Euclidean distance.

    The mean squared distance from a point to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance, so this is exact without comparing any two points. A lone point scores 0.
    """
    if len(totals.occupied) < 2:
        return np.zeros(len(totals.centroids))

    def measure(matrix: np.ndarray, _shard: int) -> np.ndarray:
        clusters, _ = find_nearest_centroid(matrix, totals.centroids)
        to_cluster = np.where(
            totals.n_rows > 0,
            squared_distances(matrix, totals.means) + totals.variances,
            np.inf,
        )
        own_cell = (np.arange(len(matrix)), clusters)
        size = totals.n_rows[clusters]
        within = to_cluster[own_cell] * size / np.maximum(size - 1, 1)
        to_cluster[own_cell] = np.inf
        between = to_cluster.min(axis=1)
        larger = np.maximum(within, between)
        scores = np.divide(
            between - within,
            larger,
            out=np.zeros(len(matrix)),
            where=(size > 1) & (larger > 0),
        )
        return np.bincount(clusters, scores, len(totals.centroids))

    return points.total(measure)


def compare_cluster_counts(
    points: DataFrame,
    candidates: Sequence[int] = CANDIDATE_COUNTS,
    seed: int = ClusterSettings.seed,
) -> DataFrame:
    """Fit each candidate count below the number of distinct points; the best silhouette is ``chosen``."""
    distinct = points.select("embedding").distinct().count()
    counts = sorted(count for count in set(candidates) if count < distinct)
    with sharded(points, col("embedding")) as shards:

        def trial(count: int) -> tuple[int, list, float, float]:
            totals = cluster_totals(shards, fit_centroids(points, count, seed))
            silhouette = silhouette_sums(shards, totals).sum() / shards.n_rows
            return (
                count,
                totals.centroids.tolist(),
                totals.squared_error.sum(),
                silhouette,
            )

        trials = map_concurrently(points.sparkSession, trial, counts)
    best = max(trials, key=lambda trial: trial[-1], default=None)
    return create_local_dataframe(
        points.sparkSession,
        [(*trial, trial is best) for trial in trials],
        "k int, centroids array<array<double>>, squared_error double, silhouette double, chosen boolean",
    )
