"""Select risky clusters and a distance limit from held-out rows with ``tag``, ``cluster_id`` and ``distance``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    md5,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ringfence.functions.keys import digest_to_fraction
from ringfence.model import Calibration
from ringfence.operators.ranking import running_total, with_sort_range
from ringfence.scratch import materialize
from ringfence.settings import ClusterSettings

SWEEP_PERCENTAGES = (50, 80, 90, 95, 99)


def weighted_purity(
    positives: Column, negatives: Column, settings: ClusterSettings
) -> Column:
    """Return the positive rate with negatives reweighted to represent real traffic, or null if there are no rows."""
    return try_divide(positives, positives + settings.negative_weight * negatives)


def purity_by_cluster(
    held_out: DataFrame,
    settings: ClusterSettings = ClusterSettings(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``purity``, ``is_risky`` and ``max_distance`` per non-empty cluster."""
    positives = count_if(col("tag") == 1)
    negatives = count_if(col("tag") == 0)
    purity = weighted_purity(positives, negatives, settings)
    return held_out.groupBy(*by, "cluster_id").agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        purity.alias("purity"),
        (purity > settings.min_purity).alias("is_risky"),
        F.max("distance").alias("max_distance"),
    )


def calibrate(purity: DataFrame) -> Calibration:
    """Select the risky clusters and set the limit to the maximum distance of their rows, regardless of tag."""
    risky_clusters = purity.filter("is_risky").collect()
    limit = max((cluster.max_distance for cluster in risky_clusters), default=None)
    return Calibration(
        tuple(sorted(cluster.cluster_id for cluster in risky_clusters)), limit
    )


def confusion(purity: DataFrame) -> DataFrame:
    """Return the confusion matrix: unweighted row counts inside and outside risky clusters per observed tag."""
    by_tag = stack(lit(2), lit(1), "positives", lit(0), "negatives").alias(
        "tag", "n_rows"
    )
    return (
        purity.select("is_risky", by_tag)
        .filter(col("n_rows") > 0)
        .groupBy("tag")
        .agg(
            F.sum(when(col("is_risky"), col("n_rows")).otherwise(0)).alias("in_risky"),
            F.sum(when(col("is_risky"), 0).otherwise(col("n_rows"))).alias(
                "not_in_risky"
            ),
        )
    )


def cross_validate(
    held_out: DataFrame, folds: int = 4, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Evaluate each fold of session-days using the risky clusters and limit calibrated on the other folds.

    This avoids the optimistic bias of :func:`confusion`, which evaluates on the rows used to select the clusters.
    """
    fold_id = (digest_to_fraction(md5("session_key")) * folds).cast("int")
    df = materialize(
        held_out.select("tag", "cluster_id", "distance", fold_id.alias("fold"))
    )
    other_folds = explode(array_remove(lit(list(range(folds))), col("fold")))
    risky = purity_by_cluster(
        df.withColumn("fold", other_folds), settings, by=["fold"]
    ).filter("is_risky")
    # The window input is small: one row per fold and cluster.
    limits = risky.select(
        "fold",
        "cluster_id",
        F.max("max_distance").over(Window.partitionBy("fold")).alias("limit"),
    )

    flagged = col("distance") <= col("limit")
    is_positive = col("tag") == 1
    true_positives = count_if(flagged & is_positive)
    false_positives = count_if(flagged & ~is_positive)
    return (
        df.join(broadcast(limits), ["fold", "cluster_id"], "left")
        .groupBy("fold")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            true_positives.alias("caught"),
            false_positives.alias("false_alarms"),
            weighted_purity(true_positives, false_positives, settings).alias(
                "weighted_precision"
            ),
            try_divide(true_positives, count_if(is_positive)).alias("recall"),
        )
    )


def threshold_sweep(
    purity: DataFrame,
    percentages: Sequence[int] = SWEEP_PERCENTAGES,
    settings: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Compute precision, recall and the distance limit for the clusters strictly above each purity threshold."""

    def compute_metrics(percentage: int) -> Column:
        selected = col("purity") > percentage / 100
        positives = zeroifnull(F.sum(when(selected, col("positives"))))
        negatives = zeroifnull(F.sum(when(selected, col("negatives"))))
        return struct(
            lit(percentage).alias("threshold_pct"),
            count_if(selected).alias("n_clusters"),
            positives.alias("positives"),
            negatives.alias("negatives"),
            weighted_purity(positives, negatives, settings).alias("weighted_precision"),
            try_divide(positives, F.sum("positives")).alias("recall"),
            F.max(when(selected, col("max_distance"))).alias("distance_limit"),
        )

    return purity.agg(
        array(*map(compute_metrics, percentages)).alias("outcomes")
    ).select(inline("outcomes"))


def radius_by_cluster(
    held_out: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Extend :func:`purity_by_cluster` with ``n_rows`` and ``radius``, the exact distance quantile at ``purity``.

    The quantile is linearly interpolated between two adjacent sorted distances. Ranks are computed over range
    partitions to avoid sorting an entire cluster in a single task.
    """
    df = materialize(held_out.select("cluster_id", "distance", "tag"))
    clusters = purity_by_cluster(df, settings).withColumn(
        "n_rows", col("positives") + col("negatives")
    )
    distance_counts = materialize(
        df.groupBy("cluster_id", "distance").agg(count("*").alias("copies"))
    )
    ranges = with_sort_range(distance_counts, ["cluster_id", "distance"])
    ranked = running_total(
        ranges, ["cluster_id"], ["distance"], col("copies"), "rows_through"
    )

    index = (col("n_rows") - 1) * col("purity")
    lower = F.min(when(col("rows_through") > floor(index), col("distance")))
    upper = F.min(when(col("rows_through") > ceil(index), col("distance")))
    radius = least(lower + (index - floor(index)) * (upper - lower), upper)
    return (
        ranked.join(broadcast(clusters), "cluster_id")
        .groupBy(*clusters.columns)
        .agg(radius.alias("radius"))
    )


def compare_radius_and_limit(scored: DataFrame, radii: DataFrame) -> DataFrame:
    """Return scored rows in risky clusters, marking whether each is within its cluster radius and the global limit."""
    # The window input is small: one row per cluster.
    limit = F.max("max_distance").over(Window.partitionBy("is_risky"))
    risky_clusters = radii.select(
        "cluster_id", "radius", "is_risky", limit.alias("limit")
    ).filter("is_risky")
    flags = {
        "within_radius": col("distance") <= col("radius"),
        "within_limit": col("distance") <= col("limit"),
    }
    return (
        scored.join(broadcast(risky_clusters), "cluster_id")
        .withColumns(flags)
        .drop("is_risky", "limit")
    )
