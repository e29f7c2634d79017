"""Reports on scored traffic: cluster profiles, drift over time and across models, and flag accuracy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from ringfence.model import Calibration, Model
from ringfence.operators.actions import (
    earliest_action,
    event_links,
    filter_flagged_links,
)
from ringfence.operators.assembly import FeatureFeeds, assemble_inputs
from ringfence.operators.category_stats import most_frequent_category
from ringfence.operators.columns import unpivot_array
from ringfence.operators.filters import with_key_parts
from ringfence.operators.labels import LabelFeeds, fraud_customers, reported_customers
from ringfence.operators.modes import aggregate_modes
from ringfence.operators.ranking import top_per_group
from ringfence.operators.scoring import (
    in_risky_cluster,
    is_high_risk,
    cluster_assignment_step,
)
from ringfence.operators.skew import find_hot_keys, salted_join
from ringfence.operators.vectors import MatrixStep
from ringfence.scratch import materialize
from ringfence.settings import CATEGORY_FEATURES


def describe_clusters(
    feeds: FeatureFeeds, model: Model, features: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Return the top category among flagged session-days per cluster and feature, with its lift over all traffic."""
    required = tuple(dict.fromkeys([*features, *model.manifest.categories]))
    modes = aggregate_modes(feeds.categories, required).withColumn(
        "described", F.slice("categories", 1, len(features))
    )
    assignments = assemble_inputs(
        feeds.numeric,
        modes,
        required,
        [model.manifest],
        "inner",
        cluster_assignment_step(model),
    )
    # Group unflagged traffic under a null cluster ID, so each window partition has one row per cluster.
    sessions = assignments.withColumn(
        "cluster_id", when(is_high_risk(model.calibration), col("cluster_id"))
    )
    counts = (
        unpivot_array(sessions, "described", features, "category", keep=["cluster_id"])
        .groupBy("cluster_id", "feature", "category")
        .agg(count("*").alias("counts"))
        .withColumn(
            "overall", F.sum("counts").over(Window.partitionBy("feature", "category"))
        )
    )
    top_categories = counts.groupBy("cluster_id", "feature").agg(
        F.sum("counts").alias("cluster_rows"),
        most_frequent_category(
            col("counts"), struct(col("category").alias("name"), "overall")
        ).alias("top"),
    )
    cluster_share = col("top.counts") / col("cluster_rows")
    overall_share = col("top.category.overall") / F.sum("cluster_rows").over(
        Window.partitionBy("feature")
    )
    return top_categories.select(
        "cluster_id",
        "feature",
        col("top.category.name").alias("top_category"),
        col("top.counts").alias("session_days"),
        cluster_share.alias("cluster_share"),
        (cluster_share / overall_share).alias("lift"),
    ).filter(isnotnull("cluster_id"))


def select_exemplars(
    scored: DataFrame, calibration: Calibration, per_cluster: int = 10
) -> DataFrame:
    """Return the session-days nearest to each centroid, with ``exemplar_rank`` and ``is_risky``."""
    nearest = top_per_group(
        scored,
        ["cluster_id"],
        ["distance", "session_key"],
        per_cluster,
        "exemplar_rank",
    )
    return nearest.withColumn("is_risky", in_risky_cluster(calibration))


def volume_by_day(scored: DataFrame) -> DataFrame:
    """Compute volume, flag count, mean distance, daily share and day-over-day growth per day and cluster."""
    volumes = scored.groupBy("session_date", "cluster_id").agg(
        count("*").alias("session_days"),
        count_if("flagged").alias("flagged"),
        avg("distance").alias("mean_distance"),
    )
    day_window = Window.partitionBy("session_date")
    prev_day_window = (
        Window.partitionBy("cluster_id")
        .orderBy(unix_date("session_date"))
        .rangeBetween(-1, -1)
    )
    volume = col("session_days")
    return volumes.withColumns(
        {
            "day_share": volume / F.sum(volume).over(day_window),
            "growth": volume / F.sum(volume).over(prev_day_window),
        }
    )


def model_disagreement(feeds: FeatureFeeds, models: Sequence[Model]) -> DataFrame:
    """Count flags and disagreements with the latest model, per model and day."""
    models = sorted(models, key=lambda model: model.version)
    assignments = _assign_clusters_per_model(feeds, models)
    flags = [
        is_high_risk(model.calibration, f"cluster_{i}", f"distance_{i}")
        for i, model in enumerate(models)
    ]
    predictions = (
        struct(
            lit(model.version).cast("bigint").alias("model_version"), flag.alias("this")
        )
        for model, flag in zip(models, flags)
    )
    model_flag = col("this")
    latest_flag = col("current")
    return (
        with_key_parts(assignments)
        .select("session_date", flags[-1].alias("current"), inline(array(*predictions)))
        .groupBy("model_version", "session_date")
        .agg(
            count("*").alias("session_days"),
            count_if(model_flag).alias("flagged"),
            count_if(model_flag & ~latest_flag).alias("only_this"),
            count_if(latest_flag & ~model_flag).alias("only_current"),
        )
    )


def find_cluster_successors(feeds: FeatureFeeds, models: Sequence[Model]) -> DataFrame:
    """Map each cluster of an older model to the latest model's cluster that shares the most session-days with it.

    Ties are broken by lowest cluster ID. ``overlap`` is the Jaccard similarity of the two clusters' session-days.
    """
    *older_models, latest_model = models = sorted(
        models, key=lambda model: model.version
    )
    memberships = (
        struct(
            lit(model.version).cast("bigint").alias("model_version"),
            col(f"cluster_{i}").alias("cluster_id"),
            in_risky_cluster(model.calibration, f"cluster_{i}").alias("was_risky"),
            col(f"cluster_{len(older_models)}").alias("successor_id"),
        )
        for i, model in enumerate(models)
    )
    pairs = _assign_clusters_per_model(feeds, models).select(
        inline(array(*memberships))
    )
    # After this aggregation there is at most one row per model and cluster pair.
    pair_counts = pairs.groupBy(*pairs.columns).agg(count("*").alias("shared"))
    old_size, new_size = (
        F.sum("shared").over(Window.partitionBy("model_version", column))
        for column in ("cluster_id", "successor_id")
    )
    overlaps = pair_counts.filter(
        col("model_version") != latest_model.version
    ).withColumns(
        {
            "session_days": old_size,
            "overlap": col("shared") / (old_size + new_size - col("shared")),
        }
    )
    successors = top_per_group(
        overlaps,
        ["model_version", "cluster_id"],
        [desc("shared"), "successor_id"],
        1,
        "rank",
    )
    is_risky = in_risky_cluster(latest_model.calibration, "successor_id").alias(
        "is_risky"
    )
    return successors.select(
        "model_version",
        "cluster_id",
        "session_days",
        "successor_id",
        "shared",
        "overlap",
        "was_risky",
        is_risky,
    )


def lead_times(scored: DataFrame, events: DataFrame, actions: DataFrame) -> DataFrame:
    """Count flagged customers per cluster that other systems first actioned before, on or after their first flag date.

    ``median_lead_days`` is the exact median for customers flagged before being actioned, from a whole-day histogram.
    """
    links = filter_flagged_links(event_links(events), scored, ["cluster_id"])
    first_flags = materialize(
        links.groupBy("cluster_id", "customerid").agg(
            F.min("session_date").alias("found_on")
        )
    )
    lead = col("lead")
    histogram = (
        first_flags.join(earliest_action(first_flags, actions), "customerid", "left")
        .groupBy("cluster_id", datediff("detection_date", "found_on").alias("lead"))
        .count()
    )

    def count_customers(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    window = Window.partitionBy("cluster_id")
    median_offset = 2 * count_customers(lead > 0).over(
        window.orderBy("lead")
    ) - count_customers(lead > 0).over(window)
    lower, upper = (
        F.min(when((lead > 0) & (col("past_half") >= min_offset), lead))
        for min_offset in (0, 1)
    )
    return (
        histogram.withColumn("past_half", median_offset)
        .groupBy("cluster_id")
        .agg(
            F.sum("count").alias("customers"),
            count_customers(lead < 0).alias("actioned_before"),
            count_customers(lead == 0).alias("actioned_same_day"),
            count_customers(lead > 0).alias("actioned_later"),
            count_customers(lead.isNull()).alias("never_actioned"),
            ((lower + upper) / 2).alias("median_lead_days"),
        )
    )


def backtest(scored: DataFrame, events: DataFrame, feeds: LabelFeeds) -> DataFrame:
    """Compute daily precision and recall of the flags against the full history of the fraud feeds.

    A session-day is confirmed if its session was reported, or one of that day's customers was reported
    or has the state 'Fraud'.
    """
    fraud_ids = fraud_customers(feeds.customer_status).union(
        reported_customers(feeds.customer_reports).select("customerid")
    )
    links = event_links(events).select("session_key", "customerid")
    hot_keys = find_hot_keys(links, "customerid")
    fraud_links = salted_join(
        links.distinct(),
        fraud_ids.distinct(),
        "customerid",
        "inner",
        hot_keys,
        ["session_key"],
    )
    by_customer = fraud_links.select(
        "session_key", lit(True).alias("by_customer")
    ).distinct()
    by_session = feeds.session_reports.select(
        "sessionid", lit(True).alias("by_session")
    ).distinct()

    flagged = col("flagged")
    confirmed = coalesce("by_customer", "by_session", lit(False))
    return (
        scored.join(by_customer.hint("merge"), "session_key", "left")
        .join(by_session, "sessionid", "left")
        .groupBy("session_date")
        .agg(
            count("*").alias("session_days"),
            count_if(flagged).alias("flagged"),
            count_if(confirmed).alias("confirmed"),
            count_if(flagged & confirmed).alias("flagged_confirmed"),
        )
        .withColumn("flag_precision", try_divide("flagged_confirmed", "flagged"))
        .withColumn("flag_recall", try_divide("flagged_confirmed", "confirmed"))
    )


def _assign_clusters_per_model(
    feeds: FeatureFeeds, models: Sequence[Model]
) -> DataFrame:
    """Compute ``cluster_<i>`` and ``distance_<i>`` for every session-day and model ``i`` in a single pass."""
    categories = sorted(
        {name for model in models for name in model.manifest.categories}
    )
    steps = [cluster_assignment_step(model) for model in models]

    def assign_clusters(*inputs: np.ndarray) -> list[np.ndarray]:
        return [
            result
            for step, matrix in zip(steps, inputs)
            for result in step.compute(matrix)
        ]

    step = MatrixStep(
        assign_clusters,
        ", ".join(f"cluster_{i} int, distance_{i} double" for i in range(len(models))),
    )
    modes = aggregate_modes(feeds.categories, categories)
    return assemble_inputs(
        feeds.numeric,
        modes,
        categories,
        [model.manifest for model in models],
        "left",
        step,
    )
