"""Drift checks that compare the feeds with a saved model's inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    try_divide,
    when,
)

from ringfence.functions.constants import nested_literal, create_local_dataframe
from ringfence.model import Manifest, Model, RiskRates, flatten_rates
from ringfence.operators.assembly import FeatureFeeds, tag_counts
from ringfence.operators.category_stats import most_frequent_category
from ringfence.operators.columns import unpivot_array
from ringfence.operators.encoding import encode_categories, unlisted_categories
from ringfence.operators.filters import with_key_parts
from ringfence.operators.means import aggregate_means
from ringfence.operators.modes import aggregate_modes
from ringfence.settings import UNSEEN_CATEGORY

RANGE_TOLERANCE = 1e-9


def join_coverage(feeds: FeatureFeeds, tags: DataFrame) -> DataFrame:
    """Count session-days per day by which sources contain them: the two feeds and the valid tags."""
    sources = {
        "has_numeric": feeds.numeric,
        "has_categories": feeds.categories,
        "has_tag": tag_counts(tags),
    }
    flagged_keys = (
        df.select("session_key", *(lit(name == source).alias(name) for name in sources))
        for source, df in sources.items()
    )
    sessions = reduce(DataFrame.union, flagged_keys).groupBy("session_key")
    presence = with_key_parts(
        sessions.agg(*(bool_or(name).alias(name) for name in sources))
    )
    return presence.groupBy("session_date", *sources).agg(
        count("*").alias("session_days")
    )


def range_drift(numeric: DataFrame, model: Model) -> DataFrame:
    """Per day and numeric feature, compute the mean and count session-days that are null or out of the scaler's range."""
    layout = model.manifest.numeric_layout
    scaler_bounds = zip(model.manifest.features, model.scaler.lo, model.scaler.hi)
    ranges = {
        feature: {"feature": feature, "lo": lo, "hi": hi}
        for feature, lo, hi in scaler_bounds
    }
    by_position = [ranges.get(feature) for feature in layout.features]
    bounds = nested_literal(
        by_position, "array<struct<feature: string, lo: double, hi: double>>"
    )[col("position")]

    value = col("value")
    return (
        with_key_parts(aggregate_means(numeric, layout))
        .select("session_date", posexplode("features").alias("position", "value"))
        .filter(bounds.isNotNull())
        .groupBy("session_date", "position")
        .agg(
            bounds["feature"].alias("feature"),
            count("*").alias("session_days"),
            count_if(value.isNull()).alias("n_missing"),
            count_if(value < bounds["lo"] - RANGE_TOLERANCE).alias("n_below"),
            count_if(value > bounds["hi"] + RANGE_TOLERANCE).alias("n_above"),
            avg(value).alias("mean_value"),
        )
        .drop("position")
    )


def fallback_usage(categories: DataFrame, manifest: Manifest) -> DataFrame:
    """Per day and categorical feature, count session-days that use the fallback rate and find their top category."""
    features = manifest.categories
    modes = with_key_parts(aggregate_modes(categories, features))
    unseen = unlisted_categories(col("categories"), features, manifest.rates)
    n_fallback = F.sum(when(isnull("category"), 0).otherwise(col("counts")))
    return (
        unpivot_array(modes, unseen, features, "category", keep=["session_date"])
        .groupBy("session_date", "feature", "category")
        .agg(count("*").alias("counts"))
        .groupBy("session_date", "feature")
        .agg(
            F.sum("counts").alias("session_days"),
            n_fallback.alias("n_fallback"),
            (n_fallback / F.sum("counts")).alias("fallback_share"),
            most_frequent_category(col("counts"), col("category"))["category"].alias(
                "top_fallback"
            ),
        )
    )


def rate_changes(old_rates: RiskRates, new_table: DataFrame) -> DataFrame:
    """Compare saved rates with a new risk table, returning each entry as 'added', 'removed' or 'kept' with both rates."""
    old = create_local_dataframe(
        new_table.sparkSession,
        flatten_rates(old_rates),
        "feature string, category string, f bigint, r_old double",
    )
    new = new_table.filter(
        col("is_fallback") | (col("category") != UNSEEN_CATEGORY)
    ).withColumnRenamed("r", "r_new")
    change_kind = (
        when(isnull("r_old"), "added")
        .when(isnull("r_new"), "removed")
        .otherwise("kept")
    )
    return old.join(new, ["feature", "category"], "full").select(
        "feature",
        "category",
        change_kind.alias("change_kind"),
        "r_old",
        "r_new",
        (col("r_new") - col("r_old")).alias("r_change"),
    )


def rate_auc(feeds: FeatureFeeds, tags: DataFrame, manifest: Manifest) -> DataFrame:
    """Compute the ROC AUC of each categorical feature's rate on the tagged rows; ties count as half.

    A feature has no more distinct scores than the risk table has entries, so pairs of risky and good rows
    are counted from a small histogram and never materialized.
    """
    features = manifest.categories
    tagged = tag_counts(tags)
    feeds = feeds.narrowed_to(tagged)
    joined = tagged.join(
        feeds.numeric.select("session_key").distinct().hint("merge"), "session_key"
    ).join(aggregate_modes(feeds.categories, features).hint("merge"), "session_key")
    rates = encode_categories(col("categories"), features, manifest.rates)
    scores = unpivot_array(joined, rates, features, "score", keep=["tag", "copies"])
    all_features = create_local_dataframe(
        tags.sparkSession, [(feature,) for feature in features], "feature string"
    )
    histogram = (
        scores.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature", "score")
        .agg(
            F.sum(when(col("tag") == 1, col("copies")).otherwise(0)).alias("risky"),
            F.sum(when(col("tag") == 0, col("copies")).otherwise(0)).alias("good"),
        )
    )
    negatives_below = (
        F.sum("good").over(Window.partitionBy("feature").orderBy("score"))
        - col("good") / 2
    )
    return (
        histogram.withColumn("wins", col("risky") * negatives_below)
        .groupBy("feature")
        .agg(
            F.sum("risky").alias("positives"),
            F.sum("good").alias("negatives"),
            try_divide(
                F.sum("wins"), F.sum("risky").cast("double") * F.sum("good")
            ).alias("auc"),
        )
    )
