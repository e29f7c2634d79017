"""Selection of the categories that get their own fraud rate, and the resulting risk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from ringfence.functions.constants import create_local_dataframe
from ringfence.operators.category_stats import (
    CategoryCounts,
    most_frequent_category,
    count_order,
    fraud_rate,
    running_count,
)
from ringfence.operators.ranking import top_per_group
from ringfence.settings import UNSEEN_CATEGORY, VocabularyRules

RISK_TABLE_SCHEMA = (
    "feature string, category string, is_fallback boolean, f bigint, r double"
)
SELECTION_RULES = ("by_count", "by_rate", "by_coverage")


def feature_screen(
    counts: DataFrame, rules: VocabularyRules = VocabularyRules()
) -> DataFrame:
    """Return each feature's most frequent category and whether its share is high enough to keep the feature."""
    per_feature = counts.groupBy("feature").agg(
        count("*").alias("categories"),
        F.sum("counts").alias("rows"),
        most_frequent_category(col("counts"), col("category")).alias("top"),
    )
    top_share = col("top.counts") / col("rows")
    return per_feature.select(
        "feature",
        "categories",
        col("top.category").alias("top_category"),
        top_share.alias("top_share"),
        (top_share >= rules.min_top_share).alias("kept"),
    )


def top_by_frequency(
    counts: DataFrame, total_rows: int, rules: VocabularyRules
) -> DataFrame:
    """Return each feature's most frequent categories, flagged ``by_count``, ``by_coverage`` or both.

    The coverage rule selects categories up to and including the one that reaches the target share of
    ``total_rows``. It is disabled unless that share is strictly between 0 and 1.
    """
    cap = rules.coverage_cap if 0 < rules.coverage < 1 else 0
    top_categories = top_per_group(
        counts, ["feature"], count_order(), max(rules.top_by_count, cap), "rank"
    )
    preceding_count = F.sum("counts").over(
        Window.partitionBy("feature").orderBy("rank")
    ) - col("counts")
    flagged = top_categories.withColumns(
        {
            "by_count": col("rank") <= rules.top_by_count,
            "by_coverage": (col("rank") <= cap)
            & (preceding_count / total_rows < rules.coverage),
        }
    )
    return flagged.filter(col("by_count") | col("by_coverage")).drop("rank")


def top_by_rate(counts: DataFrame, rules: VocabularyRules) -> DataFrame:
    """Return each feature's top categories by fraud rate, flagged ``by_rate``. Rare ones stay eligible at rate 0."""
    ranking_rate = when(col("counts") > rules.min_count, fraud_rate()).otherwise(0.0)
    order = [ranking_rate.desc(), *count_order()]
    top_categories = top_per_group(
        counts, ["feature"], order, rules.top_by_rate, "rank"
    )
    return top_categories.withColumn("by_rate", lit(True)).drop("rank")


def build_vocabulary(
    stats: CategoryCounts, rules: VocabularyRules = VocabularyRules()
) -> DataFrame:
    """Return the categories selected by any rule, with count ``f``, fraud rate ``r`` and a flag per rule.

    The rules bound the output size: with the defaults there are at most 70 rows per feature.
    """
    n_rows = stats.profile.rows
    features = [
        feature
        for feature, top_count in stats.top_counts.items()
        if top_count / n_rows >= rules.min_top_share
    ]
    counts = stats.counts.filter(col("feature").isin(features))
    selected = top_by_frequency(counts, n_rows, rules).unionByName(
        top_by_rate(counts, rules), allowMissingColumns=True
    )
    return selected.groupBy("feature", "category").agg(
        F.max("counts").alias("f"),
        F.max(fraud_rate()).alias("r"),
        *((count_if(rule) > 0).alias(rule) for rule in SELECTION_RULES),
    )


def ranked_vocabulary(
    stats: CategoryCounts, rules: VocabularyRules = VocabularyRules()
) -> DataFrame:
    """Return the vocabulary with each category's ``count_rank`` among all categories of its feature."""
    ranks = running_count(
        stats.counts.select("feature", "category", "counts"), lit(1), "count_rank"
    )
    return ranks.join(
        broadcast(build_vocabulary(stats, rules)), ["feature", "category"]
    ).drop("counts")


def risk_table(
    stats: CategoryCounts, rules: VocabularyRules = VocabularyRules()
) -> DataFrame:
    """Return the vocabulary's counts and fraud rates, plus a fallback row with the prior for each retained feature."""
    vocabulary_rows = (
        build_vocabulary(stats, rules)
        .select("feature", "category", lit(False), "f", "r")
        .collect()
    )
    features = {row.feature for row in vocabulary_rows}
    fallbacks = [
        (feature, UNSEEN_CATEGORY, True, 0, stats.profile.prior)
        for feature in sorted(features)
    ]
    return create_local_dataframe(
        stats.counts.sparkSession, vocabulary_rows + fallbacks, RISK_TABLE_SCHEMA
    )


def smoothed_rates(stats: CategoryCounts, prior_weight: float = 5) -> DataFrame:
    """Return the count ``f`` and smoothed fraud rate ``r`` of every category, plus a fallback row per feature.

    Rare categories are shrunk towards the prior instead of being dropped, using ``prior_weight`` as the
    pseudo-count. The fallback replaces any real category with the same name.
    """
    prior = stats.profile.prior
    rate = (col("bad_counts") + prior_weight * prior) / (col("counts") + prior_weight)
    rates = stats.counts.filter(col("category") != UNSEEN_CATEGORY).select(
        "feature", "category", "counts", rate
    )
    fallbacks = [(feature, UNSEEN_CATEGORY, 0, prior) for feature in stats.top_counts]
    schema = "feature string, category string, f bigint, r double"
    return create_local_dataframe(rates.sparkSession, fallbacks, schema).union(rates)
