"""Value counts, frequencies and fraud rates for categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat,
    count,
    count_if,
    desc,
    isnotnull,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from ringfence.functions.constants import create_local_dataframe
from ringfence.operators.columns import (
    category_array,
    feature_name,
    require_columns,
    unpivot_array,
)
from ringfence.operators.labels import EVENT_IDS
from ringfence.operators.ranking import running_total, with_sort_range
from ringfence.scratch import materialize
from ringfence.settings import UNSEEN_CATEGORY

STATISTICS_SCHEMA = (
    "feature string, category string, is_fallback boolean, counts bigint, good_counts bigint, "
    "bad_counts bigint, frac double, cumsum_frac double, fraud_rate double"
)


@dataclass(frozen=True)
class LabelProfile:
    """Summary counts for a labelled table. ``prior`` is the fraction of sessions, not rows, that are risky."""

    rows: int
    sessions: int
    customers: int
    prior: float


@dataclass(frozen=True)
class CategoryCounts:
    """Materialized :func:`value_counts` output, with the totals needed downstream."""

    counts: DataFrame
    profile: LabelProfile
    top_counts: dict[str, int]


def count_order() -> list[Column]:
    """Return sort expressions for descending count, breaking ties by category in byte order."""
    return [desc("counts"), asc("category")]


def most_frequent_category(counts: Column, category: Column) -> Column:
    """Aggregate to a struct of the most frequent ``category`` and its count, choosing the smallest category on ties."""
    top = F.min(
        when(
            category.isNotNull(),
            struct((-counts).alias("negated"), category.alias("category")),
        )
    )
    return struct(top["category"].alias("category"), (-top["negated"]).alias("counts"))


def fraud_rate() -> Column:
    """Return the fraction of a category's labelled rows that are risky, or 0 if none are labelled."""
    return zeroifnull(try_divide("bad_counts", col("good_counts") + col("bad_counts")))


def value_counts(
    labelled: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count total, good (tag 0) and bad (tag 1) rows per feature and category in a single pass."""
    require_columns(labelled, ["tag", *features], "the labelled rows")
    return _count(labelled, category_array(features), features, by)


def count_categories(labelled: DataFrame, features: Sequence[str]) -> CategoryCounts:
    """Count categories and profile the table in a single pass by treating the two ID columns as extra features."""
    require_columns(labelled, ["tag", *EVENT_IDS, *features], "the labelled rows")
    values = concat(array(*EVENT_IDS), category_array(features))
    counts = materialize(_count(labelled, values, [*EVENT_IDS, *features]))
    per_feature = counts.groupBy("feature").agg(
        F.sum("counts").alias("rows"),
        F.max("counts").alias("top"),
        count("category").alias("distinct"),
        count_if(isnotnull("category") & (col("bad_counts") > 0)).alias("risky"),
    )
    totals = {row.feature: row for row in per_feature.collect()}
    categories = counts.filter(~col("feature").isin(*EVENT_IDS))
    if not totals:
        return CategoryCounts(categories, LabelProfile(0, 0, 0, 0.0), {})
    session_stats = totals["sessionid"]
    prior = (
        session_stats.risky / session_stats.distinct if session_stats.distinct else 0.0
    )
    profile = LabelProfile(
        session_stats.rows, session_stats.distinct, totals["customerid"].distinct, prior
    )
    return CategoryCounts(
        categories, profile, {feature: totals[feature].top for feature in features}
    )


def _count(
    labelled: DataFrame, values: Column, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return (
        unpivot_array(labelled, values, features, "category", keep=[*by, "tag"])
        .groupBy(*by, "feature_index", "category")
        .agg(
            feature_name(features).alias("feature"),
            count("*").alias("counts"),
            count_if(col("tag") == 0).alias("good_counts"),
            count_if(col("tag") == 1).alias("bad_counts"),
        )
        .select(*by, "feature", "category", "counts", "good_counts", "bad_counts")
    )


def running_count(counts: DataFrame, weight: Column, output_column: str) -> DataFrame:
    """Add the cumulative sum of ``weight`` per feature, ordered by descending count.

    A high-cardinality feature can have nearly one category per session, so avoid sorting it in a single task.
    """
    ranges = with_sort_range(counts, ["feature", -col("counts"), "category"])
    return running_total(ranges, ["feature"], count_order(), weight, output_column)


def value_statistics(category_counts: CategoryCounts) -> DataFrame:
    """Compute counts, frequency, cumulative frequency and fraud rate per category, plus a fallback row per feature."""
    spark = category_counts.counts.sparkSession
    n_rows = category_counts.profile.rows
    # The fallback has a zero count, so it sorts last and its cumulative frequency is 1.
    fallbacks = [
        (feature, UNSEEN_CATEGORY, 0, 0, 0) for feature in category_counts.top_counts
    ]
    counts = category_counts.counts.union(
        create_local_dataframe(spark, fallbacks, category_counts.counts.schema.toDDL())
    )
    is_fallback = col("counts") == 0
    return running_count(counts, col("counts"), "covered").select(
        "feature",
        "category",
        is_fallback.alias("is_fallback"),
        "counts",
        "good_counts",
        "bad_counts",
        (col("counts") / n_rows).alias("frac"),
        (col("covered") / n_rows).alias("cumsum_frac"),
        when(is_fallback, category_counts.profile.prior)
        .otherwise(fraud_rate())
        .alias("fraud_rate"),
    )


def trailing_rates(daily_counts: DataFrame, days: int = 7) -> DataFrame:
    """Add each category's rolling row count and fraud rate over the ``days`` calendar days ending on ``event_date``."""
    window = (
        Window.partitionBy("feature", "category")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    rolling_count = F.sum("counts").over(window)
    return daily_counts.withColumns(
        {
            f"counts_{days}d": rolling_count,
            f"fraud_rate_{days}d": F.sum("bad_counts").over(window) / rolling_count,
        }
    )
