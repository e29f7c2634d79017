"""Approximate statistics over the full history, computed from sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    to_date,
    when,
    xxhash64,
)

from ringfence.operators.columns import fill_missing_categories
from ringfence.operators.filters import (
    ALL_PLACEHOLDERS,
    filter_date_range,
    is_valid_customer,
)
from ringfence.settings import CATEGORY_FEATURES, DateRange, VocabularyRules

SKETCH_BITS = 14
"""2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%."""

TRACKED_VALUES = 1_500
FREQUENCY_ERROR = 3.5 / 2048
"""Maximum count error as a fraction of all rows, given the 2,048 counters needed to track 1,500 values."""

QUANTILE_ACCURACY = 2_000
"""The relative rank error of a quantile is at most ``1 / QUANTILE_ACCURACY``."""


def _distinct_sketch(column: Column) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_BITS)


def daily_sketches(events: DataFrame, date_range: DateRange | None = None) -> DataFrame:
    """Return the event count and mergeable HLL sketches of sessions and valid customers per ``event_date``."""
    return (
        filter_date_range(events, "event_ts", date_range)
        .groupBy(to_date("event_ts").alias("event_date"))
        .agg(
            count("*").alias("n_events"),
            _distinct_sketch(col("sessionid")).alias("sessions"),
            _distinct_sketch(
                when(is_valid_customer(ALL_PLACEHOLDERS), col("customerid"))
            ).alias("customers"),
        )
    )


def trailing_distincts(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct sessions and customers per day and over a trailing window, from :func:`daily_sketches`."""
    is_current_day = col("age") == 0
    sketch_cols = ("sessions", "customers")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            F.max(when(is_current_day, col("n_events"))).alias("n_events"),
            *(
                F.max(when(is_current_day, hll_sketch_estimate(name))).alias(name)
                for name in sketch_cols
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_{window_days}d")
                for name in sketch_cols
            ),
        )
        .filter(isnotnull("n_events"))
    )


def feature_cardinality(
    events: DataFrame, features: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Return the row count, null-or-empty count and approximate distinct count for each feature."""
    agg_template = f"""count(*) AS n_rows, count_if({{value}} = '') AS n_blank,
        hll_sketch_estimate(hll_sketch_agg(xxhash64({{value}}), {SKETCH_BITS})) AS categories"""
    return _aggregate_per_feature(events, features, agg_template).filter(
        col("n_rows") > 0
    )


def frequent_values(
    events: DataFrame,
    features: Sequence[str] = CATEGORY_FEATURES,
    min_share: float = VocabularyRules.min_top_share,
) -> DataFrame:
    """Return the categories that occur in at least ``min_share`` of the rows, with estimated counts.

    Each feature uses a fixed number of counters (Misra and Gries 1982), so rare values are never grouped or
    shuffled. There are no false negatives, but categories just below ``min_share`` may be included.
    """
    if min_share <= 2 * FREQUENCY_ERROR:
        raise ValueError(f"a share of {min_share} is within the sketch's error")
    threshold = min_share - FREQUENCY_ERROR
    top_k = math.ceil(1 / (threshold - FREQUENCY_ERROR))
    agg_template = f"count(*) AS total_rows, approx_top_k({{value}}, {top_k}, {max(top_k, TRACKED_VALUES)}) AS top"
    return (
        _aggregate_per_feature(events, features, agg_template)
        .select("feature", inline("top").alias("category", "est_count"), "total_rows")
        .filter(col("est_count") >= threshold * col("total_rows"))
    )


def _aggregate_per_feature(
    events: DataFrame, features: Sequence[str], agg_template: str
) -> DataFrame:
    """Compute one row of SQL aggregates per feature in a single scan, substituting its column for ``{value}``."""
    struct_exprs = (
        f"struct('{name}' AS feature, {agg_template.format(value=f'`{name}`')})"
        for name in features
    )
    aggregated = fill_missing_categories(events, features).selectExpr(
        f"array({', '.join(struct_exprs)}) AS summaries"
    )
    return aggregated.select(inline("summaries"))


def distance_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the session-day count and approximate distance percentiles (``p<percentile>``) per cluster."""
    estimates = percentile_approx(
        "distance", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return scored.groupBy("cluster_id").agg(
        count("*").alias("session_days"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )
