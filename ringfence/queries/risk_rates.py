"""Queries on per-category fraud rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringfence.operators.category_stats import trailing_rates, value_statistics
from ringfence.operators.columns import expand_array
from ringfence.operators.drift import rate_auc, rate_changes
from ringfence.operators.encoding import encode_categories, join_rates
from ringfence.operators.filters import filter_date_range, add_session_key
from ringfence.operators.modes import aggregate_modes
from ringfence.operators.sampling import SAMPLE_ROWS
from ringfence.operators.vocabulary import (
    SELECTION_RULES,
    ranked_vocabulary,
    risk_table,
    smoothed_rates,
)
from ringfence.plans.risk_table import (
    count_window_categories,
    run_risk_table,
    screen_window_features,
    store_daily_counts,
)
from ringfence.queries.defaults import LABEL_WINDOW
from ringfence.scratch import new_scratch_path
from ringfence.settings import CATEGORY_FEATURES, DateRange
from ringfence.sources.csv_outputs import read_value_stats, write_value_stats
from ringfence.sources.risk_files import read_risk_table, write_risk_table
from ringfence.sources.tables import TableReader


def build_risk_table(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Run the risk table job and return the count and fraud rate of each category selected for encoding."""
    folder = folder or new_scratch_path(spark, "risk-table")
    return run_risk_table(TableReader(spark, sf_dir), window, folder)


def sampled_risk_table(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    size: int = SAMPLE_ROWS,
) -> DataFrame:
    """Build an approximate risk table from a deterministic uniform sample of at most ``size`` events."""
    return risk_table(
        count_window_categories(TableReader(spark, sf_dir), window, sample_size=size)
    )


def value_stats(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Write each category's counts, shares and fraud rate as CSV per feature, then read them back."""
    folder = folder or new_scratch_path(spark, "value-stats")
    write_value_stats(
        value_statistics(count_window_categories(TableReader(spark, sf_dir), window)),
        folder,
    )
    return read_value_stats(spark, folder)


def screen_features(
    spark: SparkSession, sf_dir: str, *, window: DateRange = LABEL_WINDOW
) -> DataFrame:
    """Report whether each feature's most frequent category meets the minimum share required to encode the feature."""
    return screen_window_features(TableReader(spark, sf_dir), window)


def select_vocabulary(
    spark: SparkSession, sf_dir: str, *, window: DateRange = LABEL_WINDOW
) -> DataFrame:
    """Return the categories selected for encoding and the rules each matches: frequency, fraud rate or coverage."""
    vocabulary_df = ranked_vocabulary(
        count_window_categories(TableReader(spark, sf_dir), window)
    )
    return vocabulary_df.select("feature", "category", "count_rank", *SELECTION_RULES)


def rolling_risk_rates(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Write daily counts per category and return them with rolling seven-day fraud rates, to detect rising risk.

    Only the days in ``window`` are recomputed and returned. Each day is labelled using the reports for its whole
    month, and the rolling aggregates include earlier days stored in ``folder``.
    """
    folder = folder or new_scratch_path(spark, "daily-counts")
    stored_df = spark.read.schema(
        store_daily_counts(TableReader(spark, sf_dir), window, folder).schema
    ).parquet(folder)
    lookback_df = filter_date_range(
        stored_df,
        "event_date",
        DateRange(window.first - timedelta(days=6), window.last),
    )
    daily_counts_df = lookback_df.select(
        "event_date", "feature", "category", "counts", "bad_counts"
    )
    return filter_date_range(trailing_rates(daily_counts_df), "event_date", window)


def risk_encode(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Target-encode each session-day's categories as fraud rates, using a new risk table read back from JSON."""
    folder = folder or new_scratch_path(spark, "risk-table")
    tables = TableReader(spark, sf_dir)
    write_risk_table(risk_table(count_window_categories(tables, window)), folder)
    rates_col = encode_categories(
        col("categories"), CATEGORY_FEATURES, read_risk_table(spark, folder)
    )
    encoded_df = aggregate_modes(add_session_key(tables["category_feed"])).select(
        "session_key", rates_col.alias("rates")
    )
    return expand_array(encoded_df, "rates", CATEGORY_FEATURES)


def encode_all_categories(
    spark: SparkSession, sf_dir: str, *, window: DateRange = LABEL_WINDOW
) -> DataFrame:
    """Target-encode each session-day's categories using smoothed fraud rates for all categories in ``window``."""
    tables = TableReader(spark, sf_dir)
    modes_df = aggregate_modes(add_session_key(tables["category_feed"]))
    return join_rates(
        modes_df,
        CATEGORY_FEATURES,
        smoothed_rates(count_window_categories(tables, window)),
    )


def risk_rate_drift(
    spark: SparkSession, sf_dir: str, *, window: DateRange = LABEL_WINDOW
) -> DataFrame:
    """Compare a newly computed risk table with the current model's, per feature and category."""
    tables = TableReader(spark, sf_dir)
    return rate_changes(
        tables.current_model().manifest.rates,
        risk_table(count_window_categories(tables, window)),
    )


def risk_rate_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ROC AUC of each feature's saved fraud rates on the tagged sessions."""
    tables = TableReader(spark, sf_dir)
    return rate_auc(
        tables.feature_feeds(), tables["training_tags"], tables.current_model().manifest
    )
