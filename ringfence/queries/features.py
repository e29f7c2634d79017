"""Queries that build model features from raw feed rows and monitor their drift and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringfence.functions.constants import create_local_dataframe
from ringfence.operators.assembly import build_scoring_set
from ringfence.operators.drift import fallback_usage, join_coverage, range_drift
from ringfence.operators.filters import add_session_key, with_key_parts
from ringfence.operators.means import aggregate_means
from ringfence.operators.modes import mode_columns
from ringfence.operators.scaling import apply_minmax, fit_minmax
from ringfence.plans.late_data import merge_numeric_files, store_on_time_means
from ringfence.plans.scoring import write_audit_snapshot
from ringfence.plans.training import tagged_inputs
from ringfence.scratch import materialize, new_scratch_path
from ringfence.settings import DateRange
from ringfence.sources.deliveries import NUMERIC_FEED, Delivery
from ringfence.sources.files import write_json
from ringfence.sources.stores import open_means_table
from ringfence.sources.tables import TableReader


def consolidate_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per session-day with the means of its 136 numeric features."""
    means_df = with_key_parts(
        aggregate_means(add_session_key(TableReader(spark, sf_dir)["numeric_feed"]))
    )
    return means_df.select(
        "session_key", "sessionid", "session_date", "n_rows", "features"
    )


def consolidate_categories(
    spark: SparkSession,
    sf_dir: str,
    *,
    days: DateRange | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Compute the category modes per session-day, write them as the audit snapshot and read them back."""
    folder = folder or new_scratch_path(spark, "audit")
    categories_df = add_session_key(TableReader(spark, sf_dir)["category_feed"], days)
    return write_audit_snapshot(mode_columns(categories_df), folder, days)


def merge_late_features(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Store the on-time numeric means, merge in the archived late-arriving files, and return the table."""
    folder = folder or new_scratch_path(spark, "means")
    tables = TableReader(spark, sf_dir)
    means_table = open_means_table(spark, folder)
    store_on_time_means(means_table, add_session_key(tables["numeric_feed"]))
    merge_numeric_files(
        means_table, Delivery.from_archive(tables["feed_lines"], NUMERIC_FEED)
    )
    return means_table.read().select("session_key", "n_rows", "late_rows", "features")


def assemble_scoring_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the current model's unscaled feature vector per session-day, including those without category rows."""
    tables = TableReader(spark, sf_dir)
    features_df = build_scoring_set(
        tables.feature_feeds(), tables.current_model().manifest
    )
    return features_df.select("session_key", "has_categories", "features")


def assemble_training_set(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Join tags with the current model's unscaled features, split the rows 75/25 and save the feature order."""
    folder = folder or new_scratch_path(spark, "training-set")
    tables = TableReader(spark, sf_dir)
    manifest = tables.current_model().manifest
    write_json(spark, f"{folder}/features.json", manifest.features)
    return tagged_inputs(tables, manifest).drop("row_id")


def fit_scaler(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compute each feature's min and max on the training split and save the ranges in feature order."""
    folder = folder or new_scratch_path(spark, "scaler")
    tables = TableReader(spark, sf_dir)
    manifest = tables.current_model().manifest
    scaler = fit_minmax(tagged_inputs(tables, manifest, ~col("held_out")))
    ranges = (
        zip(manifest.features, range(len(manifest.features)), scaler.lo, scaler.hi)
        if scaler
        else []
    )
    ranges_df = create_local_dataframe(
        spark, ranges, "feature string, feature_index int, lo double, hi double"
    )
    write_json(
        spark, f"{folder}/ranges.json", [row.asDict() for row in ranges_df.collect()]
    )
    return ranges_df


def scale_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min-max scale all tagged rows using ranges fitted on the training split."""
    tables = TableReader(spark, sf_dir)
    tagged_df = materialize(
        tagged_inputs(tables, tables.current_model().manifest).drop("row_id")
    )
    scaler = fit_minmax(tagged_df.filter(~col("held_out")))
    return apply_minmax(tagged_df, scaler) if scaler else tagged_df.limit(0)


def feed_join_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count matched and unmatched session-days per day across the joins of numeric features, categories and tags."""
    tables = TableReader(spark, sf_dir)
    return join_coverage(tables.feature_feeds(), tables["training_tags"])


def feature_range_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count values that are missing or outside the model's fitted range, per day and numeric feature."""
    tables = TableReader(spark, sf_dir)
    return range_drift(add_session_key(tables["numeric_feed"]), tables.current_model())


def vocabulary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count session-days per day that fall back to the prior because the model's risk table lacks their category."""
    tables = TableReader(spark, sf_dir)
    return fallback_usage(
        add_session_key(tables["category_feed"]), tables.current_model().manifest
    )
