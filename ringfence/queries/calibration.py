"""Queries that evaluate the current model's clusters on held-out tags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringfence.functions.constants import create_local_dataframe
from ringfence.operators.calibration import (
    compare_radius_and_limit,
    confusion,
    cross_validate,
    purity_by_cluster,
    radius_by_cluster,
    threshold_sweep,
)
from ringfence.operators.scoring import score_sessions
from ringfence.plans.training import held_out_scores, run_recalibration
from ringfence.queries.defaults import RUN_DAY
from ringfence.scratch import new_scratch_path
from ringfence.settings import DateRange
from ringfence.sources.model_store import ModelStore, load_all_models
from ringfence.sources.tables import TableReader


def cluster_purity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each cluster's fraud purity, corrected for the one-in-six downsampling of negatives."""
    tables = TableReader(spark, sf_dir)
    return purity_by_cluster(held_out_scores(tables, tables.current_model()))


def cluster_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each cluster's radius as an exact percentile of its distances, using its purity as the percentile."""
    tables = TableReader(spark, sf_dir)
    radii_df = radius_by_cluster(held_out_scores(tables, tables.current_model()))
    return radii_df.select("cluster_id", "n_rows", "purity", "radius")


def confusion_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the confusion matrix of held-out tags against risky cluster membership."""
    return confusion(cluster_purity(spark, sf_dir))


def cross_validate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the calibration's out-of-sample precision and recall by cross-validation."""
    tables = TableReader(spark, sf_dir)
    return cross_validate(held_out_scores(tables, tables.current_model()))


def purity_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the precision, recall and distance limit at each of five purity thresholds."""
    return threshold_sweep(cluster_purity(spark, sf_dir))


def flag_by_cluster_radius(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY
) -> DataFrame:
    """Compare the day's sessions in risky clusters against their cluster's radius and the global distance limit."""
    tables = TableReader(spark, sf_dir)
    model = tables.current_model()
    scores_df = score_sessions(tables.feature_feeds(DateRange.single(day)), model)
    comparison_df = compare_radius_and_limit(
        scores_df, radius_by_cluster(held_out_scores(tables, model))
    )
    return comparison_df.select(
        "session_key",
        "cluster_id",
        "distance",
        "radius",
        "within_radius",
        "within_limit",
    )


def recalibrate_model(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Copy the saved models to a store, add a recalibrated version, and return its risky clusters and limit."""
    folder = folder or new_scratch_path(spark, "models")
    tables = TableReader(spark, sf_dir)
    store = ModelStore(spark, folder)
    for saved_model in load_all_models(tables["model_store"]):
        if saved_model.version not in store.versions():
            store.save(saved_model)
    model = run_recalibration(tables, store.folder)
    held_out_count = sum(
        row["in_risky"] + row["not_in_risky"]
        for row in store.report(model.version)["held_out"]
    )
    return create_local_dataframe(
        spark,
        [
            (
                held_out_count,
                model.calibration.risky_clusters,
                model.calibration.distance_limit,
            )
        ],
        "held_out_rows bigint, risky_clusters array<int>, distance_limit double",
    )
