"""Analyst queries for monitoring clusters, flagged sessions and traffic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringfence.operators.assembly import tag_counts
from ringfence.operators.cluster_reports import (
    backtest,
    find_cluster_successors,
    describe_clusters,
    lead_times,
    model_disagreement,
    select_exemplars,
    volume_by_day,
)
from ringfence.operators.neighbours import REACH, nearest_neighbours
from ringfence.operators.scoring import (
    is_high_risk,
    assign_nearest_cluster,
    score_sessions,
    session_embeddings,
)
from ringfence.operators.sketches import (
    daily_sketches,
    distance_quantiles,
    feature_cardinality,
    frequent_values,
    trailing_distincts,
)
from ringfence.queries.defaults import RUN_DAY
from ringfence.scratch import materialize, new_scratch_path
from ringfence.settings import DateRange
from ringfence.sources.day_tables import overwrite_partitions
from ringfence.sources.model_store import load_all_models
from ringfence.sources.tables import TableReader


def cluster_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each risky cluster by its most frequent categories and their lift over all traffic."""
    tables = TableReader(spark, sf_dir)
    return describe_clusters(tables.feature_feeds(), tables.current_model())


def cluster_exemplars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten session-days in each cluster closest to its centroid, for manual review."""
    tables = TableReader(spark, sf_dir)
    model = tables.current_model()
    exemplars_df = select_exemplars(
        score_sessions(tables.feature_feeds(), model), model.calibration
    )
    return exemplars_df.select(
        "cluster_id", "exemplar_rank", "session_key", "distance", "is_risky"
    )


def daily_cluster_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each cluster's daily volume, growth and mean centroid distance, to detect attack spikes and drift."""
    return volume_by_day(_score_all_sessions(TableReader(spark, sf_dir)))


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count flagged sessions and disagreements with the current model, per saved model and day."""
    tables = TableReader(spark, sf_dir)
    return model_disagreement(
        tables.feature_feeds(), load_all_models(tables["model_store"])
    )


def match_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each cluster of an older model to the current cluster that shares the most session-days with it."""
    tables = TableReader(spark, sf_dir)
    return find_cluster_successors(
        tables.feature_feeds(), load_all_models(tables["model_store"])
    )


def detection_lead_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each risky cluster with other systems: customers detected first or exclusively, and median lead time."""
    tables = TableReader(spark, sf_dir)
    return lead_times(
        _score_all_sessions(tables), tables["signup_events"], tables.actions()
    )


def backtest_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily precision and recall of the flags on real traffic, using the fraud feeds as ground truth."""
    tables = TableReader(spark, sf_dir)
    return backtest(
        _score_all_sessions(tables), tables["signup_events"], tables.label_feeds()
    )


def nearest_risky_sessions(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY, exact: bool = False
) -> DataFrame:
    """Find the five nearest fraud-tagged session-days for each session flagged on ``day``.

    The search is approximate by default, with about 95% recall. Set ``exact`` for exact results at a higher cost.
    """
    tables = TableReader(spark, sf_dir)
    model = tables.current_model()
    day_embeddings_df = session_embeddings(
        tables.feature_feeds(DateRange.single(day)), model
    )
    flagged_df = assign_nearest_cluster(day_embeddings_df, model.centroids).filter(
        is_high_risk(model.calibration)
    )

    fraud_tags_df = materialize(
        tag_counts(tables["training_tags"]).filter(col("tag") == 1)
    )
    reference_df = session_embeddings(
        tables.feature_feeds().narrowed_to(fraud_tags_df), model
    )
    neighbours_df = nearest_neighbours(
        flagged_df,
        reference_df.join(fraud_tags_df, "session_key", "semi"),
        reach=1 if exact else REACH,
    )
    return neighbours_df.select(
        "session_key", "neighbour_rank", "neighbour_key", "distance"
    )


def approx_daily_distincts(
    spark: SparkSession,
    sf_dir: str,
    *,
    days: DateRange | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Estimate distinct session and customer counts per day and trailing week from stored daily sketches.

    Only the sketches for ``days`` (all days by default) are recomputed. The result covers every day in ``folder``.
    """
    folder = folder or new_scratch_path(spark, "sketches")
    sketches_df = daily_sketches(TableReader(spark, sf_dir)["signup_events"], days)
    return trailing_distincts(overwrite_partitions(sketches_df, folder, "event_date"))


def approx_feature_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical feature over the full history."""
    return feature_cardinality(TableReader(spark, sf_dir)["signup_events"])


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the categories whose frequency over the full history meets the 2% screening threshold."""
    return frequent_values(TableReader(spark, sf_dir)["signup_events"])


def approx_distance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each cluster's distance percentiles over all traffic, to evaluate the distance threshold."""
    return distance_quantiles(_score_all_sessions(TableReader(spark, sf_dir)))


def _score_all_sessions(tables: TableReader) -> DataFrame:
    return score_sessions(tables.feature_feeds(), tables.current_model())
