"""Queries that score sessions with the current model and resolve flagged sessions to customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringfence.operators.actions import (
    candidates_by_day,
    earliest_action,
    event_links,
    filter_flagged_links,
    mark_actioned,
    stage_counts,
)
from ringfence.operators.assembly import FeatureFeeds, build_scoring_set
from ringfence.operators.reasons import flag_reasons
from ringfence.operators.scoring import (
    in_risky_cluster,
    score_sessions,
    session_embeddings,
)
from ringfence.operators.skew import shuffle_partitions
from ringfence.plans.ingest import load_delivery
from ringfence.plans.late_data import (
    merge_actions,
    rescore_late_sessions,
    store_on_time_scores,
)
from ringfence.plans.scoring import run_backfill, run_scoring
from ringfence.queries.defaults import RUN_DAY, SCORED_DAYS
from ringfence.scratch import materialize, new_scratch_path
from ringfence.session import map_concurrently
from ringfence.settings import DateRange
from ringfence.sources.deliveries import (
    SCORING_FEEDS,
    Delivery,
    Feed,
    parse_delivery,
    restore_files,
)
from ringfence.sources.stores import open_action_ledger, scores_table
from ringfence.sources.tables import TableReader

_ASSIGNMENT = ("session_key", "sessionid", "session_date", "cluster_id", "distance")


def embed_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the embedding of every session-day in the numeric feed."""
    tables = TableReader(spark, sf_dir)
    return session_embeddings(tables.feature_feeds(), tables.current_model())


def assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nearest cluster and centroid distance for every session-day in the numeric feed."""
    tables = TableReader(spark, sf_dir)
    return score_sessions(tables.feature_feeds(), tables.current_model()).select(
        *_ASSIGNMENT
    )


def flag_sessions(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY
) -> DataFrame:
    """Return high-risk sessions for ``day``: those assigned to a risky cluster and within the distance threshold."""
    return (
        _score_day(TableReader(spark, sf_dir), day)
        .filter("flagged")
        .select(*_ASSIGNMENT)
    )


def explain_flags(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY
) -> DataFrame:
    """Return the three features contributing most to the cluster assignment of each session flagged on ``day``."""
    tables = TableReader(spark, sf_dir)
    model = tables.current_model()
    return flag_reasons(
        materialize(
            build_scoring_set(
                tables.feature_feeds(DateRange.single(day)), model.manifest
            )
        ),
        model,
    )


def resolve_customers(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY
) -> DataFrame:
    """Return the customers linked to sessions flagged on ``day``, with each session's cluster and distance."""
    tables = TableReader(spark, sf_dir)
    flagged_df = filter_flagged_links(
        _event_links_for_day(tables, day),
        _score_day(tables, day),
        ["cluster_id", "distance"],
    )
    return flagged_df.select("session_key", "customerid", "cluster_id", "distance")


def suppressed_customers(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY
) -> DataFrame:
    """Return the day's candidates actioned by another system on or after ``day``, with the earliest such date."""
    tables = TableReader(spark, sf_dir)
    candidates_df = candidates_by_day(
        _event_links_for_day(tables, day), _score_day(tables, day)
    )
    return earliest_action(candidates_df, tables.actions(DateRange(day)))


def scoring_funnel(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY
) -> DataFrame:
    """Count the rows, sessions and customers that pass each scoring stage for ``day``."""
    tables = TableReader(spark, sf_dir)
    model = tables.current_model()
    scored_df = score_sessions(tables.feature_feeds(DateRange.single(day)), model)
    scored_df = materialize(
        scored_df.withColumn("in_risky_cluster", in_risky_cluster(model.calibration))
    )
    candidates_df = candidates_by_day(_event_links_for_day(tables, day), scored_df)
    return stage_counts(
        scored_df, mark_actioned(candidates_df, tables.actions(DateRange(day)))
    )


def score_day(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY, folder: str | None = None
) -> DataFrame:
    """Run the scoring job for ``day`` and return customers with flagged sessions who have not been actioned yet."""
    folder = folder or new_scratch_path(spark, "scoring")
    tables = TableReader(spark, sf_dir)
    return run_scoring(tables, tables.current_model(), folder, day).select("customerid")


def score_delivered_files(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY, folder: str | None = None
) -> DataFrame:
    """Run the scoring job directly on the day's archived CSV files instead of the feed tables."""
    folder = folder or new_scratch_path(spark, "scoring")
    tables = TableReader(spark, sf_dir)
    model = tables.current_model()
    feeds = [feed.for_model(model.manifest) for feed in SCORING_FEEDS]
    for feed in feeds:
        restore_files(tables["feed_lines"], feed, day, f"{folder}/files")
    delivery_tables = tables.with_deliveries(
        f"{folder}/files", feeds, DateRange.single(day)
    )
    return run_scoring(delivery_tables, model, folder, day).select("customerid")


def score_loaded_feeds(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY, folder: str | None = None
) -> DataFrame:
    """Load the day's archived files into tables bucketed by session, then score them without a shuffle."""
    folder = folder or new_scratch_path(spark, "loaded-feeds")
    tables = TableReader(spark, sf_dir)
    files_dir = f"{folder}/files"

    def load_feed(feed: Feed) -> None:
        restore_files(tables["feed_lines"], feed, day, files_dir)
        load_delivery(
            spark,
            files_dir,
            feed,
            day,
            f"{folder}/{feed.table}.parquet",
            buckets=shuffle_partitions(spark),
        )

    map_concurrently(spark, load_feed, SCORING_FEEDS)
    feeds = TableReader(spark, folder).feature_feeds(DateRange.single(day))
    return score_sessions(feeds, tables.current_model()).select(
        "session_key", "cluster_id", "distance", "flagged"
    )


def backfill_action_lists(
    spark: SparkSession,
    sf_dir: str,
    *,
    days: DateRange = SCORED_DAYS,
    folder: str | None = None,
) -> DataFrame:
    """Write the action list for each day in ``days`` and read them all back."""
    folder = folder or new_scratch_path(spark, "backfill")
    tables = TableReader(spark, sf_dir)
    return run_backfill(tables, tables.current_model(), folder, days)


def rescore_late_rows(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY, folder: str | None = None
) -> DataFrame:
    """Write the day's on-time scores, rescore sessions in archived late-arriving files, and return old and new flags."""
    folder = folder or new_scratch_path(spark, "scores")
    tables = TableReader(spark, sf_dir)
    model = tables.current_model()
    on_time_feeds = tables.feature_feeds(DateRange.single(day))
    feeds = (feed.for_model(model.manifest) for feed in SCORING_FEEDS)
    late_dfs = (
        parse_delivery(Delivery.from_archive(tables["feed_lines"], feed, day), feed)
        for feed in feeds
    )
    target_table = scores_table(spark, folder)
    store_on_time_scores(target_table, on_time_feeds, model, DateRange.single(day))
    rescore_late_sessions(target_table, on_time_feeds, FeatureFeeds(*late_dfs), model)
    return (
        target_table.read()
        .filter(col("session_date") == day)
        .drop("session_date", "on_time_distance")
    )


def merge_action_ledger(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY, folder: str | None = None
) -> DataFrame:
    """Initialise a ledger of actioned customers from the actions before ``day``, upsert the rest, and return it."""
    folder = folder or new_scratch_path(spark, "ledger")
    actions_df = TableReader(spark, sf_dir).actions()
    ledger = open_action_ledger(spark, folder)
    merge_actions(ledger, actions_df.filter(col("action_date") < day))
    merge_actions(ledger, actions_df.filter(col("action_date") >= day))
    return ledger.read().drop("action_dates")


def _score_day(tables: TableReader, day: date) -> DataFrame:
    return score_sessions(
        tables.feature_feeds(DateRange.single(day)), tables.current_model()
    )


def _event_links_for_day(tables: TableReader, day: date) -> DataFrame:
    return event_links(tables["signup_events"], DateRange.single(day))
