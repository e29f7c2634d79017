"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringfence.operators.actions import event_links
from ringfence.operators.filters import filter_eligible
from ringfence.operators.labels import EVENT_IDS
from ringfence.operators.scoring import score_sessions
from ringfence.operators.skew import find_hot_keys
from ringfence.queries.defaults import LABEL_WINDOW
from ringfence.scratch import new_scratch_path
from ringfence.settings import DateRange
from ringfence.sources.stores import (
    open_category_counts_table,
    open_emitted_actions_table,
    open_means_table,
    modes_table,
    scores_table,
    open_session_labels_table,
)
from ringfence.sources.tables import TableReader
from ringfence.streaming.actions import start_action_list
from ringfence.streaming.ingest import count_ingested_rows, start_ingest
from ringfence.streaming.labels import start_session_labels, start_value_counts
from ringfence.streaming.sessions import start_means, start_modes, start_scoring


def stream_feed_ingest(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Ingest the category stream into a date-partitioned table, quarantine invalid rows, and return counts for both."""
    folder = folder or new_scratch_path(spark, "ingest")
    for query in start_ingest(
        TableReader(spark, sf_dir).stream("category_feed"), folder
    ):
        query.awaitTermination()
    return count_ingested_rows(spark, folder)


def stream_session_means(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Incrementally compute each session-day's feature means from the numeric stream."""
    folder = folder or new_scratch_path(spark, "means")
    start_means(
        TableReader(spark, sf_dir).stream("numeric_feed"), folder
    ).awaitTermination()
    return (
        open_means_table(spark, folder)
        .read()
        .select("session_key", "n_rows", "features")
    )


def stream_session_modes(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Incrementally compute each session-day's most frequent categories from the category stream."""
    folder = folder or new_scratch_path(spark, "modes")
    tables = TableReader(spark, sf_dir)
    feed = "category_feed"
    start_modes(
        tables.paced_stream(feed), folder, history=lambda: tables.refreshed()[feed]
    ).awaitTermination()
    return modes_table(spark, folder).read().drop("session_date")


def stream_flag_sessions(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Return the session-days that remain flagged after both feature streams are fully processed."""
    folder = folder or new_scratch_path(spark, "scores")
    tables = TableReader(spark, sf_dir)
    numeric_stream = tables.paced_stream("numeric_feed", in_step_with="category_feed")
    category_stream = tables.paced_stream("category_feed")
    model = tables.current_model()
    query = start_scoring(
        numeric_stream,
        category_stream,
        model,
        folder,
        history=lambda: tables.refreshed().feature_feeds(),
    )
    query.awaitTermination()
    flagged_df = scores_table(spark, folder).read().filter("flagged")
    return flagged_df.select("session_key", "session_date", "cluster_id", "distance")


def stream_value_counts(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Compute counts and fraud rates per category from the deduplicated event stream."""
    folder = folder or new_scratch_path(spark, "category-counts")
    tables = TableReader(spark, sf_dir)
    hot_keys = find_hot_keys(
        filter_eligible(tables["signup_events"], window), *EVENT_IDS
    )
    start_value_counts(
        tables.stream("signup_events"), tables.label_feeds(), window, hot_keys, folder
    ).awaitTermination()
    return open_category_counts_table(spark, folder).read()


def stream_session_labels(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Label each session using the event and session report streams."""
    folder = folder or new_scratch_path(spark, "session-labels")
    tables = TableReader(spark, sf_dir)
    event_stream = tables.stream("signup_events")
    report_stream = tables.stream("session_reports")
    start_session_labels(event_stream, report_stream, window, folder).awaitTermination()
    return open_session_labels_table(spark, folder).read()


def stream_action_list(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Emit unactioned customers with a flagged session from the event stream, deduplicated per day."""
    folder = folder or new_scratch_path(spark, "emitted-actions")
    tables = TableReader(spark, sf_dir)
    scored_df = score_sessions(tables.feature_feeds(), tables.current_model())
    hot_keys = find_hot_keys(event_links(tables["signup_events"]), "session_key")
    start_action_list(
        tables.stream("signup_events"), scored_df, tables.actions(), hot_keys, folder
    ).awaitTermination()
    return open_emitted_actions_table(spark, folder).read()
