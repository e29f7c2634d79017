"""Update labels and fraud rates incrementally from the event stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from ringfence.operators.category_stats import fraud_rate, value_counts
from ringfence.operators.columns import require_columns
from ringfence.operators.filters import filter_date_range, filter_eligible
from ringfence.operators.labels import (
    EVENT_IDS,
    SESSION_FEEDS,
    LabelFeeds,
    attach_labels,
    build_flag_lookups,
)
from ringfence.operators.skew import HotKeys
from ringfence.settings import CATEGORY_FEATURES, DateRange
from ringfence.sources.stores import (
    open_category_counts_table,
    open_session_labels_table,
)
from ringfence.streaming.repeats import deduplicate_stream
from ringfence.streaming.sinks import upsert_batches


def start_value_counts(
    events_df: DataFrame,
    feeds: LabelFeeds,
    window: DateRange,
    hot_keys: HotKeys,
    folder: str,
    features: Sequence[str] = CATEGORY_FEATURES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert category counts into the table at ``folder``, deduplicating events across the entire stream.

    The label feeds are aggregated once at startup. If they are too large to broadcast, the session and customer IDs
    in ``hot_keys`` are salted. A stream cannot be profiled for skew, so detect them in the events received so far.
    """
    require_columns(events_df, features, "the sign-up events")
    deduplicated_df = deduplicate_stream(
        filter_eligible(events_df, window).select(*EVENT_IDS, *features)
    )
    counts_df = value_counts(
        attach_labels(deduplicated_df, build_flag_lookups(feeds, window), hot_keys),
        features,
    )
    table = open_category_counts_table(events_df.sparkSession, folder)
    return upsert_batches(
        counts_df.withColumn("fraud_rate", fraud_rate()), table, interval
    )


def start_session_labels(
    events_df: DataFrame,
    session_reports_df: DataFrame,
    window: DateRange,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert session labels into the table at ``folder``, regardless of whether events or reports arrive first.

    The streams are unioned and aggregated instead of joined. This keeps one state row per session and avoids
    join fan-out for sessions with many events and many reports.
    """
    eligible_df = filter_eligible(events_df, window).select("sessionid", "event_ts")
    reports_df = filter_date_range(session_reports_df, "report_ts", window).filter(
        col("feed").isin(*SESSION_FEEDS.values())
    )
    flags = (
        (count_if(col("feed") == feed) > 0).cast("int").alias(flag)
        for flag, feed in SESSION_FEEDS.items()
    )
    sessions_df = (
        eligible_df.unionByName(
            reports_df.select("sessionid", "report_ts", "feed"),
            allowMissingColumns=True,
        )
        .filter(isnotnull("sessionid"))
        .groupBy("sessionid")
        .agg(
            count("event_ts").alias("n_events"),
            *flags,
            F.min("report_ts").alias("first_report_ts"),
        )
    )
    table = open_session_labels_table(events_df.sparkSession, folder)
    sessions_with_events_df = sessions_df.filter(col("n_events") > 0)
    return upsert_batches(sessions_with_events_df, table, interval)
