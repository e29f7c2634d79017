"""Job that exports CSV training data from raw feeds and fraud reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, count, count_if, lit, md5, to_date

from ringfence.functions.keys import extract_session_date, session_key
from ringfence.operators.assembly import FeatureFeeds
from ringfence.operators.filters import with_key_parts
from ringfence.operators.labels import label_events
from ringfence.operators.skew import broadcast_or_salted_join
from ringfence.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_to_parquet,
)
from ringfence.session import map_concurrently
from ringfence.settings import ClusterSettings, DateRange
from ringfence.sources.csv_outputs import export_csv
from ringfence.sources.deliveries import (
    TAG_FEED,
    TRAINING_FEEDS,
    Delivery,
    Feed,
    parse_valid_lines,
)
from ringfence.sources.tables import TableReader


def run_export(
    tables: TableReader,
    window: DateRange,
    root: str,
    good_one_in: int = ClusterSettings.negative_weight,
) -> DataFrame:
    """Export the tags and all raw feature rows of the session-days selected by :func:`tag_sessions` to ``root``.

    Overwrites only the days in ``window``, writing header-only files for days without data. Values containing
    line breaks are quoted, so those files must be read in multiline mode. Returns :func:`delivered_counts`.
    """
    tags_df, (n_tags,) = materialize_with_metrics(
        tag_sessions(tables, window, good_one_in), count("*")
    )
    feeds = tables.feature_feeds(window).sifted_by(tags_df, n_tags)
    tags_df = materialize(_filter_to_both_feeds(tags_df, feeds))

    def filter_tagged(feed_df: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(
            feed_df, tags_df.select("session_key"), "session_key", "semi", ["*"]
        )

    dated_tags_df = with_key_parts(tags_df).withColumn(
        "event_time", col("session_date").cast("string")
    )
    tag_feed_df = dated_tags_df.select("session_key", "sessionid", "event_time", "tag")
    feed_dfs = dict(
        zip(
            TRAINING_FEEDS,
            (
                filter_tagged(feeds.numeric),
                filter_tagged(feeds.categories),
                tag_feed_df,
            ),
        )
    )

    # Read each feed once and stage it partitioned by day. No output is overwritten until all three are staged.
    def stage_feed(feed: Feed) -> DataFrame:
        dated_df = (
            feed_dfs[feed]
            .withColumn("session_date", extract_session_date(col("session_key")))
            .drop("session_key")
        )
        return materialize_to_parquet(dated_df, "export", ["session_date"])

    def export_partition(partition: tuple[Feed, date]) -> None:
        feed, day = partition
        partition_df = (
            staged_dfs[feed].filter(col("session_date") == day).drop("session_date")
        )
        export_csv(partition_df, f"{root}/{feed.folder_name(day)}")

    staged_dfs = dict(
        zip(feed_dfs, map_concurrently(tables.spark, stage_feed, feed_dfs))
    )
    map_concurrently(tables.spark, export_partition, product(feed_dfs, window.days()))
    return delivered_counts(tables.spark, root, window)


def tag_sessions(tables: TableReader, window: DateRange, good_one_in: int) -> DataFrame:
    """Return ``session_key`` and ``tag`` for session-days with a passed event, downsampling the negatives.

    A session-day is positive if any of its events is labelled risky. One in ``good_one_in`` negatives is sampled
    deterministically by key hash. Empty session IDs are dropped like nulls, because CSV cannot distinguish the two.
    """
    if good_one_in < 1:
        raise ValueError("good_one_in must be at least 1")
    events_df = tables["signup_events"].filter(col("sessionid") != "")
    keyed_df = events_df.withColumn(
        "session_key", session_key(col("sessionid"), to_date("event_ts"))
    )
    labelled_df = label_events(keyed_df, tables.label_feeds(), window, ["session_key"])
    sample_hash = conv(
        md5(concat(lit("keep:"), "session_key")).substr(1, 8), 16, 10
    ).cast("long")
    sampled_df = labelled_df.filter(
        (col("tag") == 1) | (sample_hash % good_one_in == 0)
    )
    return sampled_df.groupBy("session_key").agg(F.max("tag").alias("tag"))


def delivered_counts(spark: SparkSession, root: str, days: DateRange) -> DataFrame:
    """Return ``tag``, ``numeric_rows`` and ``category_rows`` per session-day in the training files for ``days``."""

    def read_feed(feed: Feed) -> DataFrame:
        delivery = Delivery.from_files(spark, root, replace(feed, multiline=True), days)
        tag = col("_values")[0].try_cast("int") if feed == TAG_FEED else lit(None)
        lines_df = parse_valid_lines(delivery, feed, ["tag"])
        return lines_df.select(
            "session_key", lit(feed.table).alias("feed"), tag.alias("tag")
        )

    lines_df = reduce(
        DataFrame.union, map_concurrently(spark, read_feed, TRAINING_FEEDS)
    )
    return lines_df.groupBy("session_key").agg(
        extract_session_date(col("session_key")).alias("session_date"),
        F.max("tag").alias("tag"),
        count_if(col("feed") == "numeric_feed").alias("numeric_rows"),
        count_if(col("feed") == "category_feed").alias("category_rows"),
    )


def _filter_to_both_feeds(tags_df: DataFrame, feeds: FeatureFeeds) -> DataFrame:
    for feed_df in feeds.numeric, feeds.categories:
        tags_df = tags_df.join(feed_df.select("session_key").distinct(), "session_key")
    return tags_df
