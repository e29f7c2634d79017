"""Ingestion jobs: load delivered files, audit their lines and run data quality checks on the feeds."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from ringfence.functions.numbers import parse_vector
from ringfence.operators.actions import event_links
from ringfence.operators.columns import require_columns
from ringfence.operators.filters import invalid_key_reason
from ringfence.operators.means import mean_columns
from ringfence.operators.modes import mode_columns
from ringfence.operators.validation import count_defects, numeric_defects, tag_defects
from ringfence.session import map_concurrently
from ringfence.settings import NUMERIC_LAYOUT, DateRange
from ringfence.sources.bucketed import write_sessions
from ringfence.sources.day_tables import write_empty_partition, overwrite_partitions
from ringfence.sources.deliveries import Feed, classify_lines, read_dated_feed
from ringfence.sources.files import exists
from ringfence.sources.schemas import SCHEMAS
from ringfence.sources.tables import TableReader
from ringfence.sources.warehouse import JdbcSource, read_sql_source

LINE_KINDS = ("empty", "broken", "long", "short", "complete")

_FEED_CHECKS = {
    "numeric_feed": numeric_defects,
    "category_feed": count_defects,
    "training_tags": tag_defects,
}
_FEED_AGGREGATORS = {"numeric_feed": mean_columns, "category_feed": mode_columns}


def load_delivery(
    spark: SparkSession,
    root: str,
    feed: Feed,
    day: date,
    folder: str,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the ``day`` partition at ``folder`` with the typed rows from that day's files, and return them.

    With ``buckets``, a feature feed is also aggregated per session-day and bucketed by session. If both feeds use the
    same bucket count, any model can later score the day without a shuffle.
    """
    if buckets is not None and feed.table not in _FEED_AGGREGATORS:
        raise ValueError(
            f"only the feature feeds are stored in buckets, not {feed.table}"
        )
    days = DateRange.single(day)
    feed_df = read_dated_feed(spark, root, feed, days)
    vector = NUMERIC_LAYOUT.vector
    if vector in feed_df.columns:
        feed_df = feed_df.withColumn(
            vector, parse_vector(col(vector), NUMERIC_LAYOUT.vector_width)
        )
    partition_df = feed_df.select(
        "session_key", *SCHEMAS[feed.table], lit(day).alias("session_date")
    )
    loaded_df = overwrite_partitions(partition_df, folder, "session_date", days)
    if not exists(spark, f"{folder}/session_date={day}"):
        write_empty_partition(partition_df, folder, "session_date", day)
    if buckets is not None:
        write_sessions(_FEED_AGGREGATORS[feed.table](loaded_df), folder, day, buckets)
    return loaded_df


def audit_deliveries(feed_lines: DataFrame, quarantine_folder: str) -> DataFrame:
    """Count each archived file's lines by kind; the counts are null for a file without a valid header.

    Malformed and over-long lines, and all lines of files without a valid header, are written to
    ``<quarantine_folder>/rejected_lines`` with a rejection reason.
    """
    lines = classify_lines(feed_lines)
    kind = col("kind")
    header_ok = col("header_ok")
    reason = coalesce(kind, lit("unusable_header"))
    rejected = lines.select("file_path", "line_no", "line_text", reason.alias("reason"))
    rejected = rejected.filter(col("reason").isin("broken", "long", "unusable_header"))
    rejected.write.mode("overwrite").parquet(f"{quarantine_folder}/rejected_lines")

    by_kind = lines.groupBy("file_path", "header_ok", "kind").agg(
        count_if(col("line_no") != 1).alias("lines")
    )
    totals = {
        name: F.sum(when(kind == name, col("lines")).otherwise(0))
        for name in LINE_KINDS
    }
    return by_kind.groupBy("file_path", "header_ok").agg(
        F.sum("lines").alias("data_lines"),
        *(
            when(header_ok, total).alias(f"{name}_lines")
            for name, total in totals.items()
        ),
    )


def check_feeds(tables: TableReader, quarantine_folder: str) -> DataFrame:
    """Count each kind of defect in the two feature feeds and the tags.

    Rows without a valid session key are written to ``<quarantine_folder>/keyless_<feed>`` with a rejection reason.
    """
    for name in _FEED_CHECKS:
        require_columns(tables[name], SCHEMAS[name], name)

    def check_feed(name: str) -> DataFrame:
        rejected = (
            tables[name]
            .withColumn("reason", invalid_key_reason())
            .filter(isnotnull("reason"))
        )
        rejected.write.mode("overwrite").parquet(f"{quarantine_folder}/keyless_{name}")
        return _FEED_CHECKS[name](tables[name]).select(lit(name).alias("feed"), "*")

    return reduce(
        DataFrame.union, map_concurrently(tables.spark, check_feed, _FEED_CHECKS)
    )


def extract_links(
    spark: SparkSession,
    events_table: str,
    days: DateRange,
    folder: str,
    jdbc: JdbcSource | None = None,
) -> DataFrame:
    """Overwrite the ``days`` partitions at ``folder`` with a warehouse table's distinct session-to-customer links."""
    events = read_sql_source(spark, events_table, jdbc)
    require_columns(events, ["sessionid", "customerid", "event_ts"], events_table)
    return overwrite_partitions(
        event_links(events, days).distinct(), folder, "session_date", days
    )
