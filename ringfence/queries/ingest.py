"""Queries that ingest and validate incoming data."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringfence.operators.validation import profile_tables
from ringfence.plans.ingest import (
    audit_deliveries,
    check_feeds,
    extract_links,
    load_delivery,
)
from ringfence.queries.defaults import LAST_TAGGED_DAY, RUN_DAY
from ringfence.scratch import new_scratch_path
from ringfence.settings import NUMERIC_LAYOUT, DateRange
from ringfence.sources.deliveries import (
    CATEGORY_FEED,
    NUMERIC_FEED,
    TAG_FEED,
    Feed,
    restore_files,
)
from ringfence.sources.schemas import SCHEMAS
from ringfence.sources.tables import TableReader


def load_category_files(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY, folder: str | None = None
) -> DataFrame:
    """Load the day's archived category files, whose headers differ, into a keyed table, skipping malformed lines."""
    return _replay_delivery(spark, sf_dir, CATEGORY_FEED, day, folder)


def load_numeric_files(
    spark: SparkSession, sf_dir: str, *, day: date = RUN_DAY, folder: str | None = None
) -> DataFrame:
    """Load the day's archived numeric files into a typed table, parsing the vector string into 128 numbers."""
    numeric_df = _replay_delivery(spark, sf_dir, NUMERIC_FEED, day, folder)
    return numeric_df.select(
        "session_key", *NUMERIC_LAYOUT.scalars, NUMERIC_LAYOUT.vector
    )


def load_tag_files(
    spark: SparkSession,
    sf_dir: str,
    *,
    day: date = LAST_TAGGED_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Load the day's archived tag files into a keyed table; non-integer tags become null."""
    return _replay_delivery(spark, sf_dir, TAG_FEED, day, folder)


def audit_feed_files(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Audit every line of every archived file and quarantine the malformed ones."""
    folder = folder or new_scratch_path(spark, "quarantine")
    return audit_deliveries(TableReader(spark, sf_dir)["feed_lines"], folder)


def validate_feeds(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count data quality issues by type in the feature feeds and tags, and quarantine rows without a key."""
    folder = folder or new_scratch_path(spark, "quarantine")
    return check_feeds(TableReader(spark, sf_dir), folder)


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the rows, sessions, customers and days in each event or report table to check completeness."""
    tables = TableReader(spark, sf_dir)
    return profile_tables(
        {
            name: tables[name]
            for name in SCHEMAS
            if not name.endswith(("_lines", "_store"))
        }
    )


def extract_session_links(
    spark: SparkSession,
    sf_dir: str,
    *,
    days: DateRange = DateRange.single(RUN_DAY),
    folder: str | None = None,
) -> DataFrame:
    """Extract the distinct session-to-customer links for ``days``, reading the events through the Spark catalog."""
    folder = folder or new_scratch_path(spark, "links")
    view_name = f"signup_events_{uuid.uuid4().hex}"
    TableReader(spark, sf_dir)["signup_events"].createTempView(view_name)
    try:
        return extract_links(spark, view_name, days, folder).drop("session_date")
    finally:
        spark.catalog.dropTempView(view_name)


def _replay_delivery(
    spark: SparkSession, sf_dir: str, feed: Feed, day: date, folder: str | None
) -> DataFrame:
    folder = folder or new_scratch_path(spark, "delivery")
    restore_files(
        TableReader(spark, sf_dir)["feed_lines"], feed, day, f"{folder}/files"
    )
    return load_delivery(spark, f"{folder}/files", feed, day, f"{folder}/table").drop(
        "session_date"
    )
