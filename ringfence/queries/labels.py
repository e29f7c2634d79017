"""Queries on labelled sign-up events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from ringfence.operators.accounts import account_groups
from ringfence.operators.filters import filter_eligible
from ringfence.operators.label_reports import (
    feed_overlap,
    prior_by_day,
    report_delays,
    summarise_labels,
)
from ringfence.operators.labels import EVENT_IDS, label_events
from ringfence.operators.sampling import SAMPLE_ROWS, sample_n
from ringfence.plans.late_data import merge_late_reports, store_labels_at_close
from ringfence.queries.defaults import LABEL_WINDOW
from ringfence.scratch import new_scratch_path
from ringfence.settings import CATEGORY_FEATURES, DateRange
from ringfence.sources.stores import open_customer_labels_table
from ringfence.sources.tables import TableReader


def label_sessions(
    spark: SparkSession, sf_dir: str, *, window: DateRange = LABEL_WINDOW
) -> DataFrame:
    """Label distinct eligible events in ``window`` with one flag per fraud feed and their logical OR as ``tag``."""
    tables = TableReader(spark, sf_dir)
    return label_events(tables["signup_events"], tables.label_feeds(), window)


def sample_eligible_events(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    size: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return a deterministic uniform sample of at most ``size`` eligible events in ``window``."""
    eligible_df = filter_eligible(TableReader(spark, sf_dir)["signup_events"], window)
    return sample_n(
        eligible_df.select(*EVENT_IDS, "event_ts", *CATEGORY_FEATURES), size
    )


def label_summary(
    spark: SparkSession, sf_dir: str, *, window: DateRange = LABEL_WINDOW
) -> DataFrame:
    """Count rows, sessions and customers per label. The share of risky sessions is the fraud prior."""
    return summarise_labels(label_sessions(spark, sf_dir, window=window))


def label_feed_overlap(
    spark: SparkSession, sf_dir: str, *, window: DateRange = LABEL_WINDOW
) -> DataFrame:
    """Summarise the overlap between the four fraud feeds and each feed's unique contribution."""
    return feed_overlap(label_sessions(spark, sf_dir, window=window))


def daily_fraud_prior(
    spark: SparkSession, sf_dir: str, *, window: DateRange = LABEL_WINDOW
) -> DataFrame:
    """Compute the share of risky sessions for each day in ``window``."""
    tables = TableReader(spark, sf_dir)
    events_df = tables["signup_events"].withColumn("event_date", to_date("event_ts"))
    return prior_by_day(
        label_events(events_df, tables.label_feeds(), window, ["event_date"])
    )


def label_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of customer report delays in days, to show when a month's labels are mature."""
    tables = TableReader(spark, sf_dir)
    return report_delays(tables["signup_events"], tables["customer_reports"])


def merge_late_labels(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Write the labels as of the end of ``window``, upsert late-arriving reports, and return the table."""
    folder = folder or new_scratch_path(spark, "labels")
    tables = TableReader(spark, sf_dir)
    labels_table = open_customer_labels_table(spark, folder, window)
    store_labels_at_close(
        labels_table, tables["signup_events"], tables.label_feeds(), window
    )
    merge_late_reports(labels_table, tables["customer_reports"], window)
    return labels_table.read()


def linked_account_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign customers linked by shared sessions to connected components, with each component's known fraud count."""
    tables = TableReader(spark, sf_dir)
    return account_groups(tables["signup_events"], tables["customer_status"])
