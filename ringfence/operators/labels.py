"""Fraud labels for sign-up events, from the four feeds that report fraud."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from ringfence.functions.keys import fingerprint
from ringfence.operators.columns import require_columns
from ringfence.operators.filters import filter_date_range, filter_eligible
from ringfence.operators.sampling import sample_n
from ringfence.operators.skew import NO_HOT_KEYS, CountedLookup, HotKeys, find_hot_keys
from ringfence.scratch import materialize
from ringfence.session import map_concurrently
from ringfence.settings import CATEGORY_FEATURES, DateRange

EVENT_IDS = ("sessionid", "customerid")
FEED_FLAGS = ("tag1", "tag2", "tag3", "tag4")

SESSION_FEEDS = {"tag2": "b", "tag4": "a"}
"""Maps each flag to the session report feed that sets it."""


@dataclass(frozen=True)
class LabelFeeds:
    """The source tables for fraud labels. Their integer customer ids are cast to strings to join with events."""

    customer_status: DataFrame
    customer_reports: DataFrame
    session_reports: DataFrame


def fraud_customers(
    customer_status: DataFrame, statuses: Sequence[str] = ("Fraud",)
) -> DataFrame:
    """Return the ``customerid`` of every row whose status is in ``statuses``; may contain duplicates."""
    matching = customer_status.filter(col("status").isin(*statuses))
    return matching.select(col("customer_id").cast("string").alias("customerid"))


def reported_customers(customer_reports: DataFrame) -> DataFrame:
    """Return the ``customerid`` and ``report_date`` of every customer report."""
    return customer_reports.select(
        col("customer_id").cast("string").alias("customerid"), "report_date"
    )


def build_flag_lookups(
    feeds: LabelFeeds, window: DateRange, late_reports: bool = True
) -> dict[str, CountedLookup]:
    """Build a lookup of 0/1 feed flags for each of ``EVENT_IDS``, with one row per reported id to avoid join fan-out.

    ``tag1``: the customer was reported in the window or, with ``late_reports``, at any time after it.
    ``tag3``: the customer's account has the status 'Fraud'.
    ``tag2`` and ``tag4``: the session was reported within the window, by feed 'b' and 'a' respectively.
    """
    report_window = DateRange(window.first) if late_reports else window
    reports = filter_date_range(feeds.session_reports, "report_ts", window)
    sources = {
        "sessionid": {
            flag: reports.filter(col("feed") == feed)
            for flag, feed in SESSION_FEEDS.items()
        },
        "customerid": {
            "tag1": filter_date_range(
                reported_customers(feeds.customer_reports), "report_date", report_window
            ),
            "tag3": fraud_customers(feeds.customer_status),
        },
    }

    def build_lookup(join_key: str) -> CountedLookup:
        flagged_ids = (
            df.select(join_key, lit(flag).alias("flag"))
            for flag, df in sources[join_key].items()
        )
        flags = (
            F.max((col("flag") == flag).cast("int")).alias(flag)
            for flag in sources[join_key]
        )
        return CountedLookup.of(
            reduce(DataFrame.union, flagged_ids).groupBy(join_key).agg(*flags)
        )

    return dict(
        zip(sources, map_concurrently(reports.sparkSession, build_lookup, sources))
    )


def attach_labels(
    df: DataFrame, lookups: Mapping[str, CountedLookup], hot_keys: HotKeys
) -> DataFrame:
    """Join the flags from :func:`build_flag_lookups` to a batch or streaming DataFrame; ``tag`` is 1 if any is set."""
    # Hashing the row up front lets Spark prune unused feature columns before the joins.
    flagged = df.withColumn("_spread", F.hash(struct("*")))
    for join_key, lookup in lookups.items():
        flagged = lookup.join_to(flagged, join_key, "left", hot_keys, ["_spread"])
    return flagged.fillna(0, list(FEED_FLAGS)).select(
        *df.columns, *FEED_FLAGS, greatest(*FEED_FLAGS).alias("tag")
    )


def label_events(
    events: DataFrame,
    feeds: LabelFeeds,
    window: DateRange,
    columns: Sequence[str] = CATEGORY_FEATURES,
    *,
    sample_size: int | None = None,
    late_reports: bool = True,
) -> DataFrame:
    """Label the window's eligible events, deduplicated on their ids and ``columns``.

    A sign-up logs the same attributes at every step, so duplicates count once. If ``sample_size`` is set,
    that many raw events are sampled first.
    """
    require_columns(events, [*EVENT_IDS, *columns], "the sign-up events")
    eligible = filter_eligible(events, window).select(*EVENT_IDS, *columns)
    if sample_size is not None:
        eligible = materialize(sample_n(eligible, sample_size))
    lookups = build_flag_lookups(feeds, window, late_reports)
    if all(lookup.is_small for lookup in lookups.values()):
        return attach_labels(eligible.distinct(), lookups, NO_HOT_KEYS)

    # Only the ids go through the two lookup joins. The wide rows are shuffled once, for deduplication and labelling.
    keyed = eligible.withColumn("_row", fingerprint(eligible.columns))
    labels = attach_labels(
        keyed.select("_row", *EVENT_IDS).distinct(),
        lookups,
        find_hot_keys(eligible, *EVENT_IDS),
    )
    return (
        keyed.dropDuplicates(["_row"])
        .join(labels.drop(*EVENT_IDS).hint("merge"), "_row")
        .drop("_row")
    )
