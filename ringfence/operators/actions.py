"""Map flagged sessions to customers and suppress those that have already been actioned."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    to_date,
    zeroifnull,
)

from ringfence.functions.keys import session_key
from ringfence.operators.filters import (
    ENFORCEMENT_PLACEHOLDERS,
    filter_date_range,
    is_valid_customer,
)
from ringfence.operators.skew import (
    NO_HOT_KEYS,
    CountedLookup,
    broadcast_or_salted_join,
)
from ringfence.settings import DateRange


def union_action_feeds(
    detections: DataFrame,
    risk_alerts: DataFrame,
    enforcements: DataFrame,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Return ``customerid`` and ``action_date`` for other systems' actions in ``date_range``, without deduplicating.

    Actions comprise all detections, critical alerts and active enforcements.
    """
    feeds = (
        (detections, "customerid", "detection_date"),
        (
            risk_alerts.filter(col("risk_level") == "CRITICAL"),
            "customer_id",
            "alert_date",
        ),
        (
            enforcements.filter(col("status") == "Enforced"),
            "customerid",
            "last_updated",
        ),
    )
    actions = (
        filter_date_range(feed, time_col, date_range)
        .filter(isnotnull(customer_col))
        .select(
            col(customer_col).cast("string").alias("customerid"),
            to_date(time_col).alias("action_date"),
        )
        for feed, customer_col, time_col in feeds
    )
    return reduce(DataFrame.union, actions)


def event_links(events: DataFrame, date_range: DateRange | None = None) -> DataFrame:
    """Link session-day to customer for each sign-up event in ``date_range`` that has both, without deduplicating."""
    event_date = to_date("event_ts")
    return (
        filter_date_range(events, "event_ts", date_range)
        .filter(isnotnull("sessionid") & is_valid_customer(ENFORCEMENT_PLACEHOLDERS))
        .select(
            session_key(col("sessionid"), event_date).alias("session_key"),
            "sessionid",
            "customerid",
            event_date.alias("session_date"),
        )
    )


def filter_flagged_links(
    links: DataFrame, scored: DataFrame, evidence_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the links whose session-day is flagged in ``scored``, adding its ``evidence_cols``."""
    flagged = scored.filter("flagged").select("session_key", *evidence_cols)
    return broadcast_or_salted_join(
        links, flagged, "session_key", "inner", ["customerid"], distinct=True
    )


def candidates_by_day(links: DataFrame, scored: DataFrame) -> DataFrame:
    """Return the distinct ``run_date`` and ``customerid`` pairs with a flagged session on that date."""
    return (
        filter_flagged_links(links, scored)
        .select(col("session_date").alias("run_date"), "customerid")
        .distinct()
    )


def mark_actioned(candidates: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``actioned``: whether the customer has an action on or after the row's ``run_date``."""
    lookup = CountedLookup.of(candidates)
    joined = lookup.rows.join(
        latest_actions(_filter_candidate_actions(lookup, actions)), "customerid", "left"
    )
    is_actioned = coalesce(col("action_date") >= col("run_date"), lit(False))
    return joined.select(*candidates.columns, is_actioned.alias("actioned"))


def suppress_actioned(candidates: DataFrame, actions: DataFrame) -> DataFrame:
    """Drop candidates that have an action on or after their ``run_date``."""
    return mark_actioned(candidates, actions).filter(~col("actioned")).drop("actioned")


def latest_actions(actions: DataFrame) -> DataFrame:
    """Return the latest action date for each customer, which is all that suppression needs."""
    return actions.groupBy("customerid").agg(F.max("action_date").alias("action_date"))


def earliest_action(candidates: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the earliest action date as ``detection_date`` for each candidate present in ``actions``."""
    history = _filter_candidate_actions(
        CountedLookup.of(candidates.select("customerid")), actions
    )
    return history.groupBy("customerid").agg(
        F.min("action_date").alias("detection_date")
    )


def _filter_candidate_actions(
    candidates: CountedLookup, actions: DataFrame
) -> DataFrame:
    """Semi-join ``actions`` to the candidates to reduce the history before aggregation.

    If the join needs a shuffle, actions are first pruned with the candidates' Bloom filter and deduplicated, so at
    most one row per customer and day enters it.
    """
    return candidates.join_to(actions, "customerid", "semi", NO_HOT_KEYS, [], thin=True)


def stage_counts(scored: DataFrame, marked_candidates: DataFrame) -> DataFrame:
    """Return a single row of funnel counts for each stage, from raw numeric rows to listed customers.

    ``scored`` must include an ``in_risky_cluster`` flag for each session-day.
    """
    stages = scored.unionByName(
        marked_candidates.select("actioned"), allowMissingColumns=True
    )
    return stages.agg(
        zeroifnull(F.sum("n_rows")).alias("numeric_rows"),
        count("session_key").alias("session_days"),
        count_if(~col("has_categories")).alias("without_categories"),
        count_if("in_risky_cluster").alias("in_risky_cluster"),
        count_if("flagged").alias("flagged"),
        count("actioned").alias("candidates"),
        count_if("actioned").alias("suppressed"),
        count_if(~col("actioned")).alias("listed"),
    )
