"""Emit customers that require action as their events arrive."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ringfence.operators.actions import event_links, latest_actions, suppress_actioned
from ringfence.operators.skew import CountedLookup, HotKeys
from ringfence.scratch import materialize
from ringfence.sources.keyed_table import KeyedTable
from ringfence.sources.stores import open_emitted_actions_table
from ringfence.streaming.expiry import STATE_RETENTION, StateExpiry
from ringfence.streaming.repeats import deduplicate_stream
from ringfence.streaming.sinks import upsert_batches


def start_action_list(
    events_df: DataFrame,
    scores_df: DataFrame,
    actions_df: DataFrame,
    hot_keys: HotKeys,
    folder: str,
    interval: str | None = None,
    retention: timedelta = STATE_RETENTION,
) -> StreamingQuery:
    """Append each unactioned customer of a flagged session-day to ``folder``, once per day.

    ``scores_df`` and ``actions_df`` are static tables, evaluated once at startup. Deduplication state for a customer
    and day is kept until ``retention`` after that day; later events are checked against the day's stored rows.
    If the flagged session-days are too large to broadcast, the join is salted on ``hot_keys``.
    """
    spark = events_df.sparkSession
    table = open_emitted_actions_table(spark, folder)
    expiry = StateExpiry.of_stream(spark, folder, retention)
    flagged_lookup = CountedLookup.of(scores_df.filter("flagged").select("session_key"))
    latest_actions_df = materialize(latest_actions(actions_df))
    links_df = flagged_lookup.join_to(
        event_links(events_df), "session_key", "semi", hot_keys, ["customerid"]
    )
    customer_days_df = links_df.select(
        col("session_date").alias("run_date"), "customerid"
    )
    candidates_df = deduplicate_stream(
        customer_days_df, partial(expiry.with_timers, day=col("run_date"))
    ).drop("expires")
    return upsert_batches(
        candidates_df,
        table,
        interval,
        lambda batch_df: suppress_actioned(
            _exclude_emitted(table, batch_df), latest_actions_df
        ),
    )


def _exclude_emitted(table: KeyedTable, candidates_df: DataFrame) -> DataFrame:
    """Keep all candidates from the first retention period, plus later ones not already in ``table``."""
    on_time_df, late_df = (
        candidates_df.filter(condition).drop("term")
        for condition in ("term = 0", "term > 0")
    )
    if late_df.isEmpty():
        return on_time_df
    return on_time_df.unionByName(
        late_df.join(table.lookup(late_df).hint("merge"), table.keys, "anti")
    )
