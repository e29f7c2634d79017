"""Daily job that scores sessions and lists the customers to act on.

Writes three outputs, each partitioned by day: ``audit/`` with the unencoded categories, ``scores/`` with
every session-day's cluster and distance, and ``action_lists/``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ringfence.functions.keys import extract_session_date
from ringfence.model import Model
from ringfence.operators.actions import candidates_by_day, event_links, mark_actioned
from ringfence.operators.assembly import assemble_inputs
from ringfence.operators.columns import category_array, quoted
from ringfence.operators.filters import filter_date_range
from ringfence.operators.modes import mode_columns
from ringfence.operators.scoring import (
    cluster_assignment_step,
    score_sessions,
    with_decision,
)
from ringfence.operators.tallies import DailyMetrics, Reports
from ringfence.scratch import materialize
from ringfence.settings import DateRange, yesterday
from ringfence.sources.csv_outputs import ActionLists
from ringfence.sources.day_tables import overwrite_partitions
from ringfence.sources.schemas import FEED_KEYS, to_ddl
from ringfence.sources.tables import TableReader

log = logging.getLogger(__name__)

LIST_INPUTS = ("signup_events", "detections", "risk_alerts", "enforcements")
SCORES_SCHEMA = {
    "session_key": "string",
    "session_date": "date",
    "cluster_id": "int",
    "distance": "double",
    "flagged": "boolean",
}


def run_scoring(
    tables: TableReader, model: Model, folder: str, day: date | None = None
) -> DataFrame:
    """Score ``day`` (default: yesterday), overwrite its outputs and return the written action list."""
    days = DateRange.single(day or yesterday())
    _score_days(tables, model, folder, days)
    return action_lists(tables.spark, folder).read(days.days())


def run_backfill(
    tables: TableReader,
    model: Model,
    folder: str,
    days: DateRange,
    days_per_pass: int = 14,
) -> DataFrame:
    """Backfill any of ``days`` without a complete action list and return the lists for the full range.

    Consecutive days are batched into one input scan, so an interruption loses at most ``days_per_pass`` days of work.
    """
    store = action_lists(tables.spark, folder)
    for batch in _consecutive_day_ranges(
        [day for day in days.days() if not store.is_complete(day)], days_per_pass
    ):
        _score_days(tables, model, folder, batch)
    return store.read(days.days())


def action_lists(spark: SparkSession, folder: str) -> ActionLists:
    """Return the action list store under the scoring output ``folder``."""
    return ActionLists(spark, f"{folder}/action_lists")


def read_scores(spark: SparkSession, folder: str, days: DateRange) -> DataFrame:
    """Read the scores for ``days`` from the scoring output ``folder``."""
    return filter_date_range(
        spark.read.schema(to_ddl(SCORES_SCHEMA)).parquet(f"{folder}/scores"),
        "session_date",
        days,
    )


def audited_features(tables: TableReader) -> list[str]:
    """Return the audit snapshot features: all non-key category feed columns, whether or not a model uses them."""
    return [name for name in tables["category_feed"].columns if name not in FEED_KEYS]


def write_audit_snapshot(
    modes_df: DataFrame, folder: str, days: DateRange | None = None
) -> DataFrame:
    """Write each session-day's category modes (one column per feature), partitioned by day, and read them back."""
    day = extract_session_date(col("session_key")).alias("session_date")
    features = modes_df.drop("session_key").columns
    return overwrite_partitions(
        modes_df.select("session_key", day, *map(quoted, features)),
        folder,
        "session_date",
        days,
    )


def list_candidates(
    tables: TableReader, scores_df: DataFrame, days: DateRange
) -> tuple[DataFrame, Reports]:
    """Return the materialized action list rows (``run_date``, ``customerid``) and their daily metrics."""
    links_df = event_links(tables["signup_events"], days)
    actions_df = tables.actions(DateRange(days.first))
    is_actioned = col("actioned")
    metrics = DailyMetrics(
        "run_date",
        days,
        candidates=lit(True),
        already_actioned=is_actioned,
        listed=~is_actioned,
    )
    candidates_df = materialize(
        metrics.watch(mark_actioned(candidates_by_day(links_df, scores_df), actions_df))
    )
    return candidates_df.filter(~is_actioned).drop("actioned"), metrics.counts()


def _score_days(
    tables: TableReader, model: Model, folder: str, days: DateRange
) -> None:
    feeds = tables.feature_feeds(days)
    audit_cols = audited_features(tables)
    feeds.require(model.manifest)
    tables.require(*LIST_INPUTS)

    if feeds.sessions:
        write_audit_snapshot(
            feeds.sessions.modes.drop("event_time"), f"{folder}/audit", days
        )
        decisions_df = score_sessions(feeds, model)
    else:
        snapshot_df = write_audit_snapshot(
            mode_columns(feeds.categories, audit_cols), f"{folder}/audit", days
        )
        modes_df = snapshot_df.select(
            "session_key", category_array(audit_cols).alias("categories")
        )
        clustered_df = assemble_inputs(
            feeds.numeric,
            modes_df,
            audit_cols,
            [model.manifest],
            "left",
            cluster_assignment_step(model),
        )
        decisions_df = with_decision(clustered_df, model.calibration)
    metric_exprs = {
        "numeric_rows": col("n_rows"),
        "session_days": lit(True),
        "flagged": col("flagged"),
    }
    metrics = DailyMetrics("session_date", days, **metric_exprs)
    scores_df = overwrite_partitions(
        metrics.watch(decisions_df).select(*SCORES_SCHEMA),
        f"{folder}/scores",
        "session_date",
        days,
    )

    action_list_df, customer_counts = list_candidates(tables, scores_df, days)
    reports = {
        day: session_counts | customer_counts[day]
        for day, session_counts in metrics.counts().items()
    }
    action_lists(tables.spark, folder).deliver(action_list_df, reports)
    for day, report in reports.items():
        log.info(
            "action list of %s by model version %d: %s", day, model.version, report
        )


def _consecutive_day_ranges(
    days: Sequence[date], max_length: int
) -> Iterator[DateRange]:
    """Group ``days``, sorted ascending, into ranges of at most ``max_length`` consecutive days."""
    batch: list[date] = []
    for day in days:
        if batch and (day - batch[-1] > timedelta(days=1) or len(batch) == max_length):
            yield DateRange(batch[0], batch[-1])
            batch = []
        batch.append(day)
    if batch:
        yield DateRange(batch[0], batch[-1])
