"""Restatement job that detects corrections in the feeds and updates earlier results to match.

It adds two subfolders to an output folder of :mod:`ringfence.plans.scoring`. ``sessions/`` stores each
session-day's features and score with a checksum of its source rows, so only changed session-days are recomputed.
``restatements/`` stores, for every run, a snapshot of the previous action lists and the resulting diff.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from ringfence.model import Model
from ringfence.operators.assembly import FeatureFeeds, assemble_session_inputs
from ringfence.operators.changes import Changes, compute_checksums, find_changed_days
from ringfence.operators.columns import expand_array, quoted
from ringfence.operators.filters import filter_date_range, with_key_parts
from ringfence.operators.means import aggregate_means
from ringfence.operators.modes import aggregate_modes
from ringfence.operators.scoring import cluster_assignment_step, with_decision
from ringfence.plans.scoring import (
    LIST_INPUTS,
    SCORES_SCHEMA,
    action_lists,
    audited_features,
    list_candidates,
)
from ringfence.session import run_jobs_concurrently
from ringfence.settings import NUMERIC_LAYOUT, DateRange, NumericLayout
from ringfence.sources.csv_outputs import ActionLists
from ringfence.sources.day_tables import overwrite_changed_partitions
from ringfence.sources.files import is_complete, mark_complete
from ringfence.sources.keyed_table import KeyedTable
from ringfence.sources.model_store import compute_model_digest
from ringfence.sources.stores import open_sessions_table
from ringfence.sources.tables import TableReader

log = logging.getLogger(__name__)


def run_restatement(
    tables: TableReader, model: Model, folder: str, days: DateRange
) -> DataFrame:
    """Update the features, scores and action lists for ``days`` in ``folder`` to match a fresh run on ``tables``.

    Returns each ``run_date`` and ``customerid`` in the previous or current lists, with a ``change_kind`` of 'added',
    'withdrawn' or 'kept'. Unchanged days are not rewritten. A rerun after an interrupted run over the same days
    reports the changes from both, so no withdrawal is missed.
    """
    spark = tables.spark
    feeds = tables.feature_feeds(days)
    audit_features = audited_features(tables)
    feeds.require(model.manifest)
    tables.require(*LIST_INPUTS)
    lists = action_lists(spark, folder)
    run_folder = _find_incomplete_run(spark, folder, days)
    previous_lists = _snapshot_lists(lists, days, f"{run_folder}/before")

    table = open_sessions_table(spark, f"{folder}/sessions")
    restate_sessions(table, feeds, model, audit_features, days)
    sessions = filter_date_range(table.read(), "session_date", days)
    scored = sessions.filter(isnotnull("n_rows")).select(*SCORES_SCHEMA)
    modes = sessions.filter(isnotnull("categories")).select(
        "session_key", "session_date", "categories"
    )
    audit_snapshot = expand_array(modes, "categories", audit_features)
    run_jobs_concurrently(
        spark,
        lambda: overwrite_changed_partitions(
            scored, f"{folder}/scores", "session_date", days
        ),
        lambda: overwrite_changed_partitions(
            audit_snapshot, f"{folder}/audit", "session_date", days
        ),
        lambda: _overwrite_changed_lists(lists, tables, scored, days),
    )

    changes = _diff_lists(previous_lists, lists.read(days.days()))
    changes.write.mode("overwrite").parquet(f"{run_folder}/changes")
    mark_complete(spark, run_folder)
    return spark.read.schema(changes.schema).parquet(f"{run_folder}/changes")


def restate_sessions(
    table: KeyedTable,
    feeds: FeatureFeeds,
    model: Model,
    categories: Sequence[str],
    days: DateRange,
) -> None:
    """Upsert and delete session-days within ``days``, in one revision, so that ``table`` matches ``feeds``.

    Changing the model or the feature set invalidates every session-day.
    """
    defaults = (
        name for name in NUMERIC_LAYOUT.scalars if name in feeds.numeric.columns
    )
    layout = replace(
        NUMERIC_LAYOUT,
        scalars=tuple(
            dict.fromkeys([*defaults, *model.manifest.numeric_layout.scalars])
        ),
    )
    sources = (
        feeds.numeric.select(
            "session_key", *map(quoted, (*layout.scalars, layout.vector))
        ),
        feeds.categories.select("session_key", *map(quoted, categories)),
    )
    checksums = compute_checksums(
        sources,
        "session_key",
        repr((compute_model_digest(model), *layout.scalars, *categories)),
    )
    changes = Changes.between(
        filter_date_range(table.read(), "session_date", days), checksums, "session_key"
    )
    log.info(
        "%d session-days are new or have changed, and %d have vanished",
        changes.n_changed,
        changes.n_vanished,
    )
    if changes:
        feeds = (
            feeds.sifted_by(changes.changed, changes.n_changed)
            if table.has_revision(0)
            else feeds
        )
        updates = _score(changes.changed, feeds, model, layout, categories)
        table.upsert(updates, removed=with_key_parts(changes.vanished))


def _score(
    keys: DataFrame,
    feeds: FeatureFeeds,
    model: Model,
    layout: NumericLayout,
    categories: Sequence[str],
) -> DataFrame:
    """Join the numeric means and category modes to ``keys``, and score the session-days that have numeric rows."""
    for aggregated in aggregate_means(feeds.numeric, layout), aggregate_modes(
        feeds.categories, categories
    ):
        keys = keys.join(aggregated.hint("merge"), "session_key", "left")
    sessions = keys.withColumn("stored", struct("features", "categories"))
    assignments = assemble_session_inputs(
        sessions, layout, categories, model.manifest, cluster_assignment_step(model)
    )
    scores = {
        name: when(isnotnull("n_rows"), col(name))
        for name in ("cluster_id", "distance", "flagged")
    }
    return (
        with_decision(assignments, model.calibration)
        .withColumns(scores)
        .select("*", "stored.*")
    )


def _find_incomplete_run(spark: SparkSession, folder: str, days: DateRange) -> str:
    run_folders = (
        f"{folder}/restatements/days={days.first}_{days.last}/run={number}"
        for number in count()
    )
    return next(
        run_folder for run_folder in run_folders if not is_complete(spark, run_folder)
    )


def _snapshot_lists(lists: ActionLists, days: DateRange, folder: str) -> DataFrame:
    """Return a snapshot of the delivered lists, written to ``folder`` once, before any of them is overwritten."""
    delivered = lists.read(list(filter(lists.is_complete, days.days())))
    if not is_complete(lists.spark, folder):
        delivered.write.mode("overwrite").parquet(folder)
        mark_complete(lists.spark, folder)
    return lists.spark.read.schema(delivered.schema).parquet(folder)


def _overwrite_changed_lists(
    lists: ActionLists, tables: TableReader, scored: DataFrame, days: DateRange
) -> None:
    candidates, reports = list_candidates(tables, scored, days)
    delivered_days = list(filter(lists.is_complete, reports))
    unchanged_days = set(delivered_days) - find_changed_days(
        lists.read(delivered_days), candidates, "run_date"
    )
    if pending_reports := {
        day: report for day, report in reports.items() if day not in unchanged_days
    }:
        lists.deliver(
            candidates.filter(col("run_date").isin(list(pending_reports))),
            pending_reports,
        )


def _diff_lists(before: DataFrame, after: DataFrame) -> DataFrame:
    joined = before.withColumn("was", lit(True)).join(
        after.withColumn("is", lit(True)), before.columns, "full"
    )
    change_kind = (
        when(isnull("was"), "added").when(isnull("is"), "withdrawn").otherwise("kept")
    )
    return joined.select(*before.columns, change_kind.alias("change_kind"))
