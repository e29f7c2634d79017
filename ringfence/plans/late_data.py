"""Incremental jobs that merge late-arriving data into stored tables.

Each job is idempotent and writes only the rows that change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    zeroifnull,
)

from ringfence.model import Model
from ringfence.operators.assembly import FeatureFeeds
from ringfence.operators.bloom import BloomFilter
from ringfence.operators.changes import Changes, compute_checksums
from ringfence.operators.columns import require_columns
from ringfence.operators.filters import filter_date_range, with_key_parts
from ringfence.operators.labels import LabelFeeds, label_events, reported_customers
from ringfence.operators.means import MEAN_PARTS, aggregate_means, merge_means
from ringfence.operators.scoring import score_sessions
from ringfence.operators.skew import broadcast_or_salted_join
from ringfence.scratch import materialize
from ringfence.settings import NUMERIC_LAYOUT, DateRange
from ringfence.sources.deliveries import NUMERIC_FEED, Delivery, parse_delivery
from ringfence.sources.keyed_table import KeyedTable

_MERGED_FILES = "merged_files"
_DISTANCE_TOLERANCE = 1e-12


def store_on_time_means(table: KeyedTable, numeric: DataFrame) -> None:
    """Sync the means table with all current on-time rows that have a key, preserving data from late files.

    Only session-days whose row count or values changed are re-aggregated. A session-day with no remaining on-time
    rows keeps just its late data, or is deleted if it has none. Changes are detected with checksums which, unlike a
    list of merged files, stay valid when the feed's files are rewritten or compacted.
    """
    value_columns = [*NUMERIC_LAYOUT.scalars, NUMERIC_LAYOUT.vector]
    require_columns(numeric, value_columns, "the numeric feed")
    on_time = table.read().filter(col("n_rows") > col("late_rows"))
    checksums = compute_checksums(
        [numeric.select("session_key", *value_columns)], "session_key"
    )
    changes = Changes.between(on_time, checksums, "session_key")
    if table.has_revision(0):
        if not changes:
            return
        numeric = BloomFilter.of(
            changes.changed, "session_key", changes.n_changed
        ).sift(numeric, "session_key")

    means = (
        _join_stored_means(table, numeric)
        .drop("checksum")
        .join(changes.changed, "session_key")
    )
    late = col("late")
    missing_from_source = table.lookup(with_key_parts(changes.vanished)).withColumn(
        "checksum", lit(None)
    )
    updates = _build_means_rows(means, merge_means(col("added"), late), late)
    late_only = _build_means_rows(
        missing_from_source.filter(late.isNotNull()), late, late
    )
    table.upsert(
        updates.union(late_only), removed=missing_from_source.filter(late.isNull())
    )


def merge_numeric_files(table: KeyedTable, delivery: Delivery) -> None:
    """Merge rows from unprocessed files into the means table.

    File paths are committed in the same revision as their rows, so an interrupted run cannot write only one of them.
    """
    merged_files = table.attached(_MERGED_FILES, "file_path string")
    new_headers = materialize(delivery.headers.join(merged_files, "file_path", "anti"))
    if new_headers.isEmpty():
        return
    new_rows = parse_delivery(Delivery(new_headers, delivery.records), NUMERIC_FEED)
    means = _join_stored_means(table, new_rows)
    added = col("added")
    updates = _build_means_rows(
        means, merge_means(added, col("stored")), merge_means(added, col("late"))
    )
    table.upsert(updates, attachments={_MERGED_FILES: new_headers.select("file_path")})


def store_on_time_scores(
    table: KeyedTable, feeds: FeatureFeeds, model: Model, days: DateRange | None = None
) -> None:
    """Score the on-time ``feeds`` for ``days`` (all days by default) and upsert new or changed scores.

    Session-days with no remaining on-time rows are deleted; :func:`rescore_late_sessions` reinserts any with late rows.
    """
    scored = score_sessions(feeds, model)
    on_time = filter_date_range(table.read(), "session_date", days).filter(
        isnotnull("on_time_distance")
    )
    stored = on_time.select(*table.keys, "was_flagged", "on_time_distance")
    distance_changed = (
        F.abs(col("distance") - col("on_time_distance")) > _DISTANCE_TOLERANCE
    )
    flag_changed = ~col("flagged").eqNullSafe(col("was_flagged"))
    changes = materialize(
        scored.join(stored, table.keys, "full").filter(distance_changed | flag_changed)
    )
    if not table.has_revision(0) or not changes.isEmpty():
        updates = changes.withColumns(
            {"was_flagged": col("flagged"), "on_time_distance": col("distance")}
        )
        table.upsert(
            updates.filter(isnotnull("flagged")),
            removed=changes.filter(isnull("flagged")),
        )


def rescore_late_sessions(
    table: KeyedTable, on_time: FeatureFeeds, late: FeatureFeeds, model: Model
) -> None:
    """Rescore the session-days that have late rows, using all their on-time and late rows."""
    late = FeatureFeeds(materialize(late.numeric), materialize(late.categories))
    keys = late.numeric.select("session_key").union(
        late.categories.select("session_key")
    )
    affected = materialize(with_key_parts(keys.distinct()))
    scored = score_sessions(on_time.narrowed_to(affected).union(late), model).join(
        affected, "session_key", "semi"
    )
    score = struct("cluster_id", "distance", "flagged")
    stored = table.lookup(affected).select(
        "session_key", "was_flagged", "on_time_distance", score.alias("stored_score")
    )
    _upsert_if_nonempty(
        table,
        scored.join(stored, "session_key", "left").filter(
            ~score.eqNullSafe(col("stored_score"))
        ),
    )


def store_labels_at_close(
    table: KeyedTable, events: DataFrame, feeds: LabelFeeds, window: DateRange
) -> None:
    """Label events using only the reports within ``window``, and upsert rows that are new or whose tag increased."""
    labelled = label_events(
        events.filter(isnotnull("sessionid")), feeds, window, [], late_reports=False
    )
    joined = labelled.join(
        table.read().select(*table.keys, "tag_at_close"), table.keys, "left"
    )
    changed = joined.filter(isnull("tag_at_close") | (col("tag") > col("tag_at_close")))
    _upsert_if_nonempty(table, changed.withColumn("tag_at_close", col("tag")))


def merge_late_reports(
    table: KeyedTable, customer_reports: DataFrame, window: DateRange
) -> None:
    """Relabel rows that were non-fraud when ``window`` closed but whose customer was reported later."""
    late_reports = filter_date_range(
        reported_customers(customer_reports), "report_date", DateRange(window.day_after)
    )
    first_reports = late_reports.groupBy("customerid").agg(
        F.min("report_date").alias("reported_on")
    )
    non_fraud_at_close = table.read().filter(col("tag_at_close") == 0)
    reported = broadcast_or_salted_join(
        non_fraud_at_close, first_reports, "customerid", "inner", ["sessionid"]
    )
    changed = reported.filter(
        isnull("relabelled_on") | (col("reported_on") < col("relabelled_on"))
    )
    _upsert_if_nonempty(
        table, changed.withColumns({"tag": lit(1), "relabelled_on": col("reported_on")})
    )


def merge_actions(ledger: KeyedTable, actions: DataFrame) -> None:
    """Merge the dates in ``actions`` into each customer's ledger entry, deduplicating the dates."""
    incoming = materialize(
        actions.groupBy("customerid").agg(collect_set("action_date").alias("added"))
    )
    existing_dates = coalesce("action_dates", array().cast("array<date>"))
    dates = array_sort(array_union(existing_dates, "added"))
    entries = incoming.join(ledger.lookup(incoming), "customerid", "left").filter(
        size(dates) > size(existing_dates)
    )
    updates = entries.select(
        "customerid",
        array_min(dates).alias("first_action"),
        array_max(dates).alias("last_action"),
        size(dates).alias("action_days"),
        dates.alias("action_dates"),
    )
    _upsert_if_nonempty(ledger, updates)


def _upsert_if_nonempty(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert ``updates``, skipping an empty write unless it creates the table's first revision."""
    if not table.has_revision(0) or not (updates := materialize(updates)).isEmpty():
        table.upsert(updates)


def _join_stored_means(table: KeyedTable, numeric: DataFrame) -> DataFrame:
    """Aggregate ``numeric`` into ``added`` means, then left-join the ``stored`` means and their ``late`` portion."""
    means_struct = struct(*MEAN_PARTS)
    added = with_key_parts(aggregate_means(numeric, with_counts=True)).select(
        *table.keys, means_struct.alias("added")
    )
    if table.has_revision(0):
        added = materialize(added)
    stored = table.lookup(added).select(
        "session_key", means_struct.alias("stored"), "late", "checksum"
    )
    return added.join(stored.hint("merge"), "session_key", "left")


def _build_means_rows(
    means: DataFrame, overall_means: Column, late_means: Column
) -> DataFrame:
    passthrough_columns = "session_key", "session_date", "checksum"
    rows = means.select(
        *passthrough_columns, overall_means.alias("whole"), late_means.alias("late")
    )
    return rows.select(
        *passthrough_columns,
        "whole.*",
        "late",
        zeroifnull("late.n_rows").alias("late_rows"),
    )
