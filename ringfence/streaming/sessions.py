"""Update session-day features and scores incrementally as rows arrive.

Running sums and counts are kept in Spark's state store, so a batch reads and writes only its own keys. Each task
pre-aggregates its numeric rows before the shuffle. A typical session-day has few category rows, which share one state
entry; hot keys are counted per category value to spread them across partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ringfence.model import Model
from ringfence.operators.assembly import (
    FeatureFeeds,
    assemble_session_inputs,
    build_session_prefilter,
)
from ringfence.operators.category_stats import most_frequent_category
from ringfence.operators.columns import expand_array
from ringfence.operators.filters import add_session_key, with_key_parts
from ringfence.operators.means import (
    MEAN_PARTS,
    partial_totals,
    merge_means,
    running_means,
)
from ringfence.operators.modes import (
    category_rows,
    mark_hot_keys,
    mode_columns,
    running_counts,
)
from ringfence.operators.scoring import (
    cluster_assignment_step,
    score_sessions,
    with_decision,
)
from ringfence.settings import CATEGORY_FEATURES, NUMERIC_LAYOUT
from ringfence.sources.keyed_table import KeyedTable
from ringfence.sources.stores import open_means_table, modes_table, scores_table
from ringfence.streaming.expiry import (
    UNBOUNDED_RETENTION,
    STATE_RETENTION,
    TIMER_COLUMNS,
    StateExpiry,
    redo_expired,
)
from ringfence.streaming.sinks import upsert_batches


def start_means(
    numeric_df: DataFrame,
    folder: str,
    interval: str | None = None,
    retention: timedelta = STATE_RETENTION,
) -> StreamingQuery:
    """Upsert running means into the table at ``folder``.

    A session-day's state is evicted ``retention`` after its day ends. The table is read only for batches with rows
    that arrive after eviction, and only for the affected date partitions.
    """
    spark = numeric_df.sparkSession
    table = open_means_table(spark, folder)
    expiry = StateExpiry.of_stream(spark, folder, retention)
    partials_df = expiry.with_timers(
        partial_totals(add_session_key(numeric_df), NUMERIC_LAYOUT, packed=False)
    )
    means_df = with_key_parts(running_means(partials_df).drop("expires"))
    return upsert_batches(
        means_df,
        table,
        interval,
        partial(restore_expired, table),
        only_if=expiry.has_begun,
    )


def restore_expired(table: KeyedTable, changed: DataFrame) -> DataFrame:
    """Merge ``changed`` means from later retention periods with the aggregates stored before their state expired.

    A stored row from an earlier period supplies that aggregate. It is saved as ``expired`` for the period's next batches.
    """
    late_df = changed.filter(col("term") > 0)
    aggregate = struct(*MEAN_PARTS)
    if late_df.isEmpty():
        return changed
    stored_df = table.lookup(late_df).select(
        "session_key",
        struct("term", "expired", aggregate.alias("whole")).alias("stored"),
    )
    expired_aggregate = when(
        col("stored.term") == col("term"), col("stored.expired")
    ).otherwise(col("stored.whole"))
    joined_df = late_df.join(stored_df.hint("merge"), "session_key", "left").withColumn(
        "expired", expired_aggregate
    )
    merged_df = joined_df.withColumn("whole", merge_means(aggregate, col("expired")))
    restored_df = merged_df.select(*table.keys, "term", "expired", "whole.*")
    return changed.filter(col("term") == 0).unionByName(
        restored_df, allowMissingColumns=True
    )


def start_modes(
    categories_df: DataFrame,
    folder: str,
    features: Sequence[str] = CATEGORY_FEATURES,
    interval: str | None = None,
    history: Callable[[], DataFrame] | None = None,
    retention: timedelta = STATE_RETENTION,
) -> StreamingQuery:
    """Upsert category modes into the table at ``folder``; new rows can change a previously written mode.

    Each call to ``history`` must reopen the feed as a table containing at least every row streamed so far. A
    session-day's state is then evicted ``retention`` after its day ends, and its modes are recomputed from that table
    if more rows arrive. Without ``history``, state is kept indefinitely.
    """
    spark = categories_df.sparkSession
    expiry = StateExpiry.of_stream(
        spark, folder, retention if history else UNBOUNDED_RETENTION
    )
    session_groups = _running_counts(categories_df, features, expiry).groupBy(
        "session_key", *TIMER_COLUMNS
    )
    modes_df = expand_array(
        session_groups.agg(F.max("counts").alias("n_rows"), _aggregate_modes(features)),
        "categories",
        features,
    )

    def recompute_modes(late_keys_df: DataFrame) -> DataFrame:
        history_df = build_session_prefilter(late_keys_df)(add_session_key(history()))
        row_counts_df = history_df.groupBy("session_key").agg(
            count("*").alias("n_rows")
        )
        return with_key_parts(
            mode_columns(history_df, features).join(
                row_counts_df.hint("merge"), "session_key"
            )
        )

    updates_df = with_key_parts(modes_df.drop("expires"))
    table = modes_table(spark, folder, features)
    return upsert_batches(
        updates_df,
        table,
        interval,
        partial(redo_expired, recompute_modes),
        only_if=expiry.has_begun,
    )


def start_scoring(
    numeric_df: DataFrame,
    categories_df: DataFrame,
    model: Model,
    folder: str,
    interval: str | None = None,
    history: Callable[[], FeatureFeeds] | None = None,
    retention: timedelta = STATE_RETENTION,
) -> StreamingQuery:
    """Upsert scores computed from both feeds into the table at ``folder``, clearing flags that no longer apply.

    Updates from both feeds are combined into one state entry per session-day. It holds the current modes and the
    packed numeric totals, roughly one per task that contributed rows.
    ``history`` opens both feeds as tables and enables state expiry, as in :func:`start_modes`.
    """
    spark = numeric_df.sparkSession
    layout = model.manifest.numeric_layout
    features = model.manifest.categories
    expiry = StateExpiry.of_stream(
        spark, folder, retention if history else UNBOUNDED_RETENTION
    )
    partials_df = expiry.with_timers(
        partial_totals(add_session_key(numeric_df), layout)
    )
    updates_df = partials_df.unionByName(
        _running_counts(categories_df, features, expiry), allowMissingColumns=True
    )
    sessions_df = updates_df.groupBy("session_key", *TIMER_COLUMNS).agg(
        collect_list("totals").alias("totals"), _aggregate_modes(features)
    )

    def score(changed: DataFrame) -> DataFrame:
        assignments_df = assemble_session_inputs(
            changed, layout, features, model.manifest, cluster_assignment_step(model)
        )
        return with_decision(assignments_df, model.calibration)

    def rescore(late_keys_df: DataFrame) -> DataFrame:
        return score_sessions(history().narrowed_to(late_keys_df), model)

    table = scores_table(spark, folder)
    finalize_batch = partial(redo_expired, rescore, finish=score)
    return upsert_batches(
        sessions_df.drop("expires"),
        table,
        interval,
        finalize_batch,
        only_if=expiry.has_begun,
        otherwise=score,
    )


def _running_counts(
    categories_df: DataFrame, features: Sequence[str], expiry: StateExpiry
) -> DataFrame:
    """Compute :func:`~ringfence.operators.modes.running_counts` per session-day and retention period."""
    return running_counts(
        expiry.with_timers(
            mark_hot_keys(category_rows(add_session_key(categories_df), features))
        ),
        TIMER_COLUMNS,
    )


def _aggregate_modes(features: Sequence[str]) -> Column:
    """Aggregate the modes into ``categories``. Counts only increase, so the maximum over all updates is current."""
    position = col("position")
    counts = col("counts")
    category_columns = (
        when(position == index + 1, col("category")) for index in range(len(features))
    )
    modes_from_counts = array(
        *(
            most_frequent_category(counts, category)["category"]
            for category in category_columns
        )
    ).cast("array<string>")
    precomputed_modes = max_by("categories", when(position == 0, counts))
    return when(
        isnotnull(F.max(counts)), coalesce(precomputed_modes, modes_from_counts)
    ).alias("categories")
