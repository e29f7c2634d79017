"""Aggregate categorical features to one row of modes per session-day."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ringfence.operators.category_stats import most_frequent_category
from ringfence.operators.columns import category_array, expand_array, require_columns
from ringfence.operators.skew import find_hot_keys
from ringfence.settings import CATEGORY_FEATURES

MAX_COLLECTED_ROWS = 40
_ROW_COUNTERS = 1 << 21

# Compute the mode at each position of `rows`, an array of equal-length arrays. Two rows either match or tie,
# so `least` is enough. For more rows, sort the values and take the first longest run.
_COLUMN_MODES_SQL = """
CASE size(rows)
    WHEN 1 THEN rows[0]
    WHEN 2 THEN zip_with(rows[0], rows[1], (one, other) -> least(one, other))
    ELSE transform(rows[0], (initial, position) -> CASE
        WHEN forall(rows, row -> row[position] = initial) THEN initial
        ELSE aggregate(
            sort_array(transform(rows, row -> row[position])),
            struct('' AS value, 0 AS run, '' AS best, 0 AS best_run),
            (seen, value) -> CASE
                WHEN value <> seen.value AND seen.run > 0
                    THEN struct(value, 1 AS run, seen.best, seen.best_run)
                WHEN seen.run < seen.best_run
                    THEN struct(value, seen.run + 1 AS run, seen.best, seen.best_run)
                ELSE struct(value, seen.run + 1 AS run, value AS best, seen.run + 1 AS best_run)
            END
        ).best
    END)
END
"""

# Count each value at each (1-based) position of `rows` by run-length encoding the sorted values.
_COLUMN_COUNTS_SQL = """
flatten(transform(
    transform(rows[0], (initial, at) -> sort_array(transform(rows, row -> row[at]))),
    (sorted, at) -> flatten(transform(
        array(filter(sequence(1, size(sorted)), stop -> sorted[stop - 1] IS DISTINCT FROM get(sorted, stop))),
        stops -> transform(stops, (stop, run) -> struct(
            at + 1 AS position,
            sorted[stop - 1] AS category,
            0L AS counted,
            stop - coalesce(get(stops, run - 1), 0) AS gathered
        ))
    ))
))
"""


def aggregate_modes(
    keyed: DataFrame, features: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Return the mode of each feature per ``session_key`` as the ``categories`` array.

    Nulls are treated as ``''`` and ties resolve to the smallest value. A typical session-day has only a few rows,
    so its modes are computed from a collected array. Hot keys are never collected and use a distributed count
    instead. Spark's built-in ``mode`` would hold all of a hot key's values in one task's memory.
    """
    df = category_rows(keyed, features)
    if not features:
        return df.distinct()
    hot_keys = find_hot_keys(keyed, "session_key")
    if not hot_keys.complete:
        return modes_from_counts(count_session_values(df))
    if hot_keys.pieces:
        is_hot = hot_keys.contains("session_key")
        df = df.filter(~is_hot).union(
            modes_from_counts(count_session_values(df.filter(is_hot)))
        )
    return modes_from_rows(df).drop("rows")


def mode_columns(
    keyed: DataFrame, features: Sequence[str] = CATEGORY_FEATURES
) -> DataFrame:
    """Return :func:`aggregate_modes` with one column per feature."""
    return expand_array(aggregate_modes(keyed, features), "categories", features)


def category_rows(keyed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select ``session_key`` and combine the ``features`` columns into the ``categories`` array."""
    require_columns(keyed, features, "the category feed")
    return keyed.select("session_key", category_array(features).alias("categories"))


def modes_from_rows(df: DataFrame) -> DataFrame:
    """Collect each session-day into ``rows`` and add its modes as ``categories``. Group sizes must be bounded."""
    collected = df.groupBy("session_key").agg(collect_list("categories").alias("rows"))
    return collected.withColumn("categories", expr(_COLUMN_MODES_SQL))


def count_session_values(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count occurrences of each ``category`` per ``session_key``, ``position`` and ``group_cols``."""
    exploded = df.select(
        "session_key",
        *group_cols,
        posexplode("categories").alias("position", "category"),
    )
    return exploded.groupBy(*exploded.columns).agg(count("*").alias("counts"))


def modes_from_counts(counts: DataFrame) -> DataFrame:
    """Compute the modes (``categories``) from :func:`count_session_values`, for session-days of any size."""
    mode = most_frequent_category(col("counts"), col("category"))["category"]
    ordered_modes = sort_array(collect_list(struct("position", "winner")))["winner"]
    modes_by_position = counts.groupBy("session_key", "position").agg(
        mode.alias("winner")
    )
    return modes_by_position.groupBy("session_key").agg(
        ordered_modes.alias("categories")
    )


def mark_hot_keys(df: DataFrame) -> DataFrame:
    """Add ``is_heavy``, which is false for at most ``MAX_COLLECTED_ROWS`` rows per ``session_key`` in each task.

    No upfront scan is needed, so this also detects keys that become hot in a running stream. Keys are hashed into a
    fixed number of counters, so collisions can cause false positives but never false negatives.
    """

    def mark_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_ROW_COUNTERS, np.uint32)
        for batch in batches:
            buckets = batch["_counter"].to_numpy()
            np.add.at(counts, buckets, 1)
            yield batch.drop_columns("_counter").append_column(
                "is_heavy", pa.array(counts[buckets] > MAX_COLLECTED_ROWS)
            )

    bucketed = df.withColumn(
        "_counter", pmod(xxhash64("session_key"), lit(_ROW_COUNTERS))
    )
    return bucketed.mapInArrow(
        mark_partition, df.withColumn("is_heavy", lit(None).cast("boolean")).schema
    )


def running_counts(marked: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute running ``counts`` per ``session_key`` and ``group_cols`` over a stream from :func:`mark_hot_keys`.

    The entry at ``position`` 0 holds the session-day's row count. Until a row is marked ``is_heavy``, that entry also
    collects the rows and holds their modes in ``categories``. After that, ``categories`` is null and each ``category``
    gets a distributed count at its 1-based position, including the rows already collected.
    """
    session_cols = ["session_key", *group_cols]
    key_cols = [*session_cols, "position", "category"]
    is_hot = col("is_heavy")
    values = when(is_hot, array_prepend("categories", "")).otherwise(array(lit("")))
    non_hot_categories = when(~is_hot, col("categories")).alias("light")
    entries = marked.select(*session_cols, non_hot_categories, values.alias("values"))
    entries = entries.select(
        *session_cols, "light", posexplode("values").alias("position", "category")
    )
    state = entries.groupBy(*key_cols).agg(
        count("*").alias("counted"), collect_list("light").alias("rows")
    )

    n_collected = size("rows")
    direct_counts = array(
        struct("position", "category", "counted", lit(0).alias("gathered"))
    )
    modes = when(n_collected == col("counted"), expr(_COLUMN_MODES_SQL))
    partial_counts = when(
        n_collected.between(1, col("counted") - 1),
        concat(direct_counts, expr(_COLUMN_COUNTS_SQL)),
    ).otherwise(direct_counts)
    with_modes = state.select(
        *session_cols, modes.alias("categories"), partial_counts.alias("shares")
    )
    # Both partial counts arrive as monotonically increasing updates, so the maximum of each is its latest value.
    counts = (F.max("counted") + F.max("gathered")).alias("counts")
    updates = with_modes.select(*session_cols, "categories", inline("shares"))
    return updates.groupBy(*key_cols).agg(
        counts, max_by("categories", "counted").alias("categories")
    )
