"""Aggregate numeric features to one row of means per session-day.

Parsing the vector strings makes this the most expensive step of every job. With 136 Spark aggregates the plan is
too wide for whole-stage code generation and several times slower, so tasks parse and sum Arrow batches instead.
This is a two-phase aggregation: partial totals before the shuffle, then a merge of the sorted partials. A hot
session-day is shuffled as one row per task, and neither phase holds much more than one batch in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    posexplode,
    rint,
    struct,
    transform,
    try_divide,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from ringfence.functions.matrices import (
    add_to_groups,
    from_matrix,
    sum_by_group,
    slice_batches,
    pack_rows,
    to_matrix,
    unpack_rows,
)
from ringfence.functions.numbers import parse_vector_matrix
from ringfence.operators.columns import expand_array, quoted, require_columns
from ringfence.operators.vectors import MatrixStep
from ringfence.settings import NUMERIC_LAYOUT, NumericLayout

AS_FEATURES = MatrixStep(lambda vectors: [vectors], "features array<double>")
MEAN_PARTS = ("n_rows", "features", "value_counts")
_HEAVY_ROWS, _MAX_HELD_KEYS = 20, 100


def aggregate_means(
    keyed: DataFrame, layout: NumericLayout = NUMERIC_LAYOUT, with_counts: bool = False
) -> DataFrame:
    """Return the row count (``n_rows``) and feature means (``features``) per ``session_key``.

    Missing values are ignored, and a mean is null if all its values are missing. ``with_counts`` adds
    ``value_counts``, the number of non-missing values per feature, which :func:`merge_means` requires.
    """
    return finalize_means(
        partial_totals(keyed, layout), AS_FEATURES, with_counts=with_counts
    )


def mean_columns(keyed: DataFrame, layout: NumericLayout = NUMERIC_LAYOUT) -> DataFrame:
    """Return :func:`aggregate_means` in the feed's layout: one column per scalar and an array for the vector."""
    vector = F.slice("features", len(layout.scalars) + 1, layout.vector_width)
    return expand_array(
        aggregate_means(keyed, layout).withColumn(layout.vector, vector),
        "features",
        layout.scalars,
    )


def running_means(
    partials: DataFrame, layout: NumericLayout = NUMERIC_LAYOUT
) -> DataFrame:
    """Aggregate a stream of unpacked :func:`partial_totals` into running ``MEAN_PARTS``, grouped by its other columns.

    The partials are summed as vectors, so the state store holds one packed value per key.
    """
    group_cols = partials.drop("totals").columns
    width = len(layout.features)
    vector_sum = unwrap_udt(Summarizer.sum(array_to_vector(col("totals"))))["values"]
    # Each task has already pre-aggregated its rows, so defer Spark's partial aggregation until after the shuffle.
    totals = (
        partials.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(vector_sum.alias("totals"))
    )
    # Summarizer derives sums from running means, so round the counts to remove floating-point error.
    counts = transform(
        F.slice("totals", 2 + width, width), lambda count: rint(count).cast("bigint")
    )
    means = zip_with(
        F.slice("totals", 2, width),
        "value_counts",
        lambda total, count: try_divide(total, count),
    )
    count_cols = {
        "n_rows": rint(col("totals")[0]).cast("bigint"),
        "value_counts": counts,
    }
    return (
        totals.withColumns(count_cols)
        .withColumn("features", means)
        .select(*group_cols, *MEAN_PARTS)
    )


def partial_totals(
    keyed: DataFrame, layout: NumericLayout, packed: bool = True
) -> DataFrame:
    """Pre-aggregate to a few rows of ``totals`` per ``session_key``: row count, sums, then non-missing counts.

    ``totals`` is binary if ``packed``, otherwise an array. The hottest keys of each batch are buffered and merged into
    the next, so each task emits them only once. The input vector is either a string or a full-width array, as written
    by the loading jobs.
    """
    require_columns(keyed, [*layout.scalars, layout.vector], "the numeric feed")
    width = layout.vector_width
    encode_totals = pack_rows if packed else from_matrix
    is_parsed = (layout.vector, "array<double>") in keyed.dtypes

    def compute_row_totals(batch: pa.RecordBatch) -> np.ndarray:
        vector = (
            to_matrix(batch["vector"])
            if is_parsed
            else parse_vector_matrix(batch["vector"], width)
        )
        values = np.hstack([to_matrix(batch["scalars"]), vector])
        is_finite = np.isfinite(values)
        values[~is_finite] = 0.0
        return np.hstack([np.ones((len(batch), 1)), values, is_finite])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_keys = pa.array([], pa.string())
        hot_totals = np.empty((0, 1 + 2 * len(layout.features)))
        for batch in batches:
            keys = pa.concat_arrays(
                [hot_keys, batch["session_key"]]
            ).dictionary_encode()
            group_ids = keys.indices.to_numpy()[len(hot_totals) :]
            n_groups = len(keys.dictionary)
            totals = np.zeros((n_groups, hot_totals.shape[1]))
            for chunk in slice_batches([batch]):
                chunk_group_ids, group_ids = np.split(group_ids, [len(chunk)])
                add_to_groups(totals, chunk_group_ids, compute_row_totals(chunk))
            totals[: len(hot_totals)] += hot_totals
            hot_ids = np.flatnonzero(totals[:, 0] >= _HEAVY_ROWS)
            hot_ids = np.sort(
                hot_ids[np.argsort(-totals[hot_ids, 0], kind="stable")[:_MAX_HELD_KEYS]]
            )
            hot_keys = keys.dictionary.take(hot_ids)
            hot_totals = totals[hot_ids]
            for span in map(slice, [0, *hot_ids + 1], [*hot_ids, n_groups]):
                if span.start < span.stop:
                    yield pa.record_batch(
                        {
                            "session_key": keys.dictionary[span],
                            "totals": encode_totals(totals[span]),
                        }
                    )
        yield pa.record_batch(
            {"session_key": hot_keys, "totals": encode_totals(hot_totals)}
        )

    scalars = array(*map(quoted, layout.scalars)).cast("array<double>")
    projected = keyed.select(
        "session_key", scalars.alias("scalars"), col(layout.vector).alias("vector")
    )
    return projected.mapInArrow(
        aggregate_partition,
        f"session_key string, totals {'binary' if packed else 'array<double>'}",
    )


def finalize_means(
    partials: DataFrame,
    step: MatrixStep,
    source_cols: Sequence[str] = (),
    with_counts: bool = False,
) -> DataFrame:
    """Merge :func:`partial_totals` into ``n_rows`` and means, then apply ``step`` to the means and ``source_cols``.

    Any other columns must be constant per key and are passed through. Joining them to the partials rather than
    to the result lets the join and the merge share one shuffle. Applying ``step`` here avoids a round trip through
    the JVM. If ``totals`` is an array of all partials for a key, no shuffle is needed and keys with no partials
    are dropped.
    """
    count_schema = StructType.fromDDL(
        "n_rows bigint, value_counts array<bigint>" if with_counts else "n_rows bigint"
    )
    output_schema = step.output_schema(
        StructType([*partials.drop("totals", *source_cols).schema, *count_schema])
    )

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, totals in _merge_sorted(slice_batches(batches)):
            sums, counts = np.hsplit(totals[:, 1:], 2)
            with np.errstate(invalid="ignore"):
                means = sums / counts
            columns = [
                *batch.drop_columns(source_cols).columns,
                pa.array(totals[:, 0].astype(np.int64)),
            ]
            if with_counts:
                columns.append(from_matrix(counts.astype(np.int64)))
            results = step.columns(
                means, *(to_matrix(batch[name]) for name in source_cols)
            )
            yield pa.record_batch(columns + results, output_schema.names)

    return _sort_partials_by_key(partials).mapInArrow(finalize_partition, output_schema)


def _sort_partials_by_key(partials: DataFrame) -> DataFrame:
    """Return each key's partials as consecutive rows, with ``opens_key`` set on the first."""
    if ("totals", "array<binary>") in partials.dtypes:
        exploded = partials.select(
            *partials.drop("totals").columns,
            posexplode("totals").alias("place", "totals"),
        )
        return exploded.withColumn("opens_key", col("place") == 0).drop("place")
    # The window forces Spark to keep a key's partials in one partition. A repartition would not: Spark removes it
    # as redundant after a join, and may then split that join's skewed partitions.
    window = Window.partitionBy("session_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partials.withColumn("opens_key", F.count("*").over(window) == 1)


def _merge_sorted(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield one row and its summed totals per key, buffering each batch's last key in case it spans batches."""
    pending_row = pending_totals = None
    for batch in batches:
        is_key_start = batch["opens_key"].to_numpy(zero_copy_only=False)
        group_ids = np.cumsum(is_key_start) - is_key_start[0]
        totals = sum_by_group(
            unpack_rows(batch["totals"]), group_ids, group_ids[-1] + 1
        )
        key_rows = batch.drop_columns(["totals", "opens_key"]).take(
            np.flatnonzero(np.diff(group_ids, prepend=-1))
        )
        if not is_key_start[0]:
            totals[:1] += pending_totals
        elif pending_row is not None:
            yield pending_row, pending_totals
        last_index = len(key_rows) - 1
        if last_index > 0:
            yield key_rows.slice(0, last_index), totals[:last_index]
        pending_row = key_rows.slice(last_index)
        pending_totals = totals[last_index:]
    if pending_row is not None:
        yield pending_row, pending_totals


def merge_means(incoming: Column, existing: Column) -> Column:
    """Merge two ``MEAN_PARTS`` structs into one using count-weighted means. ``existing`` may be null."""

    def compute_weighted_mean(stats: Column) -> Column:
        total = (
            stats["old_features"] * stats["old_value_counts"]
            + stats["features"] * stats["value_counts"]
        )
        weighted_mean = try_divide(
            total, stats["old_value_counts"] + stats["value_counts"]
        )
        return coalesce(weighted_mean, stats["old_features"], stats["features"])

    sides = {"": incoming, "old_": existing}
    zipped = arrays_zip(
        *(
            side[field].alias(prefix + field)
            for prefix, side in sides.items()
            for field in MEAN_PARTS[1:]
        )
    )
    merged = struct(
        (incoming["n_rows"] + existing["n_rows"]).alias("n_rows"),
        transform(zipped, compute_weighted_mean).alias("features"),
        zip_with(
            incoming["value_counts"],
            existing["value_counts"],
            lambda new, old: new + old,
        ).alias("value_counts"),
    )
    return when(existing.isNull(), incoming).otherwise(merged)
