"""Ranks and running totals over groups that are too large for one task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from ringfence.functions.constants import create_local_dataframe
from ringfence.operators.skew import shuffle_partitions, salt_bucket_count

Order = Sequence[Column | str]

SAMPLE_PER_RANGE = 200
MAX_SAMPLE = 1_000_000


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so this scales to groups of any size.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def with_sort_range(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``sort_range``, bucketing rows into similarly sized ranges by ascending ``order_by`` without a shuffle.

    Range bounds come from a bounded sample, and each row is assigned by binary search. The range ID then depends only
    on the row, so it is stable across recomputation. ``df`` is scanned several times and should be materialized.
    """
    sort_key = struct(
        *(
            _to_column(column).alias(f"part_{index}")
            for index, column in enumerate(order_by)
        )
    )
    n_ranges = shuffle_partitions(df.sparkSession)
    bounds = _range_bounds(df.select(sort_key.alias("key")), n_ranges)
    steps = lit([1 << bit for bit in reversed(range(n_ranges.bit_length()))])

    def advance_search(offset: Column, step: Column) -> Column:
        return when(sort_key > get(bounds, offset + step - 1), offset + step).otherwise(
            offset
        )

    return df.withColumn("sort_range", aggregate(steps, lit(0), advance_search))


def uniform_sort_range(df: DataFrame, fraction: Column) -> DataFrame:
    """Add ``sort_range`` like :func:`with_sort_range`, but without sampling, for a sort key uniform in [0, 1)."""
    return df.withColumn(
        "sort_range", (fraction * salt_bucket_count(df.sparkSession)).cast("int")
    )


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of the integer ``weight`` within each group, including the current row.

    ``df`` must have a ``sort_range`` that is non-decreasing along ``order_by`` within each group. Each range is
    summed in its own window and offset by the total of the preceding ranges. One total per range and group is
    collected to the driver, so the groups must have low cardinality, such as features or clusters.
    """
    partition_cols = [*group_cols, "sort_range"]
    totals = df.groupBy(*partition_cols).agg(F.sum(weight).alias("_before"))
    cumulative_totals: Counter[tuple] = Counter()
    offsets = []
    for *keys, sort_range, total in sorted(
        totals.collect(), key=lambda row: row.sort_range
    ):
        offsets.append((*keys, sort_range, cumulative_totals[tuple(keys)]))
        cumulative_totals[tuple(keys)] += total

    offsets_df = broadcast(
        create_local_dataframe(df.sparkSession, offsets, totals.schema.toDDL())
    )
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # With as many ranges as partitions, hash partitioning would give some tasks several ranges and leave a third idle.
    partitioned = df.repartitionById(shuffle_partitions(df.sparkSession), "sort_range")
    summed = partitioned.withColumn(output_col, F.sum(weight).over(window)).join(
        offsets_df, partition_cols
    )
    return summed.withColumn(output_col, col(output_col) + col("_before")).drop(
        "_before", "sort_range"
    )


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def _range_bounds(keys: DataFrame, n_ranges: int) -> Column:
    """Return a sorted constant array with the upper bound of ``key`` for every range except the last."""
    fraction = min(SAMPLE_PER_RANGE * n_ranges, MAX_SAMPLE) / max(keys.count(), 1)
    sample = keys.sample(min(fraction, 1.0), seed=0).agg(
        sort_array(collect_list("key")).alias("keys")
    )
    strides = array_repeat(size("keys") / n_ranges, n_ranges - 1)
    upper_bounds = transform(
        strides, lambda stride, index: get("keys", ((index + 1) * stride).cast("int"))
    )
    bounds_json = sample.select(to_json(upper_bounds)).first()[0]
    return sort_array(from_json(lit(bounds_json), sample.schema["keys"].dataType))
