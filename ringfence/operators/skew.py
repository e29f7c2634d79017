"""Skew-aware joins and row expansion.

A stuck session id or a placeholder customer id can account for a third of all rows. Hot key detection
only affects partitioning; it never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from ringfence.functions.constants import map_array_literal
from ringfence.operators.bloom import BloomFilter
from ringfence.scratch import materialize_with_metrics
from ringfence.sources.bucketed import materialize_bucketed

HOT_KEY_ROWS = 4_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 200_000
MIN_COPIES_PER_PIECE = 100
_PROBE_FRACTION = 0.005
_ABOVE_ANY_COUNT = 1 << 60


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to load all shuffle partitions roughly evenly."""
    return 8 * shuffle_partitions(spark)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent keys, each mapped to its number of salt buckets.

    ``complete`` is false if more than ``MAX_HOT_KEYS`` were found. Even then, each omitted key accounts for
    less than ``1 / MAX_HOT_KEYS`` of the rows.
    """

    pieces: dict[int, int]
    complete: bool = True

    def contains(self, key: str) -> Column:
        """Return a condition that is true where the column ``key`` holds a hot key."""
        if not self.pieces:
            return lit(False)
        return expr(
            f"xxhash64(`{key}`) IN ({', '.join(f'{key_hash}L' for key_hash in self.pieces)})"
        )

    def pieces_of(self, key: str) -> Column:
        """Return the number of salt buckets for ``key``, which is 1 unless the key is hot."""
        buckets_by_hash = map_array_literal([self.pieces], "bigint", "int")[0]
        return when(self.contains(key), buckets_by_hash[xxhash64(key)]).otherwise(1)


NO_HOT_KEYS = HotKeys({})


def find_hot_keys(df: DataFrame, *keys: str) -> HotKeys:
    """Find values with roughly ``HOT_KEY_ROWS`` rows or more in any of the ``keys`` columns.

    Only those columns are read, and only a 0.5% sample is shuffled.
    """
    return find_hot_keys_in_sample(probe(df.select(*keys)), *keys)


def probe(df: DataFrame) -> DataFrame:
    """Sample ``df`` for hot key detection."""
    return df.sample(_PROBE_FRACTION, seed=0)


def find_hot_keys_in_sample(sample_df: DataFrame, *keys: str) -> HotKeys:
    """Like :func:`find_hot_keys`, but for expensive keys that were computed only on a :func:`probe` sample."""
    top_keys = (
        sample_df.select(explode(array(*map(xxhash64, keys))).alias("hash"))
        .groupBy("hash")
        .agg(count("*").alias("hits"))
        .filter(col("hits") >= HOT_KEY_ROWS * _PROBE_FRACTION)
        .orderBy(desc("hits"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    max_buckets = salt_bucket_count(sample_df.sparkSession)
    buckets_by_hash = {
        row.hash: min(row.hits, max_buckets) for row in top_keys[:MAX_HOT_KEYS]
    }
    return HotKeys(buckets_by_hash, complete=len(top_keys) <= MAX_HOT_KEYS)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    hot_keys: HotKeys,
    salt_by: Sequence[str],
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has few rows per key, salting the hot keys of ``rows``.

    The salt is a hash of the ``salt_by`` columns, so it is deterministic across task retries. A hot key's
    lookup rows are replicated to each of its salt buckets. ``how`` is inner, left, semi or anti.
    """
    if not hot_keys.pieces:
        return _join(rows, lookup, [key], how)
    n_buckets = hot_keys.pieces_of(key)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*salt_by), n_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return _join(salted_rows, replicated_lookup, [key, "_salt"], how).drop("_salt")


def _join(
    rows: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join to ``lookup``, pre-bucketing it for a stream so that it is not shuffled in every micro-batch."""
    if rows.isStreaming:
        lookup = materialize_bucketed(
            lookup, join_keys, shuffle_partitions(rows.sparkSession)
        ).hint("merge")
    return rows.join(lookup, join_keys, how)


@dataclass(frozen=True)
class CountedLookup:
    """A narrow lookup table, materialized and counted once for reuse across joins and micro-batches."""

    rows: DataFrame
    n_rows: int

    @classmethod
    def of(cls, lookup: DataFrame) -> CountedLookup:
        """Eagerly materialize and count ``lookup``."""
        rows, (n_rows,) = materialize_with_metrics(lookup, count("*"))
        return cls(rows, n_rows)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_rows <= MAX_BROADCAST_ROWS

    def join_to(
        self,
        rows: DataFrame,
        key: str,
        how: str,
        hot_keys: HotKeys,
        salt_by: Sequence[str],
        thin: bool = False,
    ) -> DataFrame:
        """Use a broadcast join if the lookup is small, otherwise :func:`salted_join`. ``rows`` may be a stream.

        Before a salted inner or semi join, a Bloom filter keeps nearly all unmatched rows out of the shuffle. With
        ``thin``, rows are deduplicated before any salted join, since identical rows would all get the same salt.
        """
        if self.is_small:
            return rows.join(broadcast(self.rows), key, how)
        if how in ("inner", "semi"):
            rows = (
                BloomFilter.of(self.rows, key, self.n_rows).computed().sift(rows, key)
            )
        return salted_join(
            rows.distinct() if thin else rows,
            self.rows.hint("merge"),
            key,
            how,
            hot_keys,
            salt_by,
        )


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    salt_by: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Count the narrow table ``lookup`` and join it using :meth:`CountedLookup.join_to`.

    Intended for lookups that are usually tiny but whose size Spark overestimates from a huge input. With
    ``distinct``, rows are deduplicated: after a broadcast join, which has already filtered out most rows,
    but before a salted join, which cannot distribute identical rows.
    """
    counted_lookup = CountedLookup.of(lookup)
    if counted_lookup.is_small:
        joined = counted_lookup.join_to(rows, key, how, NO_HOT_KEYS, salt_by)
        return joined.distinct() if distinct else joined
    return counted_lookup.join_to(
        rows, key, how, find_hot_keys(rows, key), salt_by, thin=distinct
    )


def with_frequency(
    df: DataFrame, key: str, hot_keys: HotKeys, salt_by: Sequence[str]
) -> DataFrame:
    """Add ``frequency``, the number of rows with the same ``key``, in one shuffle.

    Hot keys are salted by ``salt_by`` and get no exact count. All rows of a hot key get the same sentinel, larger
    than any real count, which is enough to detect repeated keys and to sort keys from rare to common.
    """
    is_hot = hot_keys.contains(key)
    key_count = count("*").over(Window.partitionBy(key, when(is_hot, F.hash(*salt_by))))
    return df.withColumn(
        "frequency",
        when(is_hot, hot_keys.pieces_of(key) + _ABOVE_ANY_COUNT).otherwise(key_count),
    )


def repeat_rows(
    df: DataFrame, copies: str, keys: Sequence[str], max_copies: float = math.inf
) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, adding a zero-based ``copy`` index.

    Large counts are split into chunks and repartitioned first, so no single task explodes a hot row. The shuffle
    is skipped if ``max_copies``, the largest count, is known to be small.
    """
    chunk_size = greatest(ceil(sqrt(copies)), lit(MIN_COPIES_PER_PIECE))
    chunk_start = explode(sequence(lit(0), col(copies) - 1, chunk_size))
    chunk_end = least(col("_first") + chunk_size, col(copies)) - 1
    chunks = df.withColumn("_first", chunk_start)
    if max_copies > MIN_COPIES_PER_PIECE:
        chunks = chunks.repartition(*keys, "_first")
    return chunks.withColumn("copy", explode(sequence("_first", chunk_end))).drop(
        "_first", copies
    )
