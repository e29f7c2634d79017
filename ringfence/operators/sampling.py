"""Deterministic sampling and splitting. Both hash row content, so neither depends on row order or partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    lit,
    md5,
    shiftrightunsigned,
    xxhash64,
)

from ringfence.functions.keys import digest_to_fraction, fingerprint
from ringfence.operators.ranking import running_total, uniform_sort_range
from ringfence.operators.skew import repeat_rows
from ringfence.scratch import materialize

SAMPLE_ROWS = 1_000_000
MAX_BROADCAST_FINGERPRINTS = 2_000_000


def split_train_test(
    df: DataFrame, test_fraction: float = 0.25, seed: int = 111
) -> DataFrame:
    """Add ``held_out``, true for about ``test_fraction`` of session-days. No session-day appears in both splits."""
    hash_fraction = digest_to_fraction(md5(concat(lit(f"{seed}:"), "session_key")))
    return df.withColumn("held_out", hash_fraction < test_fraction)


def sample_n(df: DataFrame, size: int = SAMPLE_ROWS, seed: int = 0) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Duplicate rows are treated as separate candidates. Sampling runs on row fingerprints, so only the
    selected rows are shuffled at full width.
    """
    total = df.count()
    if total <= size:
        return df
    fingerprinted = df.withColumn("_row", fingerprint(df.columns))
    candidates = repeat_rows(
        fingerprinted.groupBy("_row").agg(count("*").alias("_copies")),
        "_copies",
        ["_row"],
    )
    sampled_counts = (
        _lowest_draws(candidates, total, size, seed)
        .groupBy("_row")
        .agg(count("*").alias("_copies"))
    )
    if size <= MAX_BROADCAST_FINGERPRINTS:
        sampled = fingerprinted.join(broadcast(sampled_counts), "_row").distinct()
    else:
        sampled = fingerprinted.distinct().join(sampled_counts.hint("merge"), "_row")
    return repeat_rows(sampled, "_copies", ["_row"]).select(*df.columns)


def _lowest_draws(candidates: DataFrame, total: int, size: int, seed: int) -> DataFrame:
    hash_fraction = (
        shiftrightunsigned(xxhash64(lit(seed), "_row", "copy"), 11) / 2.0**53
    )
    hashed = candidates.withColumn("_draw", hash_fraction)
    # Rank only values below a threshold slightly above size / total. Double the threshold if too few rows pass.
    threshold = (size + 6 * math.sqrt(size) + 20) / total
    while (
        filtered := materialize(hashed.filter(col("_draw") < threshold))
    ).count() < size:
        threshold *= 2
    bucketed = uniform_sort_range(filtered, col("_draw") / threshold)
    return running_total(
        bucketed, [], ["_draw", "_row", "copy"], lit(1), "_rank"
    ).filter(col("_rank") <= size)
