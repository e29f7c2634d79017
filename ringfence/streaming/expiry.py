"""Expire the streaming state of old session-days without dropping late rows.

An event-time watermark would drop late rows, and a single row dated far in the future would make all others late. The
watermark therefore tracks processing time, and each state entry carries its own expiry timestamp. A day's first
retention period (``term``) starts counting at the end of that day or at the stream's initial start, whichever is later.
Rows arriving after it expires create a state entry for a later term. The sink then either merges in the stored results
of earlier terms or, if those cannot be updated incrementally, recomputes the session-day from the source feed.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    floor,
    greatest,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

from ringfence.functions.keys import extract_session_date
from ringfence.sources.files import exists, read_json, write_json

STATE_RETENTION = timedelta(days=7)
UNBOUNDED_RETENTION = timedelta(days=365_000)
TIMER_COLUMNS = ("term", "expires")
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class StateExpiry:
    """State expiry settings: the stream's initial start time (epoch seconds) and retention period (seconds)."""

    started: int
    retention: int

    @classmethod
    def of_stream(
        cls, spark: SparkSession, output_dir: str, retention: timedelta
    ) -> StateExpiry:
        """Load or initialize the settings in ``output_dir``. They are part of the stream's state and cannot change."""
        path = f"{output_dir}/_expiry.json"
        requested = cls(int(time.time()), max(math.ceil(retention.total_seconds()), 1))
        if not exists(spark, f"{output_dir}/_checkpoint"):
            write_json(spark, path, asdict(requested))
        elif not exists(spark, path):
            raise ValueError(
                f"the stream in {output_dir} was started without timers; start it anew in another folder"
            )
        stored = cls(**read_json(spark, path))
        if stored.retention != requested.retention:
            raise ValueError(
                f"the stream in {output_dir} was started with a retention of {stored.retention} seconds"
            )
        return stored

    def has_begun(self) -> bool:
        """Return whether enough time has passed for any state to have expired."""
        return time.time() >= self.started + self.retention

    def with_timers(self, df: DataFrame, day: Column | None = None) -> DataFrame:
        """Add ``term`` and ``expires`` for ``day`` (default: the ``session_key`` date). Use both as grouping keys."""
        day = extract_session_date(col("session_key")) if day is None else day
        watermarked_df = df.withColumn("arrival", current_timestamp()).withWatermark(
            "arrival", "0 seconds"
        )
        day_end = (unix_date(day).cast("long") + 1) * _SECONDS_PER_DAY
        retention_start = greatest(day_end, lit(self.started))
        term = greatest(
            floor((unix_seconds("arrival") - retention_start) / self.retention), lit(0)
        )
        expires_at = timestamp_seconds(retention_start + (term + 1) * self.retention)
        # Spark evicts state by the grouping key that carries the watermark metadata, as it does for a window's end.
        expiry_col = expires_at.alias(
            "expires", metadata=watermarked_df.schema["arrival"].metadata
        )
        return watermarked_df.select(*df.columns, term.alias("term"), expiry_col)


def redo_expired(
    redo: Callable[[DataFrame], DataFrame],
    changed: DataFrame,
    finish: Callable[[DataFrame], DataFrame] = lambda current: current,
) -> DataFrame:
    """Compute results for ``changed`` session-days, using ``finish`` in the first term and ``redo`` in later terms.

    State from a later term lacks the earlier rows, so ``redo`` receives only the session keys to recompute. It may
    return additional session-days, which are filtered out.
    """
    expired_keys_df = changed.filter(col("term") > 0).select("session_key")
    if expired_keys_df.isEmpty():
        return finish(changed)
    recomputed_df = redo(expired_keys_df).join(
        expired_keys_df.hint("merge"), "session_key", "semi"
    )
    return finish(changed.filter(col("term") == 0)).unionByName(
        recomputed_df, allowMissingColumns=True
    )
