"""Change detection using per-key checksums that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, xxhash64

from ringfence.functions.keys import fingerprint
from ringfence.operators.columns import quoted
from ringfence.scratch import materialize_with_metrics


def compute_checksums(
    tables: Sequence[DataFrame], key: str, context: str = ""
) -> DataFrame:
    """Compute a ``checksum`` per ``key`` over ``context`` and the key's rows in ``tables``, including duplicates.

    Row hashes are summed, so each task shuffles one value per key regardless of the row count.
    """

    def hash_rows(table_index: int, table: DataFrame) -> DataFrame:
        row_fingerprint = fingerprint(
            [quoted(name) for name in table.columns if name != key]
        )
        return table.select(
            key, xxhash64(lit(table_index), row_fingerprint["low"]).alias("hash")
        )

    hashed = starmap(hash_rows, enumerate(tables))
    hash_sum = F.sum(col("hash").cast("decimal(20, 0)"))
    return (
        reduce(DataFrame.union, hashed)
        .groupBy(key)
        .agg(xxhash64(lit(context), hash_sum).alias("checksum"))
    )


@dataclass(frozen=True)
class Changes:
    """Inserted or updated keys with their ``checksum`` (``changed``), and deleted keys (``vanished``)."""

    changed: DataFrame
    vanished: DataFrame
    n_changed: int
    n_vanished: int

    @classmethod
    def between(cls, stored: DataFrame, current: DataFrame, key: str) -> Changes:
        """Compare two tables with one ``checksum`` per ``key``."""
        joined = current.join(
            stored.select(key, col("checksum").alias("stored")), key, "full"
        )
        is_unchanged = coalesce(col("checksum") == col("stored"), lit(False))
        diff, (n_changed, n_rows) = materialize_with_metrics(
            joined.filter(~is_unchanged).drop("stored"), count("checksum"), count("*")
        )
        in_current = isnotnull("checksum")
        return cls(
            diff.filter(in_current),
            diff.filter(~in_current).select(key),
            n_changed,
            n_rows - n_changed,
        )

    def __bool__(self) -> bool:
        return self.n_changed + self.n_vanished > 0


def find_changed_days(
    stored: DataFrame, current: DataFrame, day_column: str
) -> set[date]:
    """Return the dates whose rows differ between two tables with the same columns."""
    tables = stored.select(*map(quoted, current.columns)), current
    stored_checksums, current_checksums = (
        set(compute_checksums([table], day_column).collect()) for table in tables
    )
    return {day for day, _ in stored_checksums ^ current_checksums}
