"""Merge-on-read upserts on plain Parquet.

To avoid rewriting the whole table for every batch of changes, each upsert writes only its changed rows
to the next numbered directory, and reads return the latest row for each key::

    <folder>/revision=0/    the initial rows
    <folder>/revision=1/    inserted or updated rows, and a tombstone for each deleted key
    <folder>/folded=0-15/   sixteen revisions compacted to their latest rows, read instead of those revisions

Every sixteen compactions are compacted again, so a stream that runs for months still reads few directories.
A directory is visible only once it is marked complete and is immutable afterwards, so a job can safely stop
at any point. Only one writer may run at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, desc, isnull, lit
from pyspark.sql.types import StructType

from ringfence.functions.constants import create_local_dataframe
from ringfence.operators.bloom import BloomFilter
from ringfence.operators.ranking import top_per_group
from ringfence.operators.skew import MAX_BROADCAST_ROWS
from ringfence.sources.files import (
    IncompleteOutputError,
    exists,
    is_complete,
    mark_complete,
)

FOLD_SIZE = 16
_REMOVED = "_removed"


class KeyedTable:
    """A table with one current row per key. The optional ``day_column`` partitions it and is part of the key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        day_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._stored = StructType.fromDDL(f"{schema}, {_REMOVED} boolean")
        self.columns = self._stored.names[:-1]
        self._partitions = [day_column] if day_column else []
        self.keys = [*self._partitions, *keys]

    def has_revision(self, revision: int) -> bool:
        """Return whether ``revision`` is committed."""
        return is_complete(self.spark, self._folder_of(revision, revision + 1))

    def next_revision(self) -> int:
        """Return the number of committed revisions. They are contiguous, so exponential search avoids a listing."""
        bound = 1
        while self.has_revision(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound),
            True,
            bound // 2,
            bound - 1,
            key=lambda rev: not self.has_revision(rev),
        )

    def upsert(
        self,
        rows: DataFrame,
        revision: int | None = None,
        attachments: Mapping[str, DataFrame] | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Insert ``rows``, which must have unique keys, replacing any existing rows with the same keys.

        Columns are matched by name, and missing columns are null. A stream passes its batch id as ``revision``
        to make replays idempotent. ``attachments`` are side tables committed atomically with the rows. The keys
        in ``removed``, which must not also appear in ``rows``, are deleted in the same commit.
        """
        next_revision = self.next_revision()
        if revision is not None and revision < next_revision:
            return
        if revision is not None and revision > next_revision:
            raise ValueError(
                f"{self.folder} lacks revision {next_revision}, so it cannot take revision {revision}"
            )
        if removed is not None:
            rows = rows.unionByName(
                removed.select(*self.keys, lit(True).alias(_REMOVED)),
                allowMissingColumns=True,
            )
        end = next_revision + 1
        self._write(rows, self._folder_of(next_revision, end), attachments or {})
        if (start := _get_compaction_start(end)) < next_revision:
            # Tombstones are needed only while an older segment may still contain the deleted rows.
            self._write(
                self._newest_rows(start, end) if start else self.read(),
                self._folder_of(start, end),
                {},
            )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scans."""
        end = self.next_revision()
        return (
            _drop_tombstones(self._newest_rows(0, end))
            if end
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def changes(self, revision: int) -> DataFrame:
        """Return the rows inserted or updated by ``revision``, which must be committed."""
        if not self.has_revision(revision):
            raise IncompleteOutputError(
                f"no complete revision {revision} in {self.folder}"
            )
        return _drop_tombstones(self._scan(revision, revision + 1))

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching the key columns present in ``lookup_df``, reading only its partitions."""
        rows = self.read()
        if not self.has_revision(0):
            return rows
        num_keys, *partition_values = lookup_df.agg(
            count("*"), *map(collect_set, self._partitions)
        ).first()
        for column, days in zip(self._partitions, partition_values):
            rows = rows.filter(
                col(column).isin([lit(day.isoformat()).cast("date") for day in days])
            )
        keys_df = lookup_df.select(
            *(key for key in self.keys if key in lookup_df.columns)
        )
        join_hint = "broadcast"
        if num_keys > MAX_BROADCAST_ROWS:
            join_hint = "merge"
            rows = BloomFilter.of(keys_df, keys_df.columns[-1], num_keys).sift(
                rows, keys_df.columns[-1]
            )
        return rows.join(keys_df.hint(join_hint), keys_df.columns, "semi").select(
            *self.columns
        )

    def attached(self, name: str, schema: str) -> DataFrame:
        """Read the side table ``name`` across all revisions."""
        candidate_paths = (
            f"{self._folder_of(rev, rev + 1)}/_attached/{name}"
            for rev in range(self.next_revision())
        )
        paths = [path for path in candidate_paths if exists(self.spark, path)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def _folder_of(self, start: int, end: int) -> str:
        return (
            f"{self.folder}/revision={start}"
            if end - start == 1
            else f"{self.folder}/folded={start}-{end - 1}"
        )

    def _scan(self, start: int, end: int) -> DataFrame:
        return (
            self.spark.read.schema(self._stored)
            .parquet(self._folder_of(start, end))
            .select(*self._stored.names)
        )

    def _newest_rows(self, start: int, end: int) -> DataFrame:
        """Return the latest row or tombstone for each key in revisions ``[start, end)``."""
        segments = []
        while end > start:
            segment_start = _get_compaction_start(end)
            if not is_complete(self.spark, self._folder_of(segment_start, end)):
                segment_start = end - 1
            segments.append(
                self._scan(segment_start, end).withColumn(
                    "_revision", lit(segment_start)
                )
            )
            end = segment_start

        *deltas, base_df = segments
        if not deltas:
            return base_df.drop("_revision")
        # The base segment is by far the largest, so filter it with an anti join instead of ranking it.
        changes_df = reduce(DataFrame.union, deltas)
        unchanged_df = base_df.join(changes_df.select(*self.keys), self.keys, "anti")
        latest_df = (
            top_per_group(changes_df, self.keys, [desc("_revision")], 1, "_rank")
            if deltas[1:]
            else changes_df
        )
        return unchanged_df.select(*self._stored.names).union(
            latest_df.select(*self._stored.names)
        )

    def _write(
        self, rows: DataFrame, folder: str, attachments: Mapping[str, DataFrame]
    ) -> None:
        writer = rows.to(self._stored).write.option("partitionOverwriteMode", "static")
        writer.mode("overwrite").partitionBy(*self._partitions).parquet(folder)
        for name, attachment_df in attachments.items():
            attachment_df.write.parquet(f"{folder}/_attached/{name}")
        mark_complete(self.spark, folder)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(isnull(_REMOVED)).drop(_REMOVED)


def _get_compaction_start(end: int) -> int:
    """Return the start of the largest revision range due for compaction once ``end`` revisions exist."""
    span = 1
    while end % (span * FOLD_SIZE) == 0:
        span *= FOLD_SIZE
    return end - span
