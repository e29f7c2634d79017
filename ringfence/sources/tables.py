"""Batch and streaming reads of the jobs' input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from ringfence.model import Model
from ringfence.operators.actions import union_action_feeds
from ringfence.operators.assembly import FeatureFeeds, StoredSessions
from ringfence.operators.columns import normalize_columns, quoted, require_columns
from ringfence.operators.labels import LabelFeeds
from ringfence.operators.skew import shuffle_partitions
from ringfence.scratch import materialize
from ringfence.session import map_concurrently
from ringfence.settings import NUMERIC_LAYOUT, DateRange
from ringfence.sources.bucketed import read_sessions
from ringfence.sources.deliveries import Feed, read_dated_feed
from ringfence.sources.files import is_folder, stored_bytes
from ringfence.sources.model_store import load_latest_model
from ringfence.sources.schemas import FEATURE_COLUMNS, SCHEMAS, to_ddl

FILES_PER_BATCH = 10_000
# Category rows expand to about 50x their on-disk size when sorted in a stateful operator.
BATCH_BYTES_PER_PARTITION = 4 << 20
_LOADED_VECTOR = (NUMERIC_LAYOUT.vector, "array<double>")


class TableReader:
    """Reads ``<folder>/<name>.parquet``, a file or a directory, using its declared schema.

    External tables, such as warehouse tables, are passed in ``overrides`` and cast to that schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._given = set(overrides or ())
        self._opened: dict[str, DataFrame] = {}
        for name, df in (overrides or {}).items():
            column_types = _validate_column_types(name, df).items()
            typed_df = df.select(
                *(
                    col(quoted(column)).cast(data_type).alias(column)
                    for column, data_type in column_types
                )
            )
            self._opened[name] = typed_df

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table ``name``."""
        return self._with_stored_day(name).drop("session_date")

    def refreshed(self) -> TableReader:
        """Return a new reader that sees the current files. A reader lists a table's files only on first access."""
        return TableReader(
            self.spark, self.folder, {name: self._opened[name] for name in self._given}
        )

    def require(self, *names: str) -> None:
        """Fail fast if any of the named tables cannot be opened."""
        self._several(*names)

    def with_deliveries(
        self, root: str, feeds: Iterable[Feed], date_range: DateRange
    ) -> TableReader:
        """Return a reader that loads ``feeds`` directly from the CSV files under ``root``, parsing them once."""

        def load_feed(feed: Feed) -> tuple[str, DataFrame]:
            feed_df = read_dated_feed(self.spark, root, feed, date_range)
            return feed.table, materialize(feed_df.drop("file_path", "session_key"))

        return TableReader(
            self.spark,
            self.folder,
            self._opened | dict(map_concurrently(self.spark, load_feed, feeds)),
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the table as a stream of existing and newly added files."""
        return self._stream(name, maxFilesPerTrigger=files_per_batch)

    def paced_stream(self, name: str, in_step_with: str | None = None) -> DataFrame:
        """Like :meth:`stream`, but limit batches to ``BATCH_BYTES_PER_PARTITION`` per shuffle partition, in whole files.

        A stateful operator has a fixed number of tasks, each holding its entire partition of a batch. With this limit,
        a larger backlog produces more batches instead of larger ones. If the table is larger than ``in_step_with``,
        its limit is scaled proportionally so that rows that arrived together usually land in the same batch.
        """
        max_bytes = BATCH_BYTES_PER_PARTITION * shuffle_partitions(self.spark)
        if in_step_with:
            table_bytes, other_bytes = (
                stored_bytes(self.spark, self._path(table_name))
                for table_name in (name, in_step_with)
            )
            max_bytes = max(
                max_bytes, max_bytes * table_bytes // max(other_bytes, max_bytes)
            )
        return self._stream(name, maxBytesPerTrigger=max_bytes)

    def feature_feeds(self, date_range: DateRange | None = None) -> FeatureFeeds:
        """Read the keyed feature feeds for ``date_range`` (default: all), with stored session aggregates if available."""
        names = "numeric_feed", "category_feed"
        feeds = FeatureFeeds.from_raw(
            *map_concurrently(self.spark, self._with_stored_day, names), date_range
        )
        means_df, modes_df = (self._stored_sessions(name, date_range) for name in names)
        return (
            feeds
            if means_df is None or modes_df is None
            else replace(feeds, sessions=StoredSessions(means_df, modes_df))
        )

    def label_feeds(self) -> LabelFeeds:
        """Read the source tables for fraud labels."""
        return LabelFeeds(
            *self._several("customer_status", "customer_reports", "session_reports")
        )

    def actions(self, date_range: DateRange | None = None) -> DataFrame:
        """Read the actions other systems took on customers, optionally filtered to ``date_range``."""
        return union_action_feeds(
            *self._several("detections", "risk_alerts", "enforcements"), date_range
        )

    def current_model(self) -> Model:
        """Load the model with the highest version from the ``model_store`` table."""
        return load_latest_model(self["model_store"])

    def _several(self, *names: str) -> list[DataFrame]:
        return map_concurrently(self.spark, self.__getitem__, names)

    def _stream(self, name: str, **rate_limit_options: int) -> DataFrame:
        path = self._path(name)
        # The streaming file source requires a directory or glob, so match a single file with a glob.
        source_path = (
            path if is_folder(self.spark, path) else f"{self.folder}/{{{name}.parquet}}"
        )
        reader = self.spark.readStream.schema(self._open(name).schema)
        return _to_delivery_schema(
            reader.options(**rate_limit_options).parquet(source_path)
        ).drop("session_date")

    def _stored_sessions(
        self, name: str, date_range: DateRange | None
    ) -> DataFrame | None:
        is_loaded = (
            name not in self._given and "session_date" in self._opened[name].columns
        )
        return (
            read_sessions(self.spark, self._path(name), date_range)
            if is_loaded
            else None
        )

    def _with_stored_day(self, name: str) -> DataFrame:
        """Return the table with its ``session_date`` partition column, if any, to allow partition pruning."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return _to_delivery_schema(self._opened[name])

    def _open(self, name: str) -> DataFrame:
        # Validate the file schema first, because an explicit schema would read missing columns as nulls.
        stored_df = self.spark.read.parquet(self._path(name))
        column_types = _validate_column_types(name, stored_df)
        if dict(stored_df.dtypes) == column_types:
            return stored_df
        return self.spark.read.schema(to_ddl(column_types)).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def _validate_column_types(name: str, df: DataFrame) -> dict[str, str]:
    """Check required columns and return the target types. Undeclared columns are kept to allow extra features."""
    declared_types, df = SCHEMAS[name], normalize_columns(df)
    require_columns(
        df, [column for column in declared_types if column not in FEATURE_COLUMNS], name
    )
    return {
        column: (
            stored_type
            if (column, stored_type) == _LOADED_VECTOR
            else declared_types.get(column, stored_type)
        )
        for column, stored_type in df.dtypes
    }


def _to_delivery_schema(df: DataFrame) -> DataFrame:
    """Convert a loaded feed back to its delivery schema so that load job outputs can be used as inputs."""
    if _LOADED_VECTOR in df.dtypes:
        vector_strings = col(NUMERIC_LAYOUT.vector).cast("array<string>")
        df = df.withColumn(NUMERIC_LAYOUT.vector, array_join(vector_strings, " ", ""))
    return df.drop("session_key")
