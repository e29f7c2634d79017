"""Tables bucketed by their join keys to avoid shuffles in joins.

Consolidated session-days are stored inside the date partition of a loaded feed, hidden from readers of the feed::

    <feed>/session_date=<day>/_sessions/rows/         one file per bucket
    <feed>/session_date=<day>/_sessions/layout.json   bucket count and schema

Overwriting a partition therefore removes them too, so they are never stale. A bucket holds one row per session-day, so
a stuck session, which is still consolidated across the cluster, does not skew its bucket.

Spark tracks bucketing only in its catalog. The directories are registered as external tables just while they are
written or opened, so no job depends on a metastore or leaves anything in one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ringfence.scratch import new_scratch_path
from ringfence.settings import DateRange
from ringfence.sources.files import (
    list_child_names,
    is_complete,
    mark_complete,
    read_json,
    write_json,
)

_PARTITION_PREFIX = "session_date="


def write_sessions(
    sessions_df: DataFrame, feed_path: str, day: date, num_buckets: int
) -> None:
    """Write the sessions of ``day``, one row per ``session_key``, to ``num_buckets`` files sorted by that key.

    ``event_time`` is set to the day so that filters on feed rows also apply to these rows.
    """
    spark = sessions_df.sparkSession
    path = _folder(feed_path, str(day))
    dated_df = sessions_df.withColumn("event_time", lit(str(day)))
    _write_buckets(dated_df, f"{path}/rows", ["session_key"], num_buckets)
    write_json(
        spark,
        f"{path}/layout.json",
        {"buckets": num_buckets, "schema": dated_df.schema.toNullable().toDDL()},
    )
    mark_complete(spark, path)


def read_sessions(
    spark: SparkSession, feed_path: str, days: DateRange | None
) -> DataFrame | None:
    """Read the session-days for ``days``, or for all days, in a single bucketed scan.

    Returns None unless every matching partition has complete session data with the same bucket count and schema,
    and at least one partition matches.
    """
    partitions = (
        name
        for name in list_child_names(spark, feed_path)
        if name.startswith(_PARTITION_PREFIX)
    )
    start, end = (days.first, days.last or date.max) if days else (date.min, date.max)
    dates = [
        day
        for name in partitions
        if str(start) <= (day := name.removeprefix(_PARTITION_PREFIX)) <= str(end)
    ]
    if not dates or not all(
        is_complete(spark, _folder(feed_path, day)) for day in dates
    ):
        return None
    layout, *other_layouts = (
        read_json(spark, f"{_folder(feed_path, day)}/layout.json") for day in dates
    )
    if any(other != layout for other in other_layouts):
        return None
    path_glob = _folder(feed_path, "{" + ",".join(dates) + "}") + "/rows"
    return _read_buckets(
        spark, path_glob, layout["schema"], ["session_key"], layout["buckets"]
    )


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, bucketed so that joins on ``keys`` do not shuffle it."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "buckets")
    _write_buckets(df, path, keys, num_buckets)
    return _read_buckets(spark, path, df.schema.toNullable().toDDL(), keys, num_buckets)


def _write_buckets(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", "overwrite", path=path)


def _read_buckets(
    spark: SparkSession,
    path_glob: str,
    schema: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    bucket_columns = ", ".join(f"`{key}`" for key in keys)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({bucket_columns}) "
            f"SORTED BY ({bucket_columns}) INTO {num_buckets} BUCKETS LOCATION :folders",
            {"folders": path_glob},
        )
        return spark.table(table_name)


def _folder(feed_path: str, day: str) -> str:
    return f"{feed_path}/{_PARTITION_PREFIX}{day}/_sessions"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and existing query plans stay valid."""
    table_name = f"ringfence_sessions_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
