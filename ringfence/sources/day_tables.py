"""Date-partitioned Parquet tables in which a rerun overwrites only its own partitions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from ringfence.operators.changes import find_changed_days
from ringfence.operators.columns import quoted
from ringfence.operators.filters import filter_date_range
from ringfence.scratch import materialize_with_metrics
from ringfence.settings import DateRange
from ringfence.sources.files import list_child_names, exists


def overwrite_partitions(
    rows: DataFrame, folder: str, partition_column: str, days: DateRange | None = None
) -> DataFrame:
    """Overwrite the partitions for ``days`` with ``rows`` and read them back, leaving other partitions untouched.

    An existing partition in the range is emptied if it no longer has any rows. Without ``days``, the partitions
    present in ``rows`` are overwritten and the whole table is read back.
    """
    _replace(rows, folder, partition_column, days.days() if days else [])
    return _read_partitions(rows, folder, partition_column, days)


def overwrite_changed_partitions(
    rows: DataFrame, folder: str, partition_column: str, days: DateRange
) -> None:
    """Like :func:`overwrite_partitions`, but skip partitions whose rows are unchanged."""
    if not exists(rows.sparkSession, folder):
        _replace(rows, folder, partition_column, [])
    elif changed_days := find_changed_days(
        _read_partitions(rows, folder, partition_column, days), rows, partition_column
    ):
        _replace(
            rows.filter(col(partition_column).isin(list(changed_days))),
            folder,
            partition_column,
            changed_days,
        )


def _replace(
    rows: DataFrame, folder: str, partition_column: str, days: Iterable[date]
) -> None:
    existing_partitions = set(list_child_names(rows.sparkSession, folder))
    stale_days = {
        day for day in days if f"{partition_column}={day}" in existing_partitions
    }
    if stale_days:
        rows, (incoming_days,) = materialize_with_metrics(
            rows, collect_set(partition_column)
        )
        stale_days -= set(incoming_days)

    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition_column).parquet(folder)
    for day in stale_days:
        write_empty_partition(rows, folder, partition_column, day)


def write_empty_partition(
    rows: DataFrame, folder: str, partition_column: str, day: date
) -> None:
    """Overwrite the partition for ``day`` with an empty file that has the schema of ``rows``."""
    rows.drop(partition_column).limit(0).write.mode("overwrite").parquet(
        f"{folder}/{partition_column}={day}"
    )


def _read_partitions(
    rows: DataFrame, folder: str, partition_column: str, days: DateRange | None
) -> DataFrame:
    table_df = (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder)
        .select(*map(quoted, rows.columns))
    )
    return filter_date_range(table_df, partition_column, days)
