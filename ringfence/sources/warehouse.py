"""Read warehouse tables from the Spark catalog or over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ringfence.operators.columns import normalize_columns


@dataclass(frozen=True)
class JdbcSource:
    """Connection and partitioning options for a JDBC read.

    Each of the ``partitions`` connections fetches one range of ``partition_column``. The bounds only define the
    ranges: out-of-bounds rows and nulls are still read. ``properties`` holds credentials and other options.
    """

    url: str
    partition_column: str
    lower_bound: int | date | datetime
    upper_bound: int | date | datetime
    partitions: int
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)


def read_sql_source(
    spark: SparkSession, table: str, jdbc: JdbcSource | None = None
) -> DataFrame:
    """Read a table or view and lowercase its column names.

    Filters and projections on the result are pushed down to the warehouse. With ``jdbc``, ``table`` may also be
    a parenthesized subquery with an alias.
    """
    if jdbc is None:
        return normalize_columns(spark.table(table))
    reader = spark.read.format("jdbc").options(
        url=jdbc.url,
        dbtable=table,
        partitionColumn=jdbc.partition_column,
        lowerBound=str(jdbc.lower_bound),
        upperBound=str(jdbc.upper_bound),
        numPartitions=jdbc.partitions,
        fetchsize=10_000,
        preferTimestampNTZ=True,
    )
    return normalize_columns(reader.options(**jdbc.properties).load())
