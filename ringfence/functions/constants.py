"""Convert in-memory Python values, such as model parameters, to Spark literals and DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, lit, map_from_entries
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def nested_literal(value: Any, data_type: str) -> Column:
    """Return a nested value as a column. Catalyst constant-folds it to a single literal regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def map_array_literal(
    maps: Sequence[Mapping[Any, Any]], key_type: str, value_type: str
) -> Column:
    """Build a literal array of maps. Unlike JSON object keys, the map keys may have any type and length."""
    entry_type = f"array<struct<key: {key_type}, value: {value_type}>>"
    entry_lists = (
        [{"key": key, "value": value} for key, value in mapping.items()]
        for mapping in maps
    )
    map_columns = (
        map_from_entries(nested_literal(entries, entry_type)) for entries in entry_lists
    )
    return array(*map_columns).cast(f"array<map<{key_type}, {value_type}>>")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows. It has known size statistics and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
