"""Cluster near-duplicates by finding connected components over the edges between distinct contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ringfence.operators.graph import connected_components
from ringfence.operators.skew import find_hot_keys, salted_join
from ringfence.scratch import materialize


def skew_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per ``join_key``, salting hot keys to handle skew."""
    return salted_join(
        df, lookup_df, join_key, how, find_hot_keys(df, join_key), [salt_by]
    )


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``.

    ``edges_df`` holds the endpoints of each edge in columns ``a`` and ``b``.
    """
    components_df = connected_components(edges_df).withColumnRenamed("vertex", "node")
    joined_df = nodes_df.join(components_df, "node", "left")
    members_df = materialize(
        joined_df.withColumn("component", coalesce("component", "node"))
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_safe_lookup_join(members_df, min_ids_df, "component", "node").drop(
        "component"
    )
