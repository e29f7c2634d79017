"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Hashable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ringfence.operators.skew import find_hot_keys, salted_join
from ringfence.scratch import materialize

MAX_EDGES_IN_ONE_TASK = 100_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_EDGES_IN_ONE_TASK
) -> DataFrame:
    """Map each ``vertex`` linked to another by the edges ``a``-``b`` to a representative vertex of its ``component``.

    Each contraction level merges every vertex into the neighbour with the lowest hash (Bögeholz et al. 2020).
    This removes a constant fraction of the vertices regardless of topology, so even a long chain needs only
    O(log n) levels. Once at most ``max_local_edges`` edges remain, a single task resolves them with union-find.
    """
    edges = materialize(_normalize_edges(edges))
    levels = []
    while not levels or edges.count() > max_local_edges:
        vertex_map = materialize(_lowest_neighbours(edges, seed=len(levels)))
        edges = materialize(_contract_edges(edges, vertex_map))
        levels.append(vertex_map)

    vertex_type = edges.schema["a"].dataType.simpleString()
    components = edges.groupBy().applyInArrow(
        _union_find, f"vertex {vertex_type}, component {vertex_type}"
    )
    for vertex_map in reversed(levels):
        hot_keys = find_hot_keys(vertex_map, "into")
        resolved = salted_join(
            vertex_map,
            components.toDF("into", "component"),
            "into",
            "left",
            hot_keys,
            ["vertex"],
        )
        components = materialize(
            resolved.select("vertex", coalesce("component", "into").alias("component"))
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("id"))
        for name in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("vertex"), least(*endpoints).alias("lower_end")
    )
    return candidates.groupBy("vertex").agg(F.min("lower_end")["id"].alias("into"))


def _contract_edges(edges: DataFrame, vertex_map: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(edges, "a", "b")
    for column in ("a", "b"):
        edges = salted_join(
            edges,
            vertex_map.toDF(column, f"new_{column}"),
            column,
            "inner",
            hot_keys,
            ["a", "b"],
        )
    return _normalize_edges(
        edges.select(col("new_a").alias("a"), col("new_b").alias("b"))
    )


def _union_find(edges: pa.Table) -> pa.Table:
    parents: dict[Hashable, Hashable] = {}

    def find_root(vertex: Hashable) -> Hashable:
        while parents.setdefault(vertex, vertex) != vertex:
            parents[vertex] = parents[parents[vertex]]
            vertex = parents[vertex]
        return vertex

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        parents[find_root(a)] = find_root(b)
    columns = {
        "vertex": list(parents),
        "component": [find_root(vertex) for vertex in parents],
    }
    return pa.table(
        {name: pa.array(values, edges["a"].type) for name, values in columns.items()}
    )
