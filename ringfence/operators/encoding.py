"""Target encoding of categories as fraud rates.

A model's risk table has a few dozen entries per feature, so it is inlined in the query plan and needs no join.
High-cardinality rates stay in a DataFrame and are applied with :func:`join_rates`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    when,
    zip_with,
)

from ringfence.functions.constants import nested_literal, map_array_literal
from ringfence.functions.keys import fingerprint
from ringfence.model import RiskRates
from ringfence.operators.columns import quoted
from ringfence.operators.skew import MAX_BROADCAST_ROWS, broadcast_or_salted_join
from ringfence.scratch import materialize, materialize_with_metrics
from ringfence.settings import UNSEEN_CATEGORY


def encode_categories(
    categories: Column, features: Sequence[str], rates: RiskRates
) -> Column:
    """Return the rate of each element of ``categories``, an array in the order of ``features``.

    An unseen category gets its feature's fallback rate. A feature with no rates yields null.
    """
    fallbacks = [
        rates[feature][UNSEEN_CATEGORY].r if feature in rates else None
        for feature in features
    ]
    matched = _lookup_rates(categories, features, rates)
    return zip_with(
        matched,
        nested_literal(fallbacks, "array<double>"),
        lambda rate, fallback: coalesce(rate, fallback),
    )


def unlisted_categories(
    categories: Column, features: Sequence[str], rates: RiskRates
) -> Column:
    """Keep the elements of ``categories`` that get the fallback rate and set the others to null."""
    matched = _lookup_rates(categories, features, rates)
    return zip_with(
        categories, matched, lambda category, rate: when(rate.isNull(), category)
    )


def join_rates(
    sessions: DataFrame, features: Sequence[str], rates: DataFrame
) -> DataFrame:
    """Encode ``categories`` as one rate column for each of ``features``, with one row per ``session_key``.

    ``rates`` has a count ``f`` and a rate ``r`` per ``feature`` and ``category``, and may be of any size.
    ``UNSEEN_CATEGORY`` is the fallback; a feature without one yields null for unseen categories.

    The most frequent categories, which would be hot keys in a shuffle, are broadcast. Only values left unmatched by
    the broadcast join are joined with the remaining rates.
    """
    position = (
        array_position(nested_literal(features, "array<string>"), col("feature")) - 1
    ).cast("int")
    join_key = fingerprint(["position", "category"]).alias("entry")
    indexed = rates.withColumn("position", position).filter(col("position") >= 0)
    projected = indexed.select(
        join_key,
        "position",
        (col("category") == UNSEEN_CATEGORY).alias("is_fallback"),
        "f",
        "r",
    )
    lookup, (n_entries, n_rows) = materialize_with_metrics(
        projected, count("*"), F.sum("f")
    )
    can_broadcast_all = n_entries <= MAX_BROADCAST_ROWS
    # Fewer than MAX_BROADCAST_ROWS entries can each cover more than 1 / MAX_BROADCAST_ROWS of the rows.
    is_common = (
        lit(True) if can_broadcast_all else col("f") * MAX_BROADCAST_ROWS > n_rows
    )

    exploded = (
        (sessions if can_broadcast_all else materialize(sessions))
        .select("session_key", posexplode("categories").alias("position", "category"))
        .select("session_key", "position", join_key)
        .join(broadcast(lookup.filter(is_common).select("entry", "r")), "entry", "left")
    )
    fallbacks = lookup.filter("is_fallback").select(
        "position", col("r").alias("fallback")
    )
    filled = exploded.join(broadcast(fallbacks), "position", "left").withColumn(
        "r", coalesce("r", "fallback")
    )
    encoded = _pivot_by_feature(filled, features)
    if can_broadcast_all:
        return encoded
    rare_rates = lookup.filter(~is_common).select("entry", "r")
    unmatched = exploded.filter(isnull("r")).drop("r")
    rare_encoded = _pivot_by_feature(
        broadcast_or_salted_join(
            unmatched, rare_rates, "entry", "inner", ["session_key"]
        ),
        features,
    )
    joined = encoded.alias("common").join(
        rare_encoded.alias("rare"), "session_key", "left"
    )
    rate_columns = (
        coalesce(f"rare.{quoted(name)}", f"common.{quoted(name)}").alias(name)
        for name in features
    )
    return joined.select("session_key", *rate_columns)


def _pivot_by_feature(df: DataFrame, features: Sequence[str]) -> DataFrame:
    columns = (
        expr(f"max(if(position = {index}, r, NULL))").alias(name)
        for index, name in enumerate(features)
    )
    return df.groupBy("session_key").agg(*columns)


def _lookup_rates(
    categories: Column, features: Sequence[str], rates: RiskRates
) -> Column:
    def build_rate_map(feature: str) -> dict[str, float]:
        # Spark map lookups are linear scans, so put the most frequent categories first.
        entries = sorted(rates.get(feature, {}).items(), key=lambda entry: -entry[1].f)
        return {
            category: rate.r
            for category, rate in entries
            if category != UNSEEN_CATEGORY
        }

    rate_maps = map_array_literal(
        [build_rate_map(feature) for feature in features], "string", "double"
    )
    return zip_with(
        categories, rate_maps, lambda category, rate_map: rate_map[category]
    )
