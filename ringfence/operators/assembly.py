"""Assemble model input vectors from numeric means and encoded categories, in manifest feature order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from ringfence.functions.keys import extract_session_date
from ringfence.model import Manifest
from ringfence.operators.bloom import BloomFilter
from ringfence.operators.columns import category_array, quoted, require_columns
from ringfence.operators.encoding import encode_categories
from ringfence.operators.filters import filter_event_days, add_session_key
from ringfence.operators.means import AS_FEATURES, finalize_means, partial_totals
from ringfence.operators.modes import aggregate_modes
from ringfence.operators.sampling import split_train_test
from ringfence.operators.skew import repeat_rows
from ringfence.operators.vectors import MatrixStep, apply_step
from ringfence.scratch import materialize_with_metrics
from ringfence.settings import (
    MISSING_INPUT_VALUE,
    NUMERIC_LAYOUT,
    DateRange,
    NumericLayout,
)

MAX_BROADCAST_KEY_HASHES = 1_000_000


@dataclass(frozen=True)
class StoredSessions:
    """Pre-aggregated feeds with one row per ``session_key`` and one column per feature. Vector means are an array."""

    means: DataFrame
    modes: DataFrame

    def covers(self, manifest: Manifest) -> bool:
        """Return whether the stored aggregates contain every feature the model requires."""
        scalars = set(manifest.numeric_layout.scalars)
        categories = set(manifest.categories)
        return scalars.issubset(self.means.columns) and categories.issubset(
            self.modes.columns
        )

    def joined(self, manifest: Manifest, how: str = "left") -> DataFrame:
        """Join the means and modes for :func:`assemble_session_inputs`. Matching bucketing avoids a shuffle."""
        layout = manifest.numeric_layout
        features = concat(
            array(*map(quoted, layout.scalars)).cast("array<double>"), layout.vector
        )
        means = self.means.select("session_key", "n_rows", features.alias("features"))
        modes = self.modes.select(
            "session_key", category_array(manifest.categories).alias("categories")
        )
        return means.join(modes.hint("merge"), "session_key", how)


@dataclass(frozen=True)
class FeatureFeeds:
    """The numeric and category feeds keyed by ``session_key``, with optional pre-aggregated ``sessions``."""

    numeric: DataFrame
    categories: DataFrame
    sessions: StoredSessions | None = None

    @classmethod
    def from_raw(
        cls, numeric: DataFrame, categories: DataFrame, days: DateRange | None = None
    ) -> FeatureFeeds:
        """Add ``session_key`` to both feeds and filter them to ``days``, if given."""
        return cls(add_session_key(numeric, days), add_session_key(categories, days))

    def require(self, manifest: Manifest) -> None:
        """Fail fast if the feeds are missing any column the model requires."""
        layout = manifest.numeric_layout
        require_columns(
            self.numeric, [*layout.scalars, layout.vector], "the numeric feed"
        )
        require_columns(self.categories, manifest.categories, "the category feed")

    def narrowed_to(
        self, target_keys: DataFrame, key_range: Sequence | None = None
    ) -> FeatureFeeds:
        """Apply :func:`build_session_prefilter` to both feeds. Must be followed by an exact join."""
        return self._each(build_session_prefilter(target_keys, key_range))

    def sifted_by(self, target_keys: DataFrame, n_keys: int) -> FeatureFeeds:
        """Bloom-filter the feeds to the ``n_keys`` session-days in ``target_keys``. False positives may remain."""
        bloom_filter = BloomFilter.of(target_keys, "session_key", n_keys).computed()
        return self._each(lambda feed: bloom_filter.sift(feed, "session_key"))

    def union(self, other: FeatureFeeds) -> FeatureFeeds:
        """Union the feeds by column name, keeping duplicates and filling missing columns with null."""
        return FeatureFeeds(
            self.numeric.unionByName(other.numeric, allowMissingColumns=True),
            self.categories.unionByName(other.categories, allowMissingColumns=True),
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> FeatureFeeds:
        sessions = self.sessions and StoredSessions(
            transform(self.sessions.means), transform(self.sessions.modes)
        )
        return FeatureFeeds(
            transform(self.numeric), transform(self.categories), sessions
        )


def key_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count and the min and max date in ``session_key``."""
    session_date = extract_session_date(col("session_key"))
    return [count("*"), F.min(session_date), F.max(session_date)]


def build_session_prefilter(
    target_keys: DataFrame, key_range: Sequence | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a cheap filter that drops rows whose ``session_key`` is not in ``target_keys`` before parsing or shuffling.

    Filters by date range, then by a semi join on key hashes, or by a Bloom filter if there are too many hashes to
    broadcast. False positives may remain, so an exact join must follow. ``key_range`` is an optional precomputed
    result of :func:`key_range_aggregates` on ``target_keys``.
    """
    n_keys, min_date, max_date = (
        key_range or target_keys.agg(*key_range_aggregates()).first()
    )
    if n_keys == 0:
        return lambda feed: feed.limit(0)
    days = DateRange(min_date, max_date)
    if n_keys > MAX_BROADCAST_KEY_HASHES:
        bloom_filter = BloomFilter.of(target_keys, "session_key", n_keys).computed()
        return lambda feed: bloom_filter.sift(
            filter_event_days(feed, days), "session_key"
        )
    key_hash = xxhash64("session_key")
    target_hashes = broadcast(target_keys.select(key_hash.alias("_wanted")))
    return lambda feed: filter_event_days(feed, days).join(
        target_hashes, key_hash == col("_wanted"), "semi"
    )


def assemble_inputs(
    numeric: DataFrame,
    modes: DataFrame,
    categories: Sequence[str],
    manifests: Sequence[Manifest],
    how: str,
    step: MatrixStep,
) -> DataFrame:
    """Apply ``step`` to one unscaled input matrix per manifest, returning its output and ``n_rows`` per session-day.

    The keyed ``numeric`` rows are joined to ``modes`` with join type ``how``. ``categories`` names the features
    in the ``categories`` array column of ``modes``. All other columns of ``modes`` are preserved.
    """
    scalars = dict.fromkeys(
        name for manifest in manifests for name in manifest.numeric_layout.scalars
    )
    layout = replace(NUMERIC_LAYOUT, scalars=tuple(scalars))
    # Spark estimates an array column's size as one element, so without the hint it could broadcast a huge table.
    joined = partial_totals(numeric, layout).join(
        modes.hint("merge"), "session_key", how
    )
    rates = {
        f"rates_{i}": category_inputs(manifest, categories)
        for i, manifest in enumerate(manifests)
    }
    encoded = joined.withColumns(rates).drop("categories")
    return finalize_means(
        encoded, with_input_assembly(step, manifests, layout, categories), list(rates)
    )


def assemble_session_inputs(
    sessions: DataFrame,
    layout: NumericLayout,
    categories: Sequence[str],
    manifest: Manifest,
    step: MatrixStep,
) -> DataFrame:
    """Replace each session-day's nullable ``features`` and ``categories`` columns with the output of ``step``.

    The input may have partial ``totals`` instead of ``features``; session-days without totals are then dropped.
    """
    encoded = sessions.withColumn("categories", category_inputs(manifest, categories))
    assembly_step = with_input_assembly(step, [manifest], layout, categories)
    if "totals" in sessions.columns:
        return finalize_means(encoded, assembly_step, ["categories"])
    means = coalesce(
        "features", array_repeat(lit(MISSING_INPUT_VALUE), len(layout.features))
    )
    return apply_step(
        encoded.withColumn("features", means), ["features", "categories"], assembly_step
    )


def category_inputs(manifest: Manifest, categories: Sequence[str]) -> Column:
    """Encode the ``categories`` column as rates. Session-days with no category rows get -1, not the fallback rate."""
    rates = encode_categories(col("categories"), categories, manifest.rates)
    return coalesce(rates, array_repeat(lit(MISSING_INPUT_VALUE), len(categories)))


def with_input_assembly(
    step: MatrixStep,
    manifests: Sequence[Manifest],
    layout: NumericLayout,
    categories: Sequence[str],
) -> MatrixStep:
    """Wrap ``step`` to impute missing means and combine them with each manifest's rates in its feature order."""
    positions = {
        name: position for position, name in enumerate((*layout.features, *categories))
    }
    orders = [
        [positions[feature] for feature in manifest.features] for manifest in manifests
    ]

    def compute(means: np.ndarray, *rates: np.ndarray) -> Sequence[np.ndarray]:
        imputed = np.where(np.isnan(means), MISSING_INPUT_VALUE, means)
        return step.compute(
            *(
                np.hstack([imputed, matrix]).take(order, axis=1)
                for matrix, order in zip(rates, orders)
            )
        )

    return MatrixStep(compute, step.schema)


def build_scoring_set(
    feeds: FeatureFeeds, manifest: Manifest, step: MatrixStep = AS_FEATURES
) -> DataFrame:
    """Return ``n_rows``, ``has_categories`` and the output of ``step`` for each session-day in the numeric feed."""
    if feeds.sessions and feeds.sessions.covers(manifest):
        sessions = feeds.sessions.joined(manifest).withColumn(
            "has_categories", isnotnull("categories")
        )
        return assemble_session_inputs(
            sessions, manifest.numeric_layout, manifest.categories, manifest, step
        )
    modes = aggregate_modes(feeds.categories, manifest.categories).withColumn(
        "has_categories", lit(True)
    )
    inputs = assemble_inputs(
        feeds.numeric, modes, manifest.categories, [manifest], "left", step
    )
    return inputs.fillna(False, ["has_categories"])


def tag_counts(tags: DataFrame) -> DataFrame:
    """Count raw tag rows per ``session_key`` and ``tag`` as ``copies``, ignoring tags other than 0 and 1."""
    require_columns(tags, ["tag"], "the training tags")
    valid_tags = add_session_key(tags).filter(col("tag").isin(0, 1))
    return valid_tags.groupBy("session_key", "tag").agg(count("*").alias("copies"))


def training_set(
    feeds: FeatureFeeds,
    tags: DataFrame,
    manifest: Manifest,
    predicate: Column | None = None,
    step: MatrixStep = AS_FEATURES,
) -> DataFrame:
    """Return one row per 0/1 tag row whose session-day is in both feeds, keeping duplicate and conflicting tags.

    Output columns are ``session_key``, ``tag``, ``held_out``, the output of ``step``, and ``row_id``, a hash that
    also distinguishes duplicates. ``predicate`` filters on the first three before any features are computed.
    """
    tagged = split_train_test(tag_counts(tags))
    if predicate is not None:
        tagged = tagged.filter(predicate)
    tag_structs = collect_list(struct("tag", "held_out", "copies"))
    labels = tagged.groupBy("session_key").agg(tag_structs.alias("tags"))
    labels, (max_copies, *key_range) = materialize_with_metrics(
        labels, F.max(array_max("tags.copies")), *key_range_aggregates()
    )

    feeds = feeds.narrowed_to(labels, key_range)
    if feeds.sessions and feeds.sessions.covers(manifest):
        joined = feeds.sessions.joined(manifest, "inner").join(
            labels.hint("merge"), "session_key"
        )
        inputs = assemble_session_inputs(
            joined, manifest.numeric_layout, manifest.categories, manifest, step
        )
    else:
        modes = aggregate_modes(feeds.categories, manifest.categories).join(
            labels.hint("merge"), "session_key"
        )
        inputs = assemble_inputs(
            feeds.numeric, modes, manifest.categories, [manifest], "inner", step
        )
    per_tag = inputs.select(
        "session_key",
        inline("tags"),
        *inputs.drop("session_key", "tags", "n_rows").columns,
    )
    repeated = repeat_rows(per_tag, "copies", ["session_key"], max_copies or 0)
    return repeated.withColumn("row_id", xxhash64("session_key", "tag", "copy")).drop(
        "copy"
    )
