"""Model training directly from delivered CSV folders, with features discovered from the files."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    posexplode,
    transform,
)

from ringfence.functions.keys import ISO_DATE_LENGTH
from ringfence.functions.numbers import parse_vector, to_number
from ringfence.model import CATEGORY, NUMERIC, Feature, Manifest, RiskRates
from ringfence.operators.assembly import FeatureFeeds, training_set
from ringfence.operators.columns import MissingColumnsError
from ringfence.plans.training import train_and_save
from ringfence.scratch import materialize
from ringfence.session import map_concurrently
from ringfence.settings import NUMERIC_LAYOUT, DateRange, JobSettings
from ringfence.sources.choices import write_feature_list
from ringfence.sources.deliveries import (
    CATEGORY_TRAINING_FEED,
    NUMERIC_TRAINING_FEED,
    TAG_FEED,
    TRAINING_FEEDS,
    Delivery,
    Feed,
    parse_valid_lines,
    get_original_file_path,
    parse_delivery,
)
from ringfence.sources.risk_files import read_risk_table
from ringfence.sources.schemas import FEED_KEYS

FEATURE_FEEDS = {NUMERIC: NUMERIC_TRAINING_FEED, CATEGORY: CATEGORY_TRAINING_FEED}
MAX_COLUMNS = 10_000


class FeatureProfile(NamedTuple):
    """A feature's file count, first-seen date, and total and non-null row counts within its feed."""

    feature: Feature
    n_files: int
    first_day: date
    n_rows: int
    filled_rows: int


def run_delivered_training(
    spark: SparkSession,
    root: str,
    days: DateRange,
    risk_folder: str,
    model_folder: str,
    settings: JobSettings = JobSettings(),
    features: Sequence[Feature] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Train on the numeric, category and tag files for ``days`` under ``root``, and save a new model version.

    ``features`` defaults to the result of :func:`select_model_inputs`. The feature list is also written next to the
    model versions. With ``multiline``, quoted values may contain line breaks. Returns the output of
    :func:`~ringfence.plans.training.train_and_save`.
    """
    rates = read_risk_table(spark, risk_folder)
    feeds = (replace(feed, multiline=multiline) for feed in TRAINING_FEEDS)
    opened_deliveries = map_concurrently(
        spark, lambda feed: open_delivery(spark, root, feed, days), feeds
    )
    deliveries = dict(zip(TRAINING_FEEDS, opened_deliveries))
    if "tag" not in _columns(deliveries[TAG_FEED], TAG_FEED):
        raise MissingColumnsError(f"no tag file below {root} has the column tag")
    profiles = profile_features(
        {kind: deliveries[feed] for kind, feed in FEATURE_FEEDS.items()}
    )
    features = select_model_inputs(profiles, rates) if features is None else features
    manifest = _build_validated_manifest(features, profiles, rates)

    def parse_feed(feed: Feed) -> DataFrame:
        return materialize(
            parse_delivery(deliveries[feed], feed.for_model(manifest)).drop("file_path")
        )

    numeric, categories, tags = map_concurrently(spark, parse_feed, TRAINING_FEEDS)
    training_df = training_set(FeatureFeeds(numeric, categories), tags, manifest)
    cluster_assignments = train_and_save(
        training_df, manifest, model_folder, settings.encoder, settings.clusters
    )
    write_feature_list(spark, model_folder, features)
    return cluster_assignments


def open_delivery(
    spark: SparkSession, root: str, feed: Feed, days: DateRange
) -> Delivery:
    """Open the files of ``feed``, materializing their headers for reuse by later steps."""
    delivery = Delivery.from_files(spark, root, feed, days)
    return Delivery(materialize(delivery.headers), delivery.records)


def profile_features(deliveries: dict[str, Delivery]) -> list[FeatureProfile]:
    """Profile every feature in each delivery's valid headers, expanding the vector to one feature per element."""
    profiles = map_concurrently(
        SparkSession.active(),
        lambda kind: _profile_delivery(kind, deliveries[kind]),
        deliveries,
    )
    return [profile for feed_profiles in profiles for profile in feed_profiles]


def select_model_inputs(
    profiles: Iterable[FeatureProfile], rated_features: Collection[str]
) -> list[Feature]:
    """Select numeric features with any value and categorical ones with rates: scalars, vector, then categories."""
    positions = {
        name: position for position, name in enumerate(NUMERIC_LAYOUT.vector_features)
    }
    usable = (
        feature
        for feature, *_, non_null_count in profiles
        if (
            non_null_count > 0
            if feature.kind == NUMERIC
            else feature.name in rated_features
        )
    )
    return sorted(
        usable,
        key=lambda feature: (
            feature.kind == CATEGORY,
            positions.get(feature.name, -1),
            feature.name,
        ),
    )


def _columns(delivery: Delivery, feed: Feed) -> dict[str, tuple[int, date]]:
    """Map each column name in the valid headers to its file count and first-seen date."""
    day = col("file_path").substr(len(feed.prefix) + 1, ISO_DATE_LENGTH).cast("date")
    by_name = (
        delivery.usable_headers().withColumn("name", explode("names")).groupBy("name")
    )
    stats = by_name.agg(
        count_distinct(get_original_file_path(col("file_path"))), F.min(day)
    ).head(MAX_COLUMNS + 1)
    if len(stats) > MAX_COLUMNS:
        raise ValueError(
            f"the headers of {feed.prefix}* name more than {MAX_COLUMNS} columns"
        )
    return {name: (n_files, first_day) for name, n_files, first_day in stats}


def _profile_delivery(kind: str, delivery: Delivery) -> list[FeatureProfile]:
    feed = FEATURE_FEEDS[kind]
    vector = NUMERIC_LAYOUT.vector
    columns = _columns(delivery, feed)
    reserved = {
        "",
        "tag",
        *FEED_KEYS,
        *((vector, *NUMERIC_LAYOUT.vector_features) if kind == NUMERIC else ()),
    }
    scalars = sorted(columns.keys() - reserved)
    source_columns, values = {name: name for name in scalars}, F.slice(
        "_values", 1, len(scalars)
    )
    if kind == NUMERIC:
        values = transform(values, to_number)
        if vector in columns:
            source_columns |= dict.fromkeys(NUMERIC_LAYOUT.vector_features, vector)
            values = concat(
                values,
                parse_vector(get("_values", len(scalars)), NUMERIC_LAYOUT.vector_width),
            )

    cells = parse_valid_lines(delivery, feed, [*scalars, vector]).select(
        posexplode(values).alias("at", "value")
    )
    counts = {
        index: totals
        for index, *totals in cells.groupBy("at")
        .agg(count("*"), count("value"))
        .collect()
    }
    return [
        FeatureProfile(
            Feature(kind, name), *columns[source], *counts.get(index, (0, 0))
        )
        for index, (name, source) in enumerate(source_columns.items())
    ]


def _build_validated_manifest(
    features: Sequence[Feature], profiles: Iterable[FeatureProfile], rates: RiskRates
) -> Manifest:
    available = {profile.feature for profile in profiles}
    if missing := [
        f"{feature.name} ({feature.kind})"
        for feature in features
        if feature not in available
    ]:
        raise MissingColumnsError(f"no delivered file has: {', '.join(missing)}")
    categories = [feature.name for feature in features if feature.kind == CATEGORY]
    if missing_rates := [name for name in categories if name not in rates]:
        raise ValueError(f"the risk table has no rates for: {', '.join(missing_rates)}")
    names = tuple(feature.name for feature in features)
    if not names or len(set(names)) < len(names):
        raise ValueError(
            "a model needs at least one feature, and no two of the same name"
        )
    return Manifest(names, {name: rates[name] for name in categories})
