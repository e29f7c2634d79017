"""Tests for feature aggregation, assembly and scaling."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, struct

from ringfence.model import Manifest, Rate
from ringfence.operators import assembly, skew
from ringfence.operators.assembly import FeatureFeeds, build_scoring_set, training_set
from ringfence.operators.columns import MissingColumnsError
from ringfence.operators.means import MEAN_PARTS, aggregate_means, merge_means
from ringfence.operators.modes import aggregate_modes
from ringfence.operators.scaling import apply_minmax, fit_minmax
from ringfence.queries.features import assemble_training_set, consolidate_numeric
from ringfence.queries.features_sql import ASSEMBLE_TRAINING_SET, CONSOLIDATE_NUMERIC
from ringfence.settings import NumericLayout
from tests.awkward import EDGE_CASE_TEXTS
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql

LAYOUT = NumericLayout(scalars=("x",), vector_width=3)
MANIFEST = Manifest(
    ("vec_1", "device", "x"), {"device": {"tv": Rate(9, 0.75), "unseen": Rate(0, 0.25)}}
)


def compute_means(spark, rows):
    return aggregate_means(
        spark.createDataFrame(rows, "session_key string, x double, vec string"),
        LAYOUT,
        True,
    )


@pytest.fixture(scope="module")
def feeds(spark):
    numeric = [
        (name, "2023-04-01", x, "0 5")
        for name, x in [("known", 1.0), ("new", None), ("bare", 3.0)]
    ]
    categories = [
        (name, "2023-04-01", device)
        for name, device in [("known", "tv"), ("new", "car"), ("extra", "tv")]
    ]
    return FeatureFeeds.from_raw(
        spark.createDataFrame(
            numeric, "sessionid string, event_time string, x double, vec string"
        ),
        spark.createDataFrame(
            categories, "sessionid string, event_time string, device string"
        ),
    )


def test_means_ignore_missing_and_non_finite_values(spark):
    means_df = compute_means(
        spark,
        [("k", None, "1 2 3"), ("k", float("nan"), "3 4"), ("k", float("inf"), None)],
    )
    assert collect_sorted_rows(means_df, "n_rows", "features", "value_counts") == [
        (3, [None, 2.0, 3.0, 3.0], [0, 2, 2, 1])
    ]


@pytest.mark.parametrize("batch_rows", ["1", "7"])
def test_means_are_independent_of_arrow_batch_size(
    spark, awkward_dir, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert_same_rows(
        consolidate_numeric(spark, awkward_dir).toArrow(),
        run_sql(awkward_dir, CONSOLIDATE_NUMERIC),
    )


def test_merged_means_match_full_recompute(spark):
    on_time = [
        ("k", 1.0, "1"),
        ("k", 2.0, "2"),
        ("k", None, "3"),
        ("untouched", 1.0, None),
    ]
    late = [("k", 6.0, "x 8"), ("fresh", 5.0, None)]
    added, stored = (
        compute_means(spark, rows).select("session_key", struct(*MEAN_PARTS))
        for rows in (late, on_time)
    )
    joined_df = added.toDF("session_key", "added").join(
        stored.toDF("session_key", "stored"), "session_key", "left"
    )
    merged_df = joined_df.withColumn("pooled", merge_means(col("added"), col("stored")))
    expected_df = compute_means(spark, on_time[:3] + late)
    assert collect_sorted_rows(
        merged_df, "session_key", "pooled.*"
    ) == collect_sorted_rows(expected_df, "session_key", *MEAN_PARTS)


@pytest.mark.parametrize(
    "max_hot_keys", [skew.MAX_HOT_KEYS, 1], ids=["hot keys listed", "too many to list"]
)
def test_modes_match_reference_with_skewed_session_keys(
    spark, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    rng = random.Random(0)
    values = [None, *EDGE_CASE_TEXTS[:-1]]
    sizes = {
        "stuck": 12_000,
        "also stuck": 12_000,
        "busy": 300,
        **{f"s{i}": i % 7 + 1 for i in range(200)},
    }
    sessions = {
        key: [
            (rng.choice(values), rng.choice(values[:3]), str(rng.randrange(9000)))
            for _ in range(size)
        ]
        for key, size in sizes.items()
    }
    keyed_df = spark.createDataFrame(
        [(key, *row) for key, rows in sessions.items() for row in rows],
        "session_key string, a string, b string, c string",
    )

    def compute_mode(column):
        counts = Counter(value or "" for value in column)
        return min(counts, key=lambda value: (-counts[value], value.encode()))

    hot_keys = skew.find_hot_keys(keyed_df, "session_key")
    assert (len(hot_keys.pieces), hot_keys.complete) == (
        min(2, max_hot_keys),
        max_hot_keys > 1,
    )
    expected = {
        key: [compute_mode(column) for column in zip(*rows)]
        for key, rows in sessions.items()
    }
    assert dict(aggregate_modes(keyed_df, ["a", "b", "c"]).collect()) == expected


def test_session_without_category_rows_is_imputed_with_minus_one_not_prior(feeds):
    assert collect_sorted_rows(
        build_scoring_set(feeds, MANIFEST), "session_key", "has_categories", "features"
    ) == [
        ("bare-2023-04-01", False, [5.0, -1.0, 3.0]),
        ("known-2023-04-01", True, [5.0, 0.75, 1.0]),
        ("new-2023-04-01", True, [5.0, 0.25, -1.0]),
    ]


@pytest.mark.parametrize(
    ("manifest", "expected"),
    [
        (Manifest(("vec_1",), {}), [5.0, 5.0, 5.0]),
        (Manifest(("device",), MANIFEST.rates), [-1.0, 0.75, 0.25]),
    ],
    ids=["only numbers", "only categories"],
)
def test_scoring_set_supports_numeric_only_or_categorical_only_models(
    feeds, manifest, expected
):
    actual = collect_sorted_rows(
        build_scoring_set(feeds, manifest), "session_key", "has_categories", "features"
    )
    assert [row[1:] for row in actual] == [
        (flag, [value]) for flag, value in zip([False, True, True], expected)
    ]


def test_missing_feature_column_is_reported_by_name(feeds):
    with pytest.raises(MissingColumnsError, match="numeric feed: vec_128"):
        build_scoring_set(feeds, Manifest(("x", "vec_128"), {}))
    with pytest.raises(MissingColumnsError, match="category feed: device"):
        build_scoring_set(
            FeatureFeeds(feeds.numeric, feeds.categories.drop("device")), MANIFEST
        )


def test_skewed_duplicate_tags_are_preserved_and_spread_across_partitions(
    spark, feeds, as_if_large
):
    rows = [("known", "2023-04-01", 1)] * 20_000 + [
        ("known", "2023-04-01", 0),
        ("bare", "2023-04-01", 1),
    ]
    df = training_set(
        feeds,
        spark.createDataFrame(rows, "sessionid string, event_time string, tag int"),
        MANIFEST,
    )
    actual = df.select("tag", "row_id", spark_partition_id()).collect()
    assert Counter(row.tag for row in actual) == {1: 20_000, 0: 1}
    assert len({row.row_id for row in actual}) == len(actual)
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 3


def test_training_set_matches_reference_when_tags_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, as_if_large
):
    monkeypatch.setattr(assembly, "MAX_BROADCAST_KEY_HASHES", 0)
    assert_same_rows(
        assemble_training_set(spark, awkward_dir).toArrow(),
        run_sql(awkward_dir, ASSEMBLE_TRAINING_SET),
    )


def test_minmax_scaling_does_not_clip_or_divide_by_zero(spark):
    vectors = [[-1.0, 5.0], [1.0, 5.0], [3.0, 5.0], [7.0, 7.0]]
    df = spark.createDataFrame(zip(vectors), "features array<double>")
    scaled_df = apply_minmax(df, fit_minmax(df.filter(col("features")[0] < 7)))
    assert [row.features for row in scaled_df.collect()] == [
        [0.0, 0.0],
        [0.5, 0.0],
        [1.0, 0.0],
        [2.0, 2.0],
    ]
