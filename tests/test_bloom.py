"""Test the Bloom filter and the joins that use it to reduce shuffle size."""

from datetime import date

import pytest
from pyspark.sql.functions import col, concat, lit

from ringfence.operators import assembly, bloom, skew
from ringfence.operators.actions import earliest_action
from ringfence.operators.assembly import FeatureFeeds
from ringfence.operators.bloom import BloomFilter
from tests.helpers import collect_sorted_rows, count_shuffled_rows


def keys(spark, end, step=1, name="key"):
    return spark.range(0, end, step).select("id", concat(lit("c"), "id").alias(name))


@pytest.mark.parametrize(
    ("max_blocks", "stranger_share"),
    [(1 << 20, 0.002), (80, 0.4)],
    ids=["roomy", "crowded"],
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, max_blocks, stranger_share
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    bloom_filter = BloomFilter.of(keys(spark, 200_000, 20), "key", 10_000).computed()
    match_counts = dict(
        bloom_filter.sift(keys(spark, 200_000), "key")
        .groupBy(col("id") % 20 == 0)
        .count()
        .collect()
    )
    assert bloom_filter.blocks.count() <= max_blocks
    assert (
        match_counts[True] == 10_000 and match_counts[False] < stranger_share * 190_000
    )


def test_oversized_filter_is_noop_and_empty_filter_drops_all_rows(spark):
    df = keys(spark, 100)
    assert BloomFilter.of(df, "key", 10**9).computed().sift(df, "key") is df
    assert BloomFilter.of(df.limit(0), "key", 0).sift(df, "key").isEmpty()


def test_keys_match_across_integer_widths(spark):
    int_keys_df = spark.range(50).select(col("id").cast("int"))
    assert (
        BloomFilter.of(spark.range(50), "id", 50).sift(int_keys_df, "id").count() == 50
    )


@pytest.mark.parametrize("n_candidates", [300, 3_000])
def test_history_shuffle_size_scales_with_candidate_count(
    spark, monkeypatch, as_if_large, n_candidates
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    day = date(2023, 4, 9)
    history_df = keys(spark, 300_000, name="customerid").select(
        "customerid", lit(day).alias("action_date")
    )
    candidates_df = keys(spark, 300_000, 300_000 // n_candidates, "customerid")
    result_df = earliest_action(candidates_df, history_df)
    assert n_candidates <= count_shuffled_rows(result_df) < 3 * n_candidates + 1_000
    assert collect_sorted_rows(result_df) == [
        (customer, day)
        for (customer,) in collect_sorted_rows(candidates_df, "customerid")
    ]


def test_feed_prefilter_keeps_requested_session_days_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(assembly, "MAX_BROADCAST_KEY_HASHES", 100)
    df = keys(spark, 100_000, name="sessionid").withColumn(
        "event_time", lit("2023-04-09")
    )
    feeds = FeatureFeeds.from_raw(df, df)
    filtered_df = feeds.narrowed_to(feeds.numeric.filter("id % 100 = 0")).categories
    assert filtered_df.columns == feeds.categories.columns
    assert (
        filtered_df.filter("id % 100 = 0").count() == 1_000
        and filtered_df.count() < 1_300
    )
