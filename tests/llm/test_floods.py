"""Tests for hot key handling on skewed tables in which a third of the rows share the same ID and text."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    raise_error,
    spark_partition_id,
    upper,
    when,
)

from ringfence.functions.constants import create_local_dataframe
from ringfence.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    find_floods,
    collapse_hot_keys,
    row_key_columns,
)
from ringfence.llm.minhash import drop_near_duplicates
from ringfence.llm.repeats import remove_repeated_substrings
from ringfence.operators import skew
from tests.helpers import collect_sorted_rows, count_shuffled_rows
from tests.llm.corpus import documents, prose


def build_skewed_documents(spark, hot_key_id):
    is_hot_key = col("id") % 3 == 0
    doc_id = (
        when(is_hot_key, lit(hot_key_id).cast("long"))
        .otherwise(col("id"))
        .alias("doc_id")
    )
    text = (
        when(is_hot_key, "the same").otherwise(col("id").cast("string")).alias("text")
    )
    return spark.range(0, 60_000, numPartitions=40).select(
        doc_id, text, lit("junk").alias("salt")
    )


@pytest.mark.parametrize("flood_id", [0, None])
def test_join_distributes_hot_key_across_partitions(spark, as_if_large, flood_id):
    docs = build_skewed_documents(spark, flood_id)
    joined_df = join_on_row_key(
        docs, docs.select(*row_key_columns(), upper("text").alias("shouted")).distinct()
    )
    valid_df = joined_df.filter(
        (col("shouted") == upper("text")) & (col("salt") == "junk")
    )
    partition_sizes = [
        row["count"] for row in valid_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert joined_df.columns == [*docs.columns, "shouted"]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 1.5 * 60_000 / 8


def test_collapses_hot_key_before_shuffle(spark):
    docs = build_skewed_documents(spark, None)
    collapsed_df = collapse_hot_keys(
        docs.select(*row_key_columns(), "text"), find_floods(docs)
    )
    assert count_shuffled_rows(collapsed_df) == 40
    assert collect_sorted_rows(
        collapsed_df.groupBy("copies").agg(count_distinct(*ROW_KEY))
    ) == [(1, 40_000), (20_000, 1)]


def test_hot_key_detection_skips_text_when_ids_are_unique(spark):
    docs = spark.range(60_000).select(
        col("id").alias("doc_id"), raise_error("a text was read").alias("text")
    )
    assert not find_floods(docs).pieces


@pytest.fixture
def small_flood(spark, monkeypatch):
    monkeypatch.setattr(skew, "_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    rows = [(1, prose(1, 80))] * 12 + [(1, prose(2, 80)), (2, prose(3, 80))]
    docs = documents(spark, rows, ["copies", "place", "salt", "example"])
    assert len(find_floods(docs).pieces) == 1
    return docs


def test_collapsed_hot_key_text_still_counts_as_repeated(small_flood):
    row_counts = Counter(
        map(
            tuple,
            remove_repeated_substrings(small_flood)
            .select("doc_id", "kept_text", "copies")
            .collect(),
        )
    )
    assert row_counts == {
        (1, "", "junk"): 12,
        (1, prose(2, 80), "junk"): 1,
        (2, prose(3, 80), "junk"): 1,
    }


def test_drop_near_duplicates_keeps_one_hot_key_row(spark, small_flood):
    near_duplicate_df = create_local_dataframe(
        spark, [(3, f"{prose(1, 80)} more")], "doc_id long, text string"
    )
    deduplicated_df = drop_near_duplicates(
        small_flood.unionByName(near_duplicate_df, allowMissingColumns=True)
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        small_flood.distinct()
    )
