"""Test code paths specific to large or skewed tables, and the execution plans of the main queries."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    md5,
    spark_partition_id,
    when,
    xxhash64,
)

from ringfence.model import Manifest
from ringfence.operators import sampling, shards, skew
from ringfence.operators.assembly import FeatureFeeds, build_scoring_set
from ringfence.operators.contrastive import assign_batches
from ringfence.operators.filters import add_session_key
from ringfence.operators.graph import connected_components
from ringfence.operators.means import partial_totals
from ringfence.operators.ranking import running_total, with_sort_range
from ringfence.operators.sampling import sample_n
from ringfence.operators.skew import find_hot_keys, salted_join, with_frequency
from ringfence.queries.catalog import QUERIES
from ringfence.queries.shared_sql import CATEGORY_COLUMNS, ELIGIBLE_CTE
from ringfence.session import map_concurrently
from ringfence.settings import NumericLayout
from ringfence.sources import keyed_table
from tests.helpers import (
    REFERENCE_SQL,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    count_shuffled_rows,
)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    join_key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, (col("id") % 500).cast("string")
    )
    df = spark.range(30_000).select(join_key.alias("key"), "id")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("7", 2), ("7", 3), (None, 4)], "key string, value int"
    )
    joined_df = salted_join(df, lookup_df, "key", how, find_hot_keys(df, "key"), ["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(90_000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key"), "id"
    )
    joined_df = salted_join(
        df,
        spark.range(90_000).toDF("key"),
        "key",
        "inner",
        find_hot_keys(df, "key"),
        ["id"],
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 1.5 * 90_000 / 8


def test_queries_match_reference_with_hot_keys_and_broadcast_disabled(
    spark, awkward_dir, monkeypatch, as_if_large
):
    monkeypatch.setattr(skew, "_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_ROWS", 0)
    query_names = (
        "label_sessions value_stats select_vocabulary merge_late_labels linked_account_groups load_category_files "
        "audit_feed_files resolve_customers backtest_flags cluster_radius contrastive_loss merge_action_ledger "
        "suppressed_customers detection_lead_time stream_value_counts stream_action_list"
    ).split()
    results = map_concurrently(
        spark, lambda name: QUERIES[name](spark, awkward_dir).toArrow(), query_names
    )
    for name, result in zip(query_names, results):
        assert_same_rows(result, run_sql(awkward_dir, REFERENCE_SQL[name]))


def test_aqe_skew_join_does_not_split_session_day(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    df = spark.range(0, 40, numPartitions=4).selectExpr(
        "if(id < 40, 'stuck', 'other') AS sessionid",
        "'2023-04-01' AS event_time",
        "double(id) AS x",
        "'' AS vec",
    )
    scoring_df = build_scoring_set(FeatureFeeds.from_raw(df, df), Manifest(("x",), {}))
    assert collect_sorted_rows(scoring_df, "n_rows", "features") == [(40, [19.5])]


def test_running_total_assigns_one_range_per_partition(spark, as_if_large):
    ranges_df = with_sort_range(
        spark.range(8_000).withColumn("group", col("id") % 2), ["group", "id"]
    )
    totals_df = running_total(
        ranges_df.withColumn("range", col("sort_range")),
        ["group"],
        ["id"],
        lit(1),
        "total",
    )
    assignments = totals_df.select(
        "range", spark_partition_id().alias("task"), "total"
    ).collect()
    assert {(row.range, row.task) for row in assignments} == {(i, i) for i in range(8)}


def test_running_totals_continue_across_ranges(spark, as_if_large):
    df = spark.range(2000).select(
        (col("id") % 10 == 0).alias("group"), "id", (col("id") % 7).alias("weight")
    )
    ranges_df = with_sort_range(df, ["group", -col("id")])
    assert ranges_df.select("sort_range").distinct().count() == 8
    totals_df = running_total(
        ranges_df, ["group"], [desc("id")], col("weight"), "total"
    )
    totals = dict(totals_df.select("id", "total").collect())
    for ids in (range(1990, -1, -10), [i for i in range(1999, -1, -1) if i % 10]):
        assert [totals[i] for i in ids] == list(accumulate(i % 7 for i in ids))


def test_running_total_shuffles_each_row_once_into_balanced_ranges(spark, as_if_large):
    df = spark.range(40_000).select(
        (col("id") % 3 == 0).alias("group"), md5(F.hex("id")).alias("name")
    )
    ranges_df = with_sort_range(df, ["group", "name"])
    assert count_shuffled_rows(ranges_df) == 0
    assert (
        max(size for _, size in ranges_df.groupBy("sort_range").count().collect())
        < 1.3 * 40_000 / 8
    )
    assert (
        count_shuffled_rows(
            running_total(ranges_df, ["group"], ["name"], lit(1), "total")
        )
        == 40_000
    )


def test_range_bounds_are_constant_folded(spark, configure):
    configure("spark.sql.shuffle.partitions", "500")
    min_max_df = with_sort_range(spark.range(300_000), ["id"]).agg(
        F.min("sort_range"), F.max("sort_range")
    )
    assert not re.search(
        "from_json|sort_array",
        min_max_df._jdf.queryExecution().optimizedPlan().toString(),
    )
    assert collect_sorted_rows(min_max_df) == [(0, 499)]


@pytest.mark.parametrize("n_ranges", [1, 5, 64])
def test_sort_ranges_are_monotonic_for_edge_case_values(spark, configure, n_ranges):
    configure("spark.sql.shuffle.partitions", str(n_ranges))
    texts = [None, "", "\x00", '"\\', "a", "é", "\uffff", "😀"]
    numbers = [None, -math.inf, 0.0, 0.1, math.inf, math.nan]
    df = spark.createDataFrame(
        [(text, x) for text in texts for x in numbers] * 2, "text string, x double"
    )
    range_ids = [
        row.sort_range
        for row in with_sort_range(df, ["text", "x"]).orderBy("text", "x").collect()
    ]
    assert range_ids == sorted(range_ids) and range_ids[::2] == range_ids[1::2]
    assert len(set(range_ids)) == min(n_ranges, len(texts) * len(numbers))
    assert with_sort_range(df.limit(0), ["text", "x"]).isEmpty()


def test_duplicate_rows_are_split_across_batches(spark):
    rows = [("hot", 1, [1.0])] * 23 + [(f"s{i}", i % 2, [1.0]) for i in range(9)]
    batches_df = assign_batches(
        spark.createDataFrame(
            rows, "session_key string, tag int, embedding array<double>"
        ),
        5,
    )
    assert collect_sorted_rows(batches_df.groupBy("batch_id").sum("copies")) == [
        *((batch, 5) for batch in range(6)),
        (6, 2),
    ]


def test_shard_tree_aggregation_is_correct_before_and_after_cache_eviction(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 20)
    monkeypatch.setattr(shards, "FAN_IN", 3)
    df = spark.range(200).select(
        xxhash64("id").alias("row_id"), array(col("id") * 1.0, lit(1.0)).alias("v")
    )
    with shards.sharded(df, col("v")) as sharded_data:
        assert sharded_data.count == 12
        for _ in range(2):
            np.testing.assert_array_equal(
                sharded_data.total(lambda matrix, _: matrix.sum(axis=0)), [19_900, 200]
            )
            spark.catalog.clearCache()


@pytest.mark.parametrize("max_broadcast", [10_000, 0], ids=["broadcast", "shuffled"])
def test_sample_has_exact_size_and_is_uniform_and_order_independent(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(sampling, "MAX_BROADCAST_FINGERPRINTS", max_broadcast)
    rows = [(0, None)] * 3000 + [(i % 6 + 1, str(i // 12)) for i in range(6000)]
    sample = collect_sorted_rows(
        sample_n(spark.createDataFrame(rows, "day int, text string"), 900)
    )
    assert len(sample) == 900 and not Counter(sample) - Counter(rows)
    for day, expected in {0: 300, **dict.fromkeys(range(1, 7), 100)}.items():
        assert abs(sum(row[0] == day for row in sample) - expected) < 4 * math.sqrt(
            expected
        )
    assert (
        collect_sorted_rows(
            sample_n(
                spark.createDataFrame(rows[::-1], "day int, text string").repartition(
                    3
                ),
                900,
            )
        )
        == sample
    )


def test_sample_larger_than_table_returns_all_rows(spark, awkward_dir):
    sql = f"WITH {ELIGIBLE_CTE} SELECT sessionid, customerid, event_ts, {CATEGORY_COLUMNS} FROM eligible"
    expected = run_sql(awkward_dir, sql)
    assert_same_rows(
        QUERIES["sample_eligible_events"](spark, awkward_dir).toArrow(), expected
    )


def test_multilevel_connected_components_handles_chain_and_star_graphs(spark):
    nodes = [str(number) for number in random.Random(0).sample(range(10_000), 400)]
    groups = [nodes[:200], nodes[200:398], nodes[398:]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((groups[1][0], leaf) for leaf in groups[1]),
        tuple(groups[2]),
    ]
    edges_df = spark.createDataFrame(edges, "a string, b string")
    components = dict(connected_components(edges_df, max_local_edges=20).collect())
    assert len(components) == 400
    for group in groups:
        (label,) = {components[node] for node in group}
        assert label in group


def test_scoring_shuffles_each_feed_once_and_pushes_down_date_filter(
    spark, sample_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(QUERIES["flag_sessions"](spark, sample_dir))
    assert plan.count("Exchange") == 2
    assert (
        plan.count("GreaterThanOrEqual(event_time,2023-04-09)")
        == plan.count("FileScan")
        == 2
    )
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop|SinglePartition", plan)


def test_labelling_prunes_unused_columns(spark, sample_dir):
    assert "cat_feat" not in get_executed_plan(
        QUERIES["daily_fraud_prior"](spark, sample_dir)
    )


def test_exemplars_are_limited_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES["cluster_exemplars"](spark, sample_dir)),
    )


@pytest.mark.parametrize("max_broadcast", [10_000, 0], ids=["broadcast", "shuffled"])
def test_labelling_shuffles_category_columns_once(
    spark, awkward_dir, monkeypatch, as_if_large, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    plan_lines = get_executed_plan(
        QUERIES["label_sessions"](spark, awkward_dir)
    ).splitlines()
    shuffle_inputs = [
        child
        for node, child in zip(plan_lines, plan_lines[1:])
        if "Exchange hashpartitioning" in node
    ]
    assert sum("cat_feat1#" in node for node in shuffle_inputs) == 1


def test_partial_aggregation_emits_one_row_per_partition_for_hot_session_day(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    df = spark.range(0, 9_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 'stuck', string(id)) AS sessionid",
        "'2023-04-01' AS event_time",
        "'1' AS vec",
    )
    partials_df = partial_totals(
        add_session_key(df), NumericLayout(scalars=(), vector_width=1)
    )
    assert (
        partials_df.count(),
        partials_df.filter(col("session_key").startswith("stuck")).count(),
    ) == (6_002, 2)


def test_frequency_is_exact_for_regular_keys_and_ranks_hot_key_highest(spark):
    df = spark.range(30_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 300).alias("key"), "id"
    )
    frequency_df = with_frequency(df, "key", find_hot_keys(df, "key"), ["id"])
    hot_key_row, *other_rows = collect_sorted_rows(
        frequency_df.select("key", "frequency").distinct()
    )
    assert (
        hot_key_row[1] > 30_000
        and [frequency for _, frequency in other_rows] == [100] * 200
    )
