"""Test that bucketed feeds produce the same scoring results as unbucketed feeds, without a shuffle."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from ringfence.cli import main
from ringfence.model import Manifest, Rate
from ringfence.operators.assembly import FeatureFeeds, build_scoring_set, training_set
from ringfence.plans.ingest import load_delivery
from ringfence.queries.catalog import QUERIES
from ringfence.session import map_concurrently
from ringfence.settings import DateRange
from ringfence.sources.deliveries import CATEGORY_FEED, NUMERIC_FEED, TAG_FEED
from ringfence.sources.tables import TableReader
from tests.awkward import generate_edge_case_tables, write_tables
from tests.helpers import REFERENCE_SQL, assert_same_rows, get_executed_plan, run_sql

DAYS = DateRange(date(2023, 4, 8), date(2023, 4, 9))
MANIFEST = Manifest(
    ("vec_1", "cat_feat1", "num_feat1"),
    {"cat_feat1": {"1": Rate(9, 0.75), "unseen": Rate(0, 0.25)}},
)
FEEDS = {"numeric": NUMERIC_FEED, "categories": CATEGORY_FEED}


def load(base_dir, feed_name, day, *cli_args):
    """Write and ingest one day of skewed CSV data: one session has a third of the rows, and some lack categories."""
    feed = FEEDS[feed_name]
    num_rows = 18_000 if feed_name == "numeric" else 15_000
    lines = (
        f"{i // 6 if i % 3 else 'stuck'},{day},{i % 7},0 {i % 5},{i % 4}"
        for i in range(num_rows)
    )
    input_dir = base_dir / "files" / feed.folder_name(day)
    input_dir.mkdir(parents=True, exist_ok=True)
    (input_dir / "part.csv").write_text(
        "\n".join(["sessionid,event_time,num_feat1,vec,cat_feat1", *lines])
    )
    out_path = f"{base_dir}/{feed.table}.parquet"
    main(
        [
            "load",
            "--files",
            f"{base_dir}/files",
            "--feed",
            feed_name,
            "--day",
            str(day),
            "--out",
            out_path,
            *cli_args,
        ]
    )


def verify_scoring_and_count_exchanges(spark, base_dir, date_range):
    feeds = TableReader(spark, str(base_dir)).feature_feeds(date_range)
    actual_df, expected_df = (
        build_scoring_set(source, MANIFEST)
        for source in (feeds, FeatureFeeds(feeds.numeric, feeds.categories))
    )
    assert_same_rows(
        actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )
    return get_executed_plan(actual_df).count("Exchange")


def test_matching_buckets_avoid_shuffle_and_reload_invalidates_only_that_day(
    spark, tmp_path
):
    map_concurrently(
        spark,
        lambda feed: [
            load(tmp_path, feed, day, "--buckets", "4") for day in DAYS.days()
        ],
        FEEDS,
    )
    assert verify_scoring_and_count_exchanges(spark, tmp_path, None) == 0
    assert [
        table.name for table in spark.catalog.listTables() if not table.isTemporary
    ] == []

    feeds = TableReader(spark, str(tmp_path)).feature_feeds()
    sizes = [
        size
        for _, size in feeds.sessions.joined(MANIFEST)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert len(sizes) == 4 and max(sizes) < 1.2 * min(sizes)

    tag_rows = [
        (session_id, str(DAYS.last), 1)
        for session_id in ("stuck", "7", "7", "2999", "absent")
    ]
    tags_df = spark.createDataFrame(
        tag_rows, "sessionid string, event_time string, tag int"
    )
    actual_df, expected_df = (
        training_set(source, tags_df, MANIFEST)
        for source in (feeds, FeatureFeeds(feeds.numeric, feeds.categories))
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    assert (
        get_executed_plan(actual_df).count("Exchange hashpartitioning") == 1
    ), "only the tags should move"

    load(tmp_path, "categories", DAYS.last)
    assert verify_scoring_and_count_exchanges(spark, tmp_path, DAYS) > 0
    assert (
        verify_scoring_and_count_exchanges(
            spark, tmp_path, DateRange.single(DAYS.first)
        )
        == 0
    )


def test_scoring_job_runs_on_bucketed_session_days(spark, awkward_dir, tmp_path):
    assert "Exchange" not in get_executed_plan(
        QUERIES["score_loaded_feeds"](spark, awkward_dir, folder=str(tmp_path))
    )
    write_tables(
        tmp_path,
        {
            name: rows
            for name, rows in generate_edge_case_tables().items()
            if "_feed" not in name
        },
    )
    actual = QUERIES["score_day"](spark, str(tmp_path)).toArrow()
    assert_same_rows(
        actual, run_sql(awkward_dir, REFERENCE_SQL["score_delivered_files"])
    )


def test_rejects_bucketing_for_tag_feed(spark, tmp_path):
    with pytest.raises(ValueError, match="only the feature feeds"):
        load_delivery(
            spark, str(tmp_path), TAG_FEED, DAYS.last, str(tmp_path), buckets=4
        )
