"""Test that streaming results match batch results with incremental, out-of-order input and crash recovery."""

import os
import random
import time
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, when

from ringfence.functions.constants import create_local_dataframe
from ringfence.operators import assembly, skew
from ringfence.operators.scoring import score_sessions
from ringfence.queries.catalog import QUERIES
from ringfence.sources import keyed_table
from ringfence.sources.stores import (
    open_emitted_actions_table,
    open_means_table,
    modes_table,
    scores_table,
)
from ringfence.sources.tables import TableReader
from ringfence.streaming import sessions
from ringfence.streaming.actions import start_action_list
from tests.awkward import generate_edge_case_tables, write_table, write_tables
from tests.helpers import (
    REFERENCE_SQL,
    assert_same_rows,
    collect_sorted_rows,
    count_plan_shuffled_rows,
    precompute_test_results,
    run_sql,
    fail_once_before_completion,
)

STREAMED_TABLES = {
    "stream_feed_ingest": ["category_feed"],
    "stream_session_means": ["numeric_feed"],
    "stream_session_modes": ["category_feed"],
    "stream_flag_sessions": ["numeric_feed", "category_feed"],
    "stream_value_counts": ["signup_events"],
    "stream_session_labels": ["signup_events", "session_reports"],
    "stream_action_list": ["signup_events"],
}


def delete_last_commit(folder):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in folder.rglob("_checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    # Create the directories up front because tmp_path_factory is not thread-safe.
    folders = {name: tmp_path_factory.mktemp(name) for name in STREAMED_TABLES}

    def run_in_batches(name):
        tables = generate_edge_case_tables()
        streamed_tables = STREAMED_TABLES[name]
        folder = folders[name]
        write_tables(
            folder,
            {
                table: rows
                for table, rows in tables.items()
                if table not in streamed_tables
            },
        )
        for table in streamed_tables:
            random.Random(0).shuffle(tables[table])

        def write_batch_and_run(batch_id):
            for table in streamed_tables:
                write_table(
                    folder / f"{table}.parquet" / f"lot{batch_id}.parquet",
                    table,
                    tables[table][batch_id::3],
                )
            return QUERIES[name](spark, str(folder), folder=str(folder / "out"))

        write_batch_and_run(0)
        delete_last_commit(folder / "out")
        if name == "stream_feed_ingest":
            write_batch_and_run(1)
        else:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                write_batch_and_run(1)
        return write_batch_and_run(2).toArrow(), run_sql(
            str(folder), REFERENCE_SQL[name]
        )

    def guarded_scan(table, start, end, scan=keyed_table.KeyedTable._scan):
        assert (
            spark.sparkContext.getLocalProperty("sql.streaming.queryId") is None
        ), "a batch read stored output"
        return scan(table, start, end)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(keyed_table.KeyedTable, "_scan", guarded_scan)
        fail_once_before_completion(patch, keyed_table, "out/revision=1")
        return precompute_test_results(request, run_in_batches, "name")


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_restarts_and_out_of_order_rows_without_reading_sink(
    interrupted_runs, name
):
    assert_same_rows(*interrupted_runs[name,].result())


def test_flag_is_retracted_when_later_rows_change_session_score(spark, tmp_path):
    model = {
        "model_version": 1,
        "features": [{"feature": "cat_feat1", "lo": -1.0, "hi": 0.0}],
        "rates": [{"feature": "cat_feat1", "category": "unseen", "f": 0, "r": 1.0}],
        "layers": [{"weights": [[1.0]], "bias": [0.0]}],
        "centroids": [[0.0], [2.0]],
        "risky_clusters": [0],
        "distance_limit": 0.5,
    }
    row = {"sessionid": "s", "event_time": "2023-04-09"}
    write_tables(tmp_path, {"model_store": [model], "numeric_feed": [row]})

    def run_and_get_flags(batch_id, category_rows):
        write_table(
            tmp_path / "category_feed.parquet" / f"lot{batch_id}.parquet",
            "category_feed",
            category_rows,
        )
        flags_df = QUERIES["stream_flag_sessions"](
            spark, str(tmp_path), folder=str(tmp_path / "out")
        )
        return collect_sorted_rows(flags_df, "session_key")

    assert run_and_get_flags(0, []) == [("s-2023-04-09",)]
    assert run_and_get_flags(1, [row]) == []


def test_scoring_keeps_one_state_row_per_operator_for_non_hot_session_day(
    spark, tmp_path
):
    out = str(tmp_path / "out")
    feeds = ["numeric_feed", "category_feed"]
    rows = [{"sessionid": f"s{i % 30}", "event_time": "2023-04-09"} for i in range(90)]
    write_tables(
        tmp_path,
        {
            "model_store": generate_edge_case_tables()["model_store"],
            **dict.fromkeys(feeds, rows),
        },
    )
    tables = TableReader(spark, str(tmp_path))
    query = sessions.start_scoring(
        *map(tables.stream, feeds), tables.current_model(), out
    )
    query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [30, 30, 30]
    assert scores_table(spark, out).read().count() == 30


def test_buffered_rows_are_counted_once_when_session_day_becomes_hot_key(
    spark, tmp_path
):
    out = str(tmp_path / "out")
    features = ["cat_feat1", "cat_feat2"]
    all_rows = []
    batches = {
        "z": "zzzy",
        "y": "y" * 61 + "z" * 58,
        "b": "b" * 62,
        "z again": "zz",
        "b again": "b",
    }
    for batch_id, (mode_label, values) in enumerate(batches.items()):
        rows = [
            {"cat_feat1": value, "cat_feat2": f"{9 - batch_id}-{i}"}
            for i, value in enumerate(values)
        ]
        keyed_rows = [
            row | {"sessionid": "s", "event_time": "2023-04-09"} for row in rows
        ]
        write_table(
            tmp_path / "category_feed.parquet" / f"lot{batch_id}.parquet",
            "category_feed",
            keyed_rows,
        )
        sessions.start_modes(
            TableReader(spark, str(tmp_path)).stream("category_feed"), out, features
        ).awaitTermination()
        all_rows += rows
        modes_df = modes_table(spark, out, features).read()
        assert collect_sorted_rows(modes_df, "n_rows", *features) == [
            (len(all_rows), mode_label[0], f"{9 - batch_id}-0")
        ]


def test_modes_stream_keeps_per_value_counts_only_for_hot_keys(spark, tmp_path):
    out = str(tmp_path / "out")
    session_ids = [f"s{i % 30}" for i in range(90)] + ["stuck"] * 200
    rows = [
        {"sessionid": sid, "event_time": "2023-04-09", "cat_feat1": str(i)}
        for i, sid in enumerate(session_ids)
    ]
    write_tables(tmp_path, {"category_feed": rows})
    query = sessions.start_modes(
        TableReader(spark, str(tmp_path)).stream("category_feed"), out
    )
    query.awaitTermination()
    # The hot session ("stuck") has 200 distinct values in one column and one in each of the other 26.
    assert sorted(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ) == [31, 31 + 226, 31 + 226]
    expected = run_sql(str(tmp_path), REFERENCE_SQL["stream_session_modes"])
    assert_same_rows(
        modes_table(spark, out).read().drop("session_date").toArrow(), expected
    )


@pytest.mark.parametrize(
    ("name", "open_table"),
    [("stream_session_modes", modes_table), ("stream_flag_sessions", scores_table)],
)
def test_backlog_is_split_into_bounded_micro_batches(
    spark, tmp_path, configure, name, open_table
):
    configure("spark.sql.shuffle.partitions", "1")
    out, rng = str(tmp_path / "out"), random.Random(0)
    write_tables(tmp_path, {"model_store": generate_edge_case_tables()["model_store"]})
    for file_id, value in enumerate("aabbb"):
        session_ids = ["in every lot", *(f"s{file_id}-{i}" for i in range(10))]
        rows = [
            {
                "sessionid": sid,
                "event_time": "2023-04-09",
                "cat_feat1": value,
                "num_feat1": file_id,
            }
            for sid in session_ids
        ]
        for feed, n_bytes in (
            ("category_feed", 1_500_000),
            ("numeric_feed", 3_000_000),
        ):
            # Pad the file to the target size with a row of random data.
            path = tmp_path / f"{feed}.parquet" / f"lot{file_id}.parquet"
            padding = rng.randbytes(n_bytes // 2).hex()
            write_table(path, feed, [*rows, {"event_time": padding}])
            os.utime(path, (1_000 + file_id, 1_000 + file_id))
    result_df = QUERIES[name](spark, str(tmp_path), folder=out)
    table = open_table(spark, out)
    assert [
        table.changes(batch_id).count() for batch_id in range(table.next_revision())
    ] == [21, 21, 11]
    assert_same_rows(result_df.toArrow(), run_sql(str(tmp_path), REFERENCE_SQL[name]))


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    def write_input_file(value):
        row = {"sessionid": "s", "event_time": "2023-04-09", "num_feat1": value}
        write_table(tmp_path / "writing.parquet", "numeric_feed", [row])
        (tmp_path / "writing.parquet").rename(
            tmp_path / "numeric_feed.parquet" / f"lot{value}.parquet"
        )

    (tmp_path / "numeric_feed.parquet").mkdir()
    write_input_file(1.0)
    query = sessions.start_means(
        TableReader(spark, str(tmp_path)).stream("numeric_feed"),
        str(tmp_path / "out"),
        "1 second",
    )
    try:
        query.processAllAvailable()
        write_input_file(4.0)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        open_means_table(spark, str(tmp_path / "out")).read().first().features[0] == 2.5
    )


def test_expired_days_are_evicted_from_state_and_restored_by_late_rows(spark, tmp_path):
    out = str(tmp_path / "out")
    old_keys = [(f"s{i}", "2023-04-09") for i in range(20)]

    def run_and_get_state_size(batch_id, keys, retention=timedelta(seconds=1)):
        values = {"num_feat1": batch_id**2, "vec": "1" * (batch_id % 2)}
        rows = [{"sessionid": sid, "event_time": day} | values for sid, day in keys]
        write_table(
            tmp_path / "numeric_feed.parquet" / f"lot{batch_id}.parquet",
            "numeric_feed",
            rows,
        )
        query = sessions.start_means(
            TableReader(spark, str(tmp_path)).stream("numeric_feed"),
            out,
            retention=retention,
        )
        query.awaitTermination()
        time.sleep(1)
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert (
        run_and_get_state_size(0, [*old_keys, *old_keys[:3], ("s0", "9999-12-31")])
        == 21
    )
    run_and_get_state_size(1, old_keys[:1])
    # Only the state rows from the last two batches and the future-dated key remain.
    assert run_and_get_state_size(2, [*old_keys[:2], ("s0", "9999-12-31")]) == 4
    means_df = (
        open_means_table(spark, out).read().select("session_key", "n_rows", "features")
    )
    assert_same_rows(
        means_df.toArrow(),
        run_sql(str(tmp_path), REFERENCE_SQL["stream_session_means"]),
    )
    with pytest.raises(ValueError, match="retention of 1 seconds"):
        run_and_get_state_size(3, [], timedelta(days=1))


def test_restore_expired_merges_expired_rows_once_per_term(spark, tmp_path):
    table = open_means_table(spark, str(tmp_path))
    aggregate_fields = "n_rows long, features array<double>, value_counts array<long>"
    schema = f"session_key string, session_date date, term long, {aggregate_fields}"
    for term, n_rows, mean in ((0, 2, 1.0), (3, 1, 9.0), (3, 2, 5.0)):
        updates_df = create_local_dataframe(
            spark, [("s", date(2023, 4, 9), term, n_rows, [mean], [n_rows])], schema
        )
        table.upsert(sessions.restore_expired(table, updates_df))
    assert collect_sorted_rows(table.read(), "n_rows", "features") == [(4, [3.0])]


def run_with_late_batches(folder, feeds, start_query):
    """Stream most edge-case rows, then two late batches after state expiry, and return each run's state sizes."""
    tables = generate_edge_case_tables()
    state_sizes = []
    write_tables(folder, {"model_store": tables["model_store"]})
    for feed in feeds:
        random.Random(0).shuffle(tables[feed])
    for batch_id, row_slice in enumerate((slice(16, None), slice(8), slice(8, 16))):
        for feed in feeds:
            future_row = tables[feed][batch_id] | {
                "sessionid": "current",
                "event_time": "9999-12-31",
            }
            write_table(
                folder / f"{feed}.parquet" / f"lot{batch_id}.parquet",
                feed,
                [*tables[feed][row_slice], future_row],
            )
        query = start_query(retention=timedelta(seconds=2))
        query.awaitTermination()
        state_sizes.append(
            [operator.numRowsTotal for operator in query.lastProgress.stateOperators]
        )
        time.sleep(2 if batch_id == 0 else 0)
    return state_sizes


@pytest.mark.parametrize("max_hashes", [1_000, 0], ids=["hashes", "bloom filter"])
def test_expired_modes_are_recomputed_from_history(
    spark, tmp_path, monkeypatch, max_hashes
):
    monkeypatch.setattr(assembly, "MAX_BROADCAST_KEY_HASHES", max_hashes)
    tables = TableReader(spark, str(tmp_path))
    out = str(tmp_path / "out")
    feed = "category_feed"

    def start_query(retention):
        stream_df = tables.stream(feed)
        return sessions.start_modes(
            stream_df,
            out,
            history=lambda: tables.refreshed()[feed],
            retention=retention,
        )

    initial_sizes, _, final_sizes = run_with_late_batches(tmp_path, [feed], start_query)
    modes_df = modes_table(spark, out).read()
    assert all(after < before for before, after in zip(initial_sizes, final_sizes))
    # Only the session-days of the 16 late rows and the future-dated ones remain in state.
    assert (
        min(final_sizes)
        <= 16 + modes_df.filter("session_date >= current_date()").count()
    )
    expected = run_sql(str(tmp_path), REFERENCE_SQL["stream_session_modes"])
    assert_same_rows(modes_df.drop("session_date").toArrow(), expected)


def test_expired_session_days_are_rescored_from_history(spark, tmp_path):
    tables = TableReader(spark, str(tmp_path))
    out = str(tmp_path / "out")
    feeds = ["numeric_feed", "category_feed"]

    def read_history():
        return tables.refreshed().feature_feeds()

    def start_query(retention):
        streams = map(tables.stream, feeds)
        model = tables.current_model()
        return sessions.start_scoring(
            *streams, model, out, history=read_history, retention=retention
        )

    initial_sizes, _, final_sizes = run_with_late_batches(tmp_path, feeds, start_query)
    assert len(initial_sizes) == 3 and all(
        after < before for before, after in zip(initial_sizes, final_sizes)
    )
    columns = ["session_key", "session_date", "cluster_id", "distance", "flagged"]
    expected_df = score_sessions(read_history(), tables.current_model())
    assert_same_rows(
        scores_table(spark, out).read().select(columns).toArrow(),
        expected_df.select(columns).toArrow(),
    )


def test_customer_is_not_emitted_again_after_state_expires(spark, tmp_path):
    out, day = str(tmp_path / "out"), date(2023, 4, 9)
    scores_df = create_local_dataframe(
        spark, [(f"s-{day}", True)], "session_key string, flagged boolean"
    )
    actions_df = create_local_dataframe(
        spark, [("1", day)], "customerid string, action_date date"
    )

    def run_and_get_state_size(batch_id, customer_ids):
        rows = [
            {
                "sessionid": "s",
                "customerid": str(cid),
                "event_ts": datetime(2023, 4, 9, 12),
            }
            for cid in customer_ids
        ]
        write_table(
            tmp_path / "signup_events.parquet" / f"lot{batch_id}.parquet",
            "signup_events",
            rows,
        )
        events_df = TableReader(spark, str(tmp_path)).stream("signup_events")
        query = start_action_list(
            events_df,
            scores_df,
            actions_df,
            skew.NO_HOT_KEYS,
            out,
            retention=timedelta(seconds=1),
        )
        query.awaitTermination()
        time.sleep(1)
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert run_and_get_state_size(0, [*range(1, 21), 2]) == 20
    run_and_get_state_size(1, [1, 2, 21])
    # Only the state rows from the last two batches remain.
    assert run_and_get_state_size(2, [21, 22]) == 5
    table = open_emitted_actions_table(spark, out)
    emitted_ids = [
        sorted(int(row.customerid) for row in table.changes(batch_id).collect())
        for batch_id in range(3)
    ]
    assert emitted_ids == [list(range(2, 21)), [21], [22]]


def test_state_does_not_expire_without_history(spark, tmp_path):
    out = str(tmp_path / "out")
    for batch_id, values in enumerate(("bb", "a", "c")):
        rows = [
            {"sessionid": "s", "event_time": "2023-04-09", "cat_feat1": value}
            for value in values
        ]
        write_table(
            tmp_path / "category_feed.parquet" / f"lot{batch_id}.parquet",
            "category_feed",
            rows,
        )
        stream_df = TableReader(spark, str(tmp_path)).stream("category_feed")
        sessions.start_modes(
            stream_df, out, ["cat_feat1"], retention=timedelta(seconds=1)
        ).awaitTermination()
    assert collect_sorted_rows(
        modes_table(spark, out, ["cat_feat1"]).read(), "n_rows", "cat_feat1"
    ) == [(4, "b")]


@pytest.mark.parametrize(
    ("how", "salted"), [("left", True), ("left", False), ("semi", True)]
)
def test_stream_static_join_does_not_shuffle_large_lookup_table(
    spark, tmp_path, monkeypatch, how, salted
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    join_key = (
        when(col("id") % 3 == 0, 0)
        .otherwise(col("id") * 300)
        .cast("string")
        .alias("key")
    )
    df = spark.range(300).select(join_key, "id")
    lookup_df = spark.range(50_000).selectExpr("string(id) AS key", "id AS flag")
    hot_keys = (
        skew.find_hot_keys(spark.range(60_000).select(join_key), "key")
        if salted
        else skew.NO_HOT_KEYS
    )
    df.write.parquet(str(tmp_path / "rows"))
    stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "rows"))
    writer = (
        skew.CountedLookup.of(lookup_df)
        .join_to(stream_df, "key", how, hot_keys, ["id"])
        .writeStream
    )
    query = writer.trigger(availableNow=True).start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "state")
    )
    query.awaitTermination()
    assert bool(hot_keys.pieces) == salted
    assert (
        0
        < count_plan_shuffled_rows(
            query._jsq.streamingQuery().lastExecution().executedPlan()
        )
        <= 300
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))
