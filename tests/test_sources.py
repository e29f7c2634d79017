"""Tests for data source readers and writers."""

import gzip
import math
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from ringfence.model import Calibration
from ringfence.operators.columns import MissingColumnsError
from ringfence.operators.scoring import score_sessions
from ringfence.plans.ingest import extract_links, load_delivery
from ringfence.queries.ingest import audit_feed_files, validate_feeds
from ringfence.scratch import get_checkpoint_folder
from ringfence.session import map_concurrently
from ringfence.settings import DateRange
from ringfence.sources import keyed_table, model_store
from ringfence.sources.day_tables import overwrite_partitions
from ringfence.sources.deliveries import TAG_FEED
from ringfence.sources.files import IncompleteOutputError
from ringfence.sources.keyed_table import KeyedTable
from ringfence.sources.model_store import ModelStore
from ringfence.sources.tables import TableReader
from ringfence.sources.warehouse import JdbcSource
from tests.helpers import (
    get_file_mtimes,
    collect_sorted_rows,
    fail_once_before_completion,
)

DAY_1, DAY_2, DAY_3 = (date(2023, 4, day) for day in (1, 2, 3))


def test_reader_allows_mixed_case_and_extra_columns_but_rejects_missing_columns(
    spark, tmp_path
):
    schema = "SessionId string, Event_Time string, TAG int, weight double"
    tags_df = spark.createDataFrame([("s", "2023-04-01", 1, 0.5)], schema)
    tags_df.write.parquet(str(tmp_path / "whole" / "training_tags.parquet"))
    tags_df.drop("TAG").write.parquet(
        str(tmp_path / "untagged" / "training_tags.parquet")
    )
    row = TableReader(spark, str(tmp_path / "whole"))["training_tags"].first()
    assert row.asDict() == {
        "sessionid": "s",
        "event_time": "2023-04-01",
        "tag": 1,
        "weight": 0.5,
    }
    with pytest.raises(MissingColumnsError, match="training_tags: tag"):
        TableReader(spark, str(tmp_path / "untagged"))["training_tags"]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_load_delivery_maps_columns_by_header_in_split_and_compressed_files(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    folder = tmp_path / "files" / "training_tags_2023-04-01.csv"
    folder.mkdir(parents=True)
    session_ids = [f"s{i}" for i in range(900)]
    (folder / "long.csv").write_text(
        "sessionid,event_time,tag\n"
        + "".join(f"{sid},2023-04-01,1\n" for sid in session_ids)
    )
    (folder / "windows.csv").write_bytes(
        '\ufeffTAG,Event_Time,SessionId\r\n0,2023-04-01,"a,b"\r\n'.encode()
    )
    (folder / "packed.csv.gz").write_bytes(
        gzip.compress(b"event_time,sessionid\n2023-04-01,z\n2023-04-02,other day\n")
    )
    (folder / "empty.csv").write_text("")

    loaded_df = load_delivery(
        spark, str(tmp_path / "files"), TAG_FEED, DAY_1, str(tmp_path / "table")
    )
    assert collect_sorted_rows(loaded_df, "sessionid", "tag") == sorted(
        [("a,b", 0), ("z", None), *((sid, 1) for sid in session_ids)]
    )

    (folder / "long.csv").write_text("sessionid,event_time,tag\n")
    assert (
        load_delivery(
            spark, str(tmp_path / "files"), TAG_FEED, DAY_1, str(tmp_path / "table")
        ).count()
        == 2
    )
    with pytest.raises(FileNotFoundError, match="training_tags_2023-04-02.csv"):
        load_delivery(
            spark, str(tmp_path / "files"), TAG_FEED, DAY_2, str(tmp_path / "table")
        )


def test_quarantined_lines_match_audit_counts(spark, sample_dir, tmp_path):
    audits = audit_feed_files(spark, sample_dir, folder=str(tmp_path)).collect()
    assert dict(
        spark.read.parquet(str(tmp_path / "rejected_lines"))
        .groupBy("reason")
        .count()
        .collect()
    ) == {
        "broken": sum(audit.broken_lines for audit in audits if audit.header_ok),
        "long": sum(audit.long_lines for audit in audits if audit.header_ok),
        "unusable_header": sum(
            audit.data_lines + 1 for audit in audits if not audit.header_ok
        ),
    }


def test_rows_with_missing_keys_are_quarantined_with_reason(
    spark, awkward_dir, tmp_path
):
    report = validate_feeds(spark, awkward_dir, folder=str(tmp_path)).collect()
    defects = {(row.feed, row.problem): row.bad_rows for row in report}
    for feed in ("numeric_feed", "category_feed", "training_tags"):
        reasons = dict(
            spark.read.parquet(str(tmp_path / f"keyless_{feed}"))
            .groupBy("reason")
            .count()
            .collect()
        )
        assert reasons["no_sessionid"] == defects[feed, "no_sessionid"]
        assert (
            defects[feed, "no_day"] - reasons["no_sessionid"]
            <= reasons["no_day"]
            <= defects[feed, "no_day"]
        )


def test_extract_links_with_partitioned_jdbc_read(spark, tmp_path):
    # Derby ships with Spark and runs here as an embedded, in-memory database.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:links;create=true"
    rows = [
        (i, f"s{i % 3}", str(i % 2), datetime(2023, 4, 1 + i // 10, 12))
        for i in range(20)
    ]
    events_df = spark.createDataFrame(
        rows, "ID int, SESSIONID string, CUSTOMERID string, EVENT_TS timestamp_ntz"
    )
    events_df.write.option(
        "createTableColumnTypes", "SESSIONID VARCHAR(9), CUSTOMERID VARCHAR(9)"
    ).jdbc(url, "events")

    source = JdbcSource(
        url, partition_column="ID", lower_bound=5, upper_bound=15, partitions=3
    )
    links_df = extract_links(
        spark, "events", DateRange.single(DAY_2), str(tmp_path / "links"), source
    )
    assert collect_sorted_rows(links_df, "session_key", "customerid") == [
        (f"s{i}-2023-04-02", "1") for i in range(3)
    ]


def test_overwrite_partitions_clears_empty_days_and_preserves_days_outside_range(
    spark, tmp_path
):
    def write(rows, days):
        return overwrite_partitions(
            spark.createDataFrame(rows, "day date, value string"),
            str(tmp_path),
            "day",
            days,
        )

    write([(DAY_1, "old"), (DAY_2, "old"), (DAY_3, "old")], None)
    original_mtimes = get_file_mtimes(tmp_path / "day=2023-04-03")
    assert collect_sorted_rows(write([(DAY_1, "new")], DateRange(DAY_1, DAY_2))) == [
        (DAY_1, "new")
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "day", "value") == [
        (DAY_1, "new"),
        (DAY_3, "old"),
    ]
    assert get_file_mtimes(tmp_path / "day=2023-04-03") == original_mtimes


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, day date, value int", ["key"], "day"
    )
    upsert(table, [("a", DAY_1, 1), ("a", DAY_2, 1), ("b", DAY_2, 1)])
    upsert(table, [("a", DAY_2, 2), ("c", DAY_2, 2)])
    return table


def upsert(table, rows, revision=None):
    table.upsert(table.spark.createDataFrame(rows, table.schema), revision)


def test_upsert_keeps_latest_row_per_key(table):
    upsert(table, [])
    upsert(table, [("c", DAY_2, 3)])
    assert collect_sorted_rows(table.read()) == [
        ("a", DAY_1, 1),
        ("a", DAY_2, 2),
        ("b", DAY_2, 1),
        ("c", DAY_2, 3),
    ]
    keys_df = table.spark.createDataFrame(
        [("a", DAY_2), ("c", DAY_2), ("z", date.min)], "key string, day date"
    )
    assert collect_sorted_rows(table.lookup(keys_df)) == [
        ("a", DAY_2, 2),
        ("c", DAY_2, 3),
    ]
    with pytest.raises(ValueError, match="lacks revision 4"):
        upsert(table, [], revision=5)


def test_read_uses_compacted_revisions_unless_compaction_was_interrupted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_SIZE", 2)
    fail_once_before_completion(monkeypatch, keyed_table, "folded=4-5")
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    for revision in range(7):
        with suppress(InterruptedError):
            upsert(table, [(revision, revision), (revision + 1, revision)])
    assert collect_sorted_rows(table.read()) == [
        *((key, key) for key in range(7)),
        (7, 6),
    ]
    scanned_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    assert scanned_dirs == {"folded=0-3", "revision=4", "revision=5", "revision=6"}


def test_replayed_or_partial_revision_leaves_table_unchanged(spark, table):
    original_rows = collect_sorted_rows(table.read())
    upsert(table, [("a", DAY_1, 9)], revision=1)
    failing_attachments = {
        "files": spark.range(1).select(
            raise_error("stopped").cast("string").alias("name")
        )
    }
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.createDataFrame([("lost", DAY_3, 9)], table.schema),
            attachments=failing_attachments,
        )
    assert collect_sorted_rows(table.read()) == original_rows
    upsert(table, [("d", DAY_1, 5)])
    assert collect_sorted_rows(table.read()) == [*original_rows, ("d", DAY_1, 5)]


def test_reloaded_model_scores_identically(spark, awkward_dir, tmp_path):
    tables = TableReader(spark, awkward_dir)
    store = ModelStore(spark, str(tmp_path))
    model = tables.current_model()
    store.save(model)
    scores = [
        collect_sorted_rows(score_sessions(tables.feature_feeds(), m))
        for m in (model, store.load())
    ]
    assert scores[0] == scores[1]


def test_model_store_loads_only_complete_versions_and_never_overwrites_them(
    spark, awkward_dir, tmp_path
):
    model = TableReader(spark, awkward_dir).current_model()
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(IncompleteOutputError, match="no complete model in"):
        store.load()
    store.save(model)
    with pytest.raises(FileExistsError):
        store.save(model)

    # Simulate an incomplete save with a truncated Parquet file.
    (tmp_path / "version=11").mkdir()
    (tmp_path / "version=11" / "part-00000.parquet").write_bytes(b"PAR1")
    assert (store.load().version, store.next_version()) == (10, 11)
    with pytest.raises(IncompleteOutputError, match="version 11"):
        store.load(11)
    store.save(replace(model, version=11, calibration=Calibration((1,), math.nan)))
    assert store.load().calibration == Calibration((1,), None)
    assert store.load(10).calibration == model.calibration


def test_concurrent_saves_create_distinct_complete_versions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    model = TableReader(spark, awkward_dir).current_model()
    store = ModelStore(spark, str(tmp_path))
    barrier = Barrier(4)

    def next_version_with_barrier(self, next_version=ModelStore.next_version):
        version = next_version(self)
        barrier.wait(60)
        return version

    def add_model(cluster):
        return store.add(
            replace(model, calibration=Calibration((cluster,), 1.0)),
            {"cluster": cluster},
        )

    monkeypatch.setattr(ModelStore, "next_version", next_version_with_barrier)
    versions = map_concurrently(spark, add_model, range(4))
    assert sorted(versions) == store.versions() == [1, 2, 3, 4]
    for cluster, version in enumerate(versions):
        saved_model = store.load(version)
        assert (saved_model.version, saved_model.calibration.risky_clusters) == (
            version,
            (cluster,),
        )
        assert store.report(version) == {"cluster": cluster}


def test_interrupted_save_can_only_be_resumed_with_same_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    model = TableReader(spark, awkward_dir).current_model()
    store = ModelStore(spark, str(tmp_path))
    fail_once_before_completion(monkeypatch, model_store, "version=10")
    with pytest.raises(InterruptedError):
        store.save(model)
    with pytest.raises(FileExistsError):
        store.save(replace(model, calibration=Calibration((), None)))
    assert store.add(model) == 11
    store.save(model)
    assert store.versions() == [10, 11]


def test_deleted_key_stays_deleted_across_compactions_until_reinserted(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_SIZE", 2)
    empty_df = table.read().limit(0)
    expected_rows = set(collect_sorted_rows(table.read()))
    for key, day, value in [("a", DAY_2, 2), ("a", DAY_1, 1), ("b", DAY_2, 1)]:
        table.upsert(
            empty_df,
            removed=spark.createDataFrame([(key, day)], "key string, day date"),
        )
        expected_rows.remove((key, day, value))
        assert set(collect_sorted_rows(table.read())) == expected_rows
    upsert(table, [("a", DAY_1, 7)])
    assert (
        collect_sorted_rows(table.read()) == [("a", DAY_1, 7), ("c", DAY_2, 2)]
        and table.changes(4).isEmpty()
    )
