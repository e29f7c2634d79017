"""End-to-end tests for job outputs, reruns, failure recovery and the CLI."""

import csv
import hashlib
import json
import re
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from ringfence.cli import main
from ringfence.functions.network import flatten_layers
from ringfence.model import Calibration, Manifest
from ringfence.operators.columns import MissingColumnsError
from ringfence.operators.filters import add_session_key
from ringfence.plans.late_data import merge_numeric_files, store_on_time_means
from ringfence.plans.scoring import action_lists, run_backfill, run_scoring
from ringfence.plans.training import run_training
from ringfence.queries.catalog import QUERIES
from ringfence.queries.defaults import RUN_DAY, SCORED_DAYS
from ringfence.queries.shared_sql import ACTIONS_CTE, CUSTOMER_LINKS_CTE
from ringfence.settings import ClusterSettings, DateRange, EncoderSettings, yesterday
from ringfence.sources import csv_outputs, model_store
from ringfence.sources.deliveries import (
    CATEGORY_FEED,
    NUMERIC_FEED,
    Delivery,
    restore_files,
)
from ringfence.sources.files import IncompleteOutputError
from ringfence.sources.model_store import ModelStore
from ringfence.sources.stores import open_means_table
from ringfence.sources.tables import TableReader
from tests.awkward import generate_edge_case_tables, write_table, write_tables
from tests.helpers import (
    REFERENCE_SQL,
    assert_same_rows,
    get_file_mtimes,
    get_executed_plan,
    collect_sorted_rows,
    precompute_test_results,
    run_sql,
    fail_once_before_completion,
)


def read_csv_parts(folder):
    parts = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append([value for (value,) in csv.reader(file)])
    return parts


def test_scoring_writes_sorted_action_list_report_and_snapshot(
    spark, awkward_dir, tmp_path, as_if_large
):
    main(
        [
            "score",
            "--tables",
            awkward_dir,
            "--out",
            str(tmp_path),
            "--day",
            "2023-04-09",
        ]
    )
    partition_dir = tmp_path / "action_lists" / "run_date=2023-04-09"
    parts = read_csv_parts(partition_dir)
    expected = run_sql(awkward_dir, REFERENCE_SQL["score_day"])[
        "customerid"
    ].to_pylist()
    assert len(parts) > 1 and {part[0] for part in parts} == {"customerid"}
    assert [value for part in parts for value in part[1:]] == sorted(
        expected, reverse=True
    )

    (funnel,) = run_sql(awkward_dir, REFERENCE_SQL["scoring_funnel"]).to_pylist()
    report = json.loads((partition_dir / "_report.json").read_text())
    counts = {
        name: funnel[name]
        for name in ("numeric_rows", "session_days", "flagged", "candidates", "listed")
    }
    assert report == counts | {"already_actioned": funnel["suppressed"]}
    snapshot = run_sql(
        awkward_dir,
        f"FROM ({REFERENCE_SQL['consolidate_categories']}) WHERE session_date = '{RUN_DAY}'",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "audit"))
        .select(*snapshot.column_names)
        .toArrow(),
        snapshot,
    )


def test_rerun_overwrites_only_its_partition_and_empty_list_keeps_header(
    spark, awkward_dir, tmp_path
):
    tables = TableReader(spark, awkward_dir)
    model = tables.current_model()
    assert run_scoring(tables, model, str(tmp_path)).isEmpty()
    other_partition_mtimes = get_file_mtimes(
        tmp_path / "action_lists" / f"run_date={yesterday()}"
    )
    assert not run_scoring(tables, model, str(tmp_path), RUN_DAY).isEmpty()

    assert run_scoring(
        tables,
        replace(model, calibration=Calibration((), None)),
        str(tmp_path),
        RUN_DAY,
    ).isEmpty()
    assert read_csv_parts(tmp_path / "action_lists" / "run_date=2023-04-09") == [
        ["customerid"]
    ]
    assert (
        get_file_mtimes(tmp_path / "action_lists" / f"run_date={yesterday()}")
        == other_partition_mtimes
    )


def test_scoring_reports_missing_feature_before_writing_output(
    spark, awkward_dir, tmp_path
):
    tables = TableReader(spark, awkward_dir)
    model = replace(tables.current_model(), manifest=Manifest(("num_feat9",), {}))
    with pytest.raises(MissingColumnsError, match="numeric feed: num_feat9"):
        run_scoring(tables, model, str(tmp_path), RUN_DAY)
    assert not list(tmp_path.iterdir())


def test_interrupted_backfill_reprocesses_only_incomplete_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = TableReader(spark, awkward_dir)
    model = tables.current_model()
    fail_once_before_completion(monkeypatch, csv_outputs, "2023-04-07")
    with pytest.raises(InterruptedError):
        run_backfill(tables, model, str(tmp_path), SCORED_DAYS)
    with pytest.raises(IncompleteOutputError, match="2023-04-07"):
        action_lists(spark, str(tmp_path)).read([date(2023, 4, 7)])
    completed_mtimes = get_file_mtimes(
        tmp_path / "action_lists" / "run_date=2023-04-06"
    )

    backfill_df = run_backfill(
        tables, model, str(tmp_path), SCORED_DAYS, days_per_pass=2
    )
    assert_same_rows(
        backfill_df.toArrow(),
        run_sql(awkward_dir, REFERENCE_SQL["backfill_action_lists"]),
    )
    assert (
        get_file_mtimes(tmp_path / "action_lists" / "run_date=2023-04-06")
        == completed_mtimes
    )


def test_retraining_resumes_after_partial_model_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def retrain():
        return QUERIES["retrain_and_score"](
            spark, awkward_dir, folder=str(tmp_path)
        ).collect()

    fail_once_before_completion(monkeypatch, model_store, "version=1")
    with pytest.raises(InterruptedError):
        retrain()
    risk_table_mtimes = get_file_mtimes(tmp_path / "risk_table")
    decisions = retrain()
    assert get_file_mtimes(tmp_path / "risk_table") == risk_table_mtimes

    open_links_sql = f"""
    WITH {CUSTOMER_LINKS_CTE}, {ACTIONS_CTE} SELECT session_key, customerid FROM links
    WHERE run_date = '{RUN_DAY}' AND customerid NOT IN (SELECT customerid FROM actions WHERE action_date >= run_date)
    """
    links = run_sql(awkward_dir, open_links_sql).to_pandas()
    for row in decisions:
        assert row.flagged == (row.is_risky and row.distance <= row.distance_limit)
        assert row.open_customers == (links.session_key == row.session_key).sum()
    expected = set(
        links.customerid[
            links.session_key.isin(
                [row.session_key for row in decisions if row.flagged]
            )
        ]
    )
    actual = action_lists(spark, str(tmp_path / "scoring")).read([RUN_DAY]).collect()
    assert expected and sorted(row.customerid for row in actual) == sorted(expected)

    all_mtimes = get_file_mtimes(tmp_path)
    assert (
        sorted(retrain()) == sorted(decisions)
        and get_file_mtimes(tmp_path) == all_mtimes
    )


def test_held_out_rows_do_not_leak_into_scaler_network_or_centroids(spark, tmp_path):
    def is_held_out(row):
        return (
            hashlib.md5(
                f"111:{row['sessionid']}-{(row['event_time'] or '')[:10]}".encode()
            ).hexdigest()
            < "4"
        )

    original = generate_edge_case_tables()
    changed = original | {
        "numeric_feed": [
            row | {"num_feat2": 1e6} if is_held_out(row) else row
            for row in original["numeric_feed"]
        ],
        "training_tags": [
            row | {"tag": 1} if is_held_out(row) else row
            for row in original["training_tags"]
        ],
    }
    folders = [
        write_tables(tmp_path / name, tables)
        for name, tables in (("original", original), ("changed", changed))
    ]
    date_args = ["--first-day", "2023-03-01", "--last-day", "2023-03-31"]
    main(
        [
            "risk-table",
            "--tables",
            folders[0],
            "--out",
            str(tmp_path / "rates"),
            *date_args,
            "--features",
            "cat_feat1",
        ]
    )

    store = ModelStore(spark, str(tmp_path / "models"))
    for folder in folders:
        settings = (EncoderSettings(max_epochs=5), ClusterSettings(count=3))
        clustered_df = run_training(
            TableReader(spark, folder), str(tmp_path / "rates"), store.folder, *settings
        )
    original_model = store.load(1)
    changed_model = store.load(2)
    np.testing.assert_array_equal(original_model.scaler.hi, changed_model.scaler.hi)
    np.testing.assert_array_equal(
        flatten_layers(original_model.layers), flatten_layers(changed_model.layers)
    )
    np.testing.assert_array_equal(original_model.centroids, changed_model.centroids)
    assert original_model.calibration != changed_model.calibration
    assert store.report(2)["held_out"] == [
        {
            "tag": 1,
            "in_risky": clustered_df.where("held_out").count(),
            "not_in_risky": 0,
        }
    ]


def test_recalibration_changes_only_the_calibration(spark, sample_dir, tmp_path):
    QUERIES["recalibrate_model"](spark, sample_dir, folder=str(tmp_path))
    store = ModelStore(spark, str(tmp_path))
    assert (
        store.versions() == [1, 2, 3]
        and store.load(2).calibration != store.load(3).calibration
    )
    columns = ("features", "rates", "layers", "centroids")
    stored_df = TableReader(spark, sample_dir)["model_store"].where("model_version = 2")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "version=3")), *columns
    ) == collect_sorted_rows(stored_df, *columns)


def test_recalibration_uses_stored_settings_unless_overridden(
    spark, sample_dir, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    store.add(
        TableReader(spark, sample_dir).current_model(),
        {"settings": {"clusters": {"min_purity": 0.2}}},
    )
    purity = run_sql(sample_dir, REFERENCE_SQL["cluster_purity"]).to_pandas()
    for weight, options in ((6, []), (1, ["--clusters-negative-weight", "1"])):
        main(
            ["recalibrate", "--tables", sample_dir, "--models", store.folder, *options]
        )
        model = store.load()
        is_pure = (
            purity.positives / (purity.positives + weight * purity.negatives) > 0.2
        )
        assert list(model.calibration.risky_clusters) == sorted(
            purity.cluster_id[is_pure]
        )
        assert store.settings(model.version).clusters == ClusterSettings(
            min_purity=0.2, negative_weight=weight
        )


@pytest.fixture(scope="module")
def second_merges(request, spark, awkward_dir, tmp_path_factory):
    def merge_twice(name):
        folder = tmp_path_factory.mktemp(name)
        QUERIES[name](spark, awkward_dir, folder=str(folder))
        mtimes_before = get_file_mtimes(folder)
        return (
            QUERIES[name](spark, awkward_dir, folder=str(folder)).toArrow(),
            mtimes_before,
            get_file_mtimes(folder),
        )

    return precompute_test_results(request, merge_twice, "name")


@pytest.mark.parametrize(
    "name",
    [
        "merge_late_features",
        "merge_late_labels",
        "merge_action_ledger",
        "rescore_late_rows",
    ],
)
def test_merge_is_idempotent(second_merges, awkward_dir, name):
    table, mtimes_before, mtimes_after = second_merges[name,].result()
    assert_same_rows(table, run_sql(awkward_dir, REFERENCE_SQL[name]))
    assert mtimes_after == mtimes_before


def fewer(rows):
    return rows[::4]


def miswritten(rows):
    return [
        row | {"num_feat2": 9.0} if i % 3 == 0 else row for i, row in enumerate(rows)
    ]


def surplus(rows):
    """Append two session-days that are absent from the real feed; the second also has rows in late-arriving files."""
    return [
        *rows,
        *(
            {"sessionid": name, "event_time": "2023-04-09", "num_feat2": 9.0}
            for name in ("ghost", "late")
        ),
    ]


# Each case is (query name, first-run options, first-run input transforms by table).
RERUN_CASES = {
    "another day": ("rescore_late_rows", {"day": date(2023, 4, 7)}, {}),
    "another window": (
        "merge_late_labels",
        {"window": DateRange(date(2023, 4, 1), date(2023, 4, 10))},
        {},
    ),
    "more rows to merge": ("merge_late_features", {}, {"numeric_feed": fewer}),
    "more rows to score": ("rescore_late_rows", {}, {"numeric_feed": fewer}),
    "more events to label": ("merge_late_labels", {}, {"signup_events": fewer}),
    "corrected values to merge": (
        "merge_late_features",
        {},
        {"numeric_feed": miswritten},
    ),
    "withdrawn rows to merge": ("merge_late_features", {}, {"numeric_feed": surplus}),
    "withdrawn rows to score": ("rescore_late_rows", {}, {"numeric_feed": surplus}),
}


@pytest.fixture(scope="module")
def second_runs(request, spark, tmp_path_factory):
    def run_twice(case):
        name, first_options, transforms = RERUN_CASES[case]
        tables = generate_edge_case_tables()
        folder = tmp_path_factory.mktemp(name)
        write_tables(
            folder,
            {
                table: transforms.get(table, list)(rows)
                for table, rows in tables.items()
            },
        )
        assert not QUERIES[name](
            spark, str(folder), folder=str(folder / "out"), **first_options
        ).isEmpty()
        for table in transforms:
            write_table(folder / f"{table}.parquet", table, tables[table])
        return QUERIES[name](spark, str(folder), folder=str(folder / "out")).toArrow()

    return precompute_test_results(request, run_twice, "case")


@pytest.mark.parametrize("case", RERUN_CASES)
def test_rerun_over_existing_output_matches_fresh_run(second_runs, awkward_dir, case):
    assert_same_rows(
        second_runs[case,].result(),
        run_sql(awkward_dir, REFERENCE_SQL[RERUN_CASES[case][0]]),
    )


def test_merge_handles_overlapping_batches_of_late_files(spark, awkward_dir, tmp_path):
    tables = TableReader(spark, awkward_dir)
    means_table = open_means_table(spark, str(tmp_path))
    store_on_time_means(means_table, add_session_key(tables["numeric_feed"]))
    for pattern in ("reversed", "reversed|partial", "."):
        batch_df = tables["feed_lines"].where(col("file_path").rlike(pattern))
        merge_numeric_files(means_table, Delivery.from_archive(batch_df, NUMERIC_FEED))
    expected = run_sql(awkward_dir, REFERENCE_SQL["merge_late_features"])
    assert_same_rows(
        means_table.read().select(*expected.column_names).toArrow(), expected
    )
    assert [
        path.parent.name for path in tmp_path.glob("*/session_date=2023-04-06")
    ] == ["revision=0"]


def test_trains_model_from_csv_files_and_catalog_events(spark, awkward_dir, tmp_path):
    files_dir, rates_dir, models_dir = (
        str(tmp_path / name) for name in ("files", "rates", "models")
    )
    columns_by_prefix = {
        "num_feat_training_": ("vec", [f"{i % 2} {i % 7}" for i in range(60)]),
        "cat_feat_training_": ("cat_feat1", ["a", "NA"] * 30),
        "training_tags_": ("tag", ["0", "1"] * 30),
    }
    for prefix, (column, values) in columns_by_prefix.items():
        folder = tmp_path / "files" / f"{prefix}2023-04-01.csv"
        folder.mkdir(parents=True)
        records = "".join(
            f"s{i},2023-04-01,{value}\n" for i, value in enumerate(values)
        )
        (folder / "part.csv").write_text(f"sessionid,event_time,{column}\n{records}")

    TableReader(spark, awkward_dir)["signup_events"].where(
        "cat_feat1 = 'a'"
    ).createOrReplaceTempView("some_events")
    risk_args = [
        "--first-day",
        "2023-03-01",
        "--last-day",
        "2023-03-31",
        "--warehouse",
        "signup_events=some_events",
    ]
    main(
        [
            "risk-table",
            "--tables",
            awkward_dir,
            "--out",
            rates_dir,
            *risk_args,
            "--features",
            "cat_feat1",
        ]
    )
    train_args = [
        "--first-day",
        "2023-04-01",
        "--last-day",
        "2023-04-02",
        "--files",
        files_dir,
    ]
    main(
        [
            "train",
            "--tables",
            awkward_dir,
            "--risk-table",
            rates_dir,
            "--models",
            models_dir,
            *train_args,
        ]
    )

    store = ModelStore(spark, models_dir)
    assert store.load().manifest.rates["cat_feat1"].keys() == {"a", "unseen"}
    assert (
        0
        < sum(
            counts["in_risky"] + counts["not_in_risky"]
            for counts in store.report(1)["held_out"]
        )
        < 30
    )


def test_scoring_loaded_tables_matches_scoring_source_files(
    spark, awkward_dir, tmp_path
):
    feeds = {"numeric": NUMERIC_FEED, "categories": CATEGORY_FEED}
    tables_dir = write_tables(
        tmp_path,
        {
            name: rows
            for name, rows in generate_edge_case_tables().items()
            if "_feed" not in name
        },
    )
    for feed_name, feed in feeds.items():
        restore_files(
            TableReader(spark, tables_dir)["feed_lines"],
            feed,
            RUN_DAY,
            f"{tables_dir}/files",
        )
        out_path = f"{tables_dir}/{feed.table}.parquet"
        main(
            [
                "load",
                "--files",
                f"{tables_dir}/files",
                "--feed",
                feed_name,
                "--day",
                str(RUN_DAY),
                "--out",
                out_path,
            ]
        )
    expected = run_sql(awkward_dir, REFERENCE_SQL["score_delivered_files"])
    assert_same_rows(QUERIES["score_day"](spark, tables_dir).toArrow(), expected)
    plan = get_executed_plan(QUERIES["flag_sessions"](spark, tables_dir))
    assert (
        len(
            re.findall(r"PartitionFilters: \[[^]]*session_date#\d+ >= 2023-04-09", plan)
        )
        == 2
    )


def test_cli_query_applies_day_option_and_rejects_it_when_unsupported(
    spark, awkward_dir, tmp_path
):
    result_path = str(tmp_path / "result")
    main(
        [
            "query",
            "--name",
            "flag_sessions",
            "--tables",
            awkward_dir,
            "--day",
            "2023-04-07",
            "--result",
            result_path,
        ]
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(result_path), "session_date")
    ) == {(date(2023, 4, 7),)}
    with pytest.raises(SystemExit, match="label_delay takes no day"):
        main(
            [
                "query",
                "--name",
                "label_delay",
                "--tables",
                awkward_dir,
                "--day",
                "2023-04-07",
            ]
        )
