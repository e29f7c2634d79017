"""Test restating results from corrected feeds. The data errors in the feeds are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from ringfence.cli import main
from ringfence.model import Calibration
from ringfence.operators.changes import compute_checksums
from ringfence.plans.restatement import run_restatement
from ringfence.plans.scoring import action_lists, run_backfill
from ringfence.session import run_jobs_concurrently
from ringfence.settings import DateRange
from ringfence.sources import csv_outputs
from ringfence.sources.stores import open_sessions_table
from ringfence.sources.tables import TableReader
from tests.awkward import generate_edge_case_tables, write_tables
from tests.helpers import (
    REFERENCE_SQL,
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
    fail_once_before_completion,
)

DAYS = DateRange(date(2023, 4, 6), date(2023, 4, 9))


def inject_faults(tables):
    """Return the tables with corrupted values on April 7, a spurious session on April 8 and missing rows on April 9."""

    def is_on_day(day, row):
        return (row["event_time"] or "").startswith(f"2023-04-0{day}")

    def corrupt_feed(name, overrides):
        rows = [row | overrides if is_on_day(7, row) else row for row in tables[name]]
        filtered_rows = [
            row
            for row in rows
            if not (is_on_day(9, row) and (row["sessionid"] or "") > "s2")
        ]
        return [*filtered_rows, {"sessionid": "ghost", "event_time": "2023-04-08"}]

    overrides_by_feed = {
        "numeric_feed": {"vec": None, "num_feat2": 0.0},
        "category_feed": {"cat_feat20": "wrong"},
    }
    return tables | {
        name: corrupt_feed(name, overrides)
        for name, overrides in overrides_by_feed.items()
    }


def get_april_6_file_mtimes(output_dir):
    return {
        path: mtime
        for path, mtime in get_file_mtimes(output_dir).items()
        if "date=2023-04-06" in path
    }


def listed(data_dir):
    rows = run_sql(data_dir, REFERENCE_SQL["backfill_action_lists"]).to_pylist()
    return {
        (row["run_date"], row["customerid"])
        for row in rows
        if row["run_date"] in DAYS.days()
    }


def test_resumed_restatement_matches_fresh_run_and_reports_all_changes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    faulty_dir = write_tables(
        tmp_path / "faulty", inject_faults(generate_edge_case_tables())
    )
    corrected_tables = TableReader(spark, awkward_dir)
    output_dir, fresh_dir, backfill_dir = (
        str(tmp_path / name) for name in ("out", "fresh", "scored")
    )
    model = corrected_tables.current_model()
    date_args = ["--first-day", str(DAYS.first), "--last-day", str(DAYS.last)]
    run_jobs_concurrently(
        spark,
        lambda: main(
            ["restate", "--tables", faulty_dir, "--out", output_dir, *date_args]
        ),
        lambda: run_restatement(corrected_tables, model, fresh_dir, DAYS),
        lambda: run_backfill(corrected_tables, model, backfill_dir, DAYS),
    )
    unaffected_mtimes = get_april_6_file_mtimes(tmp_path / "out")

    fail_once_before_completion(
        monkeypatch, csv_outputs, "out/action_lists/run_date=2023-04-09"
    )
    with pytest.raises(InterruptedError):
        run_restatement(corrected_tables, model, output_dir, DAYS)
    changes = collect_sorted_rows(
        run_restatement(corrected_tables, model, output_dir, DAYS)
    )

    before = listed(faulty_dir)
    after = listed(awkward_dir)
    expected = {
        "added": after - before,
        "withdrawn": before - after,
        "kept": before & after,
    }
    assert all(expected.values()) and changes == sorted(
        (*row, kind) for kind, rows in expected.items() for row in rows
    )
    assert (
        set(collect_sorted_rows(action_lists(spark, output_dir).read(DAYS.days())))
        == after
    )
    assert_same_rows(
        *(
            open_sessions_table(spark, f"{folder}/sessions").read().toArrow()
            for folder in (output_dir, fresh_dir)
        )
    )
    for name in ("scores", "audit"):
        assert_same_rows(
            *(
                spark.read.parquet(f"{folder}/{name}").toArrow()
                for folder in (output_dir, backfill_dir)
            )
        )
    assert get_april_6_file_mtimes(tmp_path / "out") == unaffected_mtimes

    mtimes_before = get_file_mtimes(tmp_path / "out")
    no_flags_model = replace(model, calibration=Calibration((), None))
    rerun_changes, no_flags_changes = run_jobs_concurrently(
        spark,
        lambda: collect_sorted_rows(
            run_restatement(corrected_tables, model, output_dir, DAYS)
        ),
        lambda: collect_sorted_rows(
            run_restatement(corrected_tables, no_flags_model, fresh_dir, DAYS)
        ),
    )
    assert rerun_changes == sorted((*row, "kept") for row in after)
    assert all(
        "/restatements/" in path
        for path, _ in get_file_mtimes(tmp_path / "out").items() ^ mtimes_before.items()
    )
    assert no_flags_changes == sorted((*row, "withdrawn") for row in after)
    assert action_lists(spark, fresh_dir).read(DAYS.days()).isEmpty()


def test_checksums_ignore_row_order_but_detect_duplicates_and_moved_values(spark):
    rows_by_key = {
        "plain": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "repeated": [("a", None), ("b", "c"), ("b", "c"), ("b", "c")],
        "moved": [(None, "a"), ("b", "c")],
        "swapped": [("b", None), ("a", "c")],
        "emptied": [("a", ""), ("b", "c")],
    }
    rows = [(key, *row) for key, key_rows in rows_by_key.items() for row in key_rows]
    df = spark.createDataFrame(rows, "key string, x string, y string")
    checksums = dict(compute_checksums([df], "key").collect())
    assert (
        checksums["plain"] == checksums["reordered"]
        and len(set(checksums.values())) == len(rows_by_key) - 1
    )
