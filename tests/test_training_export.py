"""Tests for the training data export: file contents, reruns and training on the exported files."""

import csv
from collections import Counter
from datetime import date

from ringfence.cli import main
from ringfence.functions.constants import create_local_dataframe
from ringfence.operators.vocabulary import RISK_TABLE_SCHEMA
from ringfence.plans.delivered_training import run_delivered_training
from ringfence.plans.training_export import run_export
from ringfence.settings import DateRange, JobSettings
from ringfence.sources.deliveries import (
    CATEGORY_TRAINING_FEED,
    NUMERIC_TRAINING_FEED,
    TAG_FEED,
    TRAINING_FEEDS,
)
from ringfence.sources.risk_files import write_risk_table
from ringfence.sources.tables import TableReader
from tests.awkward import generate_edge_case_tables
from tests.helpers import get_file_mtimes, collect_sorted_rows

DAYS = DateRange(date(2023, 4, 6), date(2023, 4, 7))


def delivered(root, feed, day="*"):
    for path in root.glob(f"{feed.prefix}{day}.csv/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            yield from csv.DictReader(file)


def format_row_as_text(row, feed):
    values = (
        ("" if row[name] is None else row[name], dtype)
        for name, dtype in feed.schema.items()
    )
    return tuple(
        repr(float(value)) if dtype == "double" and value != "" else value
        for value, dtype in values
    )


def get_session_key(row):
    return f"{row['sessionid']}-{(row['event_time'] or '')[:10]}"


def test_export_preserves_raw_rows_and_is_usable_for_training(
    spark, awkward_dir, empty_dir, tmp_path
):
    root = tmp_path / "files"
    tags = dict(
        collect_sorted_rows(
            run_export(TableReader(spark, awkward_dir), DAYS, str(root), good_one_in=1),
            "session_key",
            "tag",
        )
    )
    assert set(tags.values()) == {0, 1}
    assert sorted(
        (get_session_key(row), int(row["tag"])) for row in delivered(root, TAG_FEED)
    ) == sorted(tags.items())
    for feed in NUMERIC_TRAINING_FEED, CATEGORY_TRAINING_FEED:
        expected = Counter(
            format_row_as_text(row, feed)
            for row in generate_edge_case_tables()[feed.table]
            if get_session_key(row) in tags
        )
        assert (
            Counter(format_row_as_text(row, feed) for row in delivered(root, feed))
            == expected
        )

    rates_dir = str(tmp_path / "rates")
    models_dir = str(tmp_path / "models")
    write_risk_table(
        create_local_dataframe(
            spark, [("cat_feat1", "unseen", True, 0, 0.5)], RISK_TABLE_SCHEMA
        ),
        rates_dir,
    )
    fast_settings = JobSettings().changed(
        {"encoder": {"max_epochs": 1}, "clusters": {"count": 2}}
    )
    assignments_df = run_delivered_training(
        spark, str(root), DAYS, rates_dir, models_dir, fast_settings, multiline=True
    )
    assert collect_sorted_rows(assignments_df, "session_key", "tag") == sorted(
        tags.items()
    )

    first_day_mtimes = [
        get_file_mtimes(root / feed.folder_name(DAYS.first)) for feed in TRAINING_FEEDS
    ]
    main(
        [
            "export",
            "--tables",
            empty_dir,
            "--out",
            str(root),
            "--first-day",
            "2023-04-07",
            "--last-day",
            "2023-04-07",
        ]
    )
    assert [
        row for feed in TRAINING_FEEDS for row in delivered(root, feed, DAYS.last)
    ] == []
    assert [
        get_file_mtimes(root / feed.folder_name(DAYS.first)) for feed in TRAINING_FEEDS
    ] == first_day_mtimes
