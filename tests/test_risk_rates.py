"""Test category statistics, vocabulary selection, encoding and the risk table job."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from ringfence.functions.constants import create_local_dataframe
from ringfence.model import Rate
from ringfence.operators import encoding, skew
from ringfence.operators.category_stats import (
    LabelProfile,
    count_categories,
    value_statistics,
)
from ringfence.operators.columns import MissingColumnsError, category_array
from ringfence.operators.encoding import encode_categories, join_rates
from ringfence.operators.vocabulary import (
    RISK_TABLE_SCHEMA,
    build_vocabulary,
    feature_screen,
    risk_table,
)
from ringfence.plans.risk_table import (
    count_window_categories,
    run_risk_table,
    store_daily_counts,
)
from ringfence.queries import risk_rates
from ringfence.queries.defaults import LABEL_WINDOW
from ringfence.queries.labels_sql import LABEL_SUMMARY
from ringfence.queries.risk_rates_sql import BUILD_RISK_TABLE
from ringfence.settings import DateRange, VocabularyRules
from ringfence.sources.files import IncompleteOutputError
from ringfence.sources.risk_files import read_risk_table, write_risk_table
from ringfence.sources.tables import TableReader
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    parametrize_query,
    collect_sorted_rows,
    run_sql,
)

RULES = VocabularyRules(top_by_count=1, top_by_rate=3)


def build_category_counts(spark, values_and_tags):
    rows = [
        (f"s{i}", "c", value, tag) for i, (value, tag) in enumerate(values_and_tags)
    ]
    labelled_df = spark.createDataFrame(
        rows, "sessionid string, customerid string, x string, tag int"
    )
    return count_categories(labelled_df, ["x"])


@pytest.fixture(scope="module")
def example(spark):
    rows = (
        [("a", 0)] * 8
        + [("a", 1)] * 2
        + [("b", 0), ("b", 1)] * 3
        + [(None, 0)] * 2
        + [("c", 1), ("d", None)]
    )
    return build_category_counts(spark, rows)


def get_selected_categories(category_counts, rules, rule_column):
    return [
        category
        for (category,) in collect_sorted_rows(
            build_vocabulary(category_counts, rules).filter(rule_column), "category"
        )
    ]


def test_value_statistics_match_hand_calculated_results(example):
    assert collect_sorted_rows(
        value_statistics(example).drop("feature", "is_fallback")
    ) == [
        ("", 2, 2, 0, 0.1, 0.9, 0.0),
        ("a", 10, 8, 2, 0.5, 0.5, 0.2),
        ("b", 6, 3, 3, 0.3, 0.8, 0.5),
        ("c", 1, 0, 1, 0.05, 0.95, 1.0),
        ("d", 1, 0, 0, 0.05, 1.0, 0.0),
        ("unseen", 0, 0, 0, 0.0, 1.0, 0.3),
    ]


def test_rare_category_ranks_lower_despite_high_risk_rate(example):
    assert get_selected_categories(example, RULES, "by_count") == ["a"]
    assert get_selected_categories(example, RULES, "by_rate") == ["", "a", "b"]


@pytest.mark.parametrize(
    ("coverage", "expected"), [(0.8, ["a", "b"]), (0.81, ["", "a", "b"]), (1.0, [])]
)
def test_coverage_includes_category_that_reaches_threshold(example, coverage, expected):
    assert (
        get_selected_categories(
            example, replace(RULES, coverage=coverage), "by_coverage"
        )
        == expected
    )


def test_eight_of_ten_equal_categories_reach_eighty_percent_coverage(spark):
    assert (
        len(
            get_selected_categories(
                build_category_counts(spark, [(str(value), 0) for value in range(10)]),
                RULES,
                "by_coverage",
            )
        )
        == 8
    )


@pytest.mark.parametrize(("n_values", "kept"), [(50, True), (51, False)])
def test_feature_screen_requires_top_share_of_at_least_two_percent(
    spark, n_values, kept
):
    category_counts = build_category_counts(
        spark, [(str(value), 0) for value in range(n_values)]
    )
    assert feature_screen(category_counts.counts).first().kept == kept
    assert risk_table(category_counts).isEmpty() != kept


def test_prior_counts_sessions_not_rows(spark):
    rows = [
        ("x", "1", "a", 1),
        ("x", "1", "b", 1),
        ("x", "2", "c", 1),
        ("y", "3", "a", 0),
        (None, "4", "a", 1),
    ]
    labelled_df = spark.createDataFrame(
        rows, "sessionid string, customerid string, x string, tag int"
    )
    assert count_categories(labelled_df, ["x"]).profile == LabelProfile(
        rows=5, sessions=2, customers=4, prior=0.5
    )


def test_pruned_and_unseen_categories_fall_back_to_prior(spark, example, tmp_path):
    write_risk_table(risk_table(example, RULES), str(tmp_path))
    rates = encode_categories(
        category_array(["x", "dropped"]),
        ["x", "dropped"],
        read_risk_table(spark, str(tmp_path)),
    )
    df = spark.createDataFrame(
        [("a",), (None,), ("c",), ("zzz",)], "x string"
    ).withColumn("dropped", lit("a"))
    assert [row[0] for row in df.select(rates).collect()] == [
        [0.2, None],
        [0.0, None],
        [0.3, None],
        [0.3, None],
    ]


def test_risk_files_reserve_unseen_category_for_fallback(spark, tmp_path):
    risk_df = spark.createDataFrame(
        [("x", "unseen", True, 0, 0.3), ("x", "unseen", False, 9, 1.0)],
        RISK_TABLE_SCHEMA,
    )
    write_risk_table(risk_df, str(tmp_path))
    assert read_risk_table(spark, str(tmp_path)) == {"x": {"unseen": Rate(0, 0.3)}}


def test_missing_or_mismatched_risk_files_are_rejected(spark, example, tmp_path):
    with pytest.raises(IncompleteOutputError, match="no risk table"):
        read_risk_table(spark, str(tmp_path))
    write_risk_table(risk_table(example), str(tmp_path / "good"))
    (tmp_path / "risk_table.json").write_text(
        (tmp_path / "good" / "risk_table.json").read_text()
    )
    (tmp_path / "vocabulary.json").write_text('{"x": ["unseen"]}')
    with pytest.raises(IncompleteOutputError, match="do not match"):
        read_risk_table(spark, str(tmp_path))


def test_job_writes_outputs_and_overwrites_them_on_rerun(spark, awkward_dir, tmp_path):
    tables = TableReader(spark, awkward_dir)
    run_risk_table(tables, LABEL_WINDOW, str(tmp_path), ["cat_feat2", "cat_feat5"])
    risk_df = run_risk_table(
        tables, LABEL_WINDOW, str(tmp_path), ["cat_feat1", "cat_feat3"]
    )

    vocabulary, rates, report = (
        json.loads((tmp_path / f"{name}.json").read_bytes())
        for name in ("vocabulary", "risk_table", "report")
    )
    assert sorted(
        path.name for path in (tmp_path / "value_stats").glob("feature=*")
    ) == [
        "feature=cat_feat1",
        "feature=cat_feat3",
    ]
    assert vocabulary == {
        "cat_feat1": sorted({row.category for row in risk_df.collect()})
    }
    groups = {
        row["label_group"]: row
        for row in run_sql(awkward_dir, LABEL_SUMMARY).to_pylist()
    }
    assert rates["cat_feat1"]["unseen"] == {
        "f": 0,
        "r": groups["risky"]["session_share"],
    }
    assert (report["sessions"], report["customers"]) == (
        groups["all"]["sessions"],
        groups["all"]["customers"],
    )


def test_job_reports_missing_feature_column_before_writing(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(MissingColumnsError, match="sign-up events: cat_feat99"):
        run_risk_table(
            TableReader(spark, awkward_dir),
            LABEL_WINDOW,
            str(tmp_path),
            ["cat_feat1", "cat_feat99"],
        )
    assert not list(tmp_path.iterdir())


def test_sample_size_limits_counted_events(spark, sample_dir):
    profile = count_window_categories(
        TableReader(spark, sample_dir), LABEL_WINDOW, sample_size=500
    ).profile
    assert 450 < profile.rows <= 500


@parametrize_query("sampled_risk_table", "sample", "awkward")
def test_sampling_all_events_matches_full_risk_table(result, folder):
    assert_same_rows(result, run_sql(folder, BUILD_RISK_TABLE))


def test_daily_counts_rerun_preserves_other_partitions(spark, awkward_dir, tmp_path):
    tables = TableReader(spark, awkward_dir)
    rerun_window = DateRange.single(date(2023, 3, 9))
    month_df = store_daily_counts(tables, LABEL_WINDOW, str(tmp_path), ["cat_feat5"])
    day_df = month_df.filter(col("event_date") == rerun_window.first)
    expected = collect_sorted_rows(day_df, "category", "counts")
    other_day_mtimes = get_file_mtimes(tmp_path / "event_date=2023-03-08")
    assert (
        collect_sorted_rows(
            store_daily_counts(tables, rerun_window, str(tmp_path), ["cat_feat5"]),
            "category",
            "counts",
        )
        == expected
    )
    assert get_file_mtimes(tmp_path / "event_date=2023-03-08") == other_day_mtimes


def test_single_day_rerun_preserves_labels_and_rolling_window(
    spark, sample_dir, tmp_path
):
    last_day = DateRange.single(LABEL_WINDOW.last)
    month_df = risk_rates.rolling_risk_rates(spark, sample_dir, folder=str(tmp_path))
    expected = month_df.filter(col("event_date") == last_day.first).toArrow()
    rerun_df = risk_rates.rolling_risk_rates(
        spark, sample_dir, window=last_day, folder=str(tmp_path)
    )
    assert_same_rows(rerun_df.toArrow(), expected)


@pytest.mark.parametrize("max_broadcast", [200_000, 100], ids=["broadcast", "shuffled"])
def test_high_cardinality_encoding_does_not_collect_risk_table(
    spark, monkeypatch, max_broadcast
):
    rates = {
        ("x", f"c{i}"): (1 + 10**6 // (i + 1) ** 2, i / 100_000) for i in range(100_000)
    }
    rates |= {
        ("x", "unseen"): (0, 0.5),
        ("y", "c1"): (9, 0.125),
        ("y", "unseen"): (0, 0.25),
        ("other", "c1"): (1, 1.0),
    }
    rows = [
        (f"s{i}", [f"c{i * 7 if i % 3 else 0}", f"c{i % 4}", "c1"])
        for i in range(20_000)
    ]
    rate_rows = [key + rate for key, rate in rates.items()]
    risk_df = create_local_dataframe(
        spark, rate_rows, "feature string, category string, f long, r double"
    )
    sessions_df = create_local_dataframe(
        spark, rows, "session_key string, categories array<string>"
    )
    features = ["x", "y", "z.z"]

    def collect_with_size_check(df, collect=type(risk_df).collect):
        assert len(collected := collect(df)) < 10
        return collected

    monkeypatch.setattr(type(risk_df), "collect", collect_with_size_check)
    for module in encoding, skew:
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", max_broadcast)
    encoded = join_rates(sessions_df, features, risk_df).toArrow().to_pylist()

    def lookup_rate(feature, category):
        return rates.get(
            (feature, category), rates.get((feature, "unseen"), (0, None))
        )[1]

    expected = sorted(
        (key, *map(lookup_rate, features, categories)) for key, categories in rows
    )
    assert sorted(tuple(row.values()) for row in encoded) == expected
