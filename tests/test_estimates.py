"""Test approximate aggregates, nearest-neighbour search and flag explanations against exact reference results."""

import math

import numpy as np
import pytest

from ringfence.functions import kd_tree
from ringfence.operators import neighbours
from ringfence.operators.neighbours import nearest_neighbours
from ringfence.queries import monitoring
from ringfence.queries.shared_sql import (
    UNPIVOT_CATEGORIES,
    RUN_DAY,
    SCORING_PIPELINE_CTE,
    keyed_rows_sql,
)
from ringfence.sources.tables import TableReader
from tests.helpers import REFERENCE_SQL, arrow_to_rows, parametrize_query, run_sql

TABLE_SETS = ("sample", "awkward", "empty")


def get_exact_rows(folder, sql):
    return sorted(tuple(row.values()) for row in run_sql(folder, sql).to_pylist())


@parametrize_query("approx_daily_distincts", *TABLE_SETS)
def test_daily_and_weekly_distinct_counts_are_within_tolerance(result, folder):
    sql = """
    WITH e AS (
        SELECT event_ts::DATE AS day, sessionid AS s, nullif(nullif(customerid, '0'), 'NULL') AS c FROM signup_events
    )
    SELECT d.day, count(*) FILTER (e.day = d.day), count(DISTINCT s) FILTER (e.day = d.day),
        count(DISTINCT c) FILTER (e.day = d.day), count(DISTINCT s), count(DISTINCT c)
    FROM (SELECT DISTINCT day FROM e) d JOIN e ON e.day BETWEEN d.day - 6 AND d.day
    GROUP BY d.day
    """
    estimates = sorted(arrow_to_rows(result))
    for actual, exact in zip(estimates, get_exact_rows(folder, sql), strict=True):
        assert actual[:2] == exact[:2] and actual[2:] == pytest.approx(
            exact[2:], rel=0.03, abs=0.5
        )


@parametrize_query("approx_feature_cardinality", *TABLE_SETS)
def test_feature_cardinalities_are_within_tolerance(result, folder):
    sql = f"""
    SELECT feature, count(*), count(*) FILTER (category = ''), count(DISTINCT category)
    FROM (SELECT {UNPIVOT_CATEGORIES} FROM signup_events) GROUP BY feature
    """
    estimates = sorted(arrow_to_rows(result))
    for actual, exact in zip(estimates, get_exact_rows(folder, sql), strict=True):
        assert actual[:3] == exact[:3] and actual[3] == pytest.approx(
            exact[3], rel=0.03, abs=0.5
        )


@parametrize_query("approx_frequent_values", *TABLE_SETS)
def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(result, folder):
    sql = f"SELECT feature, category, count(*) FROM (SELECT {UNPIVOT_CATEGORIES} FROM signup_events) GROUP BY ALL"
    exact = {
        (feature, category): count
        for feature, category, count in get_exact_rows(folder, sql)
    }
    ((total,),) = get_exact_rows(folder, "SELECT count(*) FROM signup_events")
    actual = {(row.feature, row.category): row for row in arrow_to_rows(result)}
    assert actual.keys() >= {
        key for key, count in exact.items() if count >= 0.02 * total
    }
    for key, row in actual.items():
        assert (
            exact[key] >= 0.016 * total
            and abs(row.est_count - exact[key]) <= 0.002 * total
        )
        assert row.total_rows == total


@parametrize_query("approx_distance_quantiles", *TABLE_SETS)
def test_distance_quantiles_are_within_rank_error(result, folder):
    sql = f"WITH RECURSIVE {SCORING_PIPELINE_CTE} SELECT cluster_id, list(distance ORDER BY distance) FROM scores GROUP BY ALL"
    estimates = sorted(arrow_to_rows(result))
    for actual, (cluster, distances) in zip(
        estimates, get_exact_rows(folder, sql), strict=True
    ):
        assert actual[:2] == (cluster, len(distances))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[2:]):
            low, high = (
                distances[math.ceil((quantile + error) * len(distances)) - 1]
                for error in (-0.002, 0.002)
            )
            assert low - 1e-9 <= estimate <= high + 1e-9


@parametrize_query("explain_flags", *TABLE_SETS)
def test_explain_flags_returns_top_features_by_distance_gain(spark, result, folder):
    model = TableReader(spark, folder).current_model()
    scoring_set_sql = REFERENCE_SQL["assemble_scoring_set"]
    sql = f"SELECT session_key, features FROM ({scoring_set_sql}) WHERE session_key LIKE '%2023-04-09'"
    inputs = dict(get_exact_rows(folder, sql))
    means = np.mean(list(inputs.values()), axis=0) if inputs else []

    def centroid_distance(values, cluster):
        values = (np.array(values) - model.scaler.lo) / model.scaler.span
        for weights, bias in model.layers:
            values = np.maximum(weights @ values + bias, 0)
        return np.linalg.norm(values - model.centroids[cluster])

    explanations = arrow_to_rows(result)
    flagged = get_exact_rows(folder, REFERENCE_SQL["flag_sessions"])
    assert len(explanations) == 3 * len(flagged)
    for key, _, _, cluster, base_distance in flagged:
        gains = {
            feature: centroid_distance(
                [*inputs[key][:i], means[i], *inputs[key][i + 1 :]], cluster
            )
            - base_distance
            for i, feature in enumerate(model.manifest.features)
        }
        actual = sorted(row for row in explanations if row.session_key == key)
        assert [row.distance_gain for row in actual] == pytest.approx(
            sorted(gains.values())[:-4:-1], abs=1e-9
        )
        assert [row.distance_gain for row in actual] == pytest.approx(
            [gains[row.feature] for row in actual], abs=1e-9
        )


def assert_true_neighbours(actual, queries, cases):
    assert {row.session_key for row in actual} <= queries.keys()
    for key, query in queries.items():
        exact = {
            other: np.linalg.norm(np.subtract(query, point))
            for other, point in cases.items()
            if other != key
        }
        rows = sorted(
            (row for row in actual if row.session_key == key),
            key=lambda row: row.neighbour_rank,
        )
        assert [row.distance for row in rows] == pytest.approx(
            sorted(exact.values())[:5], abs=1e-9
        )
        assert [row.distance for row in rows] == pytest.approx(
            [exact[row.neighbour_key] for row in rows], abs=1e-9
        )
        assert [row.neighbour_rank for row in rows] == list(range(1, len(rows) + 1))
        assert len({row.neighbour_key for row in rows}) == len(rows)


@parametrize_query("nearest_risky_sessions", *TABLE_SETS)
def test_finds_nearest_known_cases_for_flagged_sessions(spark, result, folder):
    sql = f"""
    WITH RECURSIVE {SCORING_PIPELINE_CTE}
    SELECT session_key, embedding, flagged AND session_date = {RUN_DAY} AS asks,
        session_key IN (SELECT session_key FROM ({keyed_rows_sql("training_tags")}) WHERE tag = 1) AS known
    FROM scores
    """
    sessions = get_exact_rows(folder, sql)
    queries = {key: embedding for key, embedding, is_query, _ in sessions if is_query}
    cases = {
        key: embedding for key, embedding, _, is_known_case in sessions if is_known_case
    }
    exact = monitoring.nearest_risky_sessions(spark, folder, exact=True).collect()
    assert_true_neighbours(exact, queries, cases)

    max_dist = {row.session_key: row.distance for row in sorted(exact)}
    assert result.num_rows == len(exact)
    assert sum(
        row.distance <= max_dist[row.session_key] + 1e-9
        for row in arrow_to_rows(result)
    ) >= 0.9 * len(exact)


@pytest.mark.parametrize(
    "spread", [np.ones(3), np.ones(8), 0.8 ** np.arange(16)], ids=len
)
def test_kd_tree_comparisons_scale_sublinearly(monkeypatch, spread):
    rng = np.random.default_rng(0)
    pair_distances = kd_tree.pair_distances
    comparison_counts = []

    def pair_distances_spy(queries, points):
        comparison_counts[-1] += len(queries) * len(points)
        return pair_distances(queries, points)

    monkeypatch.setattr(kd_tree, "pair_distances", pair_distances_spy)
    for n_cases in (600, 60_000):
        queries, cases = (
            rng.normal(size=(size, len(spread))) * spread for size in (100, n_cases)
        )
        comparison_counts.append(0)
        actual = np.sort(
            kd_tree.find_nearest_neighbours(
                queries, cases, 6, np.full(100, np.inf), neighbours.REACH
            )[1]
        )[:, :5]
        assert (
            np.mean(actual <= np.partition(pair_distances(queries, cases), 4)[:, 4:5])
            >= 0.9
        )
    assert comparison_counts[1] < 10 * comparison_counts[0]


@pytest.mark.parametrize("n_cases", [3, 600])
def test_neighbour_search_is_exact_with_tiled_cells_and_duplicate_points(
    spark, monkeypatch, n_cases
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 25)
    rng = np.random.default_rng(0)
    points = {
        f"p{i}": [1.0, 1.0, 1.0] if i % 3 == 0 else rng.normal(size=3).tolist()
        for i in range(660)
    }
    cases = dict(list(points.items())[:n_cases])
    queries = dict(list(points.items())[::11])
    schema = "session_key string, embedding array<double>"
    input_dfs = (
        spark.createDataFrame(embeddings.items(), schema)
        for embeddings in (queries, cases)
    )
    assert_true_neighbours(
        nearest_neighbours(*input_dfs, reach=1).collect(), queries, cases
    )
