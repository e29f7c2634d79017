"""Test fits that have no fixed expected output, using brute-force reference calculations and held-out rows."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when, xxhash64

from ringfence.functions.network import flatten_layers, forward, npairs_loss
from ringfence.model import Calibration
from ringfence.operators import encoder as encoder_module
from ringfence.operators import shards
from ringfence.operators.calibration import (
    calibrate,
    purity_by_cluster,
    radius_by_cluster,
)
from ringfence.operators.clustering import fit_centroids
from ringfence.operators.encoder import train_encoder
from ringfence.operators.scaling import fit_minmax
from ringfence.operators.scoring import embed, is_high_risk
from ringfence.plans.training import SEARCH_GRID, run_training, search_encoders
from ringfence.queries import training
from ringfence.queries.shared_sql import SCORING_PIPELINE_CTE, TAGGED_CTE
from ringfence.scratch import materialize
from ringfence.settings import ClusterSettings, EncoderSettings
from ringfence.sources.tables import TableReader
from tests.helpers import (
    arrow_to_rows,
    assert_same_rows,
    parametrize_query,
    collect_sorted_rows,
    run_sql,
)


def squared_distances(points, others):
    return np.square(points[:, None] - others).sum(axis=2)


def held_out_separation(pdf):
    """Return the mean cosine similarity of held-out same-tag pairs minus that of different-tag pairs."""
    held_out = pdf[pdf.held_out]
    embeddings = np.stack(held_out.embedding)
    tags = held_out.tag.to_numpy()
    normalized = embeddings / np.maximum(
        np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-6
    )
    similarity = normalized @ normalized.T
    same_tag = tags[:, None] == tags
    return similarity[np.triu(same_tag, 1)].mean() - similarity[~same_tag].mean()


def inertia_after_next_iteration(points, centroids):
    nearest = squared_distances(points, centroids).argmin(axis=1)
    return sum(
        np.square(points[nearest == i] - points[nearest == i].mean(axis=0)).sum()
        for i in set(nearest)
    )


def get_risky_embeddings(data_dir):
    sql = f"""
    WITH RECURSIVE {SCORING_PIPELINE_CTE}, {TAGGED_CTE} FROM tagged JOIN scores USING (session_key) WHERE tag = 1 AND NOT held_out
    """
    return np.array(run_sql(data_dir, sql)["embedding"].to_pylist())


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic training set where risky and legitimate rows differ in one of six features."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3000, 6))
    features[1::2, 0] += 6
    rows = [(i, i % 2, i % 8 < 2, vector) for i, vector in enumerate(features.tolist())]
    df = spark.createDataFrame(
        rows, "id bigint, tag int, held_out boolean, features array<double>"
    )
    return materialize(
        df.withColumns(
            {"row_id": xxhash64("id"), "session_key": col("id").cast("string")}
        )
    )


@parametrize_query("fit_encoder", "large")
def test_encoder_separates_held_out_tags(result):
    assert held_out_separation(result.to_pandas()) > 0.15


def test_encoder_embeds_all_tagged_rows_and_applies_early_stopping(
    spark, awkward_dir, tmp_path
):
    result = training.fit_encoder(spark, awkward_dir, folder=str(tmp_path)).toArrow()
    assert_same_rows(
        result.select(range(3)), run_sql(awkward_dir, f"WITH {TAGGED_CTE} FROM tagged")
    )
    pdf = result.to_pandas()
    assert (np.stack(pdf.embedding) >= 0).all()
    assert pdf.embedding.map(tuple).groupby(pdf.session_key).nunique().max() == 1

    losses = json.loads((tmp_path / "encoder.json").read_text())["epoch_losses"]
    best_epoch = 0
    for epoch, loss in enumerate(losses):
        assert epoch - best_epoch <= 5
        best_epoch = epoch if loss < losses[best_epoch] - 0.002 else best_epoch
    assert len(losses) == min(best_epoch + 6, 100)
    assert set(zip(pdf.epochs_run, pdf.first_loss, pdf.best_loss)) == {
        (len(losses), losses[0], losses[best_epoch])
    }


def test_sharded_training_is_independent_of_partitioning(planted):
    scaler = fit_minmax(planted)
    settings = EncoderSettings(layer_sizes=(8, 4), max_epochs=7)
    baseline, repartitioned = (
        train_encoder(df, scaler, settings) for df in (planted, planted.repartition(5))
    )
    assert (
        baseline.losses == repartitioned.losses
        and baseline.losses[-1] < baseline.losses[0]
    )
    np.testing.assert_array_equal(
        flatten_layers(baseline.layers), flatten_layers(repartitioned.layers)
    )


def test_encoder_trains_on_forty_shards_and_best_loss_matches_saved_weights(
    planted, monkeypatch
):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 60)
    train_df = planted.where("NOT held_out")
    scaler = fit_minmax(train_df)
    train_pdf = train_df.toPandas()
    encoder = train_encoder(
        train_df,
        scaler,
        EncoderSettings(layer_sizes=(8, 4), max_epochs=12, learning_rate=0.02),
    )
    assert shards.shard_count(len(train_pdf)) == 40
    assert held_out_separation(embed(planted, scaler, encoder.layers).toPandas()) > 0.04

    def compute_total_loss(shard):
        embeddings = forward(scaler.apply(np.stack(shard.features)), encoder.layers)
        return len(shard) * npairs_loss(embeddings, shard.tag.to_numpy(), 0.2)[0]

    saved_loss = sum(
        compute_total_loss(shard)
        for _, shard in train_pdf.groupby(train_pdf.row_id % 40)
    ) / len(train_pdf)
    assert encoder.losses[0] > encoder.best_loss == pytest.approx(saved_loss, abs=1e-4)


def test_centroids_are_independent_of_shuffle_partition_count(
    planted, monkeypatch, configure
):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 300)
    points_df = planted.withColumnRenamed("features", "embedding")
    baseline_centroids = fit_centroids(points_df, 4, seed=1)
    configure("spark.sql.shuffle.partitions", "1")
    np.testing.assert_allclose(fit_centroids(points_df, 4, seed=1), baseline_centroids)


def test_grid_search_selects_encoder_with_highest_recall(planted):
    trained_settings = EncoderSettings(
        layer_sizes=(16, 8), learning_rate=0.02, max_epochs=15
    )
    untrained_settings = replace(trained_settings, layer_sizes=(1,), learning_rate=0.0)
    worse, better = search_encoders(
        planted, [untrained_settings, trained_settings], ClusterSettings(count=4)
    ).collect()
    assert (worse.chosen, better.chosen, worse.epochs_run) == (False, True, 6)
    assert better.recall == better.caught / 375 > 0.5 > worse.recall


@parametrize_query("tune_encoder", "awkward")
def test_grid_search_evaluates_each_candidate_on_all_held_out_fraud(result, folder):
    trials = arrow_to_rows(result)
    positives = run_sql(
        folder, f"WITH {TAGGED_CTE} FROM tagged WHERE held_out AND tag = 1"
    )
    assert [trial[:3] for trial in trials] == [
        (list(candidate.layer_sizes), candidate.learning_rate, candidate.temperature)
        for candidate in SEARCH_GRID
    ]
    assert all(trial.recall == trial.caught / positives.num_rows for trial in trials)
    assert [trial.caught for trial in trials if trial.chosen] == [
        max(trial.caught for trial in trials)
    ]


@parametrize_query("train_model", "large")
def test_trained_model_separates_held_out_tags(result):
    assert held_out_separation(result.to_pandas()) > 0.15


@parametrize_query("train_delivered_files", "large")
def test_model_trained_from_files_separates_held_out_tags_and_selects_risky_cluster(
    result,
):
    pdf = result.to_pandas()
    assert held_out_separation(pdf) > 0.04 and pdf.is_risky.any()


@parametrize_query("retrain_and_score", "large")
def test_sessions_flagged_by_retrained_model_have_higher_report_rate(result, folder):
    decisions = result.to_pandas()
    reports = run_sql(folder, "SELECT sessionid FROM session_reports").to_pandas()
    is_reported = decisions.session_key.str[:-11].isin(reports.sessionid)
    assert is_reported[decisions.flagged].mean() > 3 * is_reported.mean()


@parametrize_query("train_model", "large", "awkward")
def test_cluster_assignments_and_calibration_match_model_output(result):
    pdf = result.to_pandas()
    centroids = pdf.groupby("cluster_id").centroid.first()
    sq_distances = squared_distances(np.stack(pdf.embedding), np.stack(centroids))
    np.testing.assert_array_equal(
        pdf.cluster_id, centroids.index[sq_distances.argmin(axis=1)]
    )
    offsets = np.stack(pdf.embedding) - np.stack(pdf.centroid)
    np.testing.assert_allclose(pdf.distance, np.linalg.norm(offsets, axis=1))

    held_out = pdf[pdf.held_out]
    tags_by_cluster = held_out.groupby("cluster_id").tag
    risky_clusters = [
        cluster
        for cluster, tags in tags_by_cluster
        if tags.sum() > 594 * (1 - tags).sum()
    ]
    assert (
        risky_clusters and (pdf.is_risky == pdf.cluster_id.isin(risky_clusters)).all()
    )
    assert set(pdf.distance_limit) == {held_out[held_out.is_risky].distance.max()}


@parametrize_query("fit_risk_clusters", "sample", "awkward")
def test_fitted_clusters_cover_all_points_and_converge(spark, result, folder):
    clusters = result.to_pandas()
    points = get_risky_embeddings(folder)
    centroids = np.stack(clusters.centroid)
    sq_distances = squared_distances(points, centroids)
    assert 15 <= len(clusters) <= 20
    np.testing.assert_array_equal(
        clusters.n_rows, np.bincount(sq_distances.argmin(axis=1))
    )
    assert clusters.squared_error.sum() == pytest.approx(sq_distances.min(axis=1).sum())
    assert (
        inertia_after_next_iteration(points, centroids)
        > 0.95 * clusters.squared_error.sum()
    )
    stored_centroids = TableReader(spark, folder).current_model().centroids
    assert (
        clusters.squared_error.sum()
        <= 2 * squared_distances(points, stored_centroids).min(axis=1).sum()
    )


@parametrize_query("refine_centroids", "sample", "awkward")
def test_refined_centroids_match_twenty_lloyd_iterations(spark, result, folder):
    points = get_risky_embeddings(folder)
    initial_centroids = TableReader(spark, folder).current_model().centroids
    expected = initial_centroids.copy()
    for _ in range(20):
        nearest = squared_distances(points, expected).argmin(axis=1)
        for cluster in set(nearest):
            expected[cluster] = points[nearest == cluster].mean(axis=0)

    refined = result.to_pandas()
    np.testing.assert_allclose(np.stack(refined.centroid), expected, atol=1e-9)
    np.testing.assert_allclose(
        refined.moved_by,
        np.linalg.norm(expected - initial_centroids, axis=1),
        atol=1e-9,
    )
    nearest = squared_distances(points, expected).argmin(axis=1)
    np.testing.assert_array_equal(
        refined.n_rows, np.bincount(nearest, minlength=len(initial_centroids))
    )


@parametrize_query("choose_cluster_count", "sample", "awkward")
def test_selected_cluster_count_maximizes_exact_silhouette_score(result, folder):
    points = get_risky_embeddings(folder)
    pairwise_distances = squared_distances(points, points)

    def compute_silhouette(i, nearest):
        same_cluster = nearest == nearest[i]
        if same_cluster.sum() == 1:
            return 0.0
        intra_distance = pairwise_distances[i, same_cluster].sum() / (
            same_cluster.sum() - 1
        )
        inter_distance = min(
            pairwise_distances[i, nearest == other].mean()
            for other in set(nearest[~same_cluster])
        )
        return (inter_distance - intra_distance) / max(intra_distance, inter_distance)

    trials = arrow_to_rows(result)
    assert [trial.k for trial in trials] == [
        k for k in range(5, 31, 5) if k < len(np.unique(points, axis=0))
    ]
    for trial in trials:
        sq_distances = squared_distances(points, np.array(trial.centroids))
        nearest = sq_distances.argmin(axis=1)
        assert trial.squared_error == pytest.approx(sq_distances.min(axis=1).sum())
        assert trial.silhouette == pytest.approx(
            np.mean([compute_silhouette(i, nearest) for i in range(len(points))])
        )
        assert (
            inertia_after_next_iteration(points, np.array(trial.centroids))
            > 0.95 * trial.squared_error
        )
    assert [trial for trial in trials if trial.chosen] == [
        max(trials, key=lambda trial: trial.silhouette)
    ]


def test_training_without_tags_fits_no_model(spark, empty_dir, tmp_path):
    queries = (
        training.fit_encoder,
        training.fit_risk_clusters,
        training.choose_cluster_count,
        training.tune_encoder,
    )
    for query in (*queries, training.train_model, training.train_delivered_files):
        assert query(spark, empty_dir, folder=str(tmp_path)).isEmpty()
    assert set(
        collect_sorted_rows(
            training.refine_centroids(spark, empty_dir), "n_rows", "moved_by"
        )
    ) == {(0, 0.0)}
    with pytest.raises(ValueError, match="no tagged session-day"):
        run_training(
            TableReader(spark, empty_dir),
            str(tmp_path / "risk_table"),
            str(tmp_path / "models"),
        )


def held_out_rows(spark, clusters):
    rows = [
        (cluster, tag, float(distance))
        for cluster, members in clusters.items()
        for tag, distance in members
    ]
    return spark.createDataFrame(rows, "cluster_id int, tag int, distance double")


def test_purity_must_be_strictly_above_threshold(spark):
    clusters = {
        0: [(1, 1)] * 594 + [(0, 9)],
        1: [(1, 1)] * 595 + [(0, 3)],
        2: [(1, 2)],
        3: [(0, 8)],
    }
    assert calibrate(purity_by_cluster(held_out_rows(spark, clusters))) == Calibration(
        (1, 2), 3.0
    )
    assert calibrate(
        purity_by_cluster(held_out_rows(spark, {3: clusters[3]}))
    ) == Calibration((), None)


def test_radius_is_distance_percentile_at_cluster_purity(spark):
    clusters = {
        0: [(int(i < 7), i) for i in range(1, 8)],
        1: [(1, 1), (0, 2), (1, 10)],
        2: [(0, 5), (0, 6)],
    }
    radii_df = radius_by_cluster(held_out_rows(spark, clusters))
    assert collect_sorted_rows(radii_df, "cluster_id", "purity", "radius") == [
        (0, 0.5, 4.0),
        (1, 0.25, 1.5),
        (2, 0.0, 5.0),
    ]


def test_distance_limit_is_inclusive(spark):
    df = held_out_rows(spark, {0: [(1, 2), (1, 3)], 1: [(1, 1)]})
    assert collect_sorted_rows(
        df.where(is_high_risk(Calibration((0,), 2.0))), "distance"
    ) == [(2.0,)]
    assert df.where(
        is_high_risk(Calibration((0,), None)) | is_high_risk(Calibration((), 9.0))
    ).isEmpty()


def test_interrupted_training_resumes_from_checkpoint_unless_input_changed(
    planted, tmp_path, monkeypatch
):
    scaler = fit_minmax(planted)
    settings = EncoderSettings(layer_sizes=(8, 4), max_epochs=4)
    passes = []
    baseline = train_encoder(planted, scaler, settings)

    def record_pass_and_fail_once(progress, *args, next_pass=encoder_module._next_pass):
        passes.append(int(progress.passes))
        if passes == [0, 1, 2, 3]:
            raise InterruptedError
        return next_pass(progress, *args)

    monkeypatch.setattr(encoder_module, "_next_pass", record_pass_and_fail_once)
    with pytest.raises(InterruptedError):
        train_encoder(planted, scaler, settings, str(tmp_path))
    # Simulate a partially written checkpoint.
    (next(tmp_path.iterdir()) / "step=4.npz.draft").write_bytes(b"PK")
    resumed = train_encoder(planted.repartition(3), scaler, settings, str(tmp_path))
    assert passes == [0, 1, 2, 3, 3, 4] and resumed.losses == baseline.losses
    np.testing.assert_array_equal(
        flatten_layers(resumed.layers), flatten_layers(baseline.layers)
    )

    relabelled_df = planted.withColumn(
        "tag", when(col("id") < 2, 1 - col("tag")).otherwise(col("tag"))
    )
    train_encoder(relabelled_df, scaler, settings, str(tmp_path))
    assert passes[6:] == [0, 1, 2, 3, 4]
