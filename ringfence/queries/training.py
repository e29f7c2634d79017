"""Queries that train and evaluate the encoder network and the clusters."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ringfence.functions.constants import nested_literal, create_local_dataframe
from ringfence.model import Model
from ringfence.operators.clustering import (
    cluster_totals,
    compare_cluster_counts,
    fit_centroids,
    move_centroids,
    silhouette_sums,
)
from ringfence.operators.contrastive import batch_losses, batch_similarities
from ringfence.operators.encoder import train_encoder
from ringfence.operators.scaling import fit_minmax
from ringfence.operators.scoring import embed, embedding_step, in_risky_cluster
from ringfence.operators.shards import sharded
from ringfence.operators.vocabulary import risk_table
from ringfence.plans.delivered_training import (
    FEATURE_FEEDS,
    select_model_inputs,
    open_delivery,
    profile_features,
    run_delivered_training,
)
from ringfence.plans.retraining import run_retraining
from ringfence.plans.risk_table import count_window_categories, screen_window_features
from ringfence.plans.training import (
    TRIAL_SCHEMA,
    EmptyTrainingSetError,
    run_training,
    search_encoders,
    tagged_inputs,
)
from ringfence.plans.training_export import run_export
from ringfence.queries.defaults import LABEL_WINDOW, RUN_DAY, SCORED_DAYS
from ringfence.scratch import materialize, new_scratch_path
from ringfence.settings import ClusterSettings, DateRange, JobSettings
from ringfence.sources.choices import write_feature_list, write_settings
from ringfence.sources.deliveries import TRAINING_FEEDS, restore_archive
from ringfence.sources.files import write_json
from ringfence.sources.model_store import ModelStore
from ringfence.sources.risk_files import write_risk_table
from ringfence.sources.tables import TableReader

_ENCODED_ROWS = (
    "session_key string, tag int, held_out boolean, embedding array<double>, "
    "epochs_run int, first_loss double, best_loss double"
)
_PLACED_ROWS = (
    "session_key string, tag int, held_out boolean, features array<double>, embedding array<double>, "
    "cluster_id int, centroid array<double>, distance double, is_risky boolean, distance_limit double"
)
_FEATURE_LIST = "kind string, feature string, feature_index int, n_files bigint, first_day date, n_rows bigint, filled_rows bigint"


def train_model(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Train and save a model using the window's risk table, and return each tagged row's cluster assignment."""
    folder = folder or new_scratch_path(spark, "training")
    tables = TableReader(spark, sf_dir)
    write_risk_table(
        risk_table(count_window_categories(tables, window)), f"{folder}/risk_table"
    )
    try:
        assignments_df = run_training(
            tables, f"{folder}/risk_table", f"{folder}/models"
        )
    except EmptyTrainingSetError:
        return create_local_dataframe(spark, [], _PLACED_ROWS).drop("features")
    return _with_calibration(assignments_df, f"{folder}/models").drop("features")


def train_delivered_files(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    settings: JobSettings = JobSettings(),
    folder: str | None = None,
) -> DataFrame:
    """Train directly on the features in the archived training files, and return each tagged row's cluster assignment."""
    folder = folder or new_scratch_path(spark, "training")
    tables = TableReader(spark, sf_dir)
    files_dir = f"{folder}/files"
    risk_dir = f"{folder}/risk_table"
    models_dir = f"{folder}/models"
    feed_ranges = restore_archive(
        tables["training_lines"], TRAINING_FEEDS, files_dir
    ).values()
    if len(feed_ranges) < len(TRAINING_FEEDS):
        return create_local_dataframe(spark, [], _PLACED_ROWS)
    date_range = DateRange(
        min(r.first for r in feed_ranges), max(r.last for r in feed_ranges)
    )
    write_risk_table(risk_table(count_window_categories(tables, window)), risk_dir)
    try:
        return _with_calibration(
            run_delivered_training(
                spark, files_dir, date_range, risk_dir, models_dir, settings
            ),
            models_dir,
        )
    except EmptyTrainingSetError:
        return create_local_dataframe(spark, [], _PLACED_ROWS)


def export_training_files(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = SCORED_DAYS,
    folder: str | None = None,
) -> DataFrame:
    """Tag the window's session-days, downsample negatives to one in six, export training files and return row counts."""
    return run_export(
        TableReader(spark, sf_dir),
        window,
        folder or new_scratch_path(spark, "training-files"),
    )


def derive_feature_list(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    folder: str | None = None,
) -> DataFrame:
    """Profile each feature in the archived training files: first date seen, completeness and model input index."""
    folder = folder or new_scratch_path(spark, "feature-list")
    tables = TableReader(spark, sf_dir)
    files_dir = f"{folder}/files"
    feed_ranges = restore_archive(
        tables["training_lines"], FEATURE_FEEDS.values(), files_dir
    )
    profiles = profile_features(
        {
            kind: open_delivery(spark, files_dir, feed, feed_ranges[feed])
            for kind, feed in FEATURE_FEEDS.items()
            if feed in feed_ranges
        }
    )
    inputs = select_model_inputs(
        profiles,
        {
            row.feature
            for row in screen_window_features(tables, window).filter("kept").collect()
        },
    )
    write_feature_list(spark, folder, inputs)
    indices = {feature: index for index, feature in enumerate(inputs)}
    return create_local_dataframe(
        spark,
        [(*feature, indices.get(feature), *stats) for feature, *stats in profiles],
        _FEATURE_LIST,
    )


def retrain_and_score(
    spark: SparkSession,
    sf_dir: str,
    *,
    window: DateRange = LABEL_WINDOW,
    day: date = RUN_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Run the risk table, training and scoring jobs in order, and return the decision for each session on ``day``."""
    folder = folder or new_scratch_path(spark, "retraining")
    return run_retraining(TableReader(spark, sf_dir), window, folder, day)


def fit_encoder(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Train a new encoder on the current model's inputs, save its weights and losses, and embed every row."""
    folder = folder or new_scratch_path(spark, "encoder")
    tables = TableReader(spark, sf_dir)
    inputs_df = materialize(tagged_inputs(tables, tables.current_model().manifest))
    train_df = inputs_df.filter(~col("held_out"))
    scaler = fit_minmax(train_df)
    if scaler is None:
        return create_local_dataframe(spark, [], _ENCODED_ROWS)
    encoder = train_encoder(train_df, scaler, progress_folder=f"{folder}/_progress")
    layers = [
        {"weights": layer.weights.tolist(), "bias": layer.bias.tolist()}
        for layer in encoder.layers
    ]
    write_json(
        spark,
        f"{folder}/encoder.json",
        {"layers": layers, "epoch_losses": encoder.losses},
    )
    summary = {
        "epochs_run": len(encoder.losses),
        "first_loss": encoder.losses[0],
        "best_loss": encoder.best_loss,
    }
    embeddings_df = embed(inputs_df.drop("row_id"), scaler, encoder.layers)
    return embeddings_df.withColumns(
        {name: lit(value) for name, value in summary.items()}
    )


def tune_encoder(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Tune layer sizes, learning rate and temperature, and save the settings that detect the most held-out fraud."""
    folder = folder or new_scratch_path(spark, "tuning")
    tables = TableReader(spark, sf_dir)
    try:
        return search_encoders(
            materialize(tagged_inputs(tables, tables.current_model().manifest)),
            folder=folder,
        )
    except EmptyTrainingSetError:
        return create_local_dataframe(spark, [], TRIAL_SCHEMA)


def batch_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the pairwise similarity of the current model's embeddings by training batch and tag pair."""
    tables = TableReader(spark, sf_dir)
    return batch_similarities(_compute_embeddings(tables, tables.current_model()))


def contrastive_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the supervised contrastive loss of the current model's embeddings for each training batch."""
    tables = TableReader(spark, sf_dir)
    return batch_losses(_compute_embeddings(tables, tables.current_model()))


def fit_risk_clusters(
    spark: SparkSession,
    sf_dir: str,
    *,
    settings: ClusterSettings = ClusterSettings(),
    folder: str | None = None,
) -> DataFrame:
    """Fit new centroids to the risky training rows, save them, and return one row per non-empty cluster."""
    folder = folder or new_scratch_path(spark, "clusters")
    tables = TableReader(spark, sf_dir)
    embeddings_df = _get_risky_embeddings(tables, tables.current_model())
    centroids = fit_centroids(embeddings_df, settings.count, settings.seed)
    write_json(spark, f"{folder}/centroids.json", centroids.tolist())
    with sharded(embeddings_df, col("embedding")) as shards:
        totals = cluster_totals(shards, centroids)
    return create_local_dataframe(
        spark,
        [
            (idx, centroids[idx], totals.n_rows[idx], totals.squared_error[idx])
            for idx in totals.occupied
        ],
        "cluster_id int, centroid array<double>, n_rows bigint, squared_error double",
    )


def refine_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the current model's centroids to the risky training rows, preserving their cluster IDs."""
    tables = TableReader(spark, sf_dir)
    model = tables.current_model()
    with sharded(_get_risky_embeddings(tables, model), col("embedding")) as shards:
        refined = move_centroids(shards, model.centroids)
    centroid_shifts = np.linalg.norm(refined.centroids - model.centroids, axis=1)
    return create_local_dataframe(
        spark,
        zip(
            range(len(centroid_shifts)),
            refined.centroids,
            refined.n_rows,
            centroid_shifts,
        ),
        "cluster_id int, centroid array<double>, n_rows bigint, moved_by double",
    )


def cluster_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean silhouette score of the risky training rows in each of the current model's clusters."""
    tables = TableReader(spark, sf_dir)
    model = tables.current_model()
    with sharded(_get_risky_embeddings(tables, model), col("embedding")) as shards:
        totals = cluster_totals(shards, model.centroids)
        score_sums = silhouette_sums(shards, totals)
    return create_local_dataframe(
        spark,
        [
            (idx, totals.n_rows[idx], score_sums[idx] / totals.n_rows[idx])
            for idx in totals.occupied
        ],
        "cluster_id int, n_rows bigint, silhouette double",
    )


def choose_cluster_count(
    spark: SparkSession, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Fit 5 to 30 clusters to the risky training rows, and save the count with the best silhouette score."""
    folder = folder or new_scratch_path(spark, "tuning")
    tables = TableReader(spark, sf_dir)
    trials_df = compare_cluster_counts(
        _get_risky_embeddings(tables, tables.current_model())
    )
    if best_trial := trials_df.filter("chosen").first():
        write_settings(spark, folder, "clusters", {"count": best_trial.k})
    return trials_df


def _with_calibration(assignments_df: DataFrame, models_dir: str) -> DataFrame:
    model = ModelStore(assignments_df.sparkSession, models_dir).load()
    return assignments_df.select(
        "session_key",
        "tag",
        "held_out",
        "features",
        "embedding",
        "cluster_id",
        nested_literal(model.centroids.tolist(), "array<array<double>>")[
            col("cluster_id")
        ].alias("centroid"),
        "distance",
        in_risky_cluster(model.calibration).alias("is_risky"),
        lit(model.calibration.distance_limit).cast("double").alias("distance_limit"),
    )


def _compute_embeddings(
    tables: TableReader, model: Model, predicate: Column | None = None
) -> DataFrame:
    return tagged_inputs(
        tables, model.manifest, predicate, embedding_step(model.scaler, model.layers)
    )


def _get_risky_embeddings(tables: TableReader, model: Model) -> DataFrame:
    risky_df = _compute_embeddings(tables, model, ~col("held_out") & (col("tag") == 1))
    return materialize(risky_df.select("row_id", "embedding"))
