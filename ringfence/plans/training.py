"""Jobs that build a model from tagged sessions: training, recalibration and hyperparameter search."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ringfence.functions.constants import create_local_dataframe
from ringfence.model import Layer, Manifest, Model, Scaler
from ringfence.operators.assembly import training_set
from ringfence.operators.calibration import (
    calibrate,
    confusion,
    cross_validate,
    purity_by_cluster,
)
from ringfence.operators.clustering import fit_centroids
from ringfence.operators.encoder import labelled_shards, train_encoder, train_on_shards
from ringfence.operators.means import AS_FEATURES
from ringfence.operators.scaling import fit_minmax
from ringfence.operators.scoring import (
    embed,
    embed_and_assign_clusters,
    cluster_assignment_step,
)
from ringfence.operators.vectors import MatrixStep
from ringfence.scratch import materialize
from ringfence.session import map_concurrently
from ringfence.settings import NUMERIC_LAYOUT, ClusterSettings, EncoderSettings
from ringfence.sources.choices import write_settings
from ringfence.sources.model_store import ModelStore
from ringfence.sources.risk_files import read_risk_table
from ringfence.sources.tables import TableReader

log = logging.getLogger(__name__)

SEARCH_GRID = tuple(
    EncoderSettings(layer_sizes=sizes, learning_rate=rate, temperature=temperature)
    for sizes, rate, temperature in product(
        [(32, 16), (64, 32, 16)], [0.003, 0.01], [0.1, 0.2]
    )
)
TRIAL_SCHEMA = (
    "layer_sizes array<int>, learning_rate double, temperature double, epochs_run int, best_loss double, "
    "risky_clusters int, caught bigint, false_alarms bigint, recall double, chosen boolean"
)


class EmptyTrainingSetError(ValueError):
    """Raised when there are no rows to train on."""


def tagged_inputs(
    tables: TableReader,
    manifest: Manifest,
    predicate: Column | None = None,
    step: MatrixStep = AS_FEATURES,
) -> DataFrame:
    """Build the :func:`~ringfence.operators.assembly.training_set` from the feature feeds and training tags."""
    return training_set(
        tables.feature_feeds(), tables["training_tags"], manifest, predicate, step
    )


def held_out_scores(tables: TableReader, model: Model) -> DataFrame:
    """Return the held-out tagged rows with the cluster and distance assigned by ``model``."""
    return tagged_inputs(
        tables, model.manifest, col("held_out"), cluster_assignment_step(model)
    )


def run_training(
    tables: TableReader,
    risk_folder: str,
    model_folder: str,
    encoder_settings: EncoderSettings = EncoderSettings(),
    cluster_settings: ClusterSettings = ClusterSettings(),
    numeric_features: Sequence[str] = NUMERIC_LAYOUT.features,
) -> DataFrame:
    """Train on the numeric features and the saved risk table's categorical features; see :func:`train_and_save`."""
    risk_rates = read_risk_table(tables.spark, risk_folder)
    manifest = Manifest((*numeric_features, *risk_rates), risk_rates)
    return train_and_save(
        tagged_inputs(tables, manifest),
        manifest,
        model_folder,
        encoder_settings,
        cluster_settings,
    )


def train_and_save(
    df: DataFrame,
    manifest: Manifest,
    model_folder: str,
    encoder_settings: EncoderSettings,
    cluster_settings: ClusterSettings,
) -> DataFrame:
    """Train a model on the training set ``df``, whose features ``manifest`` describes, and save it as a new version.

    The scaler, encoder and centroids are fitted on the training split only; the held-out split is used to calibrate
    the risky clusters and the distance limit. Returns every tagged row with its cluster assignment from the reloaded
    model. An interrupted run resumes from the last completed epoch.
    """
    df = materialize(df)
    train_df, scaler = _prepare_training_split(df)
    encoder = train_encoder(
        train_df, scaler, encoder_settings, f"{model_folder}/_progress"
    )
    centroids, held_out_df = _fit_and_assign_clusters(
        df, scaler, encoder.layers, cluster_settings
    )
    purity_df = materialize(purity_by_cluster(held_out_df, cluster_settings))

    store = ModelStore(df.sparkSession, model_folder)
    model = Model(0, manifest, scaler, encoder.layers, centroids, calibrate(purity_df))
    report = {
        "held_out": [row.asDict() for row in sorted(confusion(purity_df).collect())],
        "epoch_losses": encoder.losses,
        "settings": {
            "encoder": asdict(encoder_settings),
            "clusters": asdict(cluster_settings),
        },
    }
    version = store.add(model, report)
    log.info(
        "model version %d: %s; held-out rows: %s",
        version,
        model.calibration,
        report["held_out"],
    )

    saved_model = store.load(version)
    return embed_and_assign_clusters(
        df, saved_model.scaler, saved_model.layers, saved_model.centroids
    )


def run_recalibration(
    tables: TableReader, model_folder: str, settings: ClusterSettings | None = None
) -> Model:
    """Recalibrate the latest model's risky clusters and distance limit on current tags and save a new version.

    ``settings`` defaults to the cluster settings saved with the model.
    """
    store = ModelStore(tables.spark, model_folder)
    model = store.load()
    saved_settings = store.settings(model.version)
    settings = settings or saved_settings.clusters
    purity_df = materialize(purity_by_cluster(held_out_scores(tables, model), settings))
    report = {
        "held_out": [row.asDict() for row in sorted(confusion(purity_df).collect())],
        "settings": {
            "encoder": asdict(saved_settings.encoder),
            "clusters": asdict(settings),
        },
    }
    return store.load(
        store.add(replace(model, calibration=calibrate(purity_df)), report)
    )


def search_encoders(
    df: DataFrame,
    candidates: Sequence[EncoderSettings] = SEARCH_GRID,
    settings: ClusterSettings = ClusterSettings(),
    folder: str | None = None,
) -> DataFrame:
    """Train and cluster with each candidate on the materialized training set ``df`` and return one row per trial.

    ``caught`` and ``false_alarms`` are the true and false positive counts from cross-validating the calibration on
    the held-out rows. The candidate with the most true positives is marked ``chosen`` and, if ``folder`` is set,
    saved there for use in training. Ties are broken by fewest false positives, then by candidate order.
    """
    train_df, scaler = _prepare_training_split(df)
    with labelled_shards(train_df) as shards:

        def run_trial(candidate: EncoderSettings) -> dict:
            encoder = train_on_shards(
                shards, scaler, candidate, folder and f"{folder}/_progress"
            )
            held_out_df = materialize(
                _fit_and_assign_clusters(df, scaler, encoder.layers, settings)[1]
            )
            sum_exprs = map(F.sum, ("caught", "false_alarms", "positives"))
            tp, fp, positives = (
                cross_validate(held_out_df, settings=settings)
                .agg(*sum_exprs)
                .fillna(0)
                .first()
            )
            return {
                "layer_sizes": list(candidate.layer_sizes),
                "learning_rate": candidate.learning_rate,
                "temperature": candidate.temperature,
                "epochs_run": len(encoder.losses),
                "best_loss": encoder.best_loss,
                "risky_clusters": len(
                    calibrate(purity_by_cluster(held_out_df, settings)).risky_clusters
                ),
                "caught": tp,
                "false_alarms": fp,
                "recall": tp / positives if positives else None,
            }

        trials = map_concurrently(df.sparkSession, run_trial, candidates)
    best = max(trials, key=lambda result: (result["caught"], -result["false_alarms"]))
    if folder is not None:
        write_settings(
            df.sparkSession, folder, "encoder", asdict(candidates[trials.index(best)])
        )
    return create_local_dataframe(
        df.sparkSession,
        [(*result.values(), result is best) for result in trials],
        TRIAL_SCHEMA,
    )


def _prepare_training_split(df: DataFrame) -> tuple[DataFrame, Scaler]:
    train_df = df.filter(~col("held_out"))
    scaler = fit_minmax(train_df)
    if scaler is None:
        raise EmptyTrainingSetError(
            "no tagged session-day on the training side is in both feature feeds"
        )
    return train_df, scaler


def _fit_and_assign_clusters(
    df: DataFrame, scaler: Scaler, layers: Sequence[Layer], settings: ClusterSettings
) -> tuple[np.ndarray, DataFrame]:
    """Fit centroids on the risky training rows and return them with each held-out row's tag, cluster and distance."""
    risky_df = materialize(
        embed(df.filter(~col("held_out") & (col("tag") == 1)), scaler, layers)
    )
    centroids = fit_centroids(risky_df, settings.count, settings.seed)
    if len(centroids) == 0:
        raise ValueError("no session-day on the training side is tagged as risky")
    held_out_df = embed_and_assign_clusters(
        df.filter("held_out"), scaler, layers, centroids
    )
    return centroids, held_out_df.select("session_key", "tag", "cluster_id", "distance")
