"""Model inference: compute embeddings, cluster assignments and risk flags from feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ringfence.functions.matrices import find_nearest_centroid
from ringfence.functions.network import forward
from ringfence.model import Calibration, Layer, Model, Scaler
from ringfence.operators.assembly import FeatureFeeds, build_scoring_set
from ringfence.operators.filters import with_key_parts
from ringfence.operators.vectors import MatrixStep, apply_step

_ASSIGNMENT_SCHEMA = "cluster_id int, distance double"


def embedding_step(scaler: Scaler, layers: Sequence[Layer]) -> MatrixStep:
    """Build a step that maps unscaled inputs to ``embedding``, the network's unnormalised output."""
    return MatrixStep(
        lambda inputs: [forward(scaler.apply(inputs), layers)],
        "embedding array<double>",
    )


def cluster_assignment_step(model: Model) -> MatrixStep:
    """Build a step that maps unscaled inputs to the nearest centroid's ``cluster_id`` and ``distance``."""
    scaler = model.scaler
    layers = model.layers
    centroids = model.centroids
    return MatrixStep(
        lambda inputs: find_nearest_centroid(
            forward(scaler.apply(inputs), layers), centroids
        ),
        _ASSIGNMENT_SCHEMA,
    )


def embed(df: DataFrame, scaler: Scaler, layers: Sequence[Layer]) -> DataFrame:
    """Replace the unscaled ``features`` with ``embedding``."""
    return apply_step(df, ["features"], embedding_step(scaler, layers))


def embed_and_assign_clusters(
    df: DataFrame, scaler: Scaler, layers: Sequence[Layer], centroids: np.ndarray
) -> DataFrame:
    """Add ``embedding``, ``cluster_id`` and ``distance`` to rows with unscaled ``features``, in one pass."""

    def embed_and_assign(inputs: np.ndarray) -> list[np.ndarray]:
        embeddings = forward(scaler.apply(inputs), layers)
        return [inputs, embeddings, *find_nearest_centroid(embeddings, centroids)]

    schema = f"features array<double>, embedding array<double>, {_ASSIGNMENT_SCHEMA}"
    return apply_step(df, ["features"], MatrixStep(embed_and_assign, schema))


def assign_nearest_cluster(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``cluster_id`` of the centroid nearest to ``embedding``, and the ``distance`` to it."""
    schema = f"embedding array<double>, {_ASSIGNMENT_SCHEMA}"
    step = MatrixStep(
        lambda embeddings: [embeddings, *find_nearest_centroid(embeddings, centroids)],
        schema,
    )
    return apply_step(df, ["embedding"], step)


def in_risky_cluster(
    calibration: Calibration, cluster_col: str = "cluster_id"
) -> Column:
    """Return a predicate for rows assigned to a risky cluster."""
    return col(cluster_col).isin(list(calibration.risky_clusters))


def is_high_risk(
    calibration: Calibration,
    cluster_col: str = "cluster_id",
    distance_col: str = "distance",
) -> Column:
    """Return a predicate for rows in a risky cluster and within the distance limit. Always false if no limit is set."""
    if calibration.distance_limit is None:
        return lit(False)
    return in_risky_cluster(calibration, cluster_col) & (
        col(distance_col) <= calibration.distance_limit
    )


def with_decision(assigned: DataFrame, calibration: Calibration) -> DataFrame:
    """Add ``flagged``, ``sessionid`` and ``session_date`` to session-days with cluster assignments."""
    return with_key_parts(assigned.withColumn("flagged", is_high_risk(calibration)))


def score_sessions(feeds: FeatureFeeds, model: Model) -> DataFrame:
    """Return the cluster, distance and risk flag for every session-day in the numeric feed."""
    return with_decision(
        build_scoring_set(feeds, model.manifest, cluster_assignment_step(model)),
        model.calibration,
    )


def session_embeddings(feeds: FeatureFeeds, model: Model) -> DataFrame:
    """Return the ``session_key`` and ``embedding`` for every session-day in the numeric feed."""
    step = embedding_step(model.scaler, model.layers)
    return build_scoring_set(feeds, model.manifest, step).select(
        "session_key", "embedding"
    )
