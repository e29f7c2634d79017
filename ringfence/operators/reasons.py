"""Feature attribution for flagged session-days: which features contribute most to their proximity to the centroid."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from ringfence.functions.constants import nested_literal
from ringfence.functions.network import forward
from ringfence.model import Model
from ringfence.operators.scoring import is_high_risk, cluster_assignment_step
from ringfence.operators.vectors import MatrixStep, apply_step


def mean_inputs(df: DataFrame) -> list[float]:
    """Return the element-wise mean of ``features``, or an empty list if there are no rows."""
    means = (
        df.select(posexplode("features").alias("position", "value"))
        .groupBy("position")
        .avg("value")
    )
    return [mean for _, mean in sorted(means.collect())]


def flag_reasons(df: DataFrame, model: Model, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` most influential features for each flagged row, using mean ablation.

    A feature's ``distance_gain`` is the increase in distance to the assigned centroid when that feature alone is
    replaced by its ``typical_value``, the mean over ``df``. ``df`` must be materialized and hold unscaled ``features``.
    """
    feature_means = mean_inputs(df)
    assignment_step = cluster_assignment_step(model)

    def assign_clusters(inputs: np.ndarray) -> list[np.ndarray]:
        return [inputs, *assignment_step.compute(inputs)]

    def compute_attributions(inputs: np.ndarray) -> list[np.ndarray]:
        cluster_ids, distances = assignment_step.compute(inputs)
        gains = np.empty(inputs.shape)
        for position, mean in enumerate(feature_means):
            ablated = inputs.copy()
            ablated[:, position] = mean
            embeddings = forward(model.scaler.apply(ablated), model.layers)
            gains[:, position] = (
                np.linalg.norm(embeddings - model.centroids[cluster_ids], axis=1)
                - distances
            )
        top_indices = np.argsort(-gains, axis=1, kind="stable")[:, :top_k]
        return [
            top_indices.astype(np.int32),
            np.take_along_axis(inputs, top_indices, 1),
            np.take_along_axis(gains, top_indices, 1),
        ]

    assigned = apply_step(
        df,
        ["features"],
        MatrixStep(
            assign_clusters, f"features array<double>, {assignment_step.schema}"
        ),
    )
    attribution_step = MatrixStep(
        compute_attributions,
        "positions array<int>, values array<double>, gains array<double>",
    )
    attributions = apply_step(
        assigned.filter(is_high_risk(model.calibration)), ["features"], attribution_step
    )
    rank, position = col("rank"), col("position")
    return attributions.select(
        "*", posexplode("positions").alias("rank", "position")
    ).select(
        "session_key",
        "cluster_id",
        (rank + 1).alias("reason_rank"),
        nested_literal(model.manifest.features, "array<string>")[position].alias(
            "feature"
        ),
        col("values")[rank].alias("value"),
        nested_literal(feature_means, "array<double>")[position].alias("typical_value"),
        col("gains")[rank].alias("distance_gain"),
    )
