"""Document quality scoring learned from pairwise preferences (Bradley and Terry 1952).

A document's strength is a weighted sum of its features, and the difference between two strengths is the log-odds that
one document is preferred. Pairs only determine relative strength, so the decision threshold is a quantile of all
strengths.

Texts are scanned once and never shuffled. The weights are fitted on a bounded sample of pairs; the quantiles come
from an exact histogram over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    rint,
    sequence,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ringfence.functions.matrices import from_matrix, to_matrix
from ringfence.llm.classes import skew_safe_lookup_join
from ringfence.llm.frames import annotate
from ringfence.llm.quality_features import FEATURE_NAMES, extract_quality_features
from ringfence.scratch import materialize

MAX_STRENGTH = 128
BINS_PER_UNIT = 64
NEWTON_STEPS = 50


@dataclass(frozen=True)
class RankerSettings:
    """Settings for fitting and applying the ranker.

    Each labelled document is paired with about ``opponents`` documents of the opposite label, and at most
    ``max_pairs`` pairs are used. ``drop_share`` is the quantile below which documents are rejected; it defaults to
    the quantile that best fits the labels.
    """

    opponents: int = 4
    max_pairs: int = 50_000
    ridge: float = 0.1
    drop_share: float | None = None


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: RankerSettings = RankerSettings()
) -> DataFrame:
    """Fit a ranker on ``labels`` (``doc_id``, ``quality``) and score every row of ``docs``.

    Returns ``doc_id``, ``strength``, ``score`` and ``predicted``. ``score`` is the probability of being preferred to a
    document at the threshold, and ``predicted`` is 1 when ``score >= 0.5``. Scores depend only on the text, so
    identical texts get the same score and prediction. Null text is scored as empty text.

    Labels are ignored unless they are 0 or 1 and have a non-null ID present in ``docs``. If either class is missing,
    every score is 0.5. Other columns are ignored, and empty input returns an empty result.
    """
    features = materialize(with_features(docs.select("doc_id", "text")).drop("text"))
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    valid_labels = materialize(valid_labels.join(features, "doc_id", "semi"))
    weights = fit_ranker(
        features, build_preference_pairs(valid_labels, settings.opponents), settings
    )

    strengths = features.select("doc_id", strength(weights).alias("strength"))
    threshold = (
        _compute_threshold(strengths, valid_labels, settings.drop_share)
        if weights.any()
        else 0.0
    )
    scored = strengths.withColumn("score", 1 / (1 + exp(threshold - col("strength"))))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column computed from each document's full text."""
    return annotate(
        docs,
        lambda texts: [from_matrix(extract_quality_features(texts))],
        "features array<double>",
    )


def strength(weights: np.ndarray) -> Column:
    """Return a row's strength: the dot product of its ``features`` and ``weights``."""
    return sum(col("features")[i] * weight for i, weight in enumerate(weights.tolist()))


def build_preference_pairs(labels: DataFrame, opponents: int) -> DataFrame:
    """Build ID pairs of a ``better`` (quality 1) and a ``worse`` (quality 0) document.

    In each of ``opponents`` draws, documents are hashed into small buckets and paired with their bucket's first
    document of the opposite label. The number of pairs is linear in the number of labels.
    """
    n_positive, n_negative = labels.agg(
        count_if(col("quality") == 1), count_if(col("quality") == 0)
    ).first()
    n_buckets = max(1, min(n_positive, n_negative) // 2)
    draws = labels.withColumn("draw", explode(sequence(lit(1), lit(opponents))))
    draw_hash = xxhash64("draw", "doc_id")
    bucketed = draws.withColumn(
        "table", col("draw").cast("long") * n_buckets + pmod(draw_hash, lit(n_buckets))
    )
    representatives = (
        bucketed.groupBy("table", "quality")
        .agg(min_by("doc_id", draw_hash))
        .toDF("table", "host_quality", "host")
    )
    paired = skew_safe_lookup_join(bucketed, representatives, "table", "doc_id").filter(
        "quality != host_quality"
    )
    pair_ids = when(col("quality") == 1, array("doc_id", "host")).otherwise(
        array("host", "doc_id")
    )
    return paired.select(
        pair_ids[0].alias("better"), pair_ids[1].alias("worse")
    ).distinct()


def fit_ranker(
    features: DataFrame, pairs: DataFrame, settings: RankerSettings = RankerSettings()
) -> np.ndarray:
    """Fit weights that minimise the logistic loss over ``pairs``, which may also come from human comparisons."""
    sample = pairs.orderBy(xxhash64("better", "worse"), "better", "worse").limit(
        settings.max_pairs
    )
    by_id = features.groupBy("doc_id").agg(F.min("features"))
    joined = sample.join(by_id.toDF("better", "high"), "better").join(
        by_id.toDF("worse", "low"), "worse"
    )
    table = joined.select(
        "better", "worse", zip_with("high", "low", lambda x, y: x - y).alias("gap")
    ).toArrow()
    if not len(table):
        return np.zeros(len(FEATURE_NAMES))
    feature_diffs = to_matrix(
        table.sort_by([("better", "ascending"), ("worse", "ascending")])["gap"]
    )
    return minimise_logistic_loss(feature_diffs, settings.ridge)


def minimise_logistic_loss(feature_diffs: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the L2-regularised logistic loss using Newton's method with step halving.

    The objective is ``sum(log(1 + exp(-feature_diffs @ w))) + ridge * |w|^2 / 2``.
    """

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -feature_diffs @ candidate).sum()
            + ridge * candidate @ candidate / 2
        )

    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(NEWTON_STEPS):
        misrank_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        hessian = (
            feature_diffs.T * (misrank_prob * (1 - misrank_prob))
        ) @ feature_diffs + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, feature_diffs.T @ misrank_prob - ridge * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def _compute_threshold(
    strengths: DataFrame, labels: DataFrame, drop_share: float | None
) -> float:
    """Return the strength at the ``drop_share`` quantile of all documents, as the midpoint of the adjacent bins."""
    clipped = greatest(least("strength", lit(MAX_STRENGTH)), lit(-MAX_STRENGTH))
    votes = labels.groupBy("doc_id").agg(F.sum(2 * col("quality") - 1).alias("vote"))
    bins = strengths.join(votes, "doc_id", "left").groupBy(
        rint(clipped * BINS_PER_UNIT).alias("bin")
    )
    totals = bins.agg(
        count("*").alias("documents"), zeroifnull(F.sum("vote")).alias("votes")
    )
    histogram = totals.toArrow().sort_by("bin")

    bin_values = histogram["bin"].to_numpy() / BINS_PER_UNIT
    thresholds = np.concatenate(
        [
            bin_values[:1] - 1,
            (bin_values[1:] + bin_values[:-1]) / 2,
            bin_values[-1:] + 1,
        ]
    )
    n_below, net_errors = (
        np.cumsum([0, *histogram[name].to_numpy()]) for name in ("documents", "votes")
    )
    quantiles = n_below / n_below[-1]
    if drop_share is None:
        # Pick the quantile that misclassifies the fewest labelled documents, breaking ties by the widest margin.
        margins = np.concatenate([[0], np.diff(bin_values), [0]])
        drop_share = quantiles[np.lexsort([-margins, net_errors])[0]]
    return float(thresholds[np.abs(quantiles - drop_share).argmin()])
