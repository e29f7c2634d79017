"""Tests for the pairwise quality ranker on synthetic preferences and clean and corrupted text."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from ringfence.functions.constants import create_local_dataframe
from ringfence.llm.quality_features import CHARACTER_CLASSES
from ringfence.llm.quality_ranker import (
    RankerSettings,
    minimise_logistic_loss,
    build_preference_pairs,
    score_quality,
)
from tests.llm.corpus import documents, prose, with_edge_case_rows, words

# Transformations that generate low-quality examples from clean text.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:5] for _ in range(20)),
)
TEXTS = [
    (
        TEXT_CORRUPTIONS[seed % 3](prose(seed, 40 + seed))
        if seed % 4 == 3
        else prose(seed, 40 + seed)
    )
    for seed in range(160)
]
QUALITY_LABELS = [(doc_id, int(doc_id % 4 != 3)) for doc_id in range(160)]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    prefers_first = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ weights)
    )
    assert minimise_logistic_loss(
        np.where(prefers_first[:, None], feature_diffs, -feature_diffs), 0.1
    ) == pytest.approx(weights, abs=0.06)


def test_pairs_prefer_higher_quality_and_scale_linearly_with_labels(spark):
    pairs = build_preference_pairs(labels(spark, QUALITY_LABELS), opponents=4).collect()
    quality_by_id = dict(QUALITY_LABELS)
    assert {
        (quality_by_id[pair.better], quality_by_id[pair.worse]) for pair in pairs
    } == {(1, 0)}
    assert len(QUALITY_LABELS) < len(pairs) <= 4 * len(QUALITY_LABELS)


def test_classifies_unlabelled_documents(spark):
    rows = with_edge_case_rows(TEXTS)
    edge_case_labels = [(None, 1), (5, None), (6, -1), (9_999, 0), QUALITY_LABELS[7]]
    docs = documents(spark, rows, ["score", "features", "quality"])
    result = score_quality(
        docs, labels(spark, QUALITY_LABELS[2:100] + edge_case_labels)
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert set(QUALITY_LABELS[100:]) <= {(row.doc_id, row.predicted) for row in result}
    assert len({row.score for row in result if row.doc_id in (160, 161)}) == 1


def test_drop_share_rejects_lowest_scoring_fraction(spark):
    result = score_quality(
        documents(spark, enumerate(TEXTS)),
        labels(spark, QUALITY_LABELS[:60]),
        RankerSettings(drop_share=0.6),
    )
    predictions = [row.predicted for row in result.orderBy("strength").collect()]
    assert predictions == sorted(predictions) and predictions.count(0) == pytest.approx(
        96, abs=4
    )


@pytest.mark.parametrize("rows", [[], [(1, "good"), (2, None)]])
def test_scores_default_to_half_with_single_class_labels(spark, rows):
    result = score_quality(documents(spark, rows), labels(spark, [(1, 1)])).collect()
    assert [(row.score, row.predicted) for row in result] == [(0.5, 1)] * len(rows)


def plain_features(text):
    data, tokens = text.encode(), words(text)
    counts = [
        sum(map(data.count, characters.encode()))
        for characters in CHARACTER_CLASSES.values()
    ]
    char_features = [
        math.sqrt(count / len(data)) for count in (*counts, len(data) - sum(counts))
    ]
    ngram_lists = [
        list(zip(*(tokens[offset:] for offset in range(n)))) for n in (1, 2, 5)
    ]
    length_features = [
        math.log1p(len(tokens)),
        (1 + len(tokens)) ** -0.5,
        math.log1p(sum(map(len, tokens)) / len(tokens)),
    ]
    return [
        *char_features,
        *(1 - len(set(ngrams)) / len(ngrams) for ngrams in ngram_lists),
        *length_features,
    ]


def test_strengths_and_threshold_match_gradient_descent_and_exhaustive_search(spark):
    texts, ridge = [*TEXTS, prose(1, 20_000)], 5.0
    noisy_labels = [
        (doc_id, 1 - quality if doc_id % 17 == 0 else quality)
        for doc_id, quality in QUALITY_LABELS[:100]
    ]
    features = np.array(list(map(plain_features, texts)))
    pairs = build_preference_pairs(labels(spark, noisy_labels), opponents=4).collect()
    feature_diffs = np.array(
        [features[better] - features[worse] for better, worse in pairs]
    )
    weights = 0 * features[0]
    learning_rate = 1 / (np.square(feature_diffs).sum() / 4 + ridge)
    for _ in range(5_000):
        weights += learning_rate * (
            feature_diffs.T @ (1 / (1 + np.exp(feature_diffs @ weights)))
            - ridge * weights
        )
    strengths = features @ weights

    def compute_split_cost(bounds):
        return (
            sum(
                (strengths[doc_id] * 64 > sum(bounds) / 2) != quality
                for doc_id, quality in noisy_labels
            ),
            bounds[0] - bounds[1],
        )

    threshold = (
        sum(min(pairwise(sorted(set(np.rint(strengths * 64)))), key=compute_split_cost))
        / 128
    )
    docs = documents(spark, enumerate(texts))
    result = sorted(
        score_quality(
            docs, labels(spark, noisy_labels), RankerSettings(ridge=ridge)
        ).collect()
    )
    assert [row.strength for row in result] == pytest.approx(strengths, abs=1e-6)
    assert [row.score for row in result] == pytest.approx(
        1 / (1 + np.exp(threshold - strengths)), abs=1e-6
    )
