"""Infer the language mixture of each text in a block using expectation-maximization (EM).

Each text is split into short spans. The byte n-grams of a span are assumed to be generated by a single language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringfence.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

SPAN_BYTES = 32
NGRAM_BYTES = (2, 4)
BUCKET_BITS = 17
SPANS_PER_BATCH = 2048
EM_TOLERANCE = 1e-3
# Log-likelihood penalty for each additional language, on top of log(n_spans) / 2.
LANGUAGE_PENALTY = 8.0


def split_into_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased bytes of ``texts``, each padded to whole spans, and each text's span offsets.

    Non-letter ASCII characters and padding are set to 0. The padding stops n-grams from crossing text boundaries.
    """
    data, offsets = from_binary_array(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    margin = max(NGRAM_BYTES) - 1
    span_offsets = lengths_to_offsets(-(-(lengths + margin) // SPAN_BYTES))
    is_text = np.ones(span_offsets[-1] * SPAN_BYTES + margin, bool)
    padding_starts = np.append(0, span_offsets[:-1] * SPAN_BYTES + margin + lengths)
    is_text[
        concat_ranges(
            padding_starts, span_offsets * SPAN_BYTES + margin - padding_starts
        )
    ] = False
    padded = np.zeros(len(is_text), np.uint8)
    padded[is_text] = data * ((data >= 0x80) | (data - np.uint8(ord("a")) < 26))
    return padded, span_offsets


def ngram_buckets(padded: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of n-gram hash buckets, one row per span. N-grams without letters map to bucket 0."""
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    multipliers = mix64(np.array(NGRAM_BYTES)).astype(np.uint32) | 1
    for start in range(0, len(windows), SPANS_PER_BATCH * SPAN_BYTES):
        batch = (
            windows[start : start + SPANS_PER_BATCH * SPAN_BYTES]
            .copy()
            .reshape(-1, SPAN_BYTES)
        )
        hashed = [
            (batch & (1 << 8 * size) - 1) * multiplier
            for size, multiplier in zip(NGRAM_BYTES, multipliers)
        ]
        yield (np.hstack(hashed) >> 32 - BUCKET_BITS).astype(np.intp)


def infer_mixtures(
    texts: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mixture weights, as a column over all languages, and the confidence in its top language.

    Languages are ranked by their weights in the full mixture. The best single language and the top-k mixtures for
    k = 2, 3, ... are then compared by penalized likelihood, stopping once even the full mixture's likelihood could not
    offset the penalty. Confidence is the largest weight, or the posterior probability if a single language is selected.
    """
    padded, span_offsets = split_into_spans(texts)
    batch_scores = [
        [row.take(buckets).sum(axis=1) for row in log_probabilities]
        for buckets in ngram_buckets(padded)
    ]
    # Each byte occurs in several overlapping n-grams, so rescale to count it only once.
    span_scores = np.concatenate(batch_scores, axis=1, dtype=np.float64) / sum(
        NGRAM_BYTES
    )
    span_scores -= span_scores.max(axis=0)
    likelihoods = np.exp(span_scores)
    text_scores = segment_sums(span_scores, span_offsets)
    n_spans = np.diff(span_offsets)

    best_score = text_scores.max(axis=0)
    best_weights = (
        np.arange(len(text_scores))[:, None] == text_scores.argmax(axis=0)
    ).astype(np.float64)
    confidence = 1 / np.exp(text_scores - best_score).sum(axis=0)
    full_weights, full_score = _fit_mixture_em(likelihoods, n_spans)
    ranking = np.argsort(-full_weights, axis=0, kind="stable")
    penalty = LANGUAGE_PENALTY + np.log(n_spans) / 2
    for k in range(2, len(text_scores) + 1):
        if not len(
            candidates := np.flatnonzero(full_score - (k - 1) * penalty > best_score)
        ):
            break
        languages = np.repeat(ranking[:k, candidates], n_spans[candidates], axis=1)
        span_counts = n_spans[candidates]
        weights, score = _fit_mixture_em(
            likelihoods[
                languages, concat_ranges(span_offsets[candidates], span_counts)
            ],
            span_counts,
        )
        score -= (k - 1) * penalty[candidates]
        is_better = score > best_score[candidates]
        improved = candidates[is_better]
        best_weights[:, improved] = 0
        best_weights[ranking[:k, improved], improved] = weights[:, is_better]
        best_score[improved], confidence[improved] = score[is_better], weights[
            :, is_better
        ].max(axis=0)
    return best_weights, np.minimum(confidence, 1)


def _fit_mixture_em(
    likelihoods: np.ndarray, n_spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's mixture weights over the rows of ``likelihoods``; return the weights and log-likelihoods.

    Convergence is checked per text, so a text's result does not depend on the other texts in the block.
    """
    weights = np.full((len(likelihoods), len(n_spans)), 1 / len(likelihoods))
    log_likelihoods = np.full(len(n_spans), -np.inf)
    active = np.arange(len(n_spans))
    while len(active):
        joint = np.repeat(weights[:, active], n_spans, axis=1) * likelihoods
        span_offsets = lengths_to_offsets(n_spans)
        marginal = joint.sum(axis=0) + np.finfo(np.float64).tiny
        new_log_likelihoods = segment_sums(np.log(marginal), span_offsets)
        is_improving, log_likelihoods[active] = (
            new_log_likelihoods - log_likelihoods[active] > EM_TOLERANCE,
            new_log_likelihoods,
        )
        weights[:, active[is_improving]] = (
            segment_sums(joint / marginal, span_offsets) / n_spans
        )[:, is_improving]
        likelihoods = likelihoods.compress(np.repeat(is_improving, n_spans), axis=1)
        active = active[is_improving]
        n_spans = n_spans[is_improving]
    return weights, log_likelihoods
