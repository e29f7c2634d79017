"""Language identification with support for multilingual documents (based on Lui, Lau and Baldwin 2014).

Training counts hashed byte n-grams per language over all labeled texts. Tasks pre-aggregate their counts and shuffle
them in bands of buckets, so a dominant language causes no skew. Model size depends only on the number of languages,
and inference (:mod:`ringfence.llm.language_mixture`) needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringfence.functions.constants import create_local_dataframe
from ringfence.llm.arrays import to_list_array, lengths_to_offsets
from ringfence.llm.frames import Columns, annotate, map_partitions
from ringfence.llm.language_mixture import (
    BUCKET_BITS,
    split_into_spans,
    infer_mixtures,
    ngram_buckets,
)
from ringfence.llm.texts import iter_text_blocks

UNDETERMINED = "und"
MAX_MODEL_LANGUAGES = 256
NUM_BANDS = 32
# Smoothing weight of the distribution pooled over all languages, so unseen n-grams penalize each about equally.
POOLED_WEIGHT = 0.01
PREDICTIONS_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of every n-gram bucket, with one row for each of ``languages`` (sorted in byte order)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table with one row per language."""
        rows = zip(
            self.languages,
            (row.astype("<f4").tobytes() for row in self.log_probabilities),
        )
        create_local_dataframe(
            spark, rows, "lang string, log_probabilities binary"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        rows = sorted(spark.read.parquet(path).collect())
        log_probs = np.frombuffer(
            b"".join(row.log_probabilities for row in rows), "<f4"
        )
        return cls(
            [row.lang for row in rows], log_probs.reshape(len(rows), 1 << BUCKET_BITS)
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of every row whose ``lang`` is neither null nor ``und``.

    Rows are not deduplicated. To bound model size, more than ``MAX_MODEL_LANGUAGES`` languages raise ``ValueError``.
    """
    labeled_df = docs.filter(col("lang") != UNDETERMINED).select("lang", "text")
    languages = sorted(
        row.lang
        for row in labeled_df.select("lang").distinct().head(MAX_MODEL_LANGUAGES + 1)
    )
    if len(languages) > MAX_MODEL_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_MODEL_LANGUAGES} values")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            for lang in batch["lang"].unique():
                _accumulate_ngram_counts(
                    totals[languages.index(lang.as_py())],
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                )
        for lang_index, total in totals.items():
            yield [
                lang_index * NUM_BANDS + np.arange(NUM_BANDS),
                [band.tobytes() for band in total.reshape(NUM_BANDS, -1)],
            ]

    schema = "band long, counts binary"
    counts = np.zeros((len(languages) * NUM_BANDS, (1 << BUCKET_BITS) // NUM_BANDS))
    partial_counts = map_partitions(labeled_df, count_ngrams, schema).repartition(
        "band"
    )
    for band, serialized_counts in map_partitions(
        partial_counts, _sum_band_counts, schema
    ).collect():
        counts[band] = np.frombuffer(serialized_counts, np.int64)
    return _build_smoothed_model(
        languages, counts.reshape(len(languages), 1 << BUCKET_BITS)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``languages`` with their shares, the dominant language as ``lang_pred``, and its confidence as ``score``.

    Only ``text`` is read, and it may contain any number of the model's languages. If it is null or has no letters, or
    the model is empty, the result is ``und`` with score 0. Ties go to the first language in byte order. Rows are
    classified independently, regardless of their ids, and existing columns with the output names are replaced.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> Columns:
        shares = np.zeros((len(texts), len(labels)))
        score = np.zeros(len(texts))
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if len(broadcast_log_probs.value) and has_letters.any():
            weights, score[has_letters] = infer_mixtures(
                texts.filter(has_letters), broadcast_log_probs.value
            )
            shares[has_letters, :-1] = weights.T
        rows, lang_indices = np.nonzero(shares)
        entries = pa.StructArray.from_arrays(
            [labels.take(lang_indices), shares[rows, lang_indices]], ["lang", "share"]
        )
        top_indices = np.where(
            shares.any(axis=1), shares.argmax(axis=1), len(labels) - 1
        )
        return [
            labels.take(top_indices),
            score,
            to_list_array(
                entries, lengths_to_offsets(np.count_nonzero(shares, axis=1))
            ),
        ]

    return annotate(docs, predict, PREDICTIONS_SCHEMA)


def _accumulate_ngram_counts(total: np.ndarray, texts: pa.Array) -> None:
    for block in iter_text_blocks(texts):
        for buckets in ngram_buckets(split_into_spans(texts[block])[0]):
            total += np.bincount(buckets.ravel(), minlength=len(total))


def _sum_band_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(int)
    for batch in batches:
        for band, counts in zip(batch["band"].to_pylist(), batch["counts"]):
            totals[band] += np.frombuffer(counts.as_buffer(), np.int64)
    yield [list(totals), [total.tobytes() for total in totals.values()]]


def _build_smoothed_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """Convert counts to smoothed log probabilities, dropping any language whose texts had no letters."""
    counts[:, 0] = 0
    observed = np.flatnonzero(counts.any(axis=1))
    lang_probs = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    pooled_probs = (lang_probs.sum(axis=0) + 1 / counts.shape[1]) / (len(observed) + 1)
    log_probabilities = np.log(
        (1 - POOLED_WEIGHT) * lang_probs + POOLED_WEIGHT * pooled_probs
    ).astype(np.float32)
    return LanguageModel(
        [languages[lang_index] for lang_index in observed], log_probabilities
    )
