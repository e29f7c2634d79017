"""An interpolated modified Kneser-Ney language model (Chen and Goodman 1998) and perplexity scoring.

The model is a folder of sorted hash arrays written by :mod:`ringfence.llm.ngram_counts`. Scoring tasks
memory-map them, so the model is neither broadcast nor joined and the texts are not shuffled.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end token.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ringfence.llm.arrays import (
    GOLDEN_GAMMA,
    deduplicate_columns,
    hash_columns,
    offsets_to_segment_ids,
    segment_sums,
)
from ringfence.llm.frames import Columns, annotate
from ringfence.llm.hash_arrays import HashArray
from ringfence.llm.texts import split_words
from ringfence.sources.files import read_json, write_json

END_HASH = 0
START_ID = 1
FIRST_WORD_ID = 2
UNIGRAM_SMOOTHING = 0.1
MAX_SHARDS_PER_VOLUME = 32
MODEL_BLOCK_BYTES = 4 << 20
SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class ShardLayout:
    """Locates a model's arrays and maps words, n-grams and contexts to shards. Sequences are columns of word ids.

    An n-gram is co-located with its context (all but its last word), so context totals need no shuffle. A context
    made up entirely of frequent words, with ids under ``frequent_below``, could fill a whole shard. To avoid this skew,
    its n-grams are partitioned by their own hashes instead, and its totals are stored in a second set of shards.
    """

    folder: str
    volumes: int
    shards_per_volume: int
    frequent_below: int = FIRST_WORD_ID

    @classmethod
    def with_shards(cls, folder: str, min_shards: float) -> ShardLayout:
        """Create a layout with at least ``min_shards`` shards.

        Volume count and size grow with the square root of the shard count, with size capped at what a task can hold.
        """
        shards_per_volume = min(
            math.ceil(math.sqrt(min_shards / 8)), MAX_SHARDS_PER_VOLUME
        )
        return cls(folder, math.ceil(min_shards / shards_per_volume), shards_per_volume)

    @property
    def shards(self) -> int:
        """The number of shards in a set."""
        return self.volumes * self.shards_per_volume

    def words(self) -> HashArray:
        """Return the array of word ids and counts."""
        return HashArray(
            f"{self.folder}/words", self.shards_per_volume, 2, stored_bytes=8
        )

    def ngrams(self, n: int) -> HashArray:
        """Return the array of n-gram counts. Lower orders store continuation counts (distinct preceding words)."""
        return HashArray(f"{self.folder}/ngrams-{n}", self.shards_per_volume, 1)

    def contexts(self, n: int) -> HashArray:
        """Return the array of context statistics: the total count, and the number of n-grams with count 1, 2 and 3+."""
        return HashArray(f"{self.folder}/contexts-{n}", self.shards_per_volume, 4)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map ``hashes`` uniformly to shards, independently of their sort order within a shard."""
        return ((hashes.view(np.uint64) * GOLDEN_GAMMA >> 32) * self.shards >> 32).view(
            np.int64
        )

    def is_frequent(self, contexts: np.ndarray) -> np.ndarray:
        """Return whether each context contains only frequent words. True for the empty context."""
        return (contexts < self.frequent_below).all(axis=0)

    def place_ngrams(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and shard of each n-gram."""
        hashes = hash_columns(ngrams)
        contexts = ngrams[:-1]
        return hashes, self.shard_of(
            np.where(self.is_frequent(contexts), hashes, hash_columns(contexts))
        )

    def place_contexts(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and shard of each context."""
        hashes = hash_columns(contexts)
        return hashes, self.shard_of(hashes) + self.shards * self.is_frequent(contexts)


@dataclass(frozen=True)
class NgramModel:
    """The storage layout and metadata of a trained model.

    ``discounts[n - 1]`` holds the discounts subtracted from n-gram counts of 1, 2, and 3 or more.
    """

    layout: ShardLayout
    discounts: list[list[float]]
    train_tokens: int
    vocabulary_size: int

    def save(self, spark: SparkSession) -> None:
        """Write the metadata to the model's folder so that :meth:`load` can read it."""
        write_json(spark, f"{self.layout.folder}/model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a previously trained model from ``folder``."""
        metadata = read_json(spark, f"{folder}/model.json")
        return cls(
            **metadata
            | {"layout": ShardLayout(**metadata["layout"] | {"folder": folder})}
        )


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add ``score``, the log10 probability of the whole text, and its per-token ``perplexity``.

    ``n_known`` of the ``n_tokens`` are in the training vocabulary; the rest map to a single unknown word.
    ``base_score`` is a baseline: the log10 probability under a unigram model with add-0.1 smoothing.

    A null or empty text consists of only the end token. A model trained on no texts has only the unknown word and
    scores everything 0. Rows are scored independently, regardless of id, and existing output columns are overwritten.
    """
    return annotate(docs, _Scorer(model), SCORES_SCHEMA, block_bytes=MODEL_BLOCK_BYTES)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes of ``texts`` and the per-text offsets."""
    words = split_words(texts)
    return np.insert(
        words.hashes, words.offsets[1:], END_HASH
    ), words.offsets + np.arange(len(words.offsets))


def build_ngrams(ids: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return one column per token: the preceding ``order - 1`` ids, left-padded with ``START_ID``, then its own id."""
    positions = np.arange(len(ids)) - offsets[offsets_to_segment_ids(offsets)]
    return np.stack(
        [
            np.where(positions < lag, START_ID, np.roll(ids, lag))
            for lag in reversed(range(order))
        ]
    )


class _Scorer:
    def __init__(self, model: NgramModel) -> None:
        orders = range(1, len(model.discounts) + 1)
        self._model = model
        self._words = model.layout.words()
        self._ngrams = {n: model.layout.ngrams(n) for n in orders}
        self._contexts = {n: model.layout.contexts(n) for n in orders}

    def __call__(self, texts: pa.Array) -> Columns:
        model = self._model
        hashes, offsets = hash_tokens(texts)
        ids, counts = _map_distinct_columns(self._id_and_count, hashes[None])
        unigram_probs = (counts + UNIGRAM_SMOOTHING) / (
            model.train_tokens + UNIGRAM_SMOOTHING * (model.vocabulary_size + 1)
        )
        ngram_probs = self._probability(
            build_ngrams(ids, offsets, len(model.discounts))
        )

        n_tokens = np.diff(offsets)
        n_known = segment_sums(counts > 0, offsets, np.int64)
        base_score = segment_sums(np.log10(unigram_probs), offsets)
        score = segment_sums(np.log10(ngram_probs), offsets)
        return [n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens)]

    def _id_and_count(self, hashes: np.ndarray) -> np.ndarray:
        return self._words.lookup(hashes[0], self._model.layout.shard_of(hashes[0]))

    def _probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return n-gram probabilities by interpolating discounted counts with the lower-order probabilities."""
        n = len(ngrams)
        if n == 0:
            return np.full(ngrams.shape[1], 1 / (self._model.vocabulary_size + 1))
        lower_order_probs = _map_distinct_columns(self._probability, ngrams[1:])
        totals, discount_mass = _map_distinct_columns(
            self._total_and_saved, ngrams[:-1]
        )
        (counts,) = self._ngrams[n].lookup(*self._model.layout.place_ngrams(ngrams))
        discounted = (
            counts - np.array([0, *self._model.discounts[n - 1]])[np.minimum(counts, 3)]
        )
        return np.divide(
            discounted + discount_mass * lower_order_probs,
            totals,
            out=lower_order_probs,
            where=totals > 0,
        )

    def _total_and_saved(self, contexts: np.ndarray) -> np.ndarray:
        totals, *counts_of_counts = self._contexts[len(contexts) + 1].lookup(
            *self._model.layout.place_contexts(contexts)
        )
        discounts = self._model.discounts[len(contexts)]
        return np.stack(
            [
                totals,
                sum(
                    discount * count
                    for discount, count in zip(discounts, counts_of_counts)
                ),
            ]
        )


def _map_distinct_columns(
    func: Callable[[np.ndarray], np.ndarray], table: np.ndarray
) -> np.ndarray:
    """Return ``func(table)``, evaluating each distinct column only once."""
    distinct, inverse_indices = deduplicate_columns(table)
    return func(distinct).take(inverse_indices, axis=-1)
