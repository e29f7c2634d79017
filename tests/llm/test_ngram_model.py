"""Tests for the Kneser-Ney model against an in-memory reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from ringfence.llm import ngram_counts, task_files
from ringfence.llm.arrays import argsort_hashes
from ringfence.llm.count_parcels import pack_shuffle_blocks, unpack_shuffle_blocks
from ringfence.llm.hash_arrays import HashArray
from ringfence.llm.ngram_counts import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    train_ngram_model,
)
from ringfence.llm.ngram_model import NgramModel, score_documents
from tests.llm.corpus import documents, prose, with_edge_case_rows, words

START, END = "start", "end"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        self.tokens = Counter(token for text in texts for token in [*words(text), END])
        raw_counts = Counter()
        for text in texts:
            tokens = (START, *words(text), END)
            raw_counts.update(
                tokens[end - n : end]
                for end in range(2, len(tokens) + 1)
                for n in range(1, min(end, order) + 1)
            )
        for ngram, count in raw_counts.items():
            if len(ngram) == order or ngram[0] == START:
                self.counts[ngram] += count
            if len(ngram) > 1:
                self.counts[ngram[1:]] += 1
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.discounts = [
            estimate_discounts(
                [counts_of_counts[n + 1, count] for count in (1, 2, 3, 4)]
            )
            for n in range(order)
        ]
        self.totals = Counter()
        self.saved = defaultdict(float)
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.saved[ngram[:-1]] += self.discount(ngram)

    def discount(self, ngram):
        return [0, *self.discounts[len(ngram) - 1]][min(self.counts[ngram], 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        return (
            (
                self.counts[ngram]
                - self.discount(ngram)
                + self.saved[ngram[:-1]] * backoff_prob
            )
            / total
            if total
            else backoff_prob
        )

    def score(self, text):
        tokens = (START, *words(text), END)
        ngrams = (
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        )
        return sum(math.log10(self.probability(ngram)) for ngram in ngrams)


TRAINING_ROWS = with_edge_case_rows(
    [prose(seed % 50, 20 + 3 * seed) for seed in range(170)]
)


def test_reference_probabilities_sum_to_one_for_each_context():
    model = ReferenceNgramModel([text for _, text in TRAINING_ROWS], 3)
    for context in [(START,), (b"ka", b"ki"), (b"never", b"ka"), (b"ka", b"never")]:
        assert sum(
            model.probability((*context, token)) for token in [*model.tokens, b"never"]
        ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts([100, 0, 20, 10])
        == estimate_discounts([100, 1, 50, 1])
        == list(FALLBACK_DISCOUNTS)
    )


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 1 << 22), (3, 10_000), (4, 200_000)]
)
def test_scores_match_reference(spark, tmp_path, monkeypatch, order, shard_bytes):
    monkeypatch.setattr(ngram_counts, "FREQUENT_COUNT", 500)
    model_dir = str(tmp_path / "model")
    reference = ReferenceNgramModel([text for _, text in TRAINING_ROWS], order)
    model = train_ngram_model(
        documents(spark, TRAINING_ROWS, ["shard"]), order, model_dir, shard_bytes
    )
    assert NgramModel.load(spark, model_dir) == model
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.tokens.total(),
        len(reference.tokens),
    )
    assert model.discounts == reference.discounts

    rows = [
        *TRAINING_ROWS[-30:],
        (900, prose(900, 50)),
        (901, prose(901, 30, "bb")),
        (902, prose(902, 20_000)),
    ]
    scored = score_documents(
        documents(spark, rows, ["score", "fields"]), model
    ).collect()
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(rows)
    for row in scored:
        counts = [reference.tokens[token] for token in [*words(row.text), END]]
        smoothed_total = model.train_tokens + 0.1 * (model.vocabulary_size + 1)
        assert (row.n_tokens, row.n_known, row.fields) == (
            len(counts),
            sum(map(bool, counts)),
            "junk",
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        )
        assert row.score == pytest.approx(reference.score(row.text))
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    with pytest.raises(FileExistsError):
        train_ngram_model(documents(spark, TRAINING_ROWS), order, model_dir)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_ngram_model(documents(spark, []), order=2)
    assert score_documents(documents(spark, []), model).isEmpty()
    row = score_documents(documents(spark, [(1, "some words")]), model).first()
    assert (
        model.train_tokens,
        row.n_tokens,
        row.n_known,
        row.base_score,
        row.score,
    ) == (0, 3, 0, 0, 0)


@pytest.mark.parametrize("size", [0, 1, 17, 5_000])
@pytest.mark.parametrize("stored_bytes", [4, 8])
def test_hash_array_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, size, stored_bytes
):
    rng = np.random.default_rng(size)
    stored_keys, missing_keys = (
        np.sort(rng.integers(2**64, size=count, dtype=np.uint64))
        for count in (size, 99)
    )
    values = rng.integers(1, 40, (2, size))
    array = HashArray(str(tmp_path), 3, 2, stored_bytes)
    shards = 4 + np.arange(size) % 2
    with array.writing(1) as writer:
        for shard in (4, 5):
            writer.add(shard, stored_keys[shards == shard], values[:, shards == shard])
    result = array.lookup(
        np.concatenate([stored_keys, missing_keys]),
        np.concatenate([shards, 3 + np.arange(99) % 3]),
    )
    assert np.array_equal(result, np.hstack([values, np.zeros((2, 99))]))


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([7, 2**63 + 1, 3, 2**63, 7, 0], np.uint64)
    assert argsort_hashes(hashes).tolist() == [5, 2, 0, 4, 3, 1]


def test_shuffle_blocks_round_trip():
    table = np.array([[0, 255, 256, 7], [-1, 2**62, 0, 1], [1, 1, 1, 1]])
    shards, blocks = pack_shuffle_blocks(table, np.array([300, 2, 300, 2]))
    assert shards == [2, 300]
    assert np.array_equal(*unpack_shuffle_blocks(blocks, 3), table[:, [1, 3, 0, 2]])


def test_memory_map_downloads_remote_file(spark, tmp_path, monkeypatch):
    uri = f"store://{tmp_path.name}/array"
    original_locate = task_files.locate
    remote_location = SubTreeFileSystem(str(tmp_path), LocalFileSystem()), "model/array"
    monkeypatch.setattr(
        task_files,
        "locate",
        lambda path: remote_location if path == uri else original_locate(path),
    )
    with task_files.publishing(uri) as stream:
        stream.write(b"content")
    assert task_files.memory_map(uri) == b"content"
