"""Distributed n-gram counting for training a Kneser-Ney model in Spark.

Words are counted first and assigned ids. Then one shuffle per order, from the highest down, sums the counts that each
task has pre-aggregated. The task that receives a shard writes it as sorted hash arrays and emits the suffix of each
distinct n-gram; summing these gives the continuation counts for the next lower order. Nothing is pruned, and only a
few totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from ringfence.llm.arrays import hash_columns, sum_by_hash
from ringfence.llm.count_parcels import (
    SHUFFLE_BLOCKS_SCHEMA,
    ShardPartitioner,
    Shards,
    deliver,
)
from ringfence.llm.frames import Columns, map_batches
from ringfence.llm.hash_arrays import VolumeWriter
from ringfence.llm.ngram_model import (
    FIRST_WORD_ID,
    MODEL_BLOCK_BYTES,
    START_ID,
    ShardLayout,
    NgramModel,
    build_ngrams,
    hash_tokens,
)
from ringfence.llm.texts import iter_text_blocks
from ringfence.scratch import new_scratch_path, materialize_and_clean_shuffles
from ringfence.sources.files import exists

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
FREQUENT_COUNT = 100_000


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 4 << 20,
) -> NgramModel:
    """Train a model of the given ``order`` on the ``text`` column and save it to a new ``folder`` on shared storage.

    One shard is created per ``shard_bytes`` of text, which bounds task memory and does not affect scores. Null texts
    are treated as empty and duplicate rows are counted each time. Other columns are ignored, and ``docs`` may be empty.
    """
    spark = docs.sparkSession
    if order < 1:
        raise ValueError("order must be at least 1")
    folder = folder or new_scratch_path(spark, "ngram-model")
    if exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists; workers may have mapped its files, so train into a new folder"
        )

    texts = docs.select("text")
    total_bytes = texts.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 1
    layout, train_tokens, vocabulary_size = _write_vocabulary(
        texts, ShardLayout.with_shards(folder, total_bytes / shard_bytes)
    )

    shuffle_blocks = _count_highest_order_ngrams(texts, layout, order)
    discounts = []
    for n in range(order, 0, -1):
        shuffle_blocks, counts_of_counts = _write_ngram_order(shuffle_blocks, layout, n)
        discounts.insert(0, estimate_discounts(counts_of_counts))
    model = NgramModel(layout, discounts, train_tokens, vocabulary_size)
    model.save(spark)
    return model


def estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate the three discounts from the number of n-grams with counts 1, 2, 3 and 4.

    Falls back to fixed discounts if the data is too sparse to give positive estimates.
    """
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            count
            - (count + 1)
            * scale
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def _write_vocabulary(
    texts: DataFrame, layout: ShardLayout
) -> tuple[ShardLayout, int, int]:
    """Write each word's id and count, and return the final layout, the token count and the vocabulary size."""
    partitioner = ShardPartitioner(
        2, lambda table: layout.shard_of(table[0]), layout.shards_per_volume
    )

    def count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block in iter_text_blocks(batch["text"], MODEL_BLOCK_BYTES):
            hashes, counts = np.unique(
                hash_tokens(batch["text"][block])[0], return_counts=True
            )
            yield partitioner.address(np.stack([hashes.view(np.int64), counts]))

    def write_volume(volume: int, shards: Shards) -> Iterator[Columns]:
        with layout.words().writing(volume) as writer:
            for shard, table in shards:
                hashes = table[0].view(np.uint64)
                indices, counts = sum_by_hash(hashes, table[1])
                # Interleaving the per-shard ranks gives frequent words small ids without a global sort.
                ids = (
                    FIRST_WORD_ID
                    + shard
                    + layout.shards * np.argsort(np.argsort(-counts, kind="stable"))
                )
                writer.add(shard, hashes[indices], np.stack([ids, counts]))
                yield [
                    [counts.sum()],
                    [len(counts)],
                    [ids[counts >= FREQUENT_COUNT].max(initial=0)],
                ]

    schema = "tokens long, words long, last_frequent long"
    shard_stats = materialize_and_clean_shuffles(
        deliver(
            map_batches(texts, count_words, SHUFFLE_BLOCKS_SCHEMA),
            partitioner,
            range(layout.volumes),
            write_volume,
            schema,
        )
    )
    n_tokens, vocabulary_size, max_frequent_id = (
        shard_stats.agg(F.sum("tokens"), F.sum("words"), F.max("last_frequent"))
        .fillna(0)
        .first()
    )
    return (
        replace(layout, frequent_below=max(max_frequent_id, START_ID) + 1),
        n_tokens,
        vocabulary_size,
    )


def _count_highest_order_ngrams(
    texts: DataFrame, layout: ShardLayout, order: int
) -> DataFrame:
    vocabulary = layout.words()

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block in iter_text_blocks(batch["text"], MODEL_BLOCK_BYTES):
            hashes, offsets = hash_tokens(batch["text"][block])
            ids = vocabulary.lookup(hashes, layout.shard_of(hashes))[0]
            yield _combine_counts(
                build_ngrams(ids, offsets, order), np.ones(len(ids), np.int64), layout
            )

    return map_batches(texts, count_ngrams, SHUFFLE_BLOCKS_SCHEMA)


def _ngram_partitioner(layout: ShardLayout, n: int) -> ShardPartitioner:
    """Return a partitioner for tables with ``n`` rows of word ids and one row of counts."""
    return ShardPartitioner(
        n + 1, lambda table: layout.place_ngrams(table[:n])[1], layout.shards_per_volume
    )


def _context_partitioner(layout: ShardLayout, n: int) -> ShardPartitioner:
    """Return a partitioner for tables with ``n - 1`` rows of context word ids and four rows of statistics."""
    return ShardPartitioner(
        n + 3,
        lambda table: layout.place_contexts(table[: n - 1])[1],
        layout.shards_per_volume,
    )


def _combine_counts(
    ngrams: np.ndarray, counts: np.ndarray, layout: ShardLayout
) -> tuple[list[int], list[bytes]]:
    """Sum the counts by n-gram and partition the result by volume."""
    indices, counts = sum_by_hash(hash_columns(ngrams), counts)
    return _ngram_partitioner(layout, len(ngrams)).address(
        np.vstack([ngrams.take(indices, axis=1), counts])
    )


def _write_ngram_order(
    shuffle_blocks: DataFrame, layout: ShardLayout, n: int
) -> tuple[DataFrame, list[int]]:
    """Write the n-grams and contexts of order ``n``.

    Returns the shuffle blocks for the next lower order and the number of n-grams with each count from 1 to 4.
    """

    def tag_blocks(kind: str, volumes: list[int], payloads: list[bytes]) -> Columns:
        return [[kind] * len(volumes), volumes, payloads, [None] * len(volumes)]

    def write_shard(
        shard: int,
        table: np.ndarray,
        ngram_writer: VolumeWriter,
        context_writer: VolumeWriter,
    ) -> Iterator[Columns]:
        hashes = hash_columns(table[:n])
        indices, counts = sum_by_hash(hashes, table[n])
        if n > 1:
            # Two start tokens indicate a padded lower-order n-gram. No word can precede it, so it keeps its raw count.
            is_lower_order = table[1, indices] == START_ID
            yield tag_blocks(
                "suffixes",
                *_combine_counts(
                    table[1:n].take(indices, axis=1),
                    np.where(is_lower_order, counts, 1),
                    layout,
                ),
            )
            indices = indices[~is_lower_order]
            counts = counts[~is_lower_order]
        ngram_writer.add(shard, hashes[indices], counts[None])
        yield [
            ["spectrum"],
            [None],
            [None],
            [np.bincount(counts[counts <= 4], minlength=5)[1:]],
        ]

        context_stats = np.vstack(
            [
                table[: n - 1].take(indices, axis=1),
                counts,
                counts == 1,
                counts == 2,
                counts > 2,
            ]
        )
        yield tag_blocks(
            "contexts",
            *_write_contexts(context_writer, shard, context_stats, layout, n),
        )

    def write_volume(volume: int, shards: Shards) -> Iterator[Columns]:
        with layout.ngrams(n).writing(volume) as ngram_writer, layout.contexts(
            n
        ).writing(volume) as context_writer:
            for shard, table in shards:
                yield from write_shard(shard, table, ngram_writer, context_writer)

    def write_frequent_contexts(volume: int, shards: Shards) -> Iterator[Columns]:
        with layout.contexts(n).writing(volume) as context_writer:
            for shard, table in shards:
                yield _write_contexts(context_writer, shard, table, layout, n)

    schema = f"kind string, {SHUFFLE_BLOCKS_SCHEMA}, spectrum array<long>"
    frequent_volumes = range(layout.volumes, 2 * layout.volumes)
    outputs = materialize_and_clean_shuffles(
        deliver(
            shuffle_blocks,
            _ngram_partitioner(layout, n),
            range(layout.volumes),
            write_volume,
            schema,
        )
    )
    frequent_contexts, suffixes = (
        outputs.filter(outputs.kind == kind).select("volume", "parcel")
        for kind in ("contexts", "suffixes")
    )
    materialize_and_clean_shuffles(
        deliver(
            frequent_contexts,
            _context_partitioner(layout, n),
            frequent_volumes,
            write_frequent_contexts,
            SHUFFLE_BLOCKS_SCHEMA,
        )
    )
    return suffixes, list(
        outputs.agg(*(F.sum(outputs.spectrum[i]) for i in range(4))).first()
    )


def _write_contexts(
    writer: VolumeWriter, shard: int, table: np.ndarray, layout: ShardLayout, n: int
) -> tuple[list[int], list[bytes]]:
    """Sum the statistics by context, write those that belong to ``shard``, and partition the rest by volume."""
    hashes, shards = layout.place_contexts(table[: n - 1])
    indices, stats = sum_by_hash(hashes, table[n - 1 :])
    is_local = shards[indices] == shard
    writer.add(shard, hashes[indices[is_local]], stats[:, is_local])
    return _context_partitioner(layout, n).address(
        np.vstack([table[: n - 1, indices[~is_local]], stats[:, ~is_local]])
    )
