"""Vectorized byte-pair encoding (BPE) merges for batches of words, using contiguous token and rank arrays."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd

from ringfence.llm.arrays import lengths_to_offsets, group_indices_by_value

NO_MERGE = np.iinfo(np.uint32).max
MAX_SHORT_WORD_LENGTH = 128


class MergeTable:
    """A tokenizer's BPE ``merges`` in rank order. Each row holds the left, right and merged token ids."""

    def __init__(self, merges: np.ndarray) -> None:
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._results = merges[:, 2].astype(np.uint32)

    def merge(
        self, byte_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to words given as byte-level ids, and return the token ids and per-word offsets.

        In each word, the lowest-ranked adjacent pair is merged (leftmost on ties) until no mergeable pair remains.
        """
        lengths = np.diff(offsets)
        merged_batches = list(self._merge_short(byte_ids, offsets))
        for i in np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH):
            merged_batches.append(
                (
                    np.array([i]),
                    self._merge_long(byte_ids[offsets[i] : offsets[i + 1]])[None],
                )
            )

        for word_indices, tokens in merged_batches:
            lengths[word_indices] = tokens.shape[1]
        token_offsets = lengths_to_offsets(lengths)
        token_ids = np.empty(token_offsets[-1], np.uint32)
        for word_indices, tokens in merged_batches:
            token_ids[
                token_offsets[word_indices, None] + np.arange(tokens.shape[1])
            ] = tokens
        return token_ids, token_offsets

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # get_indexer returns -1 for a missing pair, which wraps around to NO_MERGE.
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def _merge_short(
        self, byte_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the short words and yield ``(word_indices, tokens)`` batches grouped by final token count.

        All words with ``width`` tokens form the rows of one matrix, and a parallel matrix holds the rank of each
        adjacent pair. Each iteration merges one pair per row, so the rows can then be batched with the words that are
        one byte shorter.
        """
        by_length = dict(
            group_indices_by_value(
                np.minimum(np.diff(offsets), MAX_SHORT_WORD_LENGTH + 1)
            )
        )
        max_width = max(
            (length for length in by_length if length <= MAX_SHORT_WORD_LENGTH),
            default=0,
        )
        initial_ranks = self._ranks(byte_ids, np.roll(byte_ids, -1))
        word_indices = np.empty(0, np.int64)
        tokens = ranks = np.empty((0, max_width), np.uint32)
        for width in range(max_width, 0, -1):
            if width in by_length:
                byte_indices = offsets[by_length[width], None] + np.arange(width)
                word_indices = np.concatenate([word_indices, by_length[width]])
                tokens = np.concatenate([tokens, byte_ids[byte_indices]])
                ranks = np.concatenate([ranks, initial_ranks[byte_indices]])
            ranks[:, -1] = NO_MERGE
            min_rank_indices = ranks.argmin(axis=1) + width * np.arange(
                len(word_indices)
            )
            can_merge = ranks.ravel()[min_rank_indices] != NO_MERGE
            yield word_indices[~can_merge], tokens[~can_merge]
            word_indices = word_indices[can_merge]
            tokens, ranks = self._delete_boundaries(
                tokens, ranks, can_merge, min_rank_indices[can_merge]
            )

    def _delete_boundaries(
        self,
        tokens: np.ndarray,
        ranks: np.ndarray,
        row_mask: np.ndarray,
        flat_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter by ``row_mask``, merge each token at ``flat_indices`` with the next, and update the adjacent ranks."""
        width = tokens.shape[1]
        merged_ids = self._results[ranks.ravel()[flat_indices]]
        keep_mask = np.repeat(row_mask, width)
        keep_mask[flat_indices + 1] = False
        tokens = tokens.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]

        col_indices = flat_indices % width
        flat_indices = col_indices + (width - 1) * np.arange(len(flat_indices))
        tokens[flat_indices] = merged_ids
        stale_indices = np.concatenate(
            [flat_indices[col_indices > 0] - 1, flat_indices[col_indices < width - 2]]
        )
        ranks[stale_indices] = self._ranks(
            tokens[stale_indices], tokens[stale_indices + 1]
        )
        return tokens.reshape(len(flat_indices), width - 1), ranks.reshape(
            len(flat_indices), width - 1
        )

    def _merge_long(self, byte_ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to one long word using a heap, since repeated scanning would take quadratic time."""
        tokens, size = byte_ids.tolist(), len(byte_ids)
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), NO_MERGE]
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))
        heap = sorted((rank, i) for i, rank in enumerate(ranks) if rank != NO_MERGE)
        while heap:
            rank, i = heapq.heappop(heap)
            if ranks[i] != rank:
                continue
            right = next_idx[i]
            tokens[i], tokens[right], ranks[right] = (
                int(self._results[rank]),
                None,
                NO_MERGE,
            )
            next_idx[i], prev_idx[next_idx[right]] = next_idx[right], i
            for left in (prev_idx[i], i) if prev_idx[i] >= 0 else (i,):
                pair = (
                    tokens[left] << 32 | tokens[next_idx[left]]
                    if next_idx[left] < size
                    else None
                )
                ranks[left] = self._rank_of.get(pair, NO_MERGE)
                if ranks[left] != NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
        return np.array([token for token in tokens if token is not None], np.uint32)
