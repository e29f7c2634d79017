"""Find word pairs at edit distance 1 using a trie of character count vectors.

A word's count vector holds its number of characters in each character group. A single edit decrements at most one
count and increments at most one, so the depth-first search allows one decrement and one increment per path.

Each vector is packed into an integer, with the first level in the most significant bits and counts taken modulo
``BRANCHING_FACTOR``. A sorted array of vectors then forms an implicit trie, in which each node's leaves are a
contiguous range. The traversal is vectorized across words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringfence.llm.arrays import (
    batch_segments,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)

LEVELS = 15
COUNT_BITS = 4
BRANCHING_FACTOR = 1 << COUNT_BITS
LETTERS_PER_BATCH = 1 << 21


class EncodedWords(NamedTuple):
    """Words stored as a flat array of code points. Word ``i`` starts at ``starts[i]`` and has length ``lengths[i]``."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> EncodedWords:
        """Encode an array of strings as code points."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        return cls(code_points, lengths_to_offsets(lengths)[:-1], lengths)

    def end_hashes(self, sizes: np.ndarray) -> list[np.ndarray]:
        """Return hashes of each word's prefix and suffix of length ``sizes[i]``."""
        positions = concat_ranges(0, sizes)
        offsets = lengths_to_offsets(sizes)
        affix_starts = self.starts, self.starts + self.lengths - sizes
        return [
            segment_sums(
                mix64(positions << 21 | self.letters[concat_ranges(starts, sizes)]),
                offsets,
            )
            for starts in affix_starts
        ]


def build_count_vectors(words: EncodedWords, char_groups: np.ndarray) -> np.ndarray:
    """Return each word's packed count vector. ``char_groups`` is indexed by code point modulo its length."""
    bins = (
        offsets_to_segment_ids(lengths_to_offsets(words.lengths)) * LEVELS
        + char_groups[words.letters % len(char_groups)]
    )
    counts = (
        np.bincount(bins, minlength=len(words.lengths) * LEVELS).reshape(-1, LEVELS)
        % BRANCHING_FACTOR
    )
    return counts @ (1 << COUNT_BITS * np.arange(LEVELS)[::-1])


def find_reachable_partitions(
    vectors: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (index in ``vectors``, partition id) pairs for the partitions each search may visit.

    The trie is range-partitioned at the sorted ``boundaries``. Only nodes that span a boundary are expanded.
    """
    encoded_pairs = []

    def spans_boundary(
        rows: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        partition_ids = np.searchsorted(boundaries, lower, "right")
        is_spanning = partition_ids < np.searchsorted(boundaries, upper, "right")
        encoded_pairs.append(
            rows[~is_spanning] * (len(boundaries) + 1) + partition_ids[~is_spanning]
        )
        return is_spanning

    # A leaf never spans a boundary, so the traversal runs to completion without yielding.
    next(_traverse_trie(vectors, spans_boundary), None)
    return np.divmod(np.unique(np.concatenate(encoded_pairs)), len(boundaries) + 1)


def find_reachable_leaves(
    vectors: np.ndarray, trie: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Yield indices in ``vectors``, the start and size in ``trie`` of each matching leaf, and the deletion count."""

    def has_leaves(
        _rows: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        next_idx = np.searchsorted(trie, lower)
        return (next_idx < len(trie)) & (trie.take(next_idx, mode="clip") <= upper)

    for rows, leaves, n_deleted in _traverse_trie(vectors, has_leaves):
        starts = np.searchsorted(trie, leaves)
        yield rows, starts, np.searchsorted(trie, leaves, "right") - starts, n_deleted


def find_one_edit_pairs(
    words: EncodedWords, vectors: np.ndarray, indexed_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct pairs at edit distance 1 between ``words`` and the subset ``indexed_ids``, given in trie order.

    A single edit preserves the first or last half of the shorter word, so comparing prefix and suffix hashes cheaply
    filters out most candidates in a leaf.
    """
    affix_hashes = [
        words.end_hashes(np.maximum(words.lengths - n_deleted, 0) // 2)
        for n_deleted in (0, 1)
    ]
    indexed_prefixes, indexed_suffixes = (
        hashes[indexed_ids] for hashes in affix_hashes[0]
    )
    for rows, starts, sizes, n_deleted in find_reachable_leaves(
        vectors, vectors[indexed_ids]
    ):
        prefixes, suffixes = affix_hashes[n_deleted]
        for batch in batch_segments(
            lengths_to_offsets(sizes * words.lengths[rows]), LETTERS_PER_BATCH
        ):
            left = np.repeat(rows[batch], sizes[batch])
            positions = concat_ranges(starts[batch], sizes[batch])
            candidates = np.flatnonzero(
                (prefixes[left] == indexed_prefixes[positions])
                | (suffixes[left] == indexed_suffixes[positions])
            )
            left = left[candidates]
            right = indexed_ids[positions[candidates]]
            is_canonical = (vectors[left] != vectors[right]) | (left < right)
            is_eligible = is_canonical & (
                words.lengths[left] - n_deleted == words.lengths[right]
            )
            left = left[is_eligible]
            right = right[is_eligible]
            is_match = _is_one_edit_apart(words, left, right, n_deleted)
            yield left[is_match], right[is_match]


def _traverse_trie(
    vectors: np.ndarray,
    should_visit: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Traverse depth-first, yielding indices in ``vectors``, the leaves they reach and the deletion count (0 or 1).

    ``should_visit(rows, lower, upper)`` returns a mask of the rows that descend into their node, given its inclusive
    vector range. An increment is only allowed after a decrement: the reverse order, or an increment alone, describes a
    pair that is already found from the other word.
    """
    stack = [(0, np.arange(len(vectors)), vectors, 0)]
    while stack:
        level, rows, targets, n_changes = stack.pop()
        subtree_mask = (1 << COUNT_BITS * (LEVELS - level)) - 1
        visit_mask = should_visit(rows, targets & ~subtree_mask, targets | subtree_mask)
        rows = rows[visit_mask]
        targets = targets[visit_mask]
        if len(rows) and level == LEVELS:
            yield rows, targets, n_changes % 2
        elif len(rows):
            stack.append((level + 1, rows, targets, n_changes))
            if n_changes < 2:
                shift = COUNT_BITS * (LEVELS - level - 1)
                count = (targets >> shift) % BRANCHING_FACTOR
                new_count = (count + (1 if n_changes else -1)) % BRANCHING_FACTOR
                stack.append(
                    (
                        level + 1,
                        rows,
                        targets + (new_count - count << shift),
                        n_changes + 1,
                    )
                )


def _is_one_edit_apart(
    words: EncodedWords, left: np.ndarray, right: np.ndarray, n_deleted: int
) -> np.ndarray:
    """Check if each ``right`` word is its ``left`` word with one substitution (one deletion if ``n_deleted`` is 1)."""
    lengths = words.lengths[right]
    offsets = lengths_to_offsets(lengths)
    left_positions = concat_ranges(words.starts[left], lengths)
    right_chars = words.letters[concat_ranges(words.starts[right], lengths)]
    cum_mismatches = lengths_to_offsets(words.letters[left_positions] != right_chars)
    if not n_deleted:
        return np.diff(cum_mismatches[offsets]) == 1
    is_after_edit = cum_mismatches[1:] > np.repeat(
        cum_mismatches[offsets[:-1]], lengths
    )
    return (
        np.diff(
            lengths_to_offsets(
                words.letters[left_positions + is_after_edit] != right_chars
            )[offsets]
        )
        == 0
    )
