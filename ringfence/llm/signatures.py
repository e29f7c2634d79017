"""MinHash signatures of word shingles, with task-local candidate pair generation and verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from ringfence.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from ringfence.llm.texts import split_words, window_hashes

COORDINATE_BITS = 8
SHINGLES_PER_BATCH = 1 << 15
LISTS_PER_SKIP = 32


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A pair exactly at the threshold is missed with probability at most ``miss_rate``; more similar pairs are missed far
    less often.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and self.coordinates <= 1 << COORDINATE_BITS
        ):
            raise ValueError(
                "percent must be 1 to 100, shingle_words positive and coordinates at most 256"
            )
        if self.min_collisions == 0:
            raise ValueError(
                "too few coordinates to reach miss_rate at this similarity"
            )

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for two shingle sets to be compared."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def is_met(
        self, n_common: np.ndarray | int, size: int, other_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether sets of these sizes that share ``n_common`` shingles meet the Jaccard threshold."""
        return 100 * n_common >= self.percent * (size + other_size - n_common)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
    hashes, offsets = window_hashes(split_words(texts), shingle_words)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[run_offsets(hashes)] = is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    return hashes[first_indices[:-1]], np.searchsorted(first_indices, offsets)


def hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """Return a 128-bit hash of each shingle set, or ``None`` for an empty set."""
    return [
        xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
        for start, end in pairwise(offsets)
    ]


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Return one row of postings per set: the minimum hash under each permutation, with its coordinate in the low bits."""
    multipliers = mix64(np.arange(n_coordinates)) | np.uint64(1)
    min_hashes = np.full(
        (n_coordinates, len(offsets) - 1), np.iinfo(np.uint64).max, np.uint64
    )
    set_ids = offsets_to_segment_ids(offsets)
    # Apply all permutations to one batch while it is still in the CPU cache.
    for start in range(0, len(shingles), SHINGLES_PER_BATCH):
        batch = slice(start, start + SHINGLES_PER_BATCH)
        set_starts = run_offsets(set_ids[batch])[:-1]
        batch_set_ids = set_ids[batch][set_starts]
        minima = [
            np.minimum.reduceat(shingles[batch] * multiplier, set_starts)
            for multiplier in multipliers
        ]
        min_hashes[:, batch_set_ids] = np.minimum(min_hashes[:, batch_set_ids], minima)
    return (min_hashes.T << COORDINATE_BITS).astype(np.int64) | np.arange(n_coordinates)


def find_candidate_pairs(
    tile: pa.RecordBatch, n_coordinates: int, min_collisions: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows of one posting list with their candidate matches.

    A candidate has a different ``label`` and shares at least ``min_collisions`` posting lists with the row. A row's
    ``postings`` identify its lists from shortest to longest, and ``rank`` is the index of the current list. The
    ``tile`` compares rows in ``block`` number ``low`` against rows in block ``high``.

    A pair is counted only in the first list it shares. Longer lists are never scanned: membership is looked up in the
    candidate's signature, and the candidate is pruned as soon as it can no longer reach ``min_collisions``.
    """
    postings = tile["postings"].flatten().to_numpy()
    offsets = lengths_to_offsets(tile["postings"].value_lengths().to_numpy())
    coords = postings & (1 << COORDINATE_BITS) - 1
    # Fill missing coordinates with a sentinel whose low bits cannot match any posting for that coordinate.
    signatures = np.tile(~np.arange(n_coordinates), (len(tile), 1))
    signatures[offsets_to_segment_ids(offsets), coords] = postings

    labels, blocks, ranks = (
        tile[name].to_numpy() for name in ("label", "block", "rank")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    high_rows = np.flatnonzero(blocks == high)
    for row in np.flatnonzero(blocks == low):
        candidates = high_rows[
            (labels[high_rows] != labels[row]) & ((high_rows > row) | (low != high))
        ]
        start = offsets[row]
        pos = offsets[row] + ranks[row]
        end = offsets[row + 1]
        candidates = candidates[
            (
                signatures[candidates[:, None], coords[start:pos]]
                != postings[start:pos]
            ).all(axis=1)
        ]
        collisions = 0
        while len(candidates) and pos < end:
            batch = slice(pos, min(pos + LISTS_PER_SKIP, end))
            pos = min(pos + LISTS_PER_SKIP, end)
            collisions = collisions + (
                signatures[candidates[:, None], coords[batch]] == postings[batch]
            ).sum(axis=1)
            can_reach_min = collisions + (end - pos) >= min_collisions
            candidates = candidates[can_reach_min]
            collisions = collisions[can_reach_min]
        if len(candidates):
            yield row, candidates


def verify_candidate_pairs(
    tile: pa.RecordBatch, similarity: SimilaritySettings, min_collisions: int
) -> Iterator[tuple[int, int]]:
    """Verify candidates by exact Jaccard similarity of their ``shingles``; yield enough pairs to connect all matches."""
    shingles, offsets = from_binary_array(tile["shingles"], np.uint64)
    codes, unique_shingles = pd.factorize(shingles)
    sizes = np.diff(offsets)
    components = tile["label"].to_numpy().copy()
    for row, candidates in find_candidate_pairs(
        tile, similarity.coordinates, min_collisions
    ):
        candidates = candidates[components[candidates] != components[row]]
        in_row = np.zeros(len(unique_shingles), bool)
        in_row[codes[offsets[row] : offsets[row + 1]]] = True
        candidate_codes = codes[concat_ranges(offsets[candidates], sizes[candidates])]
        n_common = segment_sums(
            in_row[candidate_codes], lengths_to_offsets(sizes[candidates]), np.int64
        )
        matches = candidates[similarity.is_met(n_common, sizes[row], sizes[candidates])]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[row]
        yield from ((row, other) for other in matches[first_indices])
