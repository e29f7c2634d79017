"""Split texts into overlapping fragments so identical byte windows always fall in fragments with the same anchor.

A window's anchor (minimizer) is its fixed-length substring with the lowest hash, leftmost on ties (winnowing,
Schleimer et al. 2003). It depends only on the window's contents. A fragment is a run of windows sharing an anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ringfence.llm.arrays import mix64, concat_ranges, run_offsets
from ringfence.llm.texts import LOW_BYTE_MASKS, sliding_uint64

POSITION_MASK = np.uint64((1 << 32) - 1)
NO_WINDOW_SENTINEL = np.iinfo(np.uint64).max


class Fragments(NamedTuple):
    """Per-fragment arrays: text index, start offset in the text, length, anchor offset in the fragment, anchor hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Fragments:
    """Split each text ``data[offsets[i]:offsets[i + 1]]`` into fragments. Each window belongs to exactly one."""
    hashes = _hash_substrings(
        np.append(data, np.zeros(window_size - 1, np.uint8)), anchor_length
    )
    minimizers = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window_size - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    minimizers[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
        NO_WINDOW_SENTINEL
    )

    runs = run_offsets(minimizers)
    is_valid = minimizers[runs[:-1]] != NO_WINDOW_SENTINEL
    starts = runs[:-1][is_valid]
    window_counts = np.diff(runs)[is_valid]
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    anchors = (minimizers[starts] & POSITION_MASK).view(np.int64)
    lengths = window_counts + window_size - 1
    return Fragments(
        text_ids,
        starts - offsets[text_ids],
        lengths,
        anchors - starts,
        hashes[anchors].view(np.int64),
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by prefix doubling, combining two shorter substring hashes per step."""
    prefix_length = min(length, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - prefix_length + 1]
        & LOW_BYTE_MASKS[prefix_length]
    )
    steps = _doubling_steps(prefix_length, length)
    for step, multiplier in zip(steps, mix64(np.arange(len(steps))) | np.uint64(1)):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return hashes


def _doubling_steps(current_length: int, target_length: int) -> list[int]:
    steps = []
    while current_length < target_length:
        steps.append(min(current_length, target_length - current_length))
        current_length += steps[-1]
    return steps
