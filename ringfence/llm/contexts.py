"""Extract and hash context patterns such as ``reach me at _``, for a single mention or a whole batch of plain text.

A word is a run of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. Equals signs and colons
count as separate words; other ASCII punctuation acts as a delimiter. Patterns never span lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ringfence.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    from_binary_array,
    mix64,
    concat_ranges,
)
from ringfence.llm.texts import split_words, window_hashes

SLOT = "_"
# Context window sizes, as (words before the slot, words after the slot).
CONTEXT_SHAPES = ((1, 0), (2, 0), (1, 1), (0, 2))
PATTERN_WORDS = 3

_MARKS = "=:"
_LETTERS = "A-Za-z0-9\x80-\U0010ffff"
_WORD = f"([{_LETTERS}]++|[{_MARKS}])"
_GAP = f"[^\n{_LETTERS}{_MARKS}]*+"
_LAST_WORDS = regex.compile(f"(?r)(?:{_WORD}{_GAP}){{0,2}}")
_FIRST_WORDS = regex.compile(f"(?:{_GAP}{_WORD}){{0,2}}")
_PUNCTUATION_TO_SPACE = np.array(
    [byte if regex.match(_WORD, chr(byte)) else ord(" ") for byte in range(256)],
    np.uint8,
)


def extract_context_patterns(left_text: str, right_text: str) -> list[str]:
    """Return the context patterns for the slot between ``left_text`` and ``right_text``."""
    left = _LAST_WORDS.match(left_text).captures(1)[::-1]
    right = _FIRST_WORDS.match(right_text).captures(1)
    return [
        " ".join([*left[len(left) - n_left :], SLOT, *right[:n_right]])
        .encode()
        .lower()
        .decode()
        for n_left, n_right in CONTEXT_SHAPES
        if n_left <= len(left) and n_right <= len(right)
    ]


def hash_patterns(patterns: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each pattern."""
    return window_hashes(split_words(patterns), PATTERN_WORDS)[0].view(np.int64)


def hash_word_contexts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each context shape, yield the hashes of the patterns around every word, matching :func:`hash_patterns`."""
    lines = pc.split_pattern(texts, "\n").flatten()
    for mark in _MARKS:
        lines = pc.replace_substring(lines, mark, f" {mark} ")
    data, offsets = from_binary_array(lines)
    words = split_words(to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets))
    word_counts = np.diff(words.offsets)
    slot_hash = split_words(pa.array([SLOT])).hashes
    n_before = concat_ranges(0, word_counts)
    n_after = np.repeat(word_counts, word_counts) - 1 - n_before
    for n_left, n_right in CONTEXT_SHAPES:
        hashes = np.zeros_like(words.hashes)
        for shift in range(-n_left, PATTERN_WORDS - n_left):
            hashes *= GOLDEN_GAMMA
            if shift <= n_right:
                hashes += np.roll(words.hashes, -shift) if shift else slot_hash
        yield mix64(hashes[(n_before >= n_left) & (n_after >= n_right)]).view(np.int64)
