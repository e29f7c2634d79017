"""Tokenization and hashing for blocks of texts stored as flat byte arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringfence.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    batch_segments,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

BLOCK_BYTES = 1 << 20
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Word hashes and lengths for a block of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``block_bytes`` bytes per slice, to keep a task's working arrays small."""
    return batch_segments(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), block_bytes
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position of ``data`` as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace, lowercase A-Z, and hash each word to 64 bits."""
    data, offsets = from_binary_array(texts)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    is_upper = data - np.uint8(ord("A")) < 26
    lowercased = data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))
    return TokenizedTexts(
        _hash_spans(lowercased, starts, lengths),
        lengths,
        np.searchsorted(starts, offsets),
    )


def window_hashes(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and per-text offsets of all ``width``-word windows. A shorter, non-empty text is one window."""
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that its windows cannot include words from the next one.
    starts = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width - 1, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(hashes[concat_ranges(starts[:-1], window_counts)]), lengths_to_offsets(
        window_counts
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    chunks = sliding_uint64(data)
    hashes = mix64(
        chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    extra_chunks = (
        chunks[starts[span_ids] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(extra_chunks ^ mix64(chunk_offsets)), lengths_to_offsets(n_extra_chunks)
    )
    return mix64(hashes)
