"""Classify the windows in a collection of fragments as duplicate or unique using a suffix array.

Identical windows have the same anchor offset, so fragments can be encoded as eight-byte symbols aligned to the anchor
without missing a match. This reduces both the number of passes and the file size per pass by a factor of eight. The
suffix array groups windows whose full symbols match, and the remaining bytes at both ends are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from ringfence.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from ringfence.llm.collection_bwt import build_suffix_and_lcp_arrays
from ringfence.llm.task_files import private_folder
from ringfence.llm.texts import LOW_BYTE_MASKS, sliding_uint64

SYMBOL_BYTES = 8


def unique_windows(
    collections: Sequence[pa.RecordBatch], window_size: int, scratch_dir: str
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each collection, yield the row index, start and stop of every run of windows that are unique within it.

    Each row is a fragment with bytes ``data``, anchor offset ``anchor_at`` and occurrence count ``copies``.
    """
    symbol_size = min(SYMBOL_BYTES, (window_size + 1) // 2)
    with private_folder(scratch_dir) as (fs, task_dir):
        arrays = build_suffix_and_lcp_arrays(
            (_encode_symbols(fragments, symbol_size) for fragments in collections),
            fs,
            task_dir,
        )
        for fragments, (suffixes, lcp) in zip(collections, arrays, strict=True):
            yield _unique_runs(
                fragments,
                _duplicate_window_starts(
                    fragments, suffixes, lcp, window_size, symbol_size
                ),
                window_size,
            )


def _symbol_positions(
    fragments: pa.RecordBatch, symbol_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte position of each full symbol in the concatenated ``fragments``, and per-fragment offsets."""
    offsets = from_binary_array(fragments["data"])[1]
    prefix_lengths = fragments["anchor_at"].to_numpy() % symbol_size
    counts = (np.diff(offsets) - prefix_lengths) // symbol_size
    return np.repeat(
        offsets[:-1] + prefix_lengths, counts
    ) + symbol_size * concat_ranges(0, counts), lengths_to_offsets(counts)


def _encode_symbols(
    fragments: pa.RecordBatch, symbol_size: int
) -> tuple[np.ndarray, np.ndarray]:
    positions, offsets = _symbol_positions(fragments, symbol_size)
    symbols = (
        sliding_uint64(from_binary_array(fragments["data"])[0])[positions]
        & LOW_BYTE_MASKS[symbol_size]
    )
    return np.unique(symbols, return_inverse=True)[1], offsets


def _unique_runs(
    fragments: pa.RecordBatch, duplicate_starts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = from_binary_array(fragments["data"])
    is_unique = np.zeros(len(data), bool)
    is_unique[concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)] = True
    is_unique[duplicate_starts] = False
    is_unique &= np.repeat(fragments["copies"].to_numpy() == 1, np.diff(offsets))

    runs = run_offsets(is_unique)
    starts, stops = (bounds[is_unique[runs[:-1]]] for bounds in (runs[:-1], runs[1:]))
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return row_indices, starts - offsets[row_indices], stops - offsets[row_indices]


def _duplicate_window_starts(
    fragments: pa.RecordBatch,
    suffixes: np.ndarray,
    lcp: np.ndarray,
    window_size: int,
    symbol_size: int,
) -> np.ndarray:
    """Return the starting byte position of each duplicate window in the concatenated ``fragments``."""
    data, offsets = from_binary_array(fragments["data"])
    positions, symbol_offsets = _symbol_positions(fragments, symbol_size)
    symbol_at = sliding_uint64(data) & LOW_BYTE_MASKS[symbol_size]
    row_indices = offsets_to_segment_ids(symbol_offsets)

    # A window contains at least this many full symbols at any alignment. Suffixes that share them sort together.
    min_symbols = (window_size + 1) // symbol_size - 1
    group_ids = np.cumsum(lcp < min_symbols)
    is_candidate = np.bincount(group_ids)[group_ids] > 1
    suffixes = np.repeat(suffixes[is_candidate], symbol_size)
    group_ids = np.repeat(group_ids[is_candidate], symbol_size)

    prefix_lengths = np.arange(len(suffixes)) % symbol_size
    starts = positions[suffixes] - prefix_lengths
    in_bounds = (starts >= offsets[row_indices[suffixes]]) & (
        starts + window_size <= offsets[row_indices[suffixes] + 1]
    )
    starts, match_keys = (
        starts[in_bounds],
        (group_ids * symbol_size + prefix_lengths)[in_bounds],
    )
    # The bytes left to compare span less than one symbol before the shared symbols and less than two after them.
    boundary_symbols = [
        symbol_at[starts + offset]
        for offset in (
            0,
            max(0, window_size - 2 * symbol_size),
            window_size - symbol_size,
        )
    ]
    return starts[_find_duplicate_rows([match_keys, *boundary_symbols])]


def _find_duplicate_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Return the indices of rows that match another row on all ``columns``."""
    order = np.lexsort(columns)
    equals_previous = np.logical_and.reduce(
        [column[order[1:]] == column[order[:-1]] for column in columns]
    )
    return np.concatenate([order[1:][equals_previous], order[:-1][equals_previous]])
