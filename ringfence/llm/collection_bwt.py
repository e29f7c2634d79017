"""Column-wise construction of the suffix array and longest common prefix (LCP) array of a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Strings are scanned right to left. Round ``j``
inserts each string's suffix of length ``j`` into the Burrows-Wheeler transform (BWT) of all shorter suffixes and
updates the adjacent LCP values. Suffixes are never compared directly. Each round reads the previous round's file
sequentially and writes a new one; between rounds, one row index per string is kept in memory.

Multiple collections are processed together and share one file per round. This avoids many small files, while only one
small collection's arrays are in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from ringfence.llm.arrays import concat_ranges

TERMINATOR = 0


def build_suffix_and_lcp_arrays(
    collections: Iterable[tuple[np.ndarray, np.ndarray]],
    fs: FileSystem,
    scratch_dir: str,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array and LCP array of each collection's non-empty suffixes, spilling to ``scratch_dir``.

    A collection is a ``(data, offsets)`` pair in which string ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and symbols
    are non-negative integers. The suffix array holds start positions in ``data``, and the LCP array holds the prefix
    length shared with the previous suffix. Suffixes stop at the end of their string; ties are broken by string order.
    """

    def open_round_output(length: int) -> pa.NativeFile:
        return fs.open_output_stream(f"{scratch_dir}/round-{length}", compression=None)

    @contextmanager
    def consume_round_input(length: int) -> Iterator[pa.NativeFile]:
        with fs.open_input_stream(
            f"{scratch_dir}/round-{length}", compression=None
        ) as stream:
            yield stream
        fs.delete_file(f"{scratch_dir}/round-{length}")

    states = [_BwtBuildState(*collection) for collection in collections]
    max_length = max(state.longest for state in states)
    with open_round_output(0) as sink:
        for state in states:
            state.start(sink)
    for length in range(1, max_length + 1):
        with consume_round_input(length - 1) as source, open_round_output(
            length
        ) as sink:
            for state in states:
                state.extend(length, source, sink)
    with consume_round_input(max_length) as source:
        yield from (state.finish(source) for state in states)


class _BwtBuildState:
    """Build state for one collection: its symbol columns and the current BWT row of each active string.

    The partial BWT and LCP arrays are stored in the current round's file.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        self._count = len(offsets) - 1
        self.longest = int(self._lengths.max(initial=0))
        symbols = data.astype(np.min_scalar_type(int(data.max(initial=0)) + 1)) + 1
        self._strings = self._rows = np.arange(self._count)
        # Column j holds the symbol preceding each string's suffix of length j.
        self._columns = np.full(
            (self.longest + 1, self._count), TERMINATOR, symbols.dtype
        )
        self._columns[
            -concat_ranges(1 - self._lengths, self._lengths),
            np.repeat(self._strings, self._lengths),
        ] = symbols
        self._types = (symbols.dtype, np.min_scalar_type(self.longest))
        self._size = 0

    def start(self, sink: pa.NativeFile) -> None:
        self._write(sink, self._columns[0], np.zeros(self._count))

    def extend(self, length: int, source: pa.NativeFile, sink: pa.NativeFile) -> None:
        bwt, lcp = self._read(source)
        if length <= self.longest:
            is_active = self._lengths[self._strings] >= length
            string_ids = self._strings[is_active]
            rows = self._rows[is_active]
            bwt, lcp, self._rows, permutation = _insert_column(
                bwt, lcp, rows, self._columns[length, string_ids], self._count
            )
            self._strings = string_ids[permutation]
        self._write(sink, bwt, lcp)

    def finish(self, source: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
        bwt, lcp = self._read(source)
        return (
            _recover_suffix_array(bwt, self._offsets)[self._count :],
            lcp[self._count :],
        )

    def _write(self, sink: pa.NativeFile, bwt: np.ndarray, lcp: np.ndarray) -> None:
        self._size = len(bwt)
        for array, dtype in zip((bwt, lcp), self._types):
            sink.write(array.astype(dtype, copy=False))

    def _read(self, source: pa.NativeFile) -> list[np.ndarray]:
        return [
            np.frombuffer(source.read(self._size * dtype.itemsize), dtype)
            for dtype in self._types
        ]


def _insert_column(
    bwt: np.ndarray,
    lcp: np.ndarray,
    rows: np.ndarray,
    column: np.ndarray,
    n_strings: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffixes at the sorted ``rows`` one symbol to the left; ``column`` holds their new BWT symbols.

    Returns the updated BWT and LCP arrays, the sorted rows of the new suffixes, and their source indices in ``rows``.
    """
    # Suffixes with the same first symbol are ordered by their tails (everything after that symbol). A counting sort
    # of the BWT therefore gives the tail rows of all non-empty suffixes, old and new, in post-insertion order.
    tail_rows = np.argsort(bwt, kind="stable")[len(bwt) - np.count_nonzero(bwt) :]
    is_extended = np.zeros(len(bwt), bool)
    is_extended[rows] = True
    insert_ranks = np.flatnonzero(is_extended.take(tail_rows, mode="clip"))
    permutation = np.searchsorted(rows, tail_rows[insert_ranks])
    new_rows = n_strings + insert_ranks

    is_old = np.ones(len(bwt) + len(rows), bool)
    is_old[new_rows] = False
    new_bwt = np.empty(len(is_old), bwt.dtype)
    new_lcp = np.zeros(len(is_old), lcp.dtype)
    new_bwt[is_old], new_lcp[is_old] = bwt, lcp
    new_bwt[new_rows] = column[permutation]

    # Recompute the LCP of each inserted suffix and its successor. If a suffix has the same first symbol as its
    # predecessor, their LCP is 1 plus the LCP of their tails, which is a range minimum over the old LCP array.
    ranks_by_old_row = np.empty_like(insert_ranks)
    ranks_by_old_row[permutation] = insert_ranks
    affected_ranks = np.column_stack([ranks_by_old_row, ranks_by_old_row + 1]).ravel()
    affected_ranks = affected_ranks[
        (affected_ranks > 0) & (affected_ranks < len(tail_rows))
    ]
    prev_tails = tail_rows[affected_ranks - 1]
    curr_tails = tail_rows[affected_ranks]
    same_symbol = bwt[prev_tails] == bwt[curr_tails]
    new_lcp[n_strings + affected_ranks[same_symbol]] = 1 + _range_minima(
        lcp, prev_tails[same_symbol] + 1, curr_tails[same_symbol] + 1
    )
    return new_bwt, new_lcp, new_rows, permutation


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # The ranges are roughly ascending; reverse them so that ``reduceat`` does not also scan the gaps between them.
    bounds = np.column_stack([starts, ends])[::-1].ravel()
    return np.minimum.reduceat(np.append(values, values[:1]), bounds)[::2][::-1]


def _recover_suffix_array(bwt: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recover the suffix array from the final BWT by following the LF mapping from the end of each string."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    suffix_array = np.empty(len(bwt), np.int64)
    rows = np.arange(len(offsets) - 1)
    positions = offsets[1:]
    while len(rows):
        suffix_array[rows] = positions
        is_active = bwt[rows] != TERMINATOR
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
    return suffix_array
