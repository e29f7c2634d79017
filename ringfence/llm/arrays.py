"""NumPy idioms for hashes and ragged arrays, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_columns(table: np.ndarray) -> np.ndarray:
    """One hash for each column of a ``table`` of 64-bit integers."""
    total = np.zeros(table.shape[1], np.uint64)
    for row, multiplier in zip(table, mix64(np.arange(len(table))) | np.uint64(1)):
        total += row.view(np.uint64) * multiplier
    return mix64(total)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The positions of ``hashes`` in ascending order. Sorting with the position in the low bits beats ``argsort``."""
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    nearly = (
        np.sort(hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)) & low_bits
    ).view(np.int64)
    return nearly.take(np.argsort(hashes.take(nearly), kind="stable"))


def deduplicate_columns(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns of ``table`` that differ in their hash, and for each of its columns the number of its equal."""
    hashes = hash_columns(table)
    order = argsort_hashes(hashes)
    runs = run_offsets(hashes.take(order))
    codes = np.empty_like(order)
    codes[order] = offsets_to_segment_ids(runs)
    return table.take(order[runs[:-1]], axis=1), codes


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of consecutive segments starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the segment that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours in ``values``."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sum of each segment along the last axis, which the segments must cover; 0 for an empty one."""
    filled = offsets[:-1] < offsets[1:]
    sums = np.zeros((*values.shape[:-1], len(filled)), dtype or values.dtype)
    sums[..., filled] = np.add.reduceat(
        values, offsets[:-1][filled], axis=-1, dtype=sums.dtype
    )
    return sums


def sum_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct hash in ascending order, one position that holds it and the sum of its ``counts``."""
    order = argsort_hashes(hashes)
    lasts = run_offsets(hashes.take(order))[1:] - 1
    return order[lasts], np.diff(
        counts.take(order, axis=-1).cumsum(axis=-1).take(lasts, axis=-1), prepend=0
    )


def group_indices_by_value(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct one of some small non-negative ``numbers``, with the positions that hold it."""
    numbers = numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
    order = np.argsort(numbers, kind="stable")
    runs = run_offsets(numbers[order]).tolist()
    for start, end in zip(runs, runs[1:]):
        yield int(numbers[order[start]]), order[start:end]


def batch_segments(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of segments with at most ``limit`` elements together; a larger segment stands alone."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each segment of ``values`` as an Arrow array."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a string or binary array, as :func:`binary_array` takes them. Null is empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Each segment of ``values`` as an Arrow list."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
