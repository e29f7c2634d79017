"""Sorted hash arrays: read-only, memory-mapped lookup tables from 64-bit hashes to a few integers.

An array is sorted in shards that fit in a task's memory. Consecutive shards share one file, called a volume, so that
even a large array has a modest number of files to map and search.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from ringfence.llm.arrays import (
    deduplicate_columns,
    lengths_to_offsets,
    group_indices_by_value,
)
from ringfence.llm.task_files import memory_map, publishing

HASHES_PER_SLOT = 16
# Per-shard entry in a volume's footer index: slot bits, dictionary code width, and the byte offset of each section.
_INDEX_DTYPE = np.dtype(
    [
        (name, "<i8")
        for name in ("bits", "code_bytes", "directory", "stored", "codes", "values")
    ]
)
# A volume starts with an empty directory, so an all-zero index entry resolves to an empty shard.
_EMPTY_DIRECTORY = bytes(8)


class HashArray:
    """A lookup table stored under ``folder`` that maps each hash to ``width`` integers.

    A shard's directory maps the leading bits of a hash to a slot of at most about ``HASHES_PER_SLOT`` entries, so only
    the next ``stored_bytes`` bytes are stored as a fingerprint. With 4 bytes, the false positive rate is below one in
    250 million lookups; with 8, it is zero. Value columns are dictionary-encoded per shard.
    """

    def __init__(
        self, folder: str, shards_per_volume: int, width: int, stored_bytes: int = 4
    ) -> None:
        self._folder = folder
        self._shards_per_volume = shards_per_volume
        self._width = width
        self._stored = np.dtype(f"<u{stored_bytes}")
        self._mapped: dict[int, np.ndarray] = {}

    @contextmanager
    def writing(self, volume: int) -> Iterator[VolumeWriter]:
        """Yield a writer for the shards of ``volume``, and publish the file atomically on exit."""
        with publishing(f"{self._folder}/{volume}") as stream:
            stream.write(_EMPTY_DIRECTORY)
            index = np.zeros(self._shards_per_volume, _INDEX_DTYPE)
            yield VolumeWriter(stream, index, self._stored)
            stream.write(index.tobytes())

    def lookup(self, hashes: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Look up each hash in its given shard and return one column of values per hash, or zeros if it is absent."""
        values = np.zeros((self._width, len(hashes)), np.int64)
        for volume, positions in group_indices_by_value(
            shards // self._shards_per_volume
        ):
            if volume not in self._mapped:
                self._mapped[volume] = np.frombuffer(
                    memory_map(f"{self._folder}/{volume}"), np.uint8
                )
            local_shards = shards[positions] - volume * self._shards_per_volume
            found, found_values = self._search(
                self._mapped[volume], hashes[positions], local_shards
            )
            for row, found_row in zip(values, found_values):
                row[positions[found]] = found_row
        return values

    def _search(
        self, volume: np.ndarray, hashes: np.ndarray, shards: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search of each hash's slot; return the positions and values of the hashes found."""
        index = volume[-self._shards_per_volume * _INDEX_DTYPE.itemsize :].view(
            _INDEX_DTYPE
        )
        words = volume.view("<u4")
        fingerprints = volume.view(self._stored)
        slots, targets = _split(
            hashes, index["bits"][shards].view(np.uint64), self._stored
        )
        slots += (index["directory"] // words.itemsize)[shards]
        starts = words[slots].astype(np.int64)
        remaining = words[slots + 1] - starts

        candidates = np.flatnonzero(remaining)
        base_offsets = (index["stored"] // fingerprints.itemsize)[shards[candidates]]
        low = base_offsets + starts[candidates]
        remaining = remaining[candidates]
        targets = targets[candidates]
        for _ in range(int(remaining.max(initial=1) - 1).bit_length()):
            half = remaining >> 1
            remaining -= half
            low += half * (fingerprints[low + half] <= targets)
        found = fingerprints[low] == targets

        shards = shards[candidates[found]]
        entries = (low - base_offsets)[found]
        code_bytes = index["code_bytes"][shards]
        byte_offsets = index["codes"][shards] + entries * code_bytes
        codes = (words[byte_offsets >> 2] >> 8 * (byte_offsets & 3)) & (
            (1 << 8 * code_bytes) - 1
        )
        value_offsets = (index["values"] // 8)[shards] + codes * self._width
        return (
            candidates[found],
            volume.view("<i8")[value_offsets + np.arange(self._width)[:, None]],
        )


class VolumeWriter:
    """Appends shards to a volume. Shards that are never added stay empty."""

    def __init__(
        self, stream: pa.NativeFile, index: np.ndarray, fingerprint_dtype: np.dtype
    ) -> None:
        self._stream = stream
        self._index = index
        self._stored = fingerprint_dtype

    def add(self, shard: int, hashes: np.ndarray, values: np.ndarray) -> None:
        """Write a shard. ``hashes`` must be distinct and sorted ascending, with one column of ``values`` each."""
        slot_bits = (len(hashes) // HASHES_PER_SLOT).bit_length()
        slots, fingerprints = _split(hashes, np.uint64(slot_bits), self._stored)
        directory = lengths_to_offsets(
            np.bincount(slots, minlength=1 << slot_bits)
        ).astype("<u4")
        values, codes = deduplicate_columns(values)
        codes = codes.astype(np.min_scalar_type(values.shape[1]))
        sections = directory, fingerprints, codes, values.T.astype("<i8")
        self._index[shard % len(self._index)] = (
            slot_bits,
            codes.itemsize,
            *map(self._append, sections),
        )

    def _append(self, section: np.ndarray) -> int:
        start = self._stream.tell()
        self._stream.write(section.tobytes() + bytes(-section.nbytes % 8))
        return start


def _split(
    hashes: np.ndarray, slot_bits: np.ndarray, fingerprint_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into its slot (the leading ``slot_bits`` bits) and its fingerprint (the bits that follow)."""
    return (hashes >> 64 - slot_bits).view(np.int64), (
        hashes << slot_bits >> 64 - 8 * fingerprint_dtype.itemsize
    ).astype(fingerprint_dtype)
