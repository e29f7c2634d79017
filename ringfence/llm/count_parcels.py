"""Shuffle count tables as compressed binary blocks to avoid Spark's per-row overhead.

A table is an integer matrix with one column per record. It is partitioned in two stages: first by volume (a group of
shards), then by shard within the reduce task. Up to tens of GB of text, both stages have a low fan-out and blocks stay
large. Beyond that, the number of volumes grows with the input, and each task's blocks shrink accordingly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ringfence.llm.arrays import group_indices_by_value
from ringfence.llm.frames import Columns, map_groups

Shards = Iterable[tuple[int, np.ndarray]]
SHUFFLE_BLOCKS_SCHEMA = "volume long, parcel binary"
RECORDS_PER_SPLIT = 1 << 18


@dataclass(frozen=True)
class ShardPartitioner:
    """Partitioner for tables with ``height`` rows. ``shards_of(table)`` returns the shard id of each column."""

    height: int
    shards_of: Callable[[np.ndarray], np.ndarray]
    shards_per_volume: int

    def address(self, table: np.ndarray) -> tuple[list[int], list[bytes]]:
        """Partition ``table`` by volume and return columns matching ``SHUFFLE_BLOCKS_SCHEMA``."""
        return pack_shuffle_blocks(
            table, self.shards_of(table) // self.shards_per_volume
        )


def deliver(
    blocks_df: DataFrame,
    partitioner: ShardPartitioner,
    volumes: range,
    reduce_fn: Callable[[int, Shards], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle blocks by volume and apply ``reduce_fn`` to each volume's shards in order, including empty volumes."""

    def reduce_volume(batch: pa.RecordBatch) -> Iterable[Columns]:
        # Keep the volume compressed and fully decompress only one shard at a time.
        blocks_by_shard = defaultdict(list)
        for table in unpack_shuffle_blocks(
            batch["parcel"].drop_null().to_pylist(),
            partitioner.height,
            RECORDS_PER_SPLIT,
        ):
            for shard, block in zip(
                *pack_shuffle_blocks(table, partitioner.shards_of(table))
            ):
                blocks_by_shard[shard].append(block)
        shards = (
            (
                shard,
                *unpack_shuffle_blocks(blocks_by_shard.pop(shard), partitioner.height),
            )
            for shard in sorted(blocks_by_shard)
        )
        return reduce_fn(batch["volume"][0].as_py(), shards)

    placeholders_df = blocks_df.sparkSession.range(
        volumes.start, volumes.stop, numPartitions=1
    ).select("id", lit(None))
    return map_groups(
        blocks_df.union(placeholders_df), ["volume"], reduce_volume, schema
    )


def pack_shuffle_blocks(
    table: np.ndarray, partition_ids: np.ndarray
) -> tuple[list[int], list[bytes]]:
    """Split the columns of ``table`` by ``partition_ids``; return the distinct ids and a compressed block for each."""
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = {
        partition_id: _compress_table(table.take(indices, axis=1), compressor)
        for partition_id, indices in group_indices_by_value(partition_ids)
    }
    return list(blocks), list(blocks.values())


def unpack_shuffle_blocks(
    blocks: Iterable[bytes], height: int, batch_size: float = np.inf
) -> Iterator[np.ndarray]:
    """Decompress ``blocks`` into tables of roughly ``batch_size`` records, or into a single table by default."""
    decompressor = zstandard.ZstdDecompressor()
    empty = np.empty((height, 0), np.int64)
    tables, n_records = [empty], 0
    for block in blocks:
        if n_records >= batch_size:
            yield np.hstack(tables)
            tables, n_records = [empty], 0
        tables.append(_decompress_table(block, height, decompressor))
        n_records += tables[-1].shape[1]
    yield np.hstack(tables)


def _compress_table(table: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each byte plane of each row separately, since the high bytes of ids and counts are mostly zero."""
    widths = [
        max(1, (int(row_max).bit_length() + 7) // 8)
        for row_max in table.view(np.uint64).max(axis=1)
    ]
    stream = compressor.compressobj(sum(widths) * table.shape[1])
    chunks = [bytes(widths)]
    for row, width in zip(table, widths):
        for byte in range(width):
            plane = row.view(np.uint8)[byte::8].copy()
            chunks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, stream.flush()])


def _decompress_table(
    block: bytes, height: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    widths = block[:height]
    planes = np.frombuffer(decompressor.decompress(block[height:]), np.uint8).reshape(
        sum(widths), -1
    )
    table = np.zeros((height, planes.shape[1]), "<i8")
    plane_targets = (
        (row, byte) for row, width in zip(table, widths) for byte in range(width)
    )
    for plane, (row, byte) in zip(planes, plane_targets):
        row.view(np.uint8)[byte::8] = plane
    return table
