"""A Bloom filter as a table, which sheds the rows that cannot match a set of keys before they are shuffled.

The filter is split into blocks of eight 64-bit words, and a key sets one bit in each word of one block (Putze et al.
2007). Building it is then one aggregation and asking it one broadcast join, both in generated code. Its size has a
fixed limit, whatever the number and length of the keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import DataType

from ringfence.scratch import materialize

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
MAX_BLOCKS = 1 << 20
# With 16 bits per key about one stranger in a thousand passes, with 4 about one in three.
BITS_PER_KEY, MIN_BITS_PER_KEY = 16, 4

_WORDS = [f"_word_{word}" for word in range(BLOCK_WORDS)]
_MASKS = [
    f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))"
    for word in range(BLOCK_WORDS)
]


@dataclass(frozen=True)
class BloomFilter:
    """The ``blocks`` that hold any key, out of ``n_blocks``. There are none if the keys would fill the filter."""

    blocks: DataFrame | None
    n_blocks: int
    key_type: DataType

    @classmethod
    def of(cls, table: DataFrame, key: str, n_keys: int) -> BloomFilter:
        """The filter of the column ``key``, which has at most ``n_keys`` different values."""
        n_blocks = min(math.ceil(n_keys * BITS_PER_KEY / BLOCK_BITS), MAX_BLOCKS)
        key_type = table.schema[key].dataType
        empty = cls(None, max(n_blocks, 1), key_type)
        if n_blocks * BLOCK_BITS < n_keys * MIN_BITS_PER_KEY:
            return empty
        words = (
            expr(f"bit_or({mask}) AS {word}") for word, mask in zip(_WORDS, _MASKS)
        )
        return replace(
            empty, blocks=empty._addressed(table, key).groupBy("_block").agg(*words)
        )

    def computed(self) -> BloomFilter:
        """This filter built now, for use by several jobs or batches."""
        return (
            self
            if self.blocks is None
            else replace(self, blocks=materialize(self.blocks))
        )

    def sift(self, rows: DataFrame, key: str) -> DataFrame:
        """All ``rows`` whose ``key`` is in the set and a few others, without a shuffle. Equal keys fare alike."""
        if self.blocks is None:
            return rows
        all_set = " AND ".join(
            f"{word} & {mask} != 0" for word, mask in zip(_WORDS, _MASKS)
        )
        blocks = broadcast(self.blocks.toDF("_filled", *_WORDS))
        met = self._addressed(rows, key).join(blocks, col("_block") == col("_filled"))
        return met.filter(all_set).drop("_block", "_bits", "_filled", *_WORDS)

    def _addressed(self, rows: DataFrame, key: str) -> DataFrame:
        hashed = xxhash64(col(key).try_cast(self.key_type))
        return rows.withColumns(
            {"_block": pmod(hashed, lit(self.n_blocks)), "_bits": xxhash64(hashed)}
        )
