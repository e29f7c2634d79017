"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's token counts are feature-hashed into a vector and projected to a few dimensions. Its position on a
Hilbert curve through that space is its sort key. The documents are range-sorted by key and concatenated, and the token
stream is split every ``sequence_length`` tokens, so only the last sequence needs padding. The sort shuffles only keys
and lengths; the tokens are computed once and shuffled once. The layout is independent of the input partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from ringfence.llm.arrays import (
    to_binary_array,
    batch_segments,
    mix64,
    offsets_to_segment_ids,
)
from ringfence.llm.bpe import ENCODING_BLOCK_BYTES, TOKEN_ID, BytePairCodec
from ringfence.llm.frames import Columns, annotate
from ringfence.operators.ranking import running_total, with_sort_range
from ringfence.scratch import materialize_to_parquet

NUM_HASH_FEATURES = 512
PROJECTION_DIMENSIONS = 4
AXIS_BITS = 15
TOKENS_PER_BATCH = 1 << 18


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk with its ``token_ids`` and position.

    Each document is encoded as its tokens followed by ``end_id``, ``doc_tokens`` in total. A chunk holds ``length`` of
    them beginning at ``start``, and is placed at ``offset`` in sequence ``sequence_id``. Sequence ids are consecutive
    from 0.

    A null or empty text consists of only the end token, and a long text spans as many sequences as needed. Every row
    is packed, including duplicates and rows with a null id. Documents with the same ``curve_key`` are ordered by id.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input gives an empty result.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenized = materialize_to_parquet(
        _tokenize(docs, tokenizer_path, end_id), "tokens"
    )
    sort_keys = ["curve_key", "doc_id", "text_hash", "row"]
    with_ranges = with_sort_range(tokenized.select(*sort_keys, "doc_tokens"), sort_keys)
    end_offsets = running_total(
        with_ranges, [], sort_keys, col("doc_tokens"), "doc_end"
    ).select("row", "doc_end")
    return _split_at_sequence_boundaries(
        tokenized.join(end_offsets.hint("shuffle_hash"), "row"), sequence_length
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with its ``token_ids``, unpadded token count and chunk offsets.

    A short sequence is padded to ``sequence_length`` with ``pad_id``, unless its length is a power of two. Empty input
    gives an empty result.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(
        ids,
        sequence_length * TOKEN_ID.itemsize,
        lit(np.array(pad_id, TOKEN_ID).tobytes()),
    )
    return grouped.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("token_ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates below ``2 ** bits`` (Skilling 2004)."""
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    codec = BytePairCodec(tokenizer_path)

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = codec.encode(texts)
        keys = hilbert_keys(_project_to_grid(ids, offsets), AXIS_BITS)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        return [to_binary_array(ids, offsets), np.diff(offsets), keys]

    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    schema = "token_ids binary, doc_tokens long, curve_key long"
    encoded = annotate(texts, encode, schema, block_bytes=ENCODING_BLOCK_BYTES)
    return encoded.drop("text").withColumn("row", monotonically_increasing_id())


def _project_to_grid(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Project each document's unit vector of square-rooted hashed token counts onto an integer grid."""
    token_to_feature = (
        mix64(np.arange(int(ids.max(initial=0)) + 1)) % NUM_HASH_FEATURES
    ).astype(np.int64)
    projection = (
        mix64(np.arange(NUM_HASH_FEATURES * PROJECTION_DIMENSIONS)) >> 63
    ).reshape(NUM_HASH_FEATURES, PROJECTION_DIMENSIONS) * 2.0 - 1
    points = np.empty((len(offsets) - 1, PROJECTION_DIMENSIONS))
    for batch in batch_segments(
        offsets + NUM_HASH_FEATURES * np.arange(len(offsets)), TOKENS_PER_BATCH
    ):
        batch_offsets = offsets[batch.start : batch.stop + 1]
        flat_indices = (
            offsets_to_segment_ids(batch_offsets) * NUM_HASH_FEATURES
            + token_to_feature[ids[batch_offsets[0] : batch_offsets[-1]]]
        )
        counts = np.bincount(
            flat_indices, minlength=(len(batch_offsets) - 1) * NUM_HASH_FEATURES
        ).reshape(-1, NUM_HASH_FEATURES)
        vectors = np.sqrt(counts / np.maximum(np.diff(batch_offsets), 1)[:, None])
        # Round to fixed point so that the sums are exact and independent of summation order.
        points[batch] = np.rint(vectors * 2**20) @ projection / 2**20
    # The logistic function spreads the approximately normal coordinates over the grid.
    return ((2**AXIS_BITS - 1) / (1 + np.exp(-1.7 * points))).astype(np.int64)


def _split_at_sequence_boundaries(docs: DataFrame, sequence_length: int) -> DataFrame:
    """Split each document at sequence boundaries. ``doc_end`` is its end offset in the global token stream."""
    doc_start = col("doc_end") - col("doc_tokens")
    first_sequence, last_sequence = (
        call_function("div", position, lit(sequence_length))
        for position in (doc_start, col("doc_end") - 1)
    )
    sequence_start = col("sequence_id") * sequence_length
    global_start = greatest(doc_start, sequence_start)
    global_end = least("doc_end", sequence_start + sequence_length)
    start = global_start - doc_start
    length = global_end - global_start
    bytes_per_token = TOKEN_ID.itemsize
    return docs.withColumn(
        "sequence_id", explode(sequence(first_sequence, last_sequence))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        substring(
            "token_ids",
            (start * bytes_per_token + 1).cast("int"),
            (length * bytes_per_token).cast("int"),
        ).alias("token_ids"),
        "doc_tokens",
        "sequence_id",
        (global_start - sequence_start).alias("offset"),
        "curve_key",
    )
