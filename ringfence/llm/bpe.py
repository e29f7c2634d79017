"""Byte-pair encoding and decoding of documents, matching the output of the ``tokenizers`` library.

Each batch of texts is split into chunks at whitespace. Each distinct chunk is normalised, pre-tokenized and merged
once (see :mod:`ringfence.llm.merges`), and its token ids are reused for every occurrence. No shuffle is needed. Ids are
stored as one binary value per document, as little-endian unsigned 32-bit integers, the format that training jobs read.
"""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ringfence.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    lengths_to_offsets,
)
from ringfence.llm.frames import Columns, annotate
from ringfence.llm.merges import MergeTable

TOKEN_ID = np.dtype("<u4")
ENCODING_BLOCK_BYTES = 6 << 20
# Built-in regex of the ByteLevel pre-tokenizer, applied when ``use_regex`` is set.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split regex for tokenizers that use an end-of-word suffix and drop whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Non-ASCII whitespace code points.
UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Normalizers that give the same result whether applied per chunk or to the whole text.
CHUNKWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, plus the round-tripped text as ``decoded`` if ``with_decoded``.

    Special tokens are not inserted, but any that appear literally in a text are mapped to their ids. No truncation or
    padding is applied. Null and empty texts produce no tokens. Rows are encoded independently, regardless of their ids,
    and existing columns with the output names are overwritten. ``tokenizer_path`` only needs to exist on the driver.
    """
    codec = BytePairCodec(tokenizer_path)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = codec.encode(texts)
        decoded = [codec.decode(ids, offsets)] if with_decoded else []
        return [to_binary_array(ids, offsets), np.diff(offsets), *decoded]

    schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )
    return annotate(docs, encode_batch, schema, block_bytes=ENCODING_BLOCK_BYTES)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column.

    Special tokens are kept, unknown ids are skipped, and null decodes to an empty string.
    """
    codec = BytePairCodec(tokenizer_path)
    return annotate(
        encoded_df,
        lambda ids: [codec.decode(*from_binary_array(ids, TOKEN_ID))],
        "decoded string",
        "token_ids",
    )


class BytePairCodec:
    """A byte-level BPE tokenizer loaded from a ``tokenizer.json`` file, with an optional end-of-word suffix."""

    def __init__(self, tokenizer_path: str) -> None:
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_tokenizer(config)
        model = config["model"]
        alphabet = _byte_alphabet()
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = model["vocab"] | self._special
        suffix = model["end_of_word_suffix"] or ""
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )

        hf_tokenizer = Tokenizer.from_file(tokenizer_path)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._word = regex.compile(_get_pretokenizer_pattern(config))
        self._byte_ids = np.array([vocab[char] for char in alphabet], TOKEN_ID)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], TOKEN_ID
        )
        self._merges = MergeTable(
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs], np.int64
            ).reshape(-1, 3)
        )

        self._restores_bytes = config["decoder"] is not None
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = self._restores_bytes and token not in self._special
            token_bytes[token_id] = (
                token.translate(char_to_byte).encode("latin-1")
                if is_byte_level
                else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat array, along with per-text offsets."""
        data, offsets = from_binary_array(texts)
        chunk_offsets = self._chunk_offsets(data, offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        encoded = self._encode_chunks(chunks.dictionary.cast(pa.string()))
        ids, chunk_token_offsets = from_binary_array(
            encoded.take(chunks.indices), TOKEN_ID
        )
        return ids, chunk_token_offsets[np.searchsorted(chunk_offsets, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids to text. If the tokenizer has no decoder, tokens are joined with spaces."""
        unknown_idx = np.flatnonzero(ids >= len(self._spellings))
        tokens = to_list_array(
            self._spellings.take(np.delete(ids, unknown_idx)),
            offsets - np.searchsorted(unknown_idx, offsets),
        )
        if not self._restores_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _chunk_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find boundaries no word can span: between texts, around special tokens and where ASCII whitespace starts."""
        is_space = (data == ord(" ")) | (
            data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        for space in UNICODE_SPACES:
            is_boundary[
                _filter_preceded_by(data, after_multibyte, chr(space).encode())
            ] = False
        for token in map(str.encode, self._special):
            ends = _filter_preceded_by(
                data, np.flatnonzero(data == token[-1]) + 1, token
            )
            ends = ends[
                offsets[np.searchsorted(offsets, ends) - 1] <= ends - len(token)
            ]
            is_boundary[ends] = is_boundary[ends - len(token)] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        strings = chunks.to_numpy(zero_copy_only=False)
        if self._normalizer is not None:
            strings = map(self._normalizer.normalize_str, strings)
        words, word_counts = [], []
        for chunk_words in map(self._split, strings):
            words += chunk_words
            word_counts.append(len(chunk_words))

        distinct_words = pa.array(words, pa.string()).dictionary_encode()
        data, offsets = from_binary_array(distinct_words.dictionary)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        merged = to_binary_array(*self._merges.merge(symbols, offsets))
        ids, word_token_offsets = from_binary_array(
            merged.take(distinct_words.indices), TOKEN_ID
        )

        encoded = to_binary_array(
            ids, word_token_offsets[lengths_to_offsets(word_counts)]
        )
        for token, token_id in self._special.items():
            encoded = pc.if_else(
                pc.equal(chunks, token), np.array(token_id, TOKEN_ID).tobytes(), encoded
            )
        return encoded

    def _split(self, chunk: str) -> list[str]:
        if chunk.lstrip().isprintable():
            return self._word.findall(chunk)
        # Fall back to ``tokenizers``: its Unicode tables determine whether a recently assigned character is a letter.
        return [
            chunk[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(chunk)
        ]


def _filter_preceded_by(
    data: np.ndarray, positions: np.ndarray, suffix: bytes
) -> np.ndarray:
    positions = positions[positions >= len(suffix)]
    for lookback, byte in enumerate(reversed(suffix), 1):
        positions = positions[data[positions - lookback] == byte]
    return positions


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, the rest to code points from U+0100 up."""
    placeholders = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _get_pretokenizer_pattern(config: dict) -> str | None:
    match _get_component_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


def _validate_tokenizer(config: dict) -> None:
    """Raise ``ValueError`` if the tokenizer uses settings that this codec cannot apply correctly."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = chain(
        (
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        (
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ),
    )
    checks = {
        "model": model["type"] == "BPE" and not any(unsupported_options),
        "added_tokens": not any(
            regex.search(r"\s", token["content"]) for token in added_tokens
        ),
        "normalizer": all(
            step in CHUNKWISE_NORMALIZERS
            for step in _get_component_steps(config["normalizer"], "normalizers")
        ),
        "pre_tokenizer": _get_pretokenizer_pattern(config)
        in (BYTE_LEVEL_PATTERN, WORD_END_PATTERN),
        "decoder": all(
            step["type"] == "ByteLevel"
            for step in _get_component_steps(config["decoder"], "decoders")
        ),
    }
    if unsupported := [
        component for component, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(f"unsupported tokenizer settings in: {', '.join(unsupported)}")
