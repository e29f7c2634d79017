"""Test encoding, decoding and sequence packing against the ``tokenizers`` library."""

import json
import math
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ringfence.functions.constants import create_local_dataframe
from ringfence.llm.arrays import mix64
from ringfence.llm.bpe import (
    TOKEN_ID,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from ringfence.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from ringfence.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from tests.llm.corpus import documents, prose, with_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0  　​﻿\x00",
    *("<|endoftext|>", "<|startoftext|>", "<|endof", "text|>", "<|ENDOFTEXT|>", "</w>"),
    *(
        "'s",
        "'LL",
        "'",
        "the",
        "Σ",
        "İ",
        "é",
        "̸",
        "ᄀ",
        "ᅡ",
        "12",
        "½",
        "!?",
        "😀",
        "中",
    ),
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def file(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codecs(file):
    return BytePairCodec(file), Tokenizer.from_file(file)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_as_library(codecs, texts):
    codec, tokenizer = codecs
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert codec.decode(ids, offsets).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_on_arbitrary_text(codecs, texts):
    assert_same_as_library(codecs, texts)


def test_character_classes_match_reference_in_first_two_unicode_planes(codecs):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_same_as_library(
        codecs, ["a".join(characters[i : i + 8]) for i in range(0, len(characters), 8)]
    )


def test_bpe_merges_match_reference_on_long_words(codecs):
    long_word = prose(1, 3_000).replace(" ", "").replace(".", "").replace("\n", "")
    prefixes = [long_word[:size] for size in (127, 128, 129, 20_000)]
    assert_same_as_library(codecs, [*prefixes, "a" * 1_001, "=" * 777, " " * 300])


def test_document_encode_decode_round_trip(spark, file, codecs):
    rows = with_edge_case_rows([prose(2, 50), prose(3, 20_000, "bb")])
    tokenizer = codecs[1]
    encoded_df = encode_documents(documents(spark, rows, ["n_tokens", "decoded"]), file)
    result = decode_documents(encoded_df, file).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        ids = reference_token_ids(tokenizer, row.text)
        assert (np.frombuffer(row.token_ids, TOKEN_ID).tolist(), row.n_tokens) == (
            ids,
            len(ids),
        )
        assert row.decoded == (
            row.text or ""
            if tokenizer.decoder
            else tokenizer.decode(ids, skip_special_tokens=False)
        )
    assert encode_documents(documents(spark, []), file).isEmpty()


def test_decode_matches_reference_on_unknown_ids_and_truncated_characters(codecs):
    codec, tokenizer = codecs
    ids = [127, 999_999, 64, 172, 253]
    assert codec.decode(np.array(ids, TOKEN_ID), np.array([0, 0, 5])).to_pylist() == [
        "",
        tokenizer.decode(ids),
    ]


def test_rejects_unsupported_normalizer(tmp_path, file):
    config = json.loads(Path(file).read_text()) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        BytePairCodec(str(tmp_path / "other.json"))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def reference_hilbert_key(ids):
    def hash64(value):
        return int(mix64(np.array([value]))[0])

    counts = Counter(hash64(token) % 512 for token in ids)
    weights = {
        feature: round(math.sqrt(count / len(ids)) * 2**20) / 2**20
        for feature, count in counts.items()
    }
    point = (
        sum(
            weight if hash64(4 * i + axis) >> 63 else -weight
            for i, weight in weights.items()
        )
        for axis in range(4)
    )
    return hilbert_keys(
        np.array([[int(32_767 / (1 + math.exp(-1.7 * x))) for x in point]]), 15
    )[0]


def test_packing_emits_each_token_once_and_groups_similar_documents(spark):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    languages = ["aa", "bb", "cc"] * 20
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = with_edge_case_rows(
        [prose(seed, 60 + seed, language) for seed, language in enumerate(languages)]
    )
    docs_df = documents(spark, rows, ["row", "offset", "curve_key"])
    packed_df = pack_documents(docs_df, tokenizer_path, sequence_length=256)
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )

    token_stream = []
    reassembled_docs = defaultdict(list)
    for segment in segments:
        ids = np.frombuffer(segment.token_ids, TOKEN_ID).tolist()
        document = reassembled_docs[
            len(token_stream) - segment.start, segment.doc_id, segment.doc_tokens
        ]
        assert (segment.sequence_id, segment.offset) == divmod(len(token_stream), 256)
        assert (
            segment.start == len(document)
            and 0 < segment.length == len(ids) <= 256 - segment.offset
        )
        document += ids
        token_stream += ids
    expected = (
        (doc_id, (*reference_token_ids(tokenizer, text), 0)) for doc_id, text in rows
    )
    actual = Counter(
        (doc_id, size, tuple(ids))
        for (_, doc_id, size), ids in reassembled_docs.items()
    )
    assert actual == Counter((doc_id, len(ids), ids) for doc_id, ids in expected)

    order = [
        (segment.curve_key, -1 if segment.doc_id is None else segment.doc_id)
        for segment in segments
        if segment.start == 0
    ]
    assert order == sorted(
        (
            reference_hilbert_key(reference_token_ids(tokenizer, text)),
            -1 if doc_id is None else doc_id,
        )
        for doc_id, text in rows
    )
    ordered_languages = [
        languages[doc_id] for _, doc_id, _ in reassembled_docs if doc_id in range(2, 60)
    ]
    assert (
        sum(previous != current for previous, current in pairwise(ordered_languages))
        < 15
    )
    sequences = sorted(assemble_sequences(packed_df, 256).collect())
    assert (
        np.frombuffer(b"".join(row.token_ids for row in sequences), TOKEN_ID).tolist()[
            : len(token_stream)
        ]
        == token_stream
    )
    assert Counter(
        pack_documents(
            docs_df.repartition(5), tokenizer_path, sequence_length=256
        ).collect()
    ) == Counter(segments)
    assert (
        pack_documents(documents(spark, []), tokenizer_path).isEmpty()
        and assemble_sequences(packed_df.limit(0)).isEmpty()
    )


def test_short_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [(size, 0, size, 1, np.ones(size, TOKEN_ID).tobytes()) for size in (3, 4)]
    segments_df = create_local_dataframe(
        spark,
        rows,
        "sequence_id long, offset long, length long, doc_id long, token_ids binary",
    )
    sequences = sorted(
        assemble_sequences(segments_df, sequence_length=8, pad_id=9).collect()
    )
    actual = [np.frombuffer(row.token_ids, TOKEN_ID).tolist() for row in sequences]
    assert actual == [[1, 1, 1, 9, 9, 9, 9, 9], [1, 1, 1, 1]]
