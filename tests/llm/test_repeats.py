"""Test column-wise suffix arrays against a naive sort, and substring deduplication against brute-force counts."""

import os
import random
import re
from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringfence.llm import repeats
from ringfence.llm.anchors import split_into_fragments
from ringfence.llm.arrays import from_binary_array
from ringfence.llm.collection_bwt import build_suffix_and_lcp_arrays
from ringfence.llm.repeats import remove_repeated_substrings
from ringfence.llm.task_files import private_folder
from ringfence.llm.window_matches import unique_windows
from tests.llm.corpus import documents, prose, force_key_salting, with_edge_case_rows

CORPUS_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 97, 98, 255]), max_size=12).map(bytes),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def work_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("rounds"))


@settings(deadline=None)
@given(st.lists(CORPUS_STRATEGY, min_size=1, max_size=3))
def test_suffix_and_lcp_arrays_match_naive_sort(work_folder, collections):
    buffers = [from_binary_array(pa.array(strings)) for strings in collections]
    with private_folder(work_folder) as (filesystem, folder):
        arrays = list(build_suffix_and_lcp_arrays(buffers, filesystem, folder))
    for strings, (_, offsets), (suffix_array, lcp_array) in zip(
        collections, buffers, arrays, strict=True
    ):
        expected = sorted(
            (text[i:], offset + i)
            for text, offset in zip(strings, offsets)
            for i in range(len(text))
        )
        suffixes = [suffix for suffix, _ in expected]
        assert suffix_array.tolist() == [start for _, start in expected]
        assert lcp_array.tolist() == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
    assert not os.listdir(work_folder)


def test_all_collections_share_one_file_per_column(work_folder):
    with private_folder(work_folder) as (filesystem, folder):
        filesystem_spy = Mock(wraps=filesystem)
        collections = [from_binary_array(pa.array(["banana", "nab"]))] * 50
        assert (
            len(list(build_suffix_and_lcp_arrays(collections, filesystem_spy, folder)))
            == 50
        )
    assert filesystem_spy.open_output_stream.call_count == len("banana") + 1


@pytest.mark.parametrize("window", [*range(2, 42), 199, 200, 203])
def test_unique_windows_match_brute_force(work_folder, window):
    rng = random.Random(window)
    base = rng.randbytes(4 * window)
    edited = (base[:i] + b"!" + base[i + 1 :] for i in rng.sample(range(len(base)), 6))
    texts = [
        base,
        *(text[rng.randrange(window) :] for text in edited),
        b"ab" * window,
        b"",
    ]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )

    columns = split_into_fragments(
        *from_binary_array(pa.array(texts)), window, (window + 1) // 2
    )
    copies = Counter(
        (texts[i][start : start + length], anchor)
        for i, start, length, anchor, _ in zip(*columns)
    )
    data, anchors = zip(*copies)
    fragments = pa.record_batch(
        {
            "data": list(data),
            "anchor_at": list(anchors),
            "copies": list(copies.values()),
        }
    )
    (runs,) = (
        zip(*run_columns)
        for run_columns in unique_windows([fragments], window, work_folder)
    )
    actual = [
        data[row][i : i + window]
        for row, start, stop in runs
        for i in range(start, stop)
    ]
    assert sorted(actual) == sorted(
        content for content, count in counts.items() if count == 1
    )


def expected_rows(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + window] for data in texts for i in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        removed_spans = tuple(
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        )
        kept_chunks = [
            data[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        ]
        kept_text = "".join(chunk.decode(errors="ignore") for chunk in kept_chunks)
        yield doc_id, len(data), sum(duplicate_mask), len(
            removed_spans
        ), removed_spans, b"".join(kept_chunks), kept_text


@pytest.mark.parametrize(
    ("window", "collection_size"), [(200, 999), (50, 3)], ids=["plain", "crowded"]
)
def test_substring_deduplication_matches_brute_force(
    spark, monkeypatch, window, collection_size
):
    monkeypatch.setattr(repeats, "PIECE_BYTES", 1_000)
    if collection_size < 999:
        force_key_salting(monkeypatch)
    passage, long_text = prose(1, 60), prose(2, 4_000)
    full_window = prose(3, 60)[:window]
    partial_window = prose(4, 60)[: window - 1]
    rows = with_edge_case_rows(
        [
            prose(5, 80),
            *(
                f"{prose(10 + n, 5 * n)} {passage} {prose(30 + n, 30, 'cc')}"
                for n in range(9)
            ),
            *(
                f"{delimiter}{text}{delimiter}"
                for text in (full_window, partial_window)
                for delimiter in "<>"
            ),
            *(
                f"{prefix}{prose(6, 60, 'cc')}{suffix}"
                for prefix, suffix in ("é€", "ĩ₭")
            ),
            long_text + long_text[500:1_700],
            "ab" * (window // 2 + 1),
            prose(7, 50)[: window // 2],
            prose(7, 50)[window // 2 : window],
            prose(7, 50)[:window],
        ]
    )
    docs_df = documents(
        spark, rows, ["doc", "version", "data", "origin", "n_spans", "removed_spans"]
    )
    result = remove_repeated_substrings(docs_df, window, collection_size).collect()
    assert {(row.doc, row.version, row.data) for row in result} == {("junk",) * 3}
    actual = (
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            row.n_spans,
            tuple(row.removed_spans),
            row.kept_bytes,
            row.kept_text,
        )
        for row in result
    )
    assert Counter(actual) == Counter(expected_rows(rows, window))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
