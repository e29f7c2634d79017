"""Test spelling variant grouping against a brute-force search of single edits. All misspellings are synthetic."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, sequence

from ringfence.functions.constants import create_local_dataframe
from ringfence.llm.count_trie import (
    LEVELS,
    EncodedWords,
    build_count_vectors,
    find_one_edit_pairs,
    find_reachable_leaves,
    find_reachable_partitions,
)
from ringfence.llm.spelling import TrieSizes, group_spelling_variants, extract_words
from tests.llm.corpus import documents, force_key_salting

GROUP_OF = np.arange(LEVELS)


def find_edit_neighbours(words):
    """Map each word to the set of input words at edit distance 1."""
    words, alphabet, neighbours = set(words), set("".join(words)), {}
    for word in words:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = (
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        )
        neighbours[word] = words.intersection(edits) - {word}
    return neighbours


def expected_rows(counts, min_length=6, min_count=5, min_count_ratio=5):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word or "") >= min_length and n >= min_count
    }
    neighbours = find_edit_neighbours(counts)
    parents = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = (
            best if best and counts[best] >= min_count_ratio * counts[word] else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    rows = (
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    )
    return sorted(rows)


def vectorize_words(words):
    return build_count_vectors(EncodedWords.of(pa.array(words)), GROUP_OF)


def collect_spelling_groups(spark, counts, **options):
    counts_df = create_local_dataframe(
        spark, counts.items(), "word string, n int"
    ).coalesce(3)
    occurrences_df = counts_df.withColumn("form", explode(sequence(lit(1), "n")))
    return sorted(
        map(tuple, group_spelling_variants(occurrences_df, **options).collect())
    )


# Exercise count vector collisions: "a" and "p" share a group, and counts overflow at 16.
@settings(deadline=None, max_examples=300)
@given(
    st.sets(
        st.lists(st.sampled_from([*"abpé😀", "a" * 15]), min_size=1, max_size=4).map(
            "".join
        ),
        min_size=1,
    )
)
def test_trie_finds_each_one_edit_pair_once(words):
    words = sorted(words)
    vectors = vectorize_words(words)
    pairs = find_one_edit_pairs(
        EncodedWords.of(pa.array(words)), vectors, np.argsort(vectors)
    )
    actual = [
        tuple(sorted((words[a], words[b])))
        for left, right in pairs
        for a, b in zip(left, right)
    ]
    assert sorted(actual) == sorted(
        (a, b)
        for a, neighbours in find_edit_neighbours(words).items()
        for b in neighbours
        if a < b
    )


def test_search_prunes_leaves_and_stays_within_routed_partitions():
    rng = random.Random(0)
    trie = np.sort(
        vectorize_words(
            [
                "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9))
                for _ in range(20_000)
            ]
        )
    )
    partition_bounds = trie[::200]
    routes = set(zip(*find_reachable_partitions(trie, partition_bounds)))
    num_comparisons = 0
    for rows, starts, sizes, _ in find_reachable_leaves(trie, trie):
        assert routes.issuperset(
            zip(rows, np.searchsorted(partition_bounds, trie[starts], "right"))
        )
        num_comparisons += sizes.sum()
    assert num_comparisons < 10 * len(trie) and len(routes) < 15 * len(trie)


@pytest.mark.parametrize(
    "sizes",
    [TrieSizes(), TrieSizes(leaf_words=3, part_words=40)],
    ids=["plain", "crowded"],
)
def test_spelling_groups_match_brute_force(spark, monkeypatch, sizes):
    if sizes != TrieSizes():
        force_key_salting(monkeypatch)
    rng = random.Random(1)
    words = {
        "".join(rng.choices("abcÉÿ", [5, 5, 3, 1, 1], k=rng.randint(5, 8)))
        for _ in range(1_500)
    }
    words |= set(map("".join, permutations("abcÉÿz"))) | {
        "z" * 600,
        "z" * 601,
        "z" * 300 + "a" + "z" * 299,
    }
    counts = {
        word: rng.choice([1, 4, 5, 5, 5, 24, 25, 25, 125, 625])
        for word in sorted(words)
    } | {None: 9, "": 9}
    assert collect_spelling_groups(spark, counts, sizes=sizes) == expected_rows(counts)


def test_variants_resolve_to_root_and_ties_break_lexicographically(spark):
    counts = {
        "spelling": 125,
        "speling": 25,
        "spelin": 5,
        "spelinx": 6,
        "abcdeÿ": 25,
        "abcdez": 25,
        "abcdef": 5,
    }
    assert collect_spelling_groups(spark, counts) == [
        ("abcdef", "abcdez", "abcdez", 5, 2, 25),
        ("abcdez", None, "abcdez", 25, 2, None),
        ("abcdeÿ", None, "abcdeÿ", 25, 2, None),
        ("spelin", "speling", "spelling", 5, 2, 25),
        ("speling", "spelling", "spelling", 25, 3, 125),
        ("spelinx", None, "spelinx", 6, 2, None),
        ("spelling", None, "spelling", 125, 1, None),
    ]


def test_extract_words_matches_maximal_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE d'Été-3×Ab ĀBCD"),
        (1, "ÉCOLE"),
        (2, None),
        (3, ""),
        (None, "X" * 100_000),
    ]
    actual = extract_words(
        documents(spark, rows, ["word", "run"]), min_length=3
    ).collect()
    expected = [
        (1, "École"),
        (1, "Été"),
        (1, "×ab"),
        (1, "bcd"),
        (1, "École"),
        (None, "x" * 100_000),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_spelling_variants(extract_words(documents(spark, []))).isEmpty()
