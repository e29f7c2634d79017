"""Tests for near-duplicate clustering against exact all-pairs Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from ringfence.llm import minhash
from ringfence.llm.minhash import drop_near_duplicates, find_near_duplicates
from ringfence.llm.signatures import (
    SimilaritySettings,
    build_shingle_sets,
    compute_signatures,
)
from tests.llm.corpus import (
    find_connected_components,
    documents,
    prose,
    min_non_null_id,
    force_key_salting,
    with_edge_case_rows,
    words,
)


def shingles(text):
    tokens = words(text)
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def edited(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.random()}"
    return " ".join(tokens)


NUMBERED_WORDS = [f"w{number}" for number in range(600)]
ROWS = with_edge_case_rows(
    [
        prose(1, 100),
        # Edited copies without their original; many pairs are just above or below the similarity threshold.
        *(edited(prose(2, 200), seed, 1 + seed % 4) for seed in range(50)),
        # A transitive chain whose first and last documents share no shingles.
        *(" ".join(NUMBERED_WORDS[start : start + 104]) for start in range(0, 200, 8)),
        # A set of 100 shingles, plus subsets with exactly 85 and 84 of them.
        *(
            " ".join(NUMBERED_WORDS[start:end])
            for start, end in ((400, 504), (400, 489), (416, 504))
        ),
        *(f"{prose(3, 90)} {prose(100 + seed, 15)}" for seed in range(15)),
        # Pages that share a template, with increasing amounts of unique text; some have a near-duplicate.
        *(f"{prose(5, 250)} {prose(200 + seed, 10 + seed)}" for seed in range(60)),
        *(
            f"{prose(5, 250)} {prose(200 + seed, 10 + seed)} more"
            for seed in range(40, 60, 4)
        ),
        # Long documents that each count as several nodes: a chain, and one just below the threshold.
        *(
            edited(prose(6, 20_000), seed, n_edits)
            for seed, n_edits in enumerate((90, 200, 210, 420))
        ),
        *[prose(4, 40)] * 5,
        prose(4, 40).upper().replace(" ", "\t "),
    ]
)


def expected_rows(rows, threshold_percent):
    sets = [shingles(text) for _, text in rows]
    pairs = combinations([i for i, shingle_set in enumerate(sets) if shingle_set], 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    )
    for (doc_id, _), shingle_set, component in zip(
        rows, sets, find_connected_components(len(rows), edges)
    ):
        component_id = min_non_null_id(rows[member][0] for member in component)
        yield doc_id, len(shingle_set), component_id, doc_id == component_id


@pytest.mark.parametrize("block_nodes", [256, 7], ids=["plain", "crowded"])
def test_clusters_match_brute_force(spark, monkeypatch, block_nodes):
    if block_nodes < 256:
        force_key_salting(monkeypatch)
    docs = documents(spark, ROWS, ["kept", "node", "digest", "version"])
    result = find_near_duplicates(
        docs, SimilaritySettings(percent=85), block_nodes
    ).collect()
    assert Counter(map(tuple, result)) == Counter(expected_rows(ROWS, 85))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    result = drop_near_duplicates(documents(spark, ROWS, ["row", "doc"])).collect()
    expected = {
        (*row, "junk", "junk")
        for row, (*_, is_kept) in zip(ROWS, expected_rows(ROWS, 80))
        if is_kept
    }
    assert Counter(map(tuple, result)) == Counter(expected)


def test_empty_input_has_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_collision_mean_and_variance_match_independent_permutations():
    texts = [
        " ".join(f"p{pair}w{i}" for i in range(size))
        for pair in range(2_000)
        for size in (104, 89)
    ]
    signatures = compute_signatures(*build_shingle_sets(pa.array(texts), 5), 128)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.85, abs=0.4)
    assert collisions.var() == pytest.approx(128 * 0.85 * 0.15, rel=0.15)
    assert collisions.min() >= SimilaritySettings(percent=85).min_collisions


def test_rejects_settings_that_would_miss_similar_pairs():
    assert SimilaritySettings(percent=100).min_collisions == 128
    with pytest.raises(ValueError, match="too few coordinates"):
        SimilaritySettings(percent=50, coordinates=8)


def test_template_pages_are_pruned_before_tiled_comparison(spark, monkeypatch):
    def spy_links_in_tiles(tiles, *args, original=minhash._links_in_tiles):
        member_counts.append(tiles.count())
        return original(tiles, *args)

    member_counts = []
    template = " ".join(NUMBERED_WORDS[:250])
    pages = [
        " ".join([template, *(f"p{page}w{i}" for i in range(30 + page % 21))])
        for page in range(600)
    ]
    monkeypatch.setattr(minhash, "_links_in_tiles", spy_links_in_tiles)
    result = find_near_duplicates(
        documents(spark, enumerate(pages)), SimilaritySettings(percent=85)
    )
    assert (
        result.filter("kept").count() == len(pages)
        and sum(member_counts) < len(pages) / 5
    )
