"""Group the words in a corpus under their more frequent spellings.

1. Count the words and assign letters to groups of roughly equal total frequency.
2. Range-partition the trie of letter-group count vectors (:mod:`ringfence.llm.count_trie`). Each word is replicated to
   the partitions its search can reach and verified against the words in the reachable leaves.
3. Represent each hot leaf, such as a huge set of anagrams, by a single word that is only used to find adjacent leaves.
   Its words are matched by a join on single-wildcard keys, which avoids comparing any word with an entire hot leaf.
4. Link each word to its most frequent neighbour, if that is frequent enough, and follow the links to the root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    percentile_approx,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from ringfence.llm.arrays import concat_ranges
from ringfence.llm.count_trie import (
    LEVELS,
    EncodedWords,
    build_count_vectors,
    find_one_edit_pairs,
    find_reachable_leaves,
    find_reachable_partitions,
)
from ringfence.llm.frames import Columns, annotate, map_batches, map_groups
from ringfence.operators.skew import broadcast_or_salted_join, shuffle_partitions
from ringfence.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_shuffles,
)

LATIN_LETTERS = "A-Za-zÀ-ÿ"
LETTER_SLOTS = 1 << 12
MAX_PARTITIONS = 1 << 16

_PARTITIONED_WORDS_SCHEMA = (
    "word string, vector long, leaf long, crowded boolean, part long"
)


@dataclass(frozen=True)
class TrieSizes:
    """The hot-leaf threshold and target partition size, both in words. Neither affects the result."""

    leaf_words: int = 256
    part_words: int = 20_000


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)
    token = col("run")
    # lower() is much faster than translate() and equivalent for ASCII.
    lowercased = when(octet_length(token) == length(token), lower(token))
    word = lowercased.otherwise(translate(token, ascii_uppercase, ascii_lowercase))
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    sizes: TrieSizes = TrieSizes(),
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    ``n_near`` is the number of such words at Levenshtein distance 1, measured in code points. The most frequent one,
    with ties broken by code-point order, becomes the word's ``form`` if its count ``form_n`` is at least ``dominance``
    times ``n``; otherwise both are null. ``root`` is the end of the ``form`` chain, or the word itself if it has none.

    Null words and other columns are ignored, long words are never truncated, and empty input produces an empty
    result.
    """
    if dominance < 2 or min_length < 1:
        raise ValueError(
            "dominance must be at least 2, so that forms cannot run in a circle, and min_length positive"
        )
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    vocabulary = materialize_and_clean_shuffles(
        word_counts.filter((col("n") >= min_count) & (length("word") >= min_length))
    )

    pairs = find_one_edit_words(vocabulary, sizes)
    directions = [
        struct(col(src).alias("word"), col(dst).alias("near"))
        for src, dst in ("ab", "ba")
    ]
    edges = pairs.select(inline(array(*directions))).join(
        vocabulary.toDF("near", "near_n").hint("shuffle_hash"), "near"
    )
    most_frequent = F.min(struct(-col("near_n"), "near", "near_n")).alias("best")
    neighbour_stats = edges.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent
    )
    form = when(col("best.near_n") >= dominance * col("n"), col("best"))
    words = vocabulary.join(
        neighbour_stats.hint("shuffle_hash"), "word", "left"
    ).select(
        "word",
        form["near"].alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        form["near_n"].alias("form_n"),
    )
    return _propagate_roots(materialize_and_clean_shuffles(words)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_one_edit_words(
    vocabulary: DataFrame, sizes: TrieSizes = TrieSizes()
) -> DataFrame:
    """Return each pair ``a``, ``b`` at edit distance 1 exactly once, given distinct, non-empty values of ``word``."""
    letter_groups = _assign_letter_groups(vocabulary)

    def compute_vectors(block: pa.Array) -> Columns:
        return [build_count_vectors(EncodedWords.of(block), letter_groups)]

    words = annotate(
        vocabulary.select("word"), compute_vectors, "vector long", source="word"
    )
    words = materialize(words.withColumn("leaf", xxhash64("vector", length("word"))))
    leaves = words.groupBy("leaf").agg(
        count("*").alias("size"), F.min(xxhash64("word")).alias("delegate")
    )
    hot_leaves, (n_hot_leaves,) = materialize_with_metrics(
        leaves.filter(col("size") > sizes.leaf_words).drop("size"), count("*")
    )
    words = broadcast_or_salted_join(words, hot_leaves, "leaf", "left", ["word"])
    words = words.withColumn("crowded", isnotnull("delegate"))

    entries = words.filter(
        ~col("crowded") | (xxhash64("word") == col("delegate"))
    ).drop("delegate")
    matches = materialize_and_clean_shuffles(_search(entries, sizes.part_words))
    pairs = matches.filter(isnull("leaf")).select("a", "b")
    if n_hot_leaves == 0:
        return pairs
    candidates = broadcast_or_salted_join(
        words, matches.select("leaf").dropna().distinct(), "leaf", "semi", ["word"]
    )
    return pairs.union(
        _near_pairs_for_hot_words(materialize(candidates.select("word", "crowded")))
    )


def _assign_letter_groups(vocabulary: DataFrame) -> np.ndarray:
    """Greedily assign each code point modulo ``LETTER_SLOTS`` to the least-loaded group, most frequent first."""

    def count_letters(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield np.unique(
            EncodedWords.of(batch["word"]).letters % LETTER_SLOTS, return_counts=True
        )

    counts = (
        map_batches(vocabulary.select("word"), count_letters, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n"))
    )
    letter_groups = np.zeros(LETTER_SLOTS, np.int64)
    group_totals = np.zeros(LEVELS, np.int64)
    for slot, n in sorted(counts.collect(), key=lambda row: (-row[1], row[0])):
        letter_groups[slot] = group_totals.argmin()
        group_totals[letter_groups[slot]] += n
    return letter_groups


def _search(entries: DataFrame, words_per_partition: int) -> DataFrame:
    """Find the pairs ``a``, ``b`` outside hot leaves, plus each ``leaf`` that is hot or adjacent to a hot leaf."""
    boundaries = _cuts(entries, words_per_partition)

    def route_to_partitions(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch = batch.sort_by("vector")
        row_indices, partition_ids = find_reachable_partitions(
            batch["vector"].to_numpy(), boundaries
        )
        yield [*batch.take(row_indices).columns, partition_ids]

    def find_local_indices(batch: pa.RecordBatch, partition_id: int) -> np.ndarray:
        return np.flatnonzero(
            np.searchsorted(boundaries, batch["vector"].to_numpy(), "right")
            == partition_id
        )

    def search_partition(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch, partition_id = batch.sort_by("vector"), batch["part"][0].as_py()
        is_hot = batch["crowded"].to_numpy(zero_copy_only=False)
        non_hot = batch.filter(~is_hot)
        if len(local_indices := find_local_indices(non_hot, partition_id)):
            for left, right in find_one_edit_pairs(
                EncodedWords.of(non_hot["word"]),
                non_hot["vector"].to_numpy(),
                local_indices,
            ):
                yield [
                    non_hot["word"].take(left),
                    non_hot["word"].take(right),
                    pa.nulls(len(left)),
                ]
        if is_hot.any() and len(
            local_indices := find_local_indices(batch, partition_id)
        ):
            leaves = _find_hot_leaf_pairs(batch, local_indices)
            yield [pa.nulls(len(leaves)), pa.nulls(len(leaves)), leaves]

    routed = map_batches(
        entries.select("word", "vector", "leaf", "crowded"),
        route_to_partitions,
        _PARTITIONED_WORDS_SCHEMA,
    )
    return map_groups(
        routed, ["part"], search_partition, "a string, b string, leaf long"
    )


def _cuts(entries: DataFrame, words_per_partition: int) -> np.ndarray:
    """Compute boundaries for up to ``MAX_PARTITIONS`` roughly equal partitions. They do not affect the pairs found."""
    n_partitions = min(
        max(
            math.ceil(entries.count() / words_per_partition),
            shuffle_partitions(entries.sparkSession),
        ),
        MAX_PARTITIONS,
    )
    quantiles = lit(np.arange(1, n_partitions + 1) / n_partitions)
    (boundaries,) = entries.agg(
        percentile_approx("vector", quantiles, 10 * n_partitions)
    ).first()
    return np.unique(np.array((boundaries or [])[:-1], np.int64))


def _find_hot_leaf_pairs(
    batch: pa.RecordBatch, local_indices: np.ndarray
) -> np.ndarray:
    """Pair the leaves in ``batch`` with reachable local leaves and return the distinct ids where either side is hot."""
    vectors = batch["vector"].to_numpy()
    leaves = batch["leaf"].to_numpy()
    is_hot = batch["crowded"].to_numpy(zero_copy_only=False)
    lengths = EncodedWords.of(batch["word"]).lengths
    query_indices = np.sort(np.unique(leaves, return_index=True)[1])
    local_indices = np.intersect1d(local_indices, query_indices)
    matched_leaves = []
    for positions, starts, sizes, length_diff in find_reachable_leaves(
        vectors[query_indices], vectors[local_indices]
    ):
        left = np.repeat(query_indices[positions], sizes)
        right = local_indices[concat_ranges(starts, sizes)]
        is_match = (is_hot[left] | is_hot[right]) & (
            lengths[left] - length_diff == lengths[right]
        )
        matched_leaves += [leaves[left[is_match]], leaves[right[is_match]]]
    return np.unique(np.concatenate(matched_leaves))


def _near_pairs_for_hot_words(words: DataFrame) -> DataFrame:
    """Find the pairs of ``words`` at edit distance 1 where at least one is in a hot leaf (``crowded``).

    Two words match if replacing a letter of one with a wildcard gives the same join key as replacing a letter of the
    other, or inserting a wildcard into it. The number of words per key is at most the alphabet size plus one.
    """
    word, position = col("word"), col("at")

    def build_wildcard_keys(width: int) -> DataFrame:
        exploded = words.withColumn(
            "at", explode(sequence(lit(0), length(word) - width))
        )
        remainder = concat(F.left(word, position), substr(word, position + width + 1))
        return exploded.select(
            xxhash64(position, remainder).alias("key"), "word", "crowded"
        )

    substitution_keys = build_wildcard_keys(1)
    all_keys = substitution_keys.union(build_wildcard_keys(0)).toDF(
        "key", "other", "other_crowded"
    )
    candidates = substitution_keys.join(all_keys.hint("merge"), "key").filter(
        col("crowded") | col("other_crowded")
    )
    matches = candidates.filter(
        (word != col("other")) & (levenshtein(word, "other", 1) == 1)
    )
    return matches.select(
        least(word, "other").alias("a"), greatest(word, "other").alias("b")
    ).distinct()


def _propagate_roots(words: DataFrame) -> DataFrame:
    """Add ``root`` by propagating it breadth-first from each form to its variants.

    Fan-out is small regardless of subtree size, and counts decrease geometrically, so there are few levels.
    """
    levels = [words.filter(isnull("form")).withColumn("root", col("word"))]
    n_unresolved = words.filter(isnotnull("form")).count()
    while n_unresolved:
        forms = (
            levels[-1]
            .filter(col("n_near") > 0)
            .select(col("word").alias("form"), "root")
        )
        variants, (n_variants,) = materialize_with_metrics(
            words.join(forms.hint("shuffle_hash"), "form"), count("*")
        )
        levels.append(variants)
        n_unresolved -= n_variants
    return reduce(DataFrame.unionByName, levels)
