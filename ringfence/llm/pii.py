"""PII detection and masking by bootstrapping from entities with a known format (Agichtein and Gravano 2000).

Email addresses, IP addresses, card numbers and phone numbers are the seeds, and long keys in quoted assignments are
additional training examples. Lexical patterns are built from the surrounding words (:mod:`ringfence.llm.contexts`).

1. Count every occurrence of each pattern in the corpus. Generic patterns such as ``of _``, which mostly match ordinary
   words, are uninformative and are dropped no matter how many seeds they match.
2. Build a bipartite graph of the remaining patterns and the identifier-like values they match, and propagate
   confidence until it converges. A pattern is scored from its values, and a value gets the decayed confidence of its
   best trusted pattern. A number that only resembles a card number is a negative example and is never flagged.

Texts are scanned twice but never shuffled. Graph edges are deduplicated, so duplicate texts add no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    array_size,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from ringfence.llm.classes import skew_safe_lookup_join
from ringfence.llm.contexts import hash_word_contexts, hash_patterns
from ringfence.llm.frames import (
    ROW_KEY,
    Columns,
    annotate,
    join_on_row_key,
    bind_once,
    map_batches,
    row_key_columns,
)
from ringfence.llm.mentions import (
    IDENTIFIER,
    MENTION_PREFILTER_PATTERN,
    ENTITY_KINDS,
    LOOKALIKE,
    SECRET,
    SEED_PATTERNS,
    find_mentions,
    without_mentions,
)
from ringfence.llm.texts import iter_text_blocks
from ringfence.operators.skew import (
    broadcast_or_salted_join,
    find_hot_keys,
    salted_join,
)
from ringfence.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_shuffles,
)

MENTIONS_SCHEMA = (
    "doc long, version long, kind string, start int, end int, value string, patterns array<string>, "
    "masked_bytes struct<start: int, end: int>"
)
MAX_CONFIDENCE = 100
HASH_FILTER_SIZE = 1 << 22
COUNTING_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for trusting patterns and propagating their confidence.

    A pattern is trusted if identifier-like values make up at least ``min_specificity`` of its occurrences, it matches
    at least ``min_support`` known values, and its mean confidence reaches ``min_confidence``. The mean counts unknown
    values as 0 and adds one to the denominator for smoothing. A value gets ``decay`` times the confidence of its best
    trusted pattern, so confidence decreases with each hop.

    Confidences are floored to whole percents and never decrease, so they converge. ``rounds`` caps the iterations.
    """

    rounds: int | None = None
    min_specificity: float = 0.5
    min_support: int = 3
    min_confidence: float = 0.6
    decay: float = 0.95


def detect_pii(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start and then kind.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``confidence``. Seeds keep their own
    kinds, have confidence 1 and may overlap. A discovered value has kind ``identifier`` and is flagged wherever it
    occurs, except that a bare number is only flagged between the same words.

    Null or empty texts have no spans, and long texts are not truncated. IDs may be null or duplicated, and duplicate
    rows get the same spans. An existing ``spans`` column is overwritten. Empty input returns an empty result.
    """
    mentions = extract_mentions(docs)
    values, _ = score_graph(
        mentions, select_specific_patterns(docs, mentions, settings), settings
    )
    detected = skew_safe_lookup_join(
        mentions.filter(col("kind") != LOOKALIKE), values, "value", "version"
    )
    detected = detected.replace(SECRET, IDENTIFIER, "kind")
    rank = array_position(lit(list(ENTITY_KINDS)), col("kind")).alias("rank")
    span = struct("start", rank, "kind", "end", "confidence", "masked_bytes")
    sorted_spans = transform(
        sort_array(collect_set(span)), lambda x: x.dropFields("rank")
    )
    spans = materialize_and_clean_shuffles(
        detected.groupBy(*ROW_KEY).agg(sorted_spans.alias("spans"))
    )
    return join_on_row_key(docs, spans, usually_few=True).withColumn(
        "spans", coalesce("spans", array())
    )


def mask_text(text: Column, spans: Column) -> Column:
    """Replace each of the ``spans`` in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans use the first span's kind. Null text stays null, and text with null or empty spans is unchanged.
    """

    def replace_spans(data: Column, masks: Column) -> Column:
        starts = array_prepend(masks["masked_bytes"]["end"], 0)
        ends = array_append(masks["masked_bytes"]["start"], length(data))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        tags = transform(
            masks["kind"], lambda kind: concat(lit("["), upper(kind), lit("]"))
        )
        return array_join(
            zip_with(gaps, tags, lambda gap, tag: concat_ws("", gap, tag)), ""
        )

    spans_to_mask = F.filter(spans, lambda span: span["masked_bytes"].isNotNull())
    masked = bind_once(
        text.cast("binary"), lambda data: replace_spans(data, spans_to_mask)
    )
    return when(text.isNotNull() & (array_size(spans) > 0), masked).otherwise(text)


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract every seed entity and identifier-like token from ``docs``, along with its context patterns."""

    def extract_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block in iter_text_blocks(batch["text"]):
            rows = zip(*(column.to_pylist() for column in batch[block].columns))
            if mentions := [
                (*key, *mention)
                for *key, text in rows
                for mention in find_mentions(text)
            ]:
                yield list(map(list, zip(*mentions)))

    candidates = docs.filter(col("text").rlike(MENTION_PREFILTER_PATTERN))
    return materialize_and_clean_shuffles(
        map_batches(
            candidates.select(*row_key_columns(), "text"),
            extract_batch,
            MENTIONS_SCHEMA,
        )
    )


def select_specific_patterns(
    docs: DataFrame,
    mentions: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each ``pattern`` that has at least ``min_support`` distinct values and reaches ``min_specificity``.

    Specificity is the fraction of a pattern's occurrences in ``docs`` that are ``mentions``.
    """
    pairs = (
        mentions.select("value", explode("patterns").alias("pattern"))
        .groupBy("pattern", "value")
        .count()
    )
    pattern_stats = pairs.groupBy("pattern").agg(
        F.count("*").alias("n_values"), F.sum("count").alias("n_mentions")
    )
    candidates = pattern_stats.filter(col("n_values") >= settings.min_support)
    candidates = materialize(
        annotate(
            candidates, lambda block: [hash_patterns(block)], "hash long", "pattern"
        )
    )
    with_counts = candidates.join(
        _count_plain_occurrences(docs, candidates), "hash", "left"
    )
    occurrences = col("n_mentions") + zeroifnull("n_plain")
    return with_counts.filter(
        col("n_mentions") >= settings.min_specificity * occurrences
    ).select("pattern")


def score_graph(
    mentions: DataFrame,
    patterns: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return the seed and discovered values, and the trusted subset of ``patterns``, each with its ``confidence``."""
    if settings.rounds is not None and settings.rounds < 1:
        raise ValueError("rounds must be at least 1")
    kind = col("kind")
    pattern = explode("patterns").alias("pattern")
    max_score = lit(MAX_CONFIDENCE).cast("long")
    # "trust" is the score a value propagates to its patterns. Secrets start trusted but are only flagged if discovered.
    examples = mentions.filter(kind.isin(*SEED_PATTERNS, SECRET))
    seeds = examples.select(
        "value",
        max_score.alias("trust"),
        when(kind != SECRET, max_score).alias("found"),
    )
    edges = mentions.select("value", (kind == LOOKALIKE).alias("negative"), pattern)
    edges = materialize_and_clean_shuffles(
        broadcast_or_salted_join(
            edges, patterns, "pattern", "semi", ["value"], distinct=True
        )
    )
    hot_keys = find_hot_keys(edges, "value", "pattern")

    def aggregate_max_scores(scores: DataFrame) -> tuple[DataFrame, list]:
        best_scores = scores.groupBy("value").agg(
            F.max("trust").alias("trust"), F.max("found").alias("found")
        )
        return materialize_with_metrics(best_scores, F.sum("trust"))

    values, total_trust = aggregate_max_scores(seeds)
    for iteration in count(1):
        mean = call_function("div", F.sum("trust"), F.count("*") + 1).alias("percent")
        by_pattern = salted_join(
            edges, values, "value", "left", hot_keys, ["pattern"]
        ).groupBy("pattern")
        trusted = by_pattern.agg(F.count("trust").alias("support"), mean).filter(
            (col("support") >= settings.min_support)
            & (col("percent") / MAX_CONFIDENCE >= settings.min_confidence)
        )
        decayed = call_function(
            "div", col("percent") * round(MAX_CONFIDENCE * settings.decay), max_score
        )
        updates = salted_join(
            edges.filter(~col("negative")),
            trusted,
            "pattern",
            "inner",
            hot_keys,
            ["value"],
        )
        prev_trust, (values, total_trust) = total_trust, aggregate_max_scores(
            values.union(updates.select("value", decayed, decayed))
        )
        if total_trust == prev_trust or iteration == settings.rounds:
            break
    return (
        values.select(
            "value", (col("found") / MAX_CONFIDENCE).alias("confidence")
        ).dropna(),
        trusted.select(
            "pattern", (col("percent") / MAX_CONFIDENCE).alias("confidence")
        ),
    )


def _count_plain_occurrences(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count how often each candidate pattern matches an ordinary word, as ``n_plain`` per ``hash``.

    Tasks drop most other patterns with a fixed-size hash filter, so the result may include a few false positives.
    """
    hash_filter = np.zeros(HASH_FILTER_SIZE, bool)
    hash_filter[
        candidates.select(pmod("hash", lit(HASH_FILTER_SIZE)))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    ] = True

    def count_plain(batch: pa.RecordBatch) -> Iterator[Columns]:
        matched_hashes = []
        for texts in (
            batch["text"][block]
            for block in iter_text_blocks(batch["text"], COUNTING_BLOCK_BYTES)
        ):
            may_have_mentions = pc.match_substring_regex(
                texts, MENTION_PREFILTER_PATTERN
            )
            stripped = pa.array(
                map(without_mentions, texts.filter(may_have_mentions).to_pylist()),
                texts.type,
            )
            plain = pa.concat_arrays(
                [texts.filter(pc.invert(may_have_mentions)), stripped]
            )
            matched_hashes += (
                hashes[hash_filter[hashes & HASH_FILTER_SIZE - 1]]
                for hashes in hash_word_contexts(plain)
            )
        yield np.unique(np.concatenate(matched_hashes), return_counts=True)

    counts = map_batches(docs.select("text"), count_plain, "hash long, n_plain long")
    return counts.groupBy("hash").agg(F.sum("n_plain").alias("n_plain"))
