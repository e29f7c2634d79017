"""Exact substring deduplication with suffix arrays (Lee et al. 2022).

A suffix array of the whole corpus is too large for one task, so the corpus is partitioned without losing any match:

1. Split texts into fragments by anchor (:mod:`ringfence.llm.anchors`). Only the anchors are shuffled at first;
   a fragment with a unique anchor cannot contain a repeat.
2. Deduplicate and count the fragments, so a passage shared by a third of the corpus collapses to a few rows.
3. Batch complete anchor groups into collections and build a suffix array and a longest common prefix (LCP) array for
   each (:mod:`ringfence.llm.window_matches`). Adjacent suffixes that share a full window are the repeats.
4. Recurse with a longer anchor on any group whose distinct fragments exceed half a collection. This splits each
   fragment into a few, most of which are resolved. At the last level the anchor is a full window and has one fragment.

Hashes are only used for partitioning. Repeats are always verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from ringfence.llm.anchors import split_into_fragments
from ringfence.llm.arrays import from_binary_array, batch_segments, run_offsets
from ringfence.llm.frames import (
    ROW_KEY,
    Columns,
    join_on_row_key,
    bind_once,
    find_floods,
    collapse_hot_keys,
    map_batches,
    map_groups,
    row_key_columns,
)
from ringfence.llm.texts import iter_text_blocks
from ringfence.llm.window_matches import unique_windows
from ringfence.operators.skew import (
    CountedLookup,
    HotKeys,
    find_hot_keys,
    find_hot_keys_in_sample,
    probe,
    with_frequency,
)
from ringfence.scratch import new_scratch_path, materialize_and_clean_shuffles

PIECE = [*ROW_KEY, "origin"]
PIECE_BYTES = 1 << 16
COLLECTION_FRAGMENTS = 999
BYTES_PER_ROUND = 32 << 20
# Approximate number of fragments that a longer anchor splits each fragment of an oversized group into.
REFINEMENT = 5


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 200,
    collection_size: int = COLLECTION_FRAGMENTS,
    work_folder: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that also occurs at another position.

    The other occurrence may be in the same text and may overlap; matches never cross text boundaries. All occurrences
    are removed, including the first, and all are matched against the original input. These columns are added,
    overwriting any with the same names:

    * ``removed_spans``: the maximal removed ranges as ``start`` and ``end`` byte offsets, and their count ``n_spans``;
    * ``n_bytes``, ``n_removed`` and ``kept_bytes``, the concatenated remaining bytes;
    * ``kept_text``: the remaining text, without partial characters left at span boundaries.

    Null text is treated as empty, and text shorter than ``window`` is unchanged. IDs may be null or duplicated; a
    duplicate row counts as another occurrence. ``collection_size`` is the number of fragments per suffix array and does
    not affect the result. Tasks write their per-round files under ``work_folder``, by default in the shared checkpoint
    directory.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    finder = _RepeatFinder(
        window,
        collection_size,
        work_folder or new_scratch_path(docs.sparkSession, "suffix-arrays"),
    )
    hot_keys = find_floods(docs)
    marks = finder.marks(
        _split_into_chunks(docs, window, hot_keys), anchor_length=(window + 1) // 2
    )
    with_spans = join_on_row_key(
        docs,
        materialize_and_clean_shuffles(_merge_covered_spans(marks, window)),
        floods=hot_keys,
    )

    spans = coalesce("removed_spans", array())
    data = coalesce("text", lit("")).cast("binary")
    n_removed = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return with_spans.withColumns(
        {
            "removed_spans": spans,
            "n_spans": size(spans).cast("long"),
            "n_bytes": F.length(data).cast("long"),
            "n_removed": n_removed,
            "kept_bytes": bind_once(
                data, lambda bound: _remove_spans(bound, spans)
            ).cast("binary"),
            "kept_text": bind_once(
                data,
                lambda bound: _remove_spans(
                    bound, _align_to_char_boundaries(bound, spans)
                ),
            ),
        }
    )


def _split_into_chunks(docs: DataFrame, window: int, floods: HotKeys) -> DataFrame:
    """Split texts into chunks of bounded size that overlap so that each window lies in exactly one chunk."""
    texts = docs.select(
        *row_key_columns(), col("text").cast("binary").alias("data")
    ).filter(F.length("data") >= window)
    chunk_starts = explode(
        sequence(lit(0), F.length("data") - window, lit(PIECE_BYTES))
    )
    chunk = substring("data", col("origin") + 1, PIECE_BYTES + window - 1)
    copies = least("copies", lit(2)).cast("int").alias("copies")
    return (
        collapse_hot_keys(texts, floods)
        .withColumn("origin", chunk_starts)
        .select(*PIECE, copies, chunk.alias("data"))
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated windows in text chunks.

    Each chunk holds the ``data`` starting at byte offset ``origin`` of a text and represents ``copies`` occurrences.
    """

    window: int
    collection_size: int
    work_folder: str

    def marks(
        self, chunks: DataFrame, anchor_length: int, sift: bool = True
    ) -> DataFrame:
        """Return window ranges ``[first, stop)`` with a ``weight``. A window repeats if its total weight is positive.

        Fragments with a recurring anchor get +1, and their windows that turn out to be unique get -1. A unique window
        always lies in a single-copy fragment, so results never need to be joined back to the many copies of a frequent
        one. With ``sift=False`` every anchor is assumed to recur, as most do in chunks from an oversized anchor group.
        """
        candidates = materialize_and_clean_shuffles(
            self._suspects(chunks, anchor_length, sift)
        )
        fragments = materialize_and_clean_shuffles(
            _deduplicate_fragments(chunks, candidates)
        )
        exploded = candidates.select(*PIECE, inline("fragments"))
        marks = self._mark(exploded, col("origin") + col("start"), col("length"), 1)
        if anchor_length == self.window:
            return marks.union(self._judge(fragments))

        # The count uses map-side aggregation, so oversized groups are detected before their fragments are shuffled.
        group_sizes = fragments.groupBy("anchor").count()
        oversized_anchors = CountedLookup.of(
            group_sizes.filter(2 * col("count") > self.collection_size).select("anchor")
        )
        if oversized_anchors.n_rows == 0:
            return marks.union(self._judge(fragments))
        hot_keys = find_hot_keys(fragments, "anchor")
        marks = marks.union(
            materialize_and_clean_shuffles(
                self._judge(
                    oversized_anchors.join_to(
                        fragments, "anchor", "anti", hot_keys, PIECE
                    )
                )
            )
        )
        to_refine = materialize_and_clean_shuffles(
            oversized_anchors.join_to(
                fragments, "anchor", "semi", hot_keys, PIECE
            ).drop("anchor")
        )
        retractions = self._mark(
            to_refine.filter(col("copies") == 1), col("origin"), F.length("data"), -1
        )
        next_anchor_length = self.window - (self.window - anchor_length) // REFINEMENT
        return marks.union(retractions).union(
            self.marks(to_refine, next_anchor_length, sift=False)
        )

    def _mark(
        self, rows: DataFrame, first: Column, length: Column, weight: int
    ) -> DataFrame:
        stop = first + length - (self.window - 1)
        return rows.select(
            *ROW_KEY,
            first.alias("first"),
            stop.alias("stop"),
            lit(weight).alias("weight"),
        )

    def _suspects(self, chunks: DataFrame, anchor_length: int, sift: bool) -> DataFrame:
        """Return each chunk's candidate ``fragments``. With ``sift``, keep only those whose anchor is not unique."""

        def find_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
            keys = [batch[name].to_numpy() for name in (*PIECE, "copies")]
            for block in iter_text_blocks(batch["data"], PIECE_BYTES):
                chunk_idx, *fragments = split_into_fragments(
                    *from_binary_array(batch["data"][block]), self.window, anchor_length
                )
                yield [*(key[block][chunk_idx] for key in keys), *fragments]

        schema = "doc long, version long, origin int, copies int, start int, length int, anchor_at int, anchor long"
        anchors = map_batches(chunks, find_anchors, schema)
        if sift:
            hot_keys = find_hot_keys_in_sample(
                map_batches(probe(chunks), find_anchors, schema), "anchor"
            )
            with_counts = with_frequency(anchors, "anchor", hot_keys, [*PIECE, "start"])
            anchors = with_counts.filter((col("frequency") > 1) | (col("copies") > 1))
        fragment = struct("start", "length", "anchor_at", "anchor")
        return anchors.groupBy(*PIECE).agg(collect_set(fragment).alias("fragments"))

    def _judge(self, fragments: DataFrame) -> DataFrame:
        """Return marks with weight -1 for the windows that occur exactly once."""

        def mark_unique_windows(rows: pa.RecordBatch) -> Iterator[Columns]:
            anchor_offsets = run_offsets(rows["anchor"].to_numpy())
            batches = batch_segments(anchor_offsets, self.collection_size)
            collections = [
                rows[anchor_offsets[batch.start] : anchor_offsets[batch.stop]]
                for batch in batches
            ]
            unique_ranges = unique_windows(collections, self.window, self.work_folder)
            for collection, (fragment_idx, first, stop) in zip(
                collections, unique_ranges, strict=True
            ):
                doc, version, origin = (
                    collection[name].to_numpy()[fragment_idx] for name in PIECE
                )
                yield [
                    doc,
                    version,
                    origin + first,
                    origin + stop,
                    np.full(len(doc), -1),
                ]

        # A fragment is shorter than two windows.
        rows_per_round = max(BYTES_PER_ROUND // (2 * self.window), 1)
        schema = "doc long, version long, first int, stop int, weight int"
        return map_groups(
            fragments, ["anchor"], mark_unique_windows, schema, rows=rows_per_round
        )


def _deduplicate_fragments(chunks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the bytes of each distinct candidate fragment, with one of its locations and ``copies`` capped at 2."""

    def extract_fragment(data: Column, fragment: Column) -> Column:
        content = substring(data, fragment["start"] + 1, fragment["length"])
        return fragment.withField("data", content).withField(
            "origin", col("origin") + fragment["start"]
        )

    contents = bind_once(
        col("data"),
        lambda data: transform(
            "fragments", lambda fragment: extract_fragment(data, fragment)
        ),
    )
    fragments = chunks.join(candidates.hint("shuffle_hash"), PIECE).select(
        *ROW_KEY, "copies", inline(contents)
    )
    return fragments.groupBy("anchor", "anchor_at", "data").agg(
        *(F.first(name).alias(name) for name in PIECE),
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
    )


def _merge_covered_spans(marks: DataFrame, window: int) -> DataFrame:
    """Return each text's ``removed_spans``: maximal byte ranges covered by windows with a positive total weight."""
    endpoints = array(
        struct(col("first").alias("start"), col("weight").alias("change")),
        struct(col("stop").alias("start"), (-col("weight")).alias("change")),
    )
    deltas = (
        marks.select(*ROW_KEY, inline(endpoints))
        .groupBy(*ROW_KEY, "start")
        .agg(F.sum("change").alias("change"))
    )
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start")
    covered = (
        deltas.filter(col("change") != 0)
        .withColumns(
            {
                "total": F.sum("change").over(window_spec),
                "end": lead("start").over(window_spec) + (window - 1),
            }
        )
        .filter(col("total") > 0)
        .withColumn(
            "span",
            count_if(col("start") > lag("end").over(window_spec)).over(window_spec),
        )
    )
    spans = covered.groupBy(*ROW_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed_spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans`` as a string."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Widen ``spans`` so that they start and end on UTF-8 character boundaries."""

    def to_boundary(position: Column, step: int) -> Column:
        is_continuation = [
            substring(data, position + step * i + 1, 1).between(b"\x80", b"\xbf")
            for i in range(3)
        ]
        return position + step * when(~is_continuation[0], 0).when(
            ~is_continuation[1], 1
        ).when(~is_continuation[2], 2).otherwise(3)

    return transform(
        spans,
        lambda span: struct(
            to_boundary(span["start"], -1).alias("start"),
            to_boundary(span["end"], 1).alias("end"),
        ),
    )
