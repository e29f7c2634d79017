"""Parallel reader for multiline CSV files, whose quoted fields contain line breaks.

Spark's built-in reader assigns such a file to a single task, because a task starting mid-file cannot know whether it
is inside quotes. This module evaluates every split for both start states at once:

1. Each task tracks quote parity across its lines and notes where each line's record would start.
2. A window over each file's splits, one row per split, propagates the actual quote state from one split to the next.
3. Most lines turn out to be complete records. Only the rest are shuffled, to be reassembled into multiline records.

Quotes count only where they can open or close a field. A line with a stray quote ends its record, which is then
rejected as malformed, so one error does not invert the quote state for the rest of the file.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    coalesce,
    col,
    collect_list,
    count_if,
    format_string,
    lag,
    left,
    length,
    lit,
    max_by,
    nullif,
    sort_array,
    struct,
    when,
)

from ringfence.operators.skew import broadcast_or_salted_join
from ringfence.scratch import materialize, materialize_to_parquet

MAX_RECORD_BYTES = 64 << 20

# Match lines that end inside quotes, having started outside (_OPENS) or inside (_STAYS_OPEN).
_QUOTED = '(?:[^"]|"")*'
_UP_TO_AN_OPENING = f'(?:(?:"{_QUOTED}"|[^,"]*),)*"'
_OPENS = rf"\A{_UP_TO_AN_OPENING}{_QUOTED}\z"
_STAYS_OPEN = rf'\A(?:{_QUOTED}",{_UP_TO_AN_OPENING})?{_QUOTED}\z'

_IN_EARLIER_SPLIT = -1
_TRACED = (
    "file_path string, line_text string, block_start long, place long, "
    "first_0 long, open_0 boolean, first_1 long, open_1 boolean"
)


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Return the ``file_path``, ``line_text`` and position (``place``) of each record. A file's first record is at 0.

    ``lines_df`` must come directly from a scan that splits on line feeds only, with ``file_path``, ``line_text`` and
    the ``block_start`` of each line's split. A record's trailing carriage return is dropped. A record that spans
    whole splits of more than ``MAX_RECORD_BYTES`` fails the job, since it indicates an unclosed quote.
    """
    # Spark may split the files differently on a second scan, so scan them only once.
    tracked_df = lines_df.select("file_path", "line_text", "block_start").mapInArrow(
        _track_quote_state, _TRACED
    )
    tracked_df = materialize_to_parquet(tracked_df, "csv-lines")
    split_key = struct("file_path", "block_start").alias("split")
    states_df = _resolve_split_start_states(tracked_df).select(
        split_key, "starts_inside", "begun_at"
    )
    resolved_df = broadcast_or_salted_join(
        tracked_df.withColumn("split", split_key),
        states_df,
        "split",
        "inner",
        ["place"],
    )

    record_start = coalesce(
        nullif(_select_by_quote_state("first"), lit(_IN_EARLIER_SPLIT)), "begun_at"
    )
    is_single_line = (record_start == col("place")) & ~_select_by_quote_state("open")
    sorted_lines = sort_array(collect_list(struct("place", "line_text")))["line_text"]
    multiline_df = (
        resolved_df.filter(~is_single_line)
        .groupBy("file_path", record_start.alias("first"))
        .agg(array_join(sorted_lines, "\n"))
    )
    records_df = (
        resolved_df.filter(is_single_line)
        .select("file_path", "place", "line_text")
        .union(materialize(multiline_df))
    )
    text = col("line_text")
    trimmed = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return records_df.withColumn("line_text", trimmed)


def _track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's position (``place``), its record's start (``first``), and whether it leaves a quote ``open``.

    The last two are computed for both start states of the split: outside quotes (0) and inside quotes (1).
    """
    split_key = None
    for lines in (chunk for batch in batches for chunk in _slice_by_split(batch)):
        if split_key != (
            split_key := (
                lines["file_path"][0].as_py(),
                lines["block_start"][0].as_py(),
            )
        ):
            # A split of n bytes has at most n + 1 lines, so these positions stay below the next split's.
            next_position = 2 * split_key[1]
            was_open = np.array([[False], [True]])
            prev_start = _IN_EARLIER_SPLIT
        content = lines["line_text"].cast(pa.large_binary())
        opens, stays_open = (
            np.asarray(pc.match_substring_regex(content, regex))
            for regex in (_OPENS, _STAYS_OPEN)
        )
        # A line that opens a field from outside closes one from inside. A line matching neither resets to outside.
        toggles = np.cumsum(opens)
        resets = ~opens & ~stays_open
        toggles -= np.maximum.accumulate(toggles * resets)
        is_open = (toggles + (was_open & ~np.logical_or.accumulate(resets))) % 2 == 1

        positions = next_position + np.arange(len(lines))
        is_continuation = np.hstack([was_open, is_open[:, :-1]])
        starts = np.maximum.accumulate(
            np.where(is_continuation, prev_start, positions), axis=1
        )
        state_columns = {
            "place": positions,
            "first_0": starts[0],
            "open_0": is_open[0],
            "first_1": starts[1],
            "open_1": is_open[1],
        }
        yield pa.record_batch(
            dict(zip(lines.column_names, lines.columns)) | state_columns
        )
        next_position = positions[-1] + 1
        was_open = is_open[:, -1:]
        prev_start = starts[:, -1:]


def _slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    run_ends = (
        pc.run_end_encode(batch[name]).run_ends.to_pylist()
        for name in ("file_path", "block_start")
    )
    return (batch[start:end] for start, end in pairwise(sorted({0}.union(*run_ends))))


def _resolve_split_start_states(tracked_df: DataFrame) -> DataFrame:
    """Determine whether each split ``starts_inside`` quotes, and where the preceding record starts (``begun_at``)."""
    end_states = [
        max_by(name, "place").alias(name)
        for name in ("first_0", "open_0", "first_1", "open_1")
    ]
    file_window = Window.partitionBy("file_path").orderBy("block_start")
    # A split keeps, toggles or resets the state (same end for either start). Parity counts from the last reset.
    since_reset_window = Window.partitionBy("file_path", "stretch").orderBy(
        "block_start"
    )
    record_window = Window.partitionBy("file_path", "begun_at")
    spanned_bytes = col("block_start") - F.min("block_start").over(record_window)
    error_message = format_string(
        "a quote before byte %d of %s is never closed", "block_start", "file_path"
    )
    return (
        tracked_df.groupBy("file_path", "block_start")
        .agg(*end_states)
        .withColumn(
            "stretch", count_if(col("open_0") == col("open_1")).over(file_window)
        )
        .withColumn("ends_inside", count_if("open_0").over(since_reset_window) % 2 == 1)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(file_window))
        .withColumn(
            "begun_at",
            F.max(_select_by_quote_state("first")).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("covered", spanned_bytes)
        .filter(assert_true(col("covered") <= MAX_RECORD_BYTES, error_message).isNull())
    )


def _select_by_quote_state(prefix: str) -> Column:
    """Select ``<prefix>_1`` if the split starts inside quotes, otherwise ``<prefix>_0``."""
    return when(col("starts_inside"), col(f"{prefix}_1")).otherwise(col(f"{prefix}_0"))
