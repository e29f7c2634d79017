"""Strict numeric parsing that treats anything other than a finite decimal as missing."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, when

from ringfence.functions.matrices import from_matrix

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_SINGLE_DECIMAL_PATTERN = rf"^{_DECIMAL_PATTERN}\z"
_DECIMAL_VECTOR_PATTERN = rf"^{_DECIMAL_PATTERN}(?: {_DECIMAL_PATTERN})*\z"
_SMALL_DECIMAL_PATTERN = r"-?[0-9]{1,18}(?:\.[0-9]+)?"
_SMALL_DECIMAL_VECTOR_PATTERN = (
    rf"^{_SMALL_DECIMAL_PATTERN}(?: {_SMALL_DECIMAL_PATTERN})*\z"
)

# Parse strings in batches small enough for their tokens to fit in the CPU cache.
_SLICE_ROWS = 1024


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return when(F.abs(value) < math.inf, value)


def to_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null unless it is a finite decimal with no whitespace."""
    return when(
        text.rlike(_SINGLE_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def inspect_vector(text: Column, width: int) -> Column:
    """Return a struct of ``tokens`` (space-separated token count) and ``bad`` (any of the first ``width`` invalid)."""

    @arrow_udf("struct<tokens: int, bad: boolean>")
    def inspect_vector_udf(texts: pa.Array) -> pa.Array:
        token_counts = pc.count_substring(texts, " ").fill_null(-1).to_numpy() + 1
        known_valid = pc.match_substring_regex(
            texts, _SMALL_DECIMAL_VECTOR_PATTERN
        ).fill_null(True)
        rows_to_check = np.flatnonzero(~known_valid.to_numpy(zero_copy_only=False))
        valid_counts = np.isfinite(
            parse_vector_matrix(texts.take(rows_to_check), width)
        ).sum(axis=1)
        is_invalid = np.zeros(len(texts), bool)
        is_invalid[rows_to_check] = valid_counts < np.minimum(
            token_counts[rows_to_check], width
        )
        return pa.StructArray.from_arrays([token_counts, is_invalid], ["tokens", "bad"])

    return inspect_vector_udf(text)


def parse_vector(text: Column, width: int) -> Column:
    """Parse space-separated numbers into an array of exactly ``width`` doubles, with nulls for missing values."""

    @arrow_udf("array<double>")
    def parse_vector_udf(texts: pa.Array) -> pa.Array:
        return from_matrix(parse_vector_matrix(texts, width))

    return parse_vector_udf(text)


def parse_vector_matrix(texts: pa.Array, width: int) -> np.ndarray:
    """Split each string on single spaces and parse its first ``width`` tokens into a matrix row.

    Missing or invalid tokens become NaN and keep their position. Each string is validated as a whole
    first, so only the few malformed ones incur the cost of per-token validation.
    """
    matrix = np.full((len(texts), width), np.nan)
    well_formed = pc.match_substring_regex(texts, _DECIMAL_VECTOR_PATTERN)
    for mask, validate_tokens in ((well_formed, False), (pc.invert(well_formed), True)):
        rows = np.flatnonzero(mask.fill_null(False).to_numpy(zero_copy_only=False))
        for start in range(0, len(rows), _SLICE_ROWS):
            batch_rows = rows[start : start + _SLICE_ROWS]
            matrix[batch_rows] = _parse_token_matrix(
                texts.take(batch_rows), width, validate_tokens
            )
    return matrix


def _parse_token_matrix(
    texts: pa.Array, width: int, validate_tokens: bool
) -> np.ndarray:
    token_lists = pc.split_pattern(texts, " ")
    tokens = token_lists.flatten()
    if validate_tokens:
        tokens = pc.if_else(
            pc.match_substring_regex(tokens, _SINGLE_DECIMAL_PATTERN), tokens, None
        )
    offsets = token_lists.offsets.to_numpy()
    token_indices = offsets[:-1, None] + np.arange(width)
    values = (
        tokens.cast(pa.float64())
        .to_numpy(zero_copy_only=False)
        .take(token_indices, mode="clip")
    )
    values[(token_indices >= offsets[1:, None]) | np.isinf(values)] = np.nan
    return values
