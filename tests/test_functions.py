"""Tests for session keys, numeric and CSV parsing, and neural network computations."""

import csv
import io
import math
import re
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, transform

from ringfence.functions.csv_text import split_fields, unquote
from ringfence.functions.keys import (
    fingerprint,
    extract_session_date,
    extract_session_id,
    session_key,
    parse_date,
)
from ringfence.functions.matrices import find_nearest_centroid, pack_rows, unpack_rows
from ringfence.functions.network import (
    flatten_layers,
    forward,
    compute_loss_and_gradient,
    network_loss,
    npairs_loss,
    unflatten_layers,
)
from ringfence.functions.numbers import parse_vector, to_number, parse_vector_matrix
from ringfence.operators.columns import expand_array, normalize_columns
from tests.awkward import INVALID_NUMERIC_TOKENS, VALID_NUMERIC_TOKENS, EDGE_CASE_TEXTS


def evaluate(spark, expression, texts):
    return [
        row[0]
        for row in spark.createDataFrame(zip(texts), "x string")
        .select(expression)
        .collect()
    ]


def test_parse_date_requires_valid_iso_date_prefix(spark):
    cases = {
        "2024-01-01 23:59:59": date(2024, 1, 1),
        "2024-02-29T00:00:00.5": date(2024, 2, 29),
        "2024-01-011": date(2024, 1, 1),
        **dict.fromkeys(
            ["2023-02-29", "2024-1-1", " 2024-01-01", "2024", "0000-01-01", "", None]
        ),
    }
    assert evaluate(spark, parse_date(col("x")), cases) == list(cases.values())


def test_parse_date_supports_custom_format(spark):
    date_col = parse_date(col("x"), "MM/dd/yyyy HH:mm")
    assert evaluate(spark, date_col, ["04/09/2023 23:59", "x"]) == [
        date(2023, 4, 9),
        None,
    ]


def test_session_key_round_trip(spark):
    key = session_key(col("x"), lit(date(2024, 1, 2)))
    actual = evaluate(
        spark,
        struct(key, extract_session_id(key), extract_session_date(key)),
        [*EDGE_CASE_TEXTS, None],
    )
    assert actual == [
        *((f"{text}-2024-01-02", text, date(2024, 1, 2)) for text in EDGE_CASE_TEXTS),
        (None, None, None),
    ]


def test_fingerprint_distinguishes_nulls_and_field_boundaries(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("", ""),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = spark.createDataFrame(rows * 2, "x string, y string")
    assert df.select(fingerprint(df.columns)).distinct().count() == len(rows)


def test_to_number_accepts_only_finite_decimals(spark):
    actual = evaluate(
        spark, to_number(col("x")), VALID_NUMERIC_TOKENS + INVALID_NUMERIC_TOKENS
    )
    assert actual == [float(token) for token in VALID_NUMERIC_TOKENS] + [None] * len(
        INVALID_NUMERIC_TOKENS
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("0123456789  ..+-eE,nf\n", max_size=24), min_size=1)
)
def test_parse_vector_matrix_matches_per_token_parsing(texts):
    def parse_token(token):
        decimal_match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", token)
        return (
            float(token) if decimal_match and math.isfinite(float(token)) else math.nan
        )

    expected = [
        [parse_token(token) for token in ((text or "") + "   ").split(" ")[:4]]
        for text in texts
    ]
    np.testing.assert_array_equal(
        parse_vector_matrix(pa.array(texts, pa.string()), 4), expected
    )


def test_vector_expands_to_one_column_per_element(spark):
    df = spark.createDataFrame([("1 x 3 4",), ("5",), (None,)], "vec string")
    expanded_df = expand_array(
        df.withColumn("vec", parse_vector(col("vec"), 3)), "vec", ["v0", "v1", "v2"]
    )
    assert expanded_df.collect() == [
        (1.0, None, 3.0),
        (5.0, None, None),
        (None, None, None),
    ]


def test_csv_fields_round_trip_and_malformed_quoting_returns_null(spark):
    fields = [text for text in EDGE_CASE_TEXTS if "\n" not in text] + ['"' * 20_000, ""]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    # The malformed lines are synthetic test data.
    cases = {
        buffer.getvalue(): fields,
        ",": ["", ""],
        **dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', '"a""', 'a,"']),
    }
    assert evaluate(spark, transform(split_fields(col("x")), unquote), cases) == list(
        cases.values()
    )


def test_normalize_columns_lowercases_names_and_rejects_collisions(spark):
    assert normalize_columns(spark.range(1).toDF("SessionId")).columns == ["sessionid"]
    with pytest.raises(ValueError, match="differ only in case: id"):
        normalize_columns(spark.range(1).selectExpr("id", "id AS ID"))


def test_packed_rows_round_trip_after_slicing():
    matrix = np.arange(12.0).reshape(4, 3)
    np.testing.assert_array_equal(
        unpack_rows(pack_rows(matrix).slice(1, 2)), matrix[1:3]
    )


def test_nearest_centroid_breaks_ties_by_lowest_index():
    clusters, distances = find_nearest_centroid(
        np.array([[3.0, 4.0]]), np.array([[0.0, 0.0], [6.0, 8.0]])
    )
    assert (clusters.tolist(), distances.tolist()) == ([0], [5.0])


@pytest.mark.parametrize(
    ("tags", "expected"), [([1, 1, 0, 0], 0.699863), ([1, 0, 1, 0], 3.199863)]
)
def test_npairs_loss_matches_known_values(tags, expected):
    embeddings = np.array([[1.0, 0.0], [2.0, 0.0], [0.0, 1.0], [0.0, 3.0]])
    assert npairs_loss(embeddings, np.array(tags), 0.2)[0] == pytest.approx(
        expected, abs=1e-6
    )


def test_loss_and_gradient_are_finite_for_zero_embedding():
    loss, gradient = npairs_loss(
        np.array([[0.0, 0.0], [1.0, 2.0]]), np.array([0, 1]), 0.2
    )
    assert math.isfinite(loss) and np.isfinite(gradient).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(12, 4))
    tags = rng.integers(0, 2, 12)
    widths = (4, 5, 3)
    weights = rng.normal(0.3, 1, size=5 * 5 + 3 * 6)

    def loss_fn(params):
        return npairs_loss(
            forward(inputs, unflatten_layers(params, widths)), tags, 0.2
        )[0]

    expected = [
        (loss_fn(weights + step) - loss_fn(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    _, gradient = compute_loss_and_gradient(
        inputs, tags, unflatten_layers(weights, widths), 0.2
    )
    np.testing.assert_allclose(flatten_layers(gradient), expected, atol=1e-6)
    assert network_loss(
        inputs, tags, unflatten_layers(weights, widths), 0.2
    ) == pytest.approx(loss_fn(weights))


def test_embeddings_are_independent_of_batching():
    rng = np.random.default_rng(0)
    inputs = rng.random((300, 163))
    layers = unflatten_layers(rng.normal(size=32 * 164 + 16 * 33), (163, 32, 16))
    expected = forward(inputs, layers)
    for start, size in [(0, 1), (7, 2), (101, 77)]:
        np.testing.assert_array_equal(
            forward(inputs[start : start + size], layers),
            expected[start : start + size],
        )
