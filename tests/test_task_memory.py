"""Test that Python task memory overhead stays low regardless of batch and shard size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from ringfence.functions.matrices import SLICE_ROWS, from_matrix, unpack_rows
from ringfence.model import Scaler
from ringfence.operators import encoder, shards
from ringfence.operators.means import finalize_means, partial_totals
from ringfence.operators.vectors import MatrixStep, apply_step
from ringfence.settings import EncoderSettings, NumericLayout

BATCH_SIZE_STEP = MatrixStep(
    lambda matrix: [matrix[:, 0], np.full(len(matrix), len(matrix))],
    "value double, height long",
)


def measure_peak_memory(func):
    """Call ``func`` and return its result and the peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_pack_shard_copies_data_only_once():
    rng = np.random.default_rng(0)
    pool = pa.default_memory_pool()
    matrix = rng.random((20_000, 100))
    ids = rng.permutation(20_000)
    table = pa.Table.from_batches(
        pa.table({"row_id": ids, "vector": from_matrix(matrix)}).to_batches(7_000)
    )
    baseline_bytes = pool.total_bytes_allocated()
    packed, peak_bytes = measure_peak_memory(
        lambda: shards._pack_shard((pa.scalar(0),), table)
    )
    assert (
        peak_bytes + pool.total_bytes_allocated() - baseline_bytes < 1.2 * matrix.nbytes
    )
    assert packed["values"][0].as_py() == matrix[np.argsort(ids)].tobytes()


def test_training_epoch_does_not_copy_shard():
    matrix = np.random.default_rng(0).random((20_000, 101)).round()
    widths = (100, 8)
    state = encoder._OptimiserState(
        *np.outer([1, 0, 0], encoder._initial_weights(widths, 0))
    )
    scaler = Scaler(np.zeros(100), np.ones(100))
    _, peak_bytes = measure_peak_memory(
        lambda: encoder._train_shard(
            state, 0, scaler, widths, EncoderSettings(), matrix, 0
        )
    )
    assert peak_bytes < matrix.nbytes / 3


def test_finalize_means_merges_in_bounded_slices(spark):
    df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "string(id % 10000) AS session_key", "string(id) AS vec"
    )
    means = finalize_means(
        partial_totals(df, NumericLayout(scalars=(), vector_width=1)), BATCH_SIZE_STEP
    ).collect()
    assert sorted((row.n_rows, row.value) for row in means) == [
        (3, 10_000 + i) for i in range(10_000)
    ]
    assert max(row.height for row in means) <= SLICE_ROWS


def test_apply_step_processes_bounded_slices(spark):
    df = spark.range(0, 5_000, numPartitions=1).selectExpr(
        "id", "array(double(id)) AS features"
    )
    results = apply_step(df, ["features"], BATCH_SIZE_STEP).collect()
    assert [(row.id, row.value) for row in results] == [(i, i) for i in range(5_000)]
    assert max(row.height for row in results) <= SLICE_ROWS


def test_partial_totals_does_not_parse_full_vector_batch_at_once(spark, monkeypatch):
    n_rows = 10_000
    width = 128
    df = spark.range(0).selectExpr("'' AS session_key", "0d AS x", "'' AS vec")
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, function, schema: function)
    aggregate_batches = partial_totals(
        df, NumericLayout(scalars=("x",), vector_width=width)
    )
    row = {"scalars": [2.0], "vector": " ".join(["2"] * width)}
    batch = pa.RecordBatch.from_pylist(
        [row | {"session_key": str(i % 50)} for i in range(n_rows)]
    )
    (partials,), peak_bytes = measure_peak_memory(
        lambda: list(aggregate_batches(iter([batch])))
    )
    assert (
        unpack_rows(partials["totals"]).tolist()
        == [[200, *[400] * (width + 1), *[200] * (width + 1)]] * 50
    )
    assert peak_bytes < n_rows * width * 8 / 2
