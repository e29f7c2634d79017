"""Shared test helpers for comparing results with DuckDB, listing rows and files, and injecting job failures."""

from __future__ import annotations

import importlib
import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from types import ModuleType
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from ringfence.queries.catalog import QUERIES
from ringfence.sources.files import mark_complete
from ringfence.sources.schemas import SCHEMAS

REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
"""Reference SQL by query name, for the queries that define it."""


def parametrize_query(query_name: str, *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test to run once per dataset, enabling the ``result`` and ``folder`` fixtures."""
    return pytest.mark.parametrize(
        ("name", "tables"), [(query_name, dataset) for dataset in datasets]
    )


def arrow_to_rows(table: pa.Table) -> list[Row]:
    """Convert an Arrow table to Spark rows, preserving order."""
    return [Row(**values) for values in table.to_pylist()]


def precompute_test_results(
    request: pytest.FixtureRequest, job: Callable[..., Any], *param_names: str
) -> dict[tuple, Future]:
    """Run ``job`` concurrently on the ``param_names`` values of every selected test that uses the calling fixture.

    Jobs on tiny tables mostly wait for Spark's scheduler, so running them concurrently is several times faster.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = dict.fromkeys(
        tuple(item.callspec.params[name] for name in param_names)
        for item in dependent_tests
    )
    with ThreadPoolExecutor(8) as pool:
        return {case: pool.submit(job, *case) for case in cases}


def fail_once_before_completion(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, folder_suffix: str
) -> None:
    """Patch ``module.mark_complete`` to fail on the first call for each folder ending in ``folder_suffix``."""
    failed_folders = set()

    def flaky_mark_complete(spark: SparkSession, folder: str) -> None:
        if folder.endswith(folder_suffix) and folder not in failed_folders:
            failed_folders.add(folder)
            raise InterruptedError(folder)
        mark_complete(spark, folder)

    monkeypatch.setattr(module, "mark_complete", flaky_mark_complete)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same schema and rows, ignoring row order. Doubles use a tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(found, wanted), f"{found} != {wanted}"


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list of {_normalize_type(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[list]:
    def exact_values_first_key(row: list) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, _to_rounded_sort_key(row)

    return sorted(
        (list(row.values()) for row in table.to_pylist()), key=exact_values_first_key
    )


def _to_rounded_sort_key(value: Any) -> str:
    if isinstance(value, list):
        return " ".join(map(_to_rounded_sort_key, value))
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples, selecting only ``columns`` if given."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()),
        key=_nulls_first_key,
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, for detecting changes."""
    mtimes = {
        str(path): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }
    assert mtimes, f"{folder} holds no files"
    return mtimes


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    df.collect()
    return count_plan_shuffled_rows(df._jdf.queryExecution().executedPlan())


def count_plan_shuffled_rows(node: Any) -> int:
    """Return the total number of shuffle records written by an executed physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_plan_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_plan_shuffled_rows(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_plan_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
