"""Test that queries match their reference SQL on sample, edge-case and empty tables."""

import pytest

from tests.helpers import (
    REFERENCE_SQL,
    assert_same_rows,
    precompute_test_results,
    run_sql,
)


@pytest.fixture(scope="module")
def sql_runs(request, folders):
    return precompute_test_results(
        request,
        lambda name, tables: run_sql(folders[tables], REFERENCE_SQL[name]),
        "name",
        "tables",
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(result, sql_runs, name, tables):
    expected = sql_runs[name, tables].result()
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_rows(result, expected)
