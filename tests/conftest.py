"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from ringfence.queries.catalog import QUERIES
from ringfence.session import build_session
from tests.awkward import generate_edge_case_tables, write_tables
from tests.helpers import precompute_test_results


def _get_test_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "ringfence tests",
        {
            # Retry a failed task once, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, which are faster with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset: about 12,000 sign-up events and their feeds."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a dataset ten times the sample size, with enough held-out rows to evaluate a model."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small dataset in which nearly every value is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table except ``model_store`` is empty."""
    tables = {
        name: rows if name == "model_store" else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def folders(
    sample_dir: str, large_dir: str, awkward_dir: str, empty_dir: str
) -> dict[str, str]:
    """Dataset paths, keyed by the names passed to ``parametrize_query``."""
    return {
        "sample": sample_dir,
        "large": large_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="session")
def query_runs(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, str]
) -> dict[tuple, Future]:
    return precompute_test_results(
        request,
        lambda name, tables: QUERIES[name](spark, folders[tables]).toArrow(),
        "name",
        "tables",
    )


@pytest.fixture
def result(query_runs: dict[tuple, Future], name: str, tables: str) -> pa.Table:
    """Query result for a test decorated with ``parametrize_query``."""
    return query_runs[name, tables].result()


@pytest.fixture
def folder(folders: dict[str, str], tables: str) -> str:
    """Input dataset path for a test decorated with ``parametrize_query``."""
    return folders[tables]


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing so Spark plans as it would for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
