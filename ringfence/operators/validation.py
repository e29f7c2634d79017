"""Profiling of the input tables and data quality checks for the feature feeds and tags."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    isnull,
    lit,
    to_date,
    when,
    zeroifnull,
)

from ringfence.functions.keys import fingerprint, parse_date
from ringfence.functions.numbers import finite_or_null, inspect_vector
from ringfence.operators.assembly import tag_counts
from ringfence.operators.filters import has_event_date
from ringfence.settings import NUMERIC_LAYOUT, NumericLayout


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct sessions and customers, and date range; null for missing columns."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        def count_distinct(*candidate_columns: str) -> Column:
            existing_columns = [
                column for column in candidate_columns if column in table.columns
            ]
            return (
                F.count_distinct(existing_columns[0])
                if existing_columns
                else lit(None).cast("bigint")
            )

        date_columns = [
            to_date(column)
            for column, dtype in table.dtypes
            if dtype in ("date", "timestamp_ntz")
        ]
        if "event_time" in table.columns:
            date_columns = [parse_date(col("event_time"))]
        day = date_columns[0] if date_columns else lit(None).cast("date")
        return table.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct("sessionid").alias("sessions"),
            count_distinct("customerid", "customer_id").alias("customers"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )

    return reduce(
        DataFrame.union, (profile_table(name, table) for name, table in tables.items())
    )


def numeric_defects(
    numeric: DataFrame, layout: NumericLayout = NUMERIC_LAYOUT
) -> DataFrame:
    """Run :func:`count_defects` with extra checks for missing or malformed vectors and non-finite scalars."""
    has_vector = col(layout.vector) != ""
    vector_stats = inspect_vector(col(layout.vector), layout.vector_width)
    scalars = array(*layout.scalars)
    problems = {
        "vec_missing": ~has_vector.eqNullSafe(True),
        "vec_short": has_vector & (vector_stats["tokens"] < layout.vector_width),
        "vec_long": has_vector & (vector_stats["tokens"] > layout.vector_width),
        "vec_bad_token": has_vector & vector_stats["bad"],
        "not_finite": exists(
            scalars, lambda value: value.isNotNull() & finite_or_null(value).isNull()
        ),
    }
    return count_defects(numeric, problems)


def tag_defects(tags: DataFrame) -> DataFrame:
    """Run :func:`count_defects` with extra checks for invalid tags and conflicting tags within a session-day."""
    row_defects = count_defects(
        tags, {"bad_tag": isnull("tag") | ~col("tag").isin(0, 1)}
    )
    conflicts = (
        tag_counts(tags)
        .groupBy("session_key")
        .agg(count("*").alias("tags"), F.sum("copies").alias("bad_rows"))
        .filter(col("tags") > 1)
        .agg(lit("conflicting_tag"), zeroifnull(F.sum("bad_rows")), lit(tags.count()))
    )
    return row_defects.union(conflicts)


def count_defects(
    feed: DataFrame, problems: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per ``problem`` with its ``bad_rows`` and the feed's ``total_rows``, using a single scan.

    Missing session ids, missing event dates and duplicate rows are always counted.
    """
    checks = {
        "no_sessionid": isnull("sessionid"),
        "no_day": ~has_event_date(),
        **(problems or {}),
    }
    distinct_rows = (
        feed.select(
            fingerprint(feed.columns).alias("row"),
            *(check.alias(name) for name, check in checks.items()),
        )
        .groupBy("row", *checks)
        .agg(count("*").alias("copies"))
    )
    copies = col("copies")
    defect_counts = {name: when(col(name), copies) for name in checks} | {
        "repeated": copies - 1
    }
    totals = distinct_rows.agg(
        *(
            zeroifnull(F.sum(n_rows)).alias(name)
            for name, n_rows in {**defect_counts, "total_rows": copies}.items()
        )
    )
    by_problem = totals.unpivot(
        "total_rows", list(defect_counts), "problem", "bad_rows"
    )
    return by_problem.select("problem", "bad_rows", "total_rows")
