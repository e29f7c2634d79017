"""Keyed tables updated incrementally by late-data merges and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from ringfence.settings import CATEGORY_FEATURES, DateRange
from ringfence.sources.keyed_table import KeyedTable
from ringfence.sources.schemas import to_ddl


def _open_session_day_table(
    spark: SparkSession, folder: str, columns_ddl: str
) -> KeyedTable:
    schema = f"session_key string, session_date date, {columns_ddl}"
    return KeyedTable(spark, folder, schema, ["session_key"], "session_date")


def open_means_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of numeric means and their underlying counts per session-day.

    Merges also store the partial aggregate of ``late`` rows and a ``checksum`` of the on-time rows. Streams store
    the ``term`` (retention period) of their state and the partial aggregate of rows whose state has ``expired``.
    """
    aggregate_ddl = "n_rows bigint, features array<double>, value_counts array<bigint>"
    merge_ddl = f"late_rows bigint, late struct<{aggregate_ddl}>, checksum bigint"
    return _open_session_day_table(
        spark,
        folder,
        f"{aggregate_ddl}, {merge_ddl}, term bigint, expired struct<{aggregate_ddl}>",
    )


def open_sessions_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of means, category modes and scores per session-day, with a checksum of their inputs."""
    features_ddl = "checksum bigint, n_rows bigint, features array<double>, categories array<string>"
    return _open_session_day_table(
        spark,
        folder,
        f"{features_ddl}, cluster_id int, distance double, flagged boolean",
    )


def modes_table(
    spark: SparkSession, folder: str, features: Sequence[str] = CATEGORY_FEATURES
) -> KeyedTable:
    """Open the table of category modes per session-day."""
    return _open_session_day_table(
        spark, folder, to_ddl({"n_rows": "bigint", **dict.fromkeys(features, "string")})
    )


def scores_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of session-day scores, including the decision and distance from on-time rows only, if any."""
    columns_ddl = "cluster_id int, distance double, flagged boolean, was_flagged boolean, on_time_distance double"
    return _open_session_day_table(spark, folder, columns_ddl)


def open_customer_labels_table(
    spark: SparkSession, folder: str, window: DateRange
) -> KeyedTable:
    """Open the ``window`` partition of labels per session and customer, both current and as of window close."""
    schema = "sessionid string, customerid string, tag_at_close int, tag int, relabelled_on date"
    return KeyedTable(
        spark,
        f"{folder}/window={window.first}_{window.last}",
        schema,
        ["sessionid", "customerid"],
    )


def open_session_labels_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of per-session event counts and labels from the two session report feeds."""
    schema = "sessionid string, n_events bigint, tag2 int, tag4 int, first_report_ts timestamp_ntz"
    return KeyedTable(spark, folder, schema, ["sessionid"])


def open_category_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of counts and fraud rates per category."""
    schema = "feature string, category string, counts bigint, bad_counts bigint, fraud_rate double"
    return KeyedTable(spark, folder, schema, ["feature", "category"])


def open_action_ledger(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of action dates per customer. Storing every date makes merges idempotent."""
    schema = "customerid string, first_action date, last_action date, action_days bigint, action_dates array<date>"
    return KeyedTable(spark, folder, schema, ["customerid"])


def open_emitted_actions_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the append-only table of customers emitted by a stream, partitioned by date."""
    return KeyedTable(
        spark, folder, "run_date date, customerid string", ["customerid"], "run_date"
    )
