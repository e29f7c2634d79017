"""Date and eligibility filters, written to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from ringfence.functions.keys import (
    ISO_DATE_LENGTH,
    extract_session_date,
    extract_session_id,
    session_key,
    parse_date,
)
from ringfence.settings import DateRange

# Placeholder strings that upstream systems write instead of a customer id. Labelling and enforcement each
# exclude only one of them; reports about real people exclude both.
LABELLING_PLACEHOLDERS = ("NULL",)
ENFORCEMENT_PLACEHOLDERS = ("0",)
ALL_PLACEHOLDERS = LABELLING_PLACEHOLDERS + ENFORCEMENT_PLACEHOLDERS


def is_valid_customer(placeholders: Sequence[str]) -> Column:
    """Check that ``customerid`` is neither null nor one of ``placeholders``."""
    return col("customerid").isNotNull() & ~col("customerid").isin(*placeholders)


def filter_date_range(df: DataFrame, column: str, days: DateRange | None) -> DataFrame:
    """Keep rows whose date or timestamp is in ``days``, including the entire last day. If None, only drop nulls."""
    if days is None:
        return df.filter(col(column).isNotNull())
    filtered = df.filter(col(column) >= days.first)
    return (
        filtered
        if days.last in (None, date.max)
        else filtered.filter(col(column) < days.day_after)
    )


def filter_eligible(events: DataFrame, window: DateRange) -> DataFrame:
    """Keep the sign-up events used to fit fraud rates: passed, within the window and with a valid customer id."""
    is_eligible = (col("challengetype") == "Pass") & is_valid_customer(
        LABELLING_PLACEHOLDERS
    )
    return filter_date_range(events, "event_ts", window).filter(is_eligible)


def has_event_date() -> Column:
    """Check that a date can be parsed from a feed row's ``event_time``."""
    return parse_date(col("event_time")).isNotNull()


def invalid_key_reason() -> Column:
    """Return the reason a feed row has no valid session key, or null if it has one."""
    return when(isnull("sessionid"), "no_sessionid").when(~has_event_date(), "no_day")


def filter_event_days(feed: DataFrame, days: DateRange) -> DataFrame:
    """Keep rows whose ``event_time`` string falls within ``days``, without checking that it is a valid date.

    A feed partitioned by ``session_date`` benefits from partition pruning. For other feeds, ISO dates sort
    lexicographically, so comparing the raw string lets Parquet skip row groups outside the range.
    """
    if ("session_date", "date") in feed.dtypes:
        feed = filter_date_range(feed, "session_date", days)
    filtered = feed.filter(col("event_time") >= days.first.isoformat())
    return (
        filtered
        if days.last in (None, date.max)
        else filtered.filter(col("event_time") < days.day_after.isoformat())
    )


def add_session_key(feed: DataFrame, days: DateRange | None = None) -> DataFrame:
    """Add ``session_key`` to a feed, dropping rows that have no valid key or fall outside ``days``, if given."""
    if days is not None:
        feed = filter_event_days(feed, days)
    valid_rows = feed.filter(isnotnull("sessionid") & has_event_date())
    date_prefix = col("event_time").substr(1, ISO_DATE_LENGTH)
    return valid_rows.withColumn(
        "session_key", session_key(col("sessionid"), date_prefix)
    )


def with_key_parts(df: DataFrame) -> DataFrame:
    """Add ``sessionid`` and ``session_date`` columns extracted from ``session_key``."""
    key = col("session_key")
    return df.withColumns(
        {
            "sessionid": extract_session_id(key),
            "session_date": extract_session_date(key),
        }
    )
