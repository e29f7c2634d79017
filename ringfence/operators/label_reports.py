"""Summary reports on fraud prevalence, label sources and reporting delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from ringfence.operators.filters import ALL_PLACEHOLDERS, is_valid_customer
from ringfence.operators.labels import EVENT_IDS, FEED_FLAGS, reported_customers


def summarise_labels(labelled: DataFrame) -> DataFrame:
    """Count rows, sessions and customers for the 'risky', 'good' and 'all' groups; always returns three rows.

    The risky group's ``session_share`` is the fraud prior. An id with both tags counts in both groups.
    """
    counts_by_id = (
        labelled.unpivot("tag", list(EVENT_IDS), "kind", "id")
        .groupBy("kind", "id")
        .agg(
            count_if(col("tag") == 1).alias("risky"),
            count_if(col("tag") == 0).alias("good"),
            count("*").alias("all"),
        )
    )

    def count_distinct_ids(id_column: str, group: str) -> Column:
        return count_if((col("kind") == id_column) & isnotnull("id") & (col(group) > 0))

    def summarise(group: str) -> Column:
        n_rows = F.sum(when(col("kind") == "sessionid", col(group)))
        share = try_divide(
            count_distinct_ids("sessionid", group),
            count_distinct_ids("sessionid", "all"),
        )
        return struct(
            lit(group).alias("label_group"),
            zeroifnull(n_rows).alias("n_rows"),
            count_distinct_ids("sessionid", group).alias("sessions"),
            count_distinct_ids("customerid", group).alias("customers"),
            zeroifnull(share).alias("session_share"),
        )

    groups = counts_by_id.agg(
        array(summarise("risky"), summarise("good"), summarise("all")).alias("groups")
    )
    return groups.select(inline("groups"))


def feed_overlap(labelled: DataFrame) -> DataFrame:
    """Count rows, sessions and customers for each combination of the four feed flags."""
    combinations = labelled.groupBy(*FEED_FLAGS).agg(
        count("*").alias("n_rows"),
        count_distinct("sessionid").alias("sessions"),
        count_distinct("customerid").alias("customers"),
    )
    # The unpartitioned window is safe: four flags produce at most sixteen rows.
    return combinations.withColumn(
        "row_share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    )


def prior_by_day(labelled: DataFrame) -> DataFrame:
    """Compute the share of sessions with at least one risky row for each ``event_date``."""
    sessions = labelled.filter(isnotnull("sessionid")).groupBy(
        "event_date", "sessionid"
    )
    return (
        sessions.agg(F.max("tag").alias("tag"))
        .groupBy("event_date")
        .agg(count("*").alias("sessions"), F.sum("tag").alias("risky_sessions"))
        .withColumn("fraud_prior", col("risky_sessions") / col("sessions"))
    )


def report_delays(events: DataFrame, customer_reports: DataFrame) -> DataFrame:
    """Build a histogram of the days from each customer's first sign-up event to their first report on or after it."""
    first_event_dates = (
        events.filter(is_valid_customer(ALL_PLACEHOLDERS))
        .groupBy("customerid")
        .agg(F.min(to_date("event_ts")).alias("first_day"))
    )
    histogram = (
        reported_customers(customer_reports)
        .distinct()
        .join(first_event_dates, "customerid")
        .filter(col("report_date") >= col("first_day"))
        .groupBy("customerid")
        .agg(F.min(datediff("report_date", "first_day")).alias("delay_days"))
        .groupBy("delay_days")
        .agg(count("*").alias("customers"))
    )
    # The unpartitioned windows are safe: there is one row per distinct delay, regardless of the customer count.
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("customers").over(cumulative_window) / F.sum("customers").over(
        total_window
    )
    return histogram.withColumn("cumulative_share", share)
