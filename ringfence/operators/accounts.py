"""Group customers that are connected through shared sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from ringfence.operators.filters import ALL_PLACEHOLDERS, is_valid_customer
from ringfence.operators.graph import connected_components
from ringfence.operators.labels import fraud_customers
from ringfence.operators.skew import find_hot_keys, salted_join
from ringfence.scratch import materialize


def account_groups(events: DataFrame, customer_status: DataFrame) -> DataFrame:
    """Return each customer's ``group_id`` (the smallest member id), group size and count of known fraud members."""
    links = events.filter(isnotnull("sessionid") & is_valid_customer(ALL_PLACEHOLDERS))
    links = materialize(links.select("sessionid", "customerid").distinct())

    # Connect each session's customers to a single hub (a star graph) to avoid generating all pairs.
    sessions = links.groupBy("sessionid").agg(
        F.min("customerid").alias("hub"), count("*").alias("customers")
    )
    shared_sessions = sessions.filter(col("customers") > 1)
    edges = salted_join(
        links,
        shared_sessions,
        "sessionid",
        "inner",
        find_hot_keys(links, "sessionid"),
        ["customerid"],
    )
    components = connected_components(
        edges.select(col("hub").alias("a"), col("customerid").alias("b"))
    )

    fraud_labels = (
        fraud_customers(customer_status).distinct().withColumn("is_fraud", lit(True))
    )
    members = materialize(
        links.select("customerid")
        .distinct()
        .join(
            components.withColumnRenamed("vertex", "customerid"), "customerid", "left"
        )
        .join(fraud_labels, "customerid", "left")
        .withColumn("component", coalesce("component", "customerid"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("customerid").alias("group_id"),
        count("*").alias("group_size"),
        count("is_fraud").alias("fraud_customers"),
    )
    enriched = salted_join(
        members,
        group_stats,
        "component",
        "inner",
        find_hot_keys(members, "component"),
        ["customerid"],
    )
    return enriched.select("customerid", "group_id", "group_size", "fraud_customers")
