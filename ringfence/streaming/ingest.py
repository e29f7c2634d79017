"""Streaming ingestion of a feed into a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from ringfence.functions.keys import extract_session_date
from ringfence.operators.filters import invalid_key_reason, add_session_key
from ringfence.streaming.sinks import start


def start_ingest(
    feed_df: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append rows with valid keys to ``<folder>/stored`` and the rest, with a reason, to ``<folder>/quarantine``.

    Both outputs use Spark's file sink, whose metadata log commits each batch's files exactly once.
    """
    valid_df = add_session_key(feed_df).withColumn(
        "session_date", extract_session_date(col("session_key"))
    )
    quarantine_df = feed_df.withColumn("reason", invalid_key_reason()).filter(
        isnotnull("reason")
    )
    writers = {
        f"{folder}/stored": valid_df.writeStream.partitionBy("session_date"),
        f"{folder}/quarantine": quarantine_df.writeStream,
    }
    return [
        start(
            feed_df.sparkSession,
            writer.format("parquet").option("path", path),
            path,
            interval,
        )
        for path, writer in writers.items()
    ]


def count_ingested_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and distinct sessions ingested so far by ``outcome`` and, for stored rows, by date."""
    stored_df = spark.read.schema("sessionid string, session_date date").parquet(
        f"{folder}/stored"
    )
    quarantine_df = spark.read.schema("sessionid string, reason string").parquet(
        f"{folder}/quarantine"
    )
    return (
        stored_df.unionByName(quarantine_df, allowMissingColumns=True)
        .groupBy(coalesce("reason", lit("stored")).alias("outcome"), "session_date")
        .agg(count("*").alias("n_rows"), count_distinct("sessionid").alias("sessions"))
    )
