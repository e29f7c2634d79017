"""Read and write the risk table as the two nested JSON files used by training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringfence.model import Rate, RiskRates, nest_rates
from ringfence.sources.files import IncompleteOutputError, exists, read_json, write_json

VOCABULARY_FILE = "vocabulary.json"
RISK_TABLE_FILE = "risk_table.json"


def write_risk_table(risk_df: DataFrame, folder: str) -> None:
    """Write the vocabulary (feature to sorted categories) and the rates (feature to category to f and r).

    The vocabulary rules bound the table's size, so it is safe to collect. In the files, 'unseen' is reserved
    for the fallback, which overwrites any real category with that name.
    """
    rows = sorted(
        risk_df.select("feature", "category", "is_fallback", "f", "r").collect()
    )
    rates = nest_rates((row.feature, row.category, row.f, row.r) for row in rows)
    serialized_rates = {
        feature: {category: rate._asdict() for category, rate in entries.items()}
        for feature, entries in rates.items()
    }
    spark = risk_df.sparkSession
    write_json(
        spark,
        f"{folder}/{VOCABULARY_FILE}",
        {feature: list(entries) for feature, entries in rates.items()},
    )
    write_json(spark, f"{folder}/{RISK_TABLE_FILE}", serialized_rates)


def read_risk_table(spark: SparkSession, folder: str) -> RiskRates:
    """Load the rates, validating that both files exist and list the same features and categories."""
    paths = [f"{folder}/{VOCABULARY_FILE}", f"{folder}/{RISK_TABLE_FILE}"]
    if not all(exists(spark, path) for path in paths):
        raise IncompleteOutputError(f"no risk table in {folder}")
    vocabulary, serialized_rates = (read_json(spark, path) for path in paths)
    if vocabulary != {
        feature: sorted(entries) for feature, entries in serialized_rates.items()
    }:
        raise IncompleteOutputError(
            f"the vocabulary and the rates in {folder} do not match"
        )
    return {
        feature: {category: Rate(**rate) for category, rate in entries.items()}
        for feature, entries in serialized_rates.items()
    }
