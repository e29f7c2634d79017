"""CSV outputs for users and downstream systems: value statistics, training files and daily action lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ringfence.functions.constants import create_local_dataframe
from ringfence.operators.category_stats import STATISTICS_SCHEMA
from ringfence.sources.files import (
    IncompleteOutputError,
    is_complete,
    mark_complete,
    write_json,
)

# By default Spark trims whitespace on write and escapes with backslashes; these options preserve the text.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``rows`` as CSV files, each with a header, and mark it complete."""
    rows.write.mode("overwrite").options(**_DIALECT).csv(folder)
    mark_complete(rows.sparkSession, folder)


def write_value_stats(stats_df: DataFrame, folder: str) -> None:
    """Overwrite ``<folder>/value_stats`` with the statistics, partitioned by feature."""
    writer = stats_df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **_DIALECT
    )
    writer.partitionBy("feature").csv(f"{folder}/value_stats")


def read_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Read the value statistics. A category is always a string, even if it is empty or looks like a null."""
    reader = spark.read.schema(STATISTICS_SCHEMA).options(multiLine=True, **_DIALECT)
    stats_df = reader.csv(f"{folder}/value_stats").fillna("", ["category"])
    return stats_df.select("feature", *stats_df.drop("feature").columns)


class ActionLists:
    """Customer lists partitioned by run date, in ``<folder>/run_date=<day>/``.

    Each list is CSV with a header, sorted by descending id across its part files. ``_report.json`` is written
    alongside it, followed by a completion marker; a list without the marker must not be acted on.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def is_complete(self, day: date) -> bool:
        """Return whether the list for ``day`` is marked complete."""
        return is_complete(self.spark, self._day_folder(day))

    def deliver(
        self, listed: DataFrame, reports: Mapping[date, Mapping[str, int]]
    ) -> None:
        """Overwrite the lists for the days in ``reports``. Each report holds its customer count under ``listed``."""
        sorted_df = listed.select("run_date", "customerid").orderBy(
            "run_date", desc("customerid")
        )
        writer = sorted_df.write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **_DIALECT
        )
        writer.partitionBy("run_date").csv(self.folder)
        for day, report in reports.items():
            folder = self._day_folder(day)
            if report["listed"] == 0:
                listed.select("customerid").limit(0).write.mode("overwrite").options(
                    **_DIALECT
                ).csv(folder)
            write_json(self.spark, f"{folder}/_report.json", dict(report))
            mark_complete(self.spark, folder)

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read ``run_date`` and ``customerid`` from the lists for ``days``, which must all be complete."""
        missing_days = [str(day) for day in days if not self.is_complete(day)]
        if missing_days:
            raise IncompleteOutputError(
                f"no complete action list in {self.folder} for {', '.join(missing_days)}"
            )
        if not days:
            return create_local_dataframe(
                self.spark, [], "run_date date, customerid string"
            )
        reader = self.spark.read.schema("customerid string, run_date date")
        reader = reader.options(multiLine=True, basePath=self.folder, **_DIALECT)
        lists_df = reader.csv([self._day_folder(day) for day in days])
        return lists_df.fillna("", ["customerid"]).select("run_date", "customerid")

    def _day_folder(self, day: date) -> str:
        return f"{self.folder}/run_date={day}"
