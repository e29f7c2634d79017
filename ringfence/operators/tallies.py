"""Metrics observed while a table is being written, so that a job's report needs no extra scan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from ringfence.settings import DateRange

Reports = dict[date, dict[str, int]]


class DailyMetrics:
    """Daily totals of ``metrics``, which are integer or boolean expressions, over ``days``."""

    def __init__(self, day_column: str, days: DateRange, **metrics: Column) -> None:
        self._day_column = day_column
        self._days = days.days()
        self._measures = metrics
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``, so that the first job to run on it collects the metrics.

        That job must not shuffle or filter downstream. Spark then counts each task once, even if it is retried.
        """
        sums = (
            zeroifnull(
                F.sum(when(col(self._day_column) == day, metric.cast("long")))
            ).alias(f"{name} {day}")
            for day in self._days
            for name, metric in self._measures.items()
        )
        return df.observe(self._observation, *sums)

    def counts(self) -> Reports:
        """Return the totals by day and metric name once the observed job has finished."""
        sums = self._observation.get
        return {
            day: {name: sums[f"{name} {day}"] for name in self._measures}
            for day in self._days
        }
