"""Monthly job that computes per-category fraud rates from sign-up events and fraud reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date

from ringfence.operators.category_stats import (
    CategoryCounts,
    count_categories,
    value_counts,
    value_statistics,
)
from ringfence.operators.filters import filter_date_range, filter_eligible
from ringfence.operators.labels import EVENT_IDS, label_events
from ringfence.operators.vocabulary import feature_screen, risk_table
from ringfence.session import run_jobs_concurrently
from ringfence.settings import CATEGORY_FEATURES, DateRange, VocabularyRules
from ringfence.sources.csv_outputs import write_value_stats
from ringfence.sources.day_tables import overwrite_partitions
from ringfence.sources.files import write_json
from ringfence.sources.risk_files import write_risk_table
from ringfence.sources.tables import TableReader

log = logging.getLogger(__name__)


def count_window_categories(
    tables: TableReader,
    window: DateRange,
    features: Sequence[str] = CATEGORY_FEATURES,
    sample_size: int | None = None,
) -> CategoryCounts:
    """Label the events in ``window``, optionally sampled to ``sample_size``, and count their categories."""
    labelled_df = label_events(
        tables["signup_events"],
        tables.label_feeds(),
        window,
        features,
        sample_size=sample_size,
    )
    return count_categories(labelled_df, features)


def screen_window_features(tables: TableReader, window: DateRange) -> DataFrame:
    """Report which features would be selected for the risk table of ``window``. Does not require labels."""
    events_df = filter_eligible(tables["signup_events"], window).select(
        *EVENT_IDS, *CATEGORY_FEATURES
    )
    return feature_screen(
        value_counts(
            events_df.distinct().withColumn("tag", lit(None)), CATEGORY_FEATURES
        )
    )


def run_risk_table(
    tables: TableReader,
    window: DateRange,
    folder: str,
    features: Sequence[str] = CATEGORY_FEATURES,
    rules: VocabularyRules = VocabularyRules(),
    sample_size: int | None = None,
) -> DataFrame:
    """Build and return the risk table for ``window``.

    Writes ``value_stats/``, ``vocabulary.json``, ``risk_table.json`` and ``report.json`` to ``folder``,
    overwriting existing outputs. Choose a window that ends before the training data begins, or the rates
    leak the training labels.
    """
    counts = count_window_categories(tables, window, features, sample_size)
    risk_df, _ = run_jobs_concurrently(
        tables.spark,
        lambda: risk_table(counts, rules),
        lambda: write_value_stats(value_statistics(counts), folder),
    )
    write_risk_table(risk_df, folder)
    write_json(
        tables.spark,
        f"{folder}/report.json",
        {"window": asdict(window), **asdict(counts.profile)},
    )
    log.info("risk table of %s to %s: %s", window.first, window.last, counts.profile)
    return risk_df


def store_daily_counts(
    tables: TableReader,
    days: DateRange,
    folder: str,
    features: Sequence[str] = CATEGORY_FEATURES,
    window: DateRange | None = None,
) -> DataFrame:
    """Overwrite the ``event_date`` partitions for ``days`` in the category counts table and return their rows.

    Events are labelled using the reports in ``window``, which defaults to the full months covering ``days``. A day's
    counts are therefore the same whether it is processed alone or with the rest of its month.
    """
    window = window or days.whole_months()
    if days.first < window.first or days.day_after > window.day_after:
        raise ValueError(
            f"the days to count must lie in the labelling window, {window.first} to {window.last}"
        )
    events_df = filter_date_range(tables["signup_events"], "event_ts", days)
    dated_df = events_df.withColumn("event_date", to_date("event_ts"))
    labelled_df = label_events(
        dated_df, tables.label_feeds(), window, ["event_date", *features]
    )
    return overwrite_partitions(
        value_counts(labelled_df, features, by=["event_date"]),
        folder,
        "event_date",
        days,
    )
