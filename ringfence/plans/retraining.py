"""Retraining pipeline: run the risk table, training and scoring jobs in order, each on the previous job's output."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, zeroifnull

from ringfence.model import Model
from ringfence.operators.actions import event_links
from ringfence.operators.scoring import in_risky_cluster
from ringfence.operators.skew import find_hot_keys, salted_join
from ringfence.plans.risk_table import run_risk_table
from ringfence.plans.scoring import action_lists, run_scoring, read_scores
from ringfence.plans.training import run_training
from ringfence.settings import (
    ClusterSettings,
    DateRange,
    EncoderSettings,
    VocabularyRules,
    yesterday,
)
from ringfence.sources.files import is_complete, mark_complete
from ringfence.sources.model_store import ModelStore
from ringfence.sources.tables import TableReader

log = logging.getLogger(__name__)


def run_retraining(
    tables: TableReader,
    window: DateRange,
    folder: str,
    day: date | None = None,
    encoder_settings: EncoderSettings = EncoderSettings(),
    cluster_settings: ClusterSettings = ClusterSettings(),
    rules: VocabularyRules = VocabularyRules(),
) -> DataFrame:
    """Build the risk table for ``window``, train a model with it and score ``day`` (default: yesterday).

    Use a separate ``folder`` for each run. Restarting with the same folder skips completed jobs and reruns
    the incomplete one. Returns the session-days for ``day`` with their scores and counts of unactioned customers.
    """
    spark, day = tables.spark, day or yesterday()
    risk_folder = f"{folder}/risk_table"
    scoring_folder = f"{folder}/scoring"
    model_store = ModelStore(spark, f"{folder}/models")

    if not is_complete(spark, risk_folder):
        run_risk_table(tables, window, risk_folder, rules=rules)
        mark_complete(spark, risk_folder)
    if not model_store.versions():
        run_training(
            tables, risk_folder, model_store.folder, encoder_settings, cluster_settings
        )
    model = model_store.load()
    if not action_lists(spark, scoring_folder).is_complete(day):
        run_scoring(tables, model, scoring_folder, day)
    log.info("risk table, model and the list of %s are complete in %s", day, folder)
    return _build_decisions(
        tables, model, read_scores(spark, scoring_folder, DateRange.single(day)), day
    )


def _build_decisions(
    tables: TableReader, model: Model, scores_df: DataFrame, day: date
) -> DataFrame:
    links_df = event_links(tables["signup_events"], DateRange.single(day)).select(
        "session_key", "customerid"
    )
    actioned_df = tables.actions(DateRange(day)).select("customerid").distinct()
    hot_keys = find_hot_keys(links_df, "customerid")
    unactioned_df = salted_join(
        links_df.distinct(),
        actioned_df,
        "customerid",
        "anti",
        hot_keys,
        ["session_key"],
    )
    return scores_df.join(
        unactioned_df.groupBy("session_key").count(), "session_key", "left"
    ).select(
        "session_key",
        "cluster_id",
        "distance",
        in_risky_cluster(model.calibration).alias("is_risky"),
        lit(model.calibration.distance_limit).cast("double").alias("distance_limit"),
        "flagged",
        zeroifnull("count").alias("open_customers"),
    )
