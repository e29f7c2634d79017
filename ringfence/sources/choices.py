"""Tuned settings and feature lists, passed between jobs as small JSON files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import SparkSession

from ringfence.model import Feature
from ringfence.settings import JobSettings
from ringfence.sources.files import read_json, write_json

FEATURE_LIST_FILE = "feature_list.json"


def write_settings(
    spark: SparkSession, folder: str, section: str, values: Mapping[str, Any]
) -> None:
    """Write the ``values`` of one settings section to ``<folder>/<section>_settings.json``."""
    write_json(spark, f"{folder}/{section}_settings.json", {section: values})


def read_settings(
    spark: SparkSession, *paths: str, base: JobSettings = JobSettings()
) -> JobSettings:
    """Return the ``base`` settings with the overrides from each file applied in order."""
    return reduce(JobSettings.changed, (read_json(spark, path) for path in paths), base)


def write_feature_list(
    spark: SparkSession, folder: str, features: Sequence[Feature]
) -> None:
    """Write a model's input features in order, with their kinds."""
    write_json(
        spark,
        f"{folder}/{FEATURE_LIST_FILE}",
        [feature._asdict() for feature in features],
    )


def read_feature_list(spark: SparkSession, path: str) -> list[Feature]:
    """Read a feature list written by :func:`write_feature_list`, or by hand in the same format."""
    return [Feature(**entry) for entry in read_json(spark, path)]
