"""Model persistence. Each model is serialized as a single Parquet row."""

from __future__ import annotations

import hashlib
import json
from dataclasses import replace
from itertools import count
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from ringfence.functions.constants import create_local_dataframe
from ringfence.model import (
    Calibration,
    Layer,
    Manifest,
    Model,
    Scaler,
    flatten_rates,
    nest_rates,
)
from ringfence.settings import JobSettings
from ringfence.sources.files import (
    IncompleteOutputError,
    list_child_names,
    create_file_if_absent,
    is_complete,
    mark_complete,
    read_bytes,
    read_json,
    write_bytes,
    write_json,
)
from ringfence.sources.schemas import SCHEMAS, to_ddl

MODEL_SCHEMA = to_ddl(SCHEMAS["model_store"])


def load_all_models(table: DataFrame) -> list[Model]:
    """Load all models from a table with one row per version."""
    return [_from_row(row) for row in table.collect()]


def load_latest_model(table: DataFrame) -> Model:
    """Load the model with the highest version."""
    row = table.orderBy(desc("model_version")).first()
    if row is None:
        raise LookupError("the model table is empty")
    return _from_row(row)


def compute_model_digest(model: Model) -> str:
    """Return the SHA-256 digest of the serialized model, including its version."""
    return hashlib.sha256(
        json.dumps(_to_row(model), default=float).encode()
    ).hexdigest()


class ModelStore:
    """A directory of model versions. A version becomes visible once fully written and is then immutable.

    Concurrent saves are safe because each writer first claims its version with a file in ``_claims/``. Claims are
    never released, since a failed writer is indistinguishable from a slow one, so version numbers may have gaps.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def versions(self) -> list[int]:
        """Return the complete versions in ascending order."""
        versions = self._numbers(self.folder)
        return [
            version
            for version in versions
            if is_complete(self.spark, self._version_folder(version))
        ]

    def next_version(self) -> int:
        """Return the version following the highest complete or claimed version."""
        return (
            max([*self.versions(), *self._numbers(f"{self.folder}/_claims")], default=0)
            + 1
        )

    def add(self, model: Model, report: dict[str, Any] | None = None) -> int:
        """Claim the next available version, save ``model`` under it and return the version."""
        version = next(
            candidate
            for candidate in count(self.next_version())
            if create_file_if_absent(self.spark, self._claim_file(candidate))
        )
        self._write(replace(model, version=version), report)
        return version

    def save(self, model: Model, report: dict[str, Any] | None = None) -> None:
        """Save ``model`` under its own version. An interrupted save can only be retried with the same model."""
        claim_file = self._claim_file(model.version)
        digest = compute_model_digest(model).encode()
        if create_file_if_absent(self.spark, claim_file):
            write_bytes(self.spark, claim_file, digest)
        if (
            is_complete(self.spark, self._version_folder(model.version))
            or read_bytes(self.spark, claim_file) != digest
        ):
            raise FileExistsError(
                f"model version {model.version} is already taken in {self.folder}"
            )
        self._write(model, report)

    def load(self, version: int | None = None) -> Model:
        """Load the given version, defaulting to the latest complete one."""
        versions = self.versions()
        if version is None and versions:
            version = versions[-1]
        if version not in versions:
            requested = "model" if version is None else f"model version {version}"
            raise IncompleteOutputError(f"no complete {requested} in {self.folder}")
        return load_latest_model(
            self.spark.read.schema(MODEL_SCHEMA).parquet(self._version_folder(version))
        )

    def report(self, version: int) -> dict[str, Any]:
        """Read the report saved with ``version``."""
        return read_json(self.spark, f"{self._version_folder(version)}/_report.json")

    def settings(self, version: int) -> JobSettings:
        """Return the settings used to build ``version``, with defaults for any missing from its report."""
        return JobSettings().changed(self.report(version).get("settings", {}))

    def _write(self, model: Model, report: dict[str, Any] | None) -> None:
        folder = self._version_folder(model.version)
        create_local_dataframe(self.spark, [_to_row(model)], MODEL_SCHEMA).write.mode(
            "overwrite"
        ).parquet(folder)
        write_json(self.spark, f"{folder}/_report.json", report or {})
        mark_complete(self.spark, folder)

    def _numbers(self, folder: str) -> list[int]:
        name_parts = (
            name.partition("=") for name in list_child_names(self.spark, folder)
        )
        return sorted(
            int(version) for prefix, _, version in name_parts if prefix == "version"
        )

    def _claim_file(self, version: int) -> str:
        return f"{self.folder}/_claims/version={version}"

    def _version_folder(self, version: int) -> str:
        return f"{self.folder}/version={version}"


def _to_row(model: Model) -> tuple:
    return (
        model.version,
        list(
            zip(model.manifest.features, model.scaler.lo, model.scaler.hi, strict=True)
        ),
        flatten_rates(model.manifest.rates),
        [(layer.weights.tolist(), layer.bias.tolist()) for layer in model.layers],
        model.centroids.tolist(),
        list(model.calibration.risky_clusters),
        model.calibration.distance_limit,
    )


def _from_row(row: Row) -> Model:
    missing_fields = [
        field
        for field, value in row.asDict().items()
        if value is None and field != "distance_limit"
    ]
    if missing_fields:
        raise ValueError(f"a saved model lacks its {', '.join(missing_fields)}")
    features, lo, hi = zip(*row.features)
    # Spark orders NaN above every number, so a NaN limit would flag entire clusters.
    distance_limit = (
        None
        if row.distance_limit is None or np.isnan(row.distance_limit)
        else row.distance_limit
    )
    return Model(
        version=row.model_version,
        manifest=Manifest(features, nest_rates(row.rates)),
        scaler=Scaler(np.array(lo), np.array(hi)),
        layers=tuple(
            Layer(np.array(layer.weights), np.array(layer.bias)) for layer in row.layers
        ),
        centroids=np.array(row.centroids),
        calibration=Calibration(tuple(row.risky_clusters), distance_limit),
    )
