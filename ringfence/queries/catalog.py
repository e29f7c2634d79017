"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ringfence.queries import (
    calibration,
    features,
    ingest,
    labels,
    monitoring,
    risk_rates,
    scoring,
    streams,
    training,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        labels,
        risk_rates,
        features,
        training,
        calibration,
        scoring,
        monitoring,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
