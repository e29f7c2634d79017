"""A fitted model and its components. Their size depends on the settings, never on data volume."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from ringfence.settings import NUMERIC_LAYOUT, UNSEEN_CATEGORY, NumericLayout

NUMERIC, CATEGORY = "numeric", "category"


class Feature(NamedTuple):
    """A candidate model feature. Its ``kind`` is ``NUMERIC`` or ``CATEGORY``."""

    kind: str
    name: str


class Rate(NamedTuple):
    """A category's row count ``f`` and fraud rate ``r``."""

    f: int
    r: float


RiskRates = dict[str, dict[str, Rate]]
"""Rates keyed by feature, then by category. Every feature has an entry for ``UNSEEN_CATEGORY``."""


def nest_rates(entries: Iterable[tuple[str, str, int, float]]) -> RiskRates:
    """Group ``(feature, category, f, r)`` entries by feature, keeping the last entry for duplicate keys."""
    rates: RiskRates = {}
    for feature, category, count, rate in entries:
        rates.setdefault(feature, {})[category] = Rate(count, rate)
    return rates


def flatten_rates(rates: RiskRates) -> list[tuple[str, str, int, float]]:
    """Flatten ``rates`` into ``(feature, category, f, r)`` entries."""
    return [
        (feature, category, *rate)
        for feature in rates
        for category, rate in rates[feature].items()
    ]


@dataclass(frozen=True)
class Manifest:
    """The model's features in input order. Those with ``rates`` are categorical; the rest are numeric."""

    features: tuple[str, ...]
    rates: RiskRates

    def __post_init__(self) -> None:
        without_fallback = [
            feature
            for feature, rates in self.rates.items()
            if UNSEEN_CATEGORY not in rates
        ]
        if without_fallback:
            raise ValueError(
                f"no '{UNSEEN_CATEGORY}' rate for: {', '.join(without_fallback)}"
            )

    @property
    def categories(self) -> tuple[str, ...]:
        """The categorical features, in input order."""
        return tuple(feature for feature in self.features if feature in self.rates)

    @property
    def numeric_layout(self) -> NumericLayout:
        """The numeric feed columns that the features are derived from."""
        non_scalar_features = {*self.rates, *NUMERIC_LAYOUT.vector_features}
        return replace(
            NUMERIC_LAYOUT,
            scalars=tuple(
                name for name in self.features if name not in non_scalar_features
            ),
        )


@dataclass(frozen=True, eq=False)
class Scaler:
    """A min-max scaler with one range per feature."""

    lo: np.ndarray
    hi: np.ndarray

    @property
    def span(self) -> np.ndarray:
        """The scaling divisors: ``hi - lo``, or 1 for a constant feature."""
        return np.where(self.hi == self.lo, 1.0, self.hi - self.lo)

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Scale a feature matrix. Values outside the fitted range are not clipped."""
        return (inputs - self.lo) / self.span


class Layer(NamedTuple):
    """A dense ReLU layer; ``weights`` has one row per output."""

    weights: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class Calibration:
    """The clusters classified as fraud and the maximum distance at which a row is flagged."""

    risky_clusters: tuple[int, ...]
    distance_limit: float | None


@dataclass(frozen=True, eq=False)
class Model:
    """All fitted state required for scoring. A centroid's row index is its cluster id."""

    version: int
    manifest: Manifest
    scaler: Scaler
    layers: tuple[Layer, ...]
    centroids: np.ndarray
    calibration: Calibration
