"""Job settings and their production defaults."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from typing import Any

UNSEEN_CATEGORY = "unseen"
"""The fallback category whose rate applies to any category missing from a risk table."""

MISSING_INPUT_VALUE = -1.0
"""The value imputed for missing model inputs before scaling."""


def yesterday() -> date:
    """Return yesterday's date, the default run date for daily jobs."""
    return date.today() - timedelta(days=1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``, open-ended if ``last`` is omitted."""

    first: date
    last: date | None = None

    def __post_init__(self) -> None:
        if self.last is not None and self.last < self.first:
            raise ValueError(
                f"the last day {self.last} is before the first day {self.first}"
            )

    @classmethod
    def single(cls, day: date) -> DateRange:
        """Return a range containing only ``day``."""
        return cls(day, day)

    @property
    def day_after(self) -> date:
        """The exclusive end date of the range."""
        if self.last is None:
            raise ValueError(f"the range from {self.first} needs a last day")
        return self.last + timedelta(days=1)

    def whole_months(self) -> DateRange:
        """Return the range expanded to full calendar months."""
        end_date = self.day_after - timedelta(days=1)
        return DateRange(
            self.first.replace(day=1),
            end_date.replace(day=monthrange(end_date.year, end_date.month)[1]),
        )

    def days(self) -> list[date]:
        """Return every date in the range in ascending order."""
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.day_after - self.first).days)
        ]


@dataclass(frozen=True)
class NumericLayout:
    """The feature columns of the numeric feed: scalars and a vector encoded as a space-separated string."""

    scalars: tuple[str, ...] = tuple(f"num_feat{number}" for number in range(1, 9))
    vector: str = "vec"
    vector_width: int = 128

    @property
    def vector_features(self) -> tuple[str, ...]:
        """The feature names of the vector's elements."""
        return tuple(f"{self.vector}_{index}" for index in range(self.vector_width))

    @property
    def features(self) -> tuple[str, ...]:
        """All numeric feature names, in the order they appear in an aggregated row."""
        return self.scalars + self.vector_features


NUMERIC_LAYOUT = NumericLayout()
CATEGORY_FEATURES = tuple(f"cat_feat{number}" for number in range(1, 28))


@dataclass(frozen=True)
class VocabularyRules:
    """Rules for selecting the categories that get their own fraud rate.

    A feature is dropped if its most frequent category accounts for less than ``min_top_share`` of the rows. For
    the remaining features, a category is kept if it is among the ``top_by_count`` most frequent, among the
    ``top_by_rate`` highest by fraud rate, or needed to cover ``coverage`` of the rows with at most
    ``coverage_cap`` categories. A category with ``min_count`` rows or fewer ranks as if its rate were 0.
    """

    min_top_share: float = 0.02
    top_by_count: int = 20
    top_by_rate: int = 20
    min_count: int = 5
    coverage: float = 0.8
    coverage_cap: int = 50


@dataclass(frozen=True)
class EncoderSettings:
    """The embedding network's ReLU layer sizes and training hyperparameters.

    The learning rate is multiplied by its decay after every epoch. Training ends after ``max_epochs``, or stops
    early after ``patience`` consecutive epochs that fail to improve the best loss by more than ``min_improvement``.
    """

    layer_sizes: tuple[int, ...] = (64, 16)
    learning_rate: float = 0.01
    learning_rate_decay: float = 0.9
    temperature: float = 0.2
    batch_size: int = 516
    max_epochs: int = 100
    min_improvement: float = 0.002
    patience: int = 5
    seed: int = 42


@dataclass(frozen=True)
class ClusterSettings:
    """Settings for clustering risky sessions and classifying clusters as risky.

    Negative (non-fraud) sessions are downsampled to one in six, so each is weighted by ``negative_weight`` when
    computing cluster purity. A cluster is risky if its purity is strictly above ``min_purity``.
    """

    count: int = 20
    seed: int = 42
    negative_weight: int = 6
    min_purity: float = 0.99


@dataclass(frozen=True)
class JobSettings:
    """Settings for the risk table and training jobs, grouped by section."""

    vocabulary: VocabularyRules = VocabularyRules()
    encoder: EncoderSettings = EncoderSettings()
    clusters: ClusterSettings = ClusterSettings()

    def changed(self, overrides: Mapping[str, Mapping[str, Any]]) -> JobSettings:
        """Return a copy with ``overrides`` applied, for example ``{"clusters": {"count": 12}}``."""
        sections = {}
        for section, values in overrides.items():
            if unknown_keys := values.keys() - asdict(self).get(section, {}).keys():
                raise ValueError(
                    f"unknown settings in '{section}': {', '.join(sorted(unknown_keys))}"
                )
            frozen_values = {
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }
            sections[section] = replace(getattr(self, section), **frozen_values)
        return replace(self, **sections)
