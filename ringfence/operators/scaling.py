"""Min-max scaling of the ``features`` array.

MLlib's scaler maps a constant feature to 0.5. This one maps it to 0 and preserves any deviation in new data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode, zip_with

from ringfence.functions.constants import nested_literal
from ringfence.model import Scaler


def fit_minmax(df: DataFrame) -> Scaler | None:
    """Fit a scaler to the element-wise minimum and maximum of ``features``. Return None if there are no rows."""
    ranges = (
        df.select(posexplode("features").alias("position", "value"))
        .groupBy("position")
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    if not ranges:
        return None
    _, lo, hi = zip(*sorted(ranges))
    return Scaler(np.array(lo), np.array(hi))


def apply_minmax(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Scale ``features``. Values outside the fitted range are not clipped."""
    ranges = [{"lo": lo, "span": span} for lo, span in zip(scaler.lo, scaler.span)]
    scaled = zip_with(
        "features",
        nested_literal(ranges, "array<struct<lo: double, span: double>>"),
        lambda value, feature_range: (value - feature_range["lo"])
        / feature_range["span"],
    )
    return df.withColumn("features", scaled)
