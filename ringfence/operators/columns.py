"""Column validation and reshaping helpers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode

from ringfence.functions.constants import nested_literal


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Fail fast if ``df`` is missing any of the columns in ``names``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(
            f"columns missing from {description}: {', '.join(missing)}"
        )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names, raising ``ValueError`` if this produces duplicates."""
    names = [name.lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"columns that differ only in case: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, since file headers may contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def _as_category(feature: str) -> str:
    return f"coalesce(cast({quoted(feature)} AS string), '')"


def fill_missing_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast ``features`` to string and replace nulls with ``''``, which is treated as a regular category."""
    require_columns(df, features, "the table of categories")
    return df.withColumns(
        {feature: expr(_as_category(feature)) for feature in features}
    )


def category_array(features: Sequence[str]) -> Column:
    """Combine the category columns into a string array, replacing nulls with ``''``."""
    return expr(f"array({', '.join(map(_as_category, features))})").cast(
        "array<string>"
    )


def expand_array(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Replace an array column with one column per element, using null where the array is too short."""
    elements = (
        f"get(`{column}`, {position}) AS {quoted(name)}"
        for position, name in enumerate(names)
    )
    return df.selectExpr("*", *elements).drop(column)


def unpivot_array(
    df: DataFrame,
    values: Column | str,
    features: Sequence[str],
    value_name: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode ``values`` into one row per element, with ``feature_index``, ``feature`` and the ``keep`` columns."""
    exploded = df.select(*keep, posexplode(values).alias("feature_index", value_name))
    return exploded.withColumn("feature", feature_name(features))


def feature_name(features: Sequence[str]) -> Column:
    """Look up the feature name for ``feature_index``. It is cheaper to group by index and add the name afterwards."""
    return nested_literal(features, "array<string>")[col("feature_index")]
