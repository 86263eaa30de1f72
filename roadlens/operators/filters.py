"""Row filters. Each is a plain predicate, so Catalyst pushes it into the scan where it can."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.schema import LOW_VISIBILITY_MILES


def in_city(df: DataFrame, city: str) -> DataFrame:
    """Rows whose city is exactly ``city`` (case-sensitive; namesakes in all states)."""
    return df.where(F.col("city") == F.lit(city))


def keep_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose column equals one of the listed values exactly."""
    return df.where(F.col(column).isin(list(values)))


def require(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def is_low_visibility(max_miles: float = LOW_VISIBILITY_MILES):
    """Visibility at or below the limit; NULL visibility is not low."""
    return F.col("visibility_mi") <= F.lit(max_miles)


def low_visibility(df: DataFrame, max_miles: float = LOW_VISIBILITY_MILES) -> DataFrame:
    """Rows with visibility at or below the limit."""
    return df.where(is_low_visibility(max_miles))


def has_point(df: DataFrame) -> DataFrame:
    """Rows with both a latitude and a longitude."""
    return require(df, "start_lat", "start_lng")


def has_feature(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose road-feature flag is true (NULL flags are not true)."""
    return df.where(F.col(flag))
