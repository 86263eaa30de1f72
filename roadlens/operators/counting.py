"""Counting, ranking, top-k and reshaping operators.

Counts are plain ``groupBy().agg(count)``, which Spark runs as a partial
aggregate before the shuffle and a final one after it, so a hot key is
pre-aggregated on every mapper and never ships its rows. Rankings sort only
the aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of keys a top-k list may hold and still be broadcast: the
# list is a ``limit(k)`` result, so k itself bounds what is broadcast.
MAX_BROADCAST_KEYS = 100_000


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per key combination; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rank_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Largest measure first, then keys ascending with NULLs last: a total order for exact cuts."""
    return [F.col(measure).desc(), *(F.col(k).asc_nulls_last() for k in keys)]


def rank_by_count(counts: DataFrame, keys: Sequence[str], measure: str = "n") -> DataFrame:
    """Sort counts largest first, ties broken by the keys."""
    return counts.orderBy(*rank_order(measure, keys))


def top_k(counts: DataFrame, keys: Sequence[str], k: int, measure: str = "n") -> DataFrame:
    """The k largest groups, ties broken by the keys; planned as a per-partition top-k merge."""
    return rank_by_count(counts, keys, measure).limit(k)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equality on every key, with NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def keep_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str], bounded_by: int | None) -> DataFrame:
    """Rows of ``df`` whose key combination appears in ``keys_df`` (NULL matches NULL).

    ``bounded_by`` is the proven row bound of ``keys_df`` (for example the k of
    a top-k). The key list is broadcast only when that bound is known and
    small; otherwise Spark plans a shuffled semi-join.
    """
    right = keys_df.select(*keys)
    if bounded_by is not None and bounded_by <= MAX_BROADCAST_KEYS:
        right = F.broadcast(right)
    left = df.alias("_l")
    right = right.alias("_r")
    return left.join(right, null_safe_condition(left, right, keys), "left_semi")


def flags_to_rows(
    wide: DataFrame, ids: Sequence[str], names: Sequence[str], variable: str, value: str = "n"
) -> DataFrame:
    """Turn one column per flag count into (name, count) rows, keeping the id columns."""
    return wide.unpivot(list(ids), list(names), variable, value)


def count_flags(
    df: DataFrame, ids: Sequence[str], flags: Sequence[str], names: Sequence[str], variable: str
) -> DataFrame:
    """Rows whose flag is true, one row per id group and flag; zero counts are kept.

    All flags are counted in one aggregate, so the table is scanned once.
    """
    counts = [F.count_if(F.col(f)).alias(name) for f, name in zip(flags, names)]
    wide = df.groupBy(*ids).agg(*counts) if ids else df.agg(*counts)
    return flags_to_rows(wide, ids, names, variable)


def count_matrix(
    long: DataFrame,
    row: str,
    column: str,
    values: Sequence[object],
    names: Sequence[str],
    measure: str = "n",
) -> DataFrame:
    """Lay long counts out as a grid: one row per ``row`` key, one column per listed ``column`` value.

    Absent cells stay NULL. The column values are listed, so the pivot needs
    no extra pass to find them.
    """
    grid = long.groupBy(row).pivot(column, list(values)).agg(F.sum(measure))
    renamed = [F.col(f"`{v}`").cast("bigint").alias(n) for v, n in zip(values, names)]
    return grid.select(row, *renamed)


CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "weekday": F.dayofweek,
    "hour": F.hour,
}


def count_by_time(df: DataFrame, parts: Sequence[str], *keys: str, time_col: str = "start_time") -> DataFrame:
    """Rows per calendar part(s) of a timestamp (year, month, weekday, hour), optionally with other keys."""
    return count_by(df, *(CALENDAR_PARTS[p](time_col).alias(p) for p in parts), *keys)


def regroup(counts: DataFrame, *keys: str | Column, measure: str = "n") -> DataFrame:
    """Sum finer counts into coarser groups (for example hours into day parts)."""
    return counts.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(measure))


def align_counts(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner equi-join of two count tables on their keys; keys present on one side only drop out.

    Both sides are aggregates; Spark picks the join strategy from their
    measured sizes.
    """
    return left.join(right, list(on), "inner")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of a column in ascending order (series keys for charts)."""
    return df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)
