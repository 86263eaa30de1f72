"""Ordered numbering of each group's points and the triples cut from them.

A plain ``row_number`` over ``Window.partitionBy(group)`` sorts each group in
one task, so a street holding a third of the table would be one task. Here
the numbering is two-level instead:

1. All points are range-partitioned by group and point order and written to
   the checkpoint folder with their range's number. A hot street spreads over
   as many ranges as its size asks for, whatever its times and ids look like.
   Everything later reads these narrow files; the reports are read once to
   choose the ranges and once to fill them.
2. A window over (group, range) numbers points locally. Range sizes and last
   points, with one row per group and range, give each range's offset.

Groups are keyed by a struct of the group columns: a struct is never NULL,
and NULL fields inside it compare equal, so NULL cities or streets form
groups exactly as ``groupBy`` forms them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.geo import haversine_km
from roadlens.session import write_stage


def point_order(time_col: str = "start_time", tie_cols: Sequence[str] = ("id", "lat", "lng")) -> list[Column]:
    """The total order of a street's points: start time (NULL last), then id, lat, lng."""
    return [F.col(time_col).asc_nulls_last(), *(F.col(c).asc() for c in tie_cols)]


def sequence_points(
    points: DataFrame,
    group_cols: Sequence[str],
    time_col: str = "start_time",
    tie_cols: Sequence[str] = ("id", "lat", "lng"),
) -> DataFrame:
    """Number each group's points from 0 in point order and attach the previous point.

    Adds ``pos`` (bigint), and ``prev_lat`` / ``prev_lng``, the coordinates
    of point ``pos - 1`` in the same group (NULL at ``pos`` 0). Expects
    ``lat`` and ``lng`` columns.
    """
    order = point_order(time_col, tie_cols)
    ranges = write_stage(
        points.withColumn("_g", F.struct(*group_cols))
        .repartitionByRange("_g", *order)
        .withColumn("_range", F.spark_partition_id()),
        "points-in-order",
    )
    within = Window.partitionBy("_g", "_range").orderBy(*order)
    local = ranges.select(
        "*",
        (F.row_number().over(within) - 1).alias("_local"),
        F.lag(F.struct("lat", "lng")).over(within).alias("_prev"),
    )
    sizes = ranges.groupBy("_g", "_range").agg(
        F.count("*").alias("_size"),
        F.max_by(F.struct("lat", "lng"), F.struct(F.col(time_col).isNull(), time_col, *tie_cols)).alias("_last"),
    )
    before = Window.partitionBy("_g").orderBy("_range")
    offsets = sizes.select(
        "_g",
        "_range",
        F.coalesce(F.sum("_size").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(before).alias("_prev_last"),
    )
    previous = F.when(F.col("_local") == 0, F.col("_prev_last")).otherwise(F.col("_prev"))
    return local.join(offsets, ["_g", "_range"]).select(
        *points.columns,
        (F.col("_offset") + F.col("_local")).cast("bigint").alias("pos"),
        previous["lat"].alias("prev_lat"),
        previous["lng"].alias("prev_lng"),
    )


def step_distances(sequenced: DataFrame) -> DataFrame:
    """Add ``km``, the great-circle distance from each point to the one before it (NULL at pos 0)."""
    return sequenced.withColumn("km", haversine_km("prev_lat", "prev_lng", "lat", "lng"))


def cut_triples(
    sequenced: DataFrame, group_cols: Sequence[str], size: int = 3, first_time_col: str | None = None
) -> DataFrame:
    """Cut each group's numbered points into consecutive, non-overlapping chunks of ``size``.

    Returns one row per complete chunk: the group columns, ``chunk``
    (first point's number div size), the points' coordinates ``lat1, lng1``
    to ``lat<size>, lng<size>`` and the step distances ``km1`` to
    ``km<size-1>`` between consecutive points. Incomplete trailing chunks are
    dropped. Chunks are tiny and spread evenly, whatever the group sizes.
    With ``first_time_col``, the first point's value of that column is kept
    as ``first_time``.
    """
    slot = (F.col("pos") % size).cast("int")
    chunked = sequenced.withColumn("chunk", (F.col("pos") / size).cast("bigint")).withColumn("_slot", slot)
    coords = []
    for i in range(size):
        coords.append(F.max(F.when(F.col("_slot") == i, F.col("lat"))).alias(f"lat{i + 1}"))
        coords.append(F.max(F.when(F.col("_slot") == i, F.col("lng"))).alias(f"lng{i + 1}"))
    if first_time_col:
        coords.append(F.max(F.when(F.col("_slot") == 0, F.col(first_time_col))).alias("first_time"))
    grouped = chunked.groupBy(*group_cols, "chunk").agg(F.count(F.lit(1)).alias("_n"), *coords)
    kms = [
        haversine_km(f"lat{i}", f"lng{i}", f"lat{i + 1}", f"lng{i + 1}").alias(f"km{i}") for i in range(1, size)
    ]
    return grouped.where(F.col("_n") == size).select(
        *group_cols,
        F.col("chunk").cast("int").alias("chunk"),
        *(F.col(f"{a}{i}") for i in range(1, size + 1) for a in ("lat", "lng")),
        *kms,
        *([F.col("first_time")] if first_time_col else []),
    )


def qualifying(triples: DataFrame, max_step_km: float, size: int = 3) -> DataFrame:
    """Chunks whose every step is at most ``max_step_km``; the first-to-last distance is not tested."""
    cond = None
    for i in range(1, size):
        c = F.col(f"km{i}") <= F.lit(max_step_km)
        cond = c if cond is None else cond & c
    return triples.where(cond)
