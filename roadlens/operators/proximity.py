"""Finding nearby points without comparing every pair in a group.

Points become unit vectors on the sphere and are cut into cubes sized to the
distance threshold. Each point is joined only with points of the cubes its
own position can reach (an equi-join Spark hash-partitions), and exact
distances are checked on those candidates. A long street therefore spreads
over many cubes: its points are never compared all against all.

* Pairs in time and space: the blocking key is (group, time bucket, cube).
  Buckets and cubes are wide next to the thresholds, so that few points lie
  near enough to a border to be sent to a neighbour as well.
* Connected clusters: cubes have a diagonal just under the threshold chord,
  so all points of one cube are linked to each other and a cube stands for
  all its points. One point of each small part of a cube links most
  neighbouring cubes. Only where two neighbours are still in different
  clusters are all points of the parts between them compared.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geo import chord_for_km, haversine_km, unit_vector
from roadlens.functions.time import exact_seconds_between, wall_minute_number
from roadlens.operators.components import connected_components
from roadlens.session import write_stage

#: Parts of a cube along each axis.
PARTS = 3


def _minutes_bucket(ts: Column, minutes: int) -> Column:
    return F.floor(wall_minute_number(ts) / F.lit(minutes)).cast("bigint")


def _cube_columns(side: float) -> list[Column]:
    """Integer cube coordinates (``_cx``, ``_cy``, ``_cz``) and fractional positions inside the cube."""
    cols = []
    for axis, value in zip("xyz", unit_vector("lat", "lng")):
        scaled = value / F.lit(side)
        cols.append(F.floor(scaled).cast("bigint").alias(f"_c{axis}"))
        cols.append((scaled - F.floor(scaled)).alias(f"_f{axis}"))
    return cols


def _reachable(side: float, chord: float) -> Column:
    """True when the cube at offset (ox, oy, oz) lies within ``chord`` of the point itself."""
    box_distance = F.sqrt(
        F.pow(_box_gap(F.col("_fx"), F.col("ox"), side), 2)
        + F.pow(_box_gap(F.col("_fy"), F.col("oy"), side), 2)
        + F.pow(_box_gap(F.col("_fz"), F.col("oz"), side), 2)
    )
    return box_distance <= F.lit(chord * (1 + 1e-6))


def close_pairs(
    points: DataFrame,
    group_cols: Sequence[str],
    max_km: float,
    max_minutes: int,
) -> DataFrame:
    """Unordered pairs of different ids in one group within ``max_km`` and ``max_minutes``.

    ``points`` has the group columns, ``id``, ``start_time``, ``lat``,
    ``lng``. Returns the group columns, ``id_a`` < ``id_b``, one row per pair
    however many of their rows qualify.
    """
    chord = chord_for_km(max_km)
    side = 16.0 * chord
    bucket_minutes = 2 * max_minutes
    keyed = points.select(*group_cols, "id", "start_time", "lat", "lng").distinct().select(
        "*", _minutes_bucket(F.col("start_time"), bucket_minutes).alias("_t"), *_cube_columns(side)
    )
    # The earlier point of a pair looks for the later one: in its own time
    # bucket, and in the next if that begins within max_minutes. Along each
    # axis it can only reach its own cube and the neighbour on the side of the
    # cube it lies in.
    last_bucket = F.floor((wall_minute_number(F.col("start_time")) + max_minutes) / F.lit(bucket_minutes))
    toward = {a: F.when(F.col(f"_f{a}") >= 0.5, F.lit(1)).otherwise(F.lit(-1)) for a in "xyz"}
    offsets = F.array(
        *(
            F.struct(
                F.lit(dt).alias("dt"),
                (toward["x"] * i).alias("ox"), (toward["y"] * j).alias("oy"), (toward["z"] * k).alias("oz"),
            )
            for dt in (0, 1)
            for i, j, k in itertools.product((0, 1), repeat=3)
        )
    )
    left = (
        keyed.select("*", F.inline(offsets))
        .where((F.col("_t") + F.col("dt") <= last_bucket) & _reachable(side, chord))
        .select(
            *(F.col(c).alias(f"a_{c}") for c in group_cols),
            F.col("id").alias("a_id"), F.col("start_time").alias("a_t"),
            F.col("lat").alias("a_lat"), F.col("lng").alias("a_lng"),
            (F.col("_t") + F.col("dt")).alias("k_t"),
            (F.col("_cx") + F.col("ox")).alias("k_x"),
            (F.col("_cy") + F.col("oy")).alias("k_y"),
            (F.col("_cz") + F.col("oz")).alias("k_z"),
        )
    )
    right = keyed.select(
        *group_cols, "id", "start_time", "lat", "lng",
        F.col("_t").alias("k_t"), F.col("_cx").alias("k_x"), F.col("_cy").alias("k_y"), F.col("_cz").alias("k_z"),
    )
    keys = ("k_t", "k_x", "k_y", "k_z")
    cond = [left[f"a_{c}"] == right[c] for c in group_cols] + [left[k] == right[k] for k in keys]
    # Both sides grow with the data, and the planner's estimate of the
    # exploded side ignores the fan-out, so the join is pinned to sort-merge.
    joined = left.join(right.hint("merge"), cond)
    gap = F.abs(exact_seconds_between(F.col("a_t"), F.col("start_time")))
    in_order = (F.col("a_t") < F.col("start_time")) | ((F.col("a_t") == F.col("start_time")) & (F.col("a_id") < F.col("id")))
    close = joined.where(
        in_order
        & (F.col("a_id") != F.col("id"))
        & (gap <= F.lit(max_minutes * 60))
        & (haversine_km("a_lat", "a_lng", "lat", "lng") <= F.lit(max_km))
    )
    return close.select(
        *group_cols,
        F.least("a_id", "id").alias("id_a"),
        F.greatest("a_id", "id").alias("id_b"),
    ).distinct()


def _cube_offsets(reach: int) -> list[tuple[int, int, int]]:
    """Neighbour offsets with the first non-zero coordinate positive: each cube pair once."""
    out = []
    for d in itertools.product(range(-reach, reach + 1), repeat=3):
        first = next((v for v in d if v != 0), 0)
        if first > 0:
            out.append(d)
    return out


def _box_gap(frac: Column, offset: Column, side: float) -> Column:
    """Distance along one axis from a point (at fraction ``frac`` of its cube) to the cube ``offset`` away."""
    return (
        F.when(offset > 0, (offset - frac) * side)
        .when(offset < 0, (frac + F.abs(offset) - 1) * side)
        .otherwise(F.lit(0.0))
    )


def _part_gap(first: Column, last: Column, other_first: Column, other_last: Column) -> Column:
    """Along one axis, how many parts lie between two runs of parts."""
    return F.greatest(other_first - last - 1, first - other_last - 1, F.lit(0))


def _cube_pairs(parts: DataFrame, group_cols: Sequence[str], max_km: float, side: float) -> DataFrame:
    """Neighbouring cubes that may hold linked points; ``linked`` where points standing for their parts show it."""
    chord = chord_for_km(max_km)
    within = chord * (1 + 1e-6) / (side / PARTS)
    offsets = F.array(
        *(
            F.struct(F.lit(a).alias("ox"), F.lit(b).alias("oy"), F.lit(c).alias("oz"))
            for a, b, c in _cube_offsets(math.ceil(chord / side))
        )
    )
    target = {a: F.col(f"_c{a}") + F.col(f"o{a}") for a in "xyz"}
    to_cube = sum(
        F.pow(_part_gap(F.col(f"_p{a}"), F.col(f"_p{a}"), target[a] * PARTS, target[a] * PARTS + (PARTS - 1)), 2) for a in "xyz"
    )
    # Cubes that the sphere does not pass through hold no points.
    from_centre = F.sqrt(sum(F.pow((target[a] + 0.5) * side, 2) for a in "xyz"))
    left = (
        parts.select("*", F.inline(offsets))
        .where((to_cube <= within**2) & (F.abs(from_centre - 1) <= side))
        .select(
            *(F.col(c).alias(f"a_{c}") for c in group_cols),
            F.col("lat").alias("a_lat"), F.col("lng").alias("a_lng"), F.col("cube").alias("a_cube"),
            *(F.col(f"_p{a}").alias(f"a_p{a}") for a in "xyz"),
            *(target[a].alias(f"k_{a}") for a in "xyz"),
        )
    )
    right = parts.select(
        *group_cols, "lat", "lng", "cube", "_px", "_py", "_pz", *(F.col(f"_c{a}").alias(f"k_{a}") for a in "xyz")
    )
    cond = [left[f"a_{c}"] == right[c] for c in group_cols] + [left[f"k_{a}"] == right[f"k_{a}"] for a in "xyz"]
    between = sum(
        F.pow(_part_gap(F.col(f"a_p{a}"), F.col(f"a_p{a}"), F.col(f"_p{a}"), F.col(f"_p{a}")), 2) for a in "xyz"
    )
    return (
        left.join(right.hint("merge"), cond)
        .where(between <= within**2)
        .groupBy(F.col("a_cube").alias("a"), F.col("cube").alias("b"))
        .agg(F.bool_or(haversine_km("a_lat", "a_lng", "lat", "lng") <= F.lit(max_km)).alias("linked"))
    )


def _late_links(
    apart: DataFrame, parts: DataFrame, points: DataFrame, group_cols: Sequence[str], max_km: float, side: float
) -> DataFrame:
    """Those of the cube pairs ``apart`` that hold linked points, from all points of the parts within reach."""
    within = chord_for_km(max_km) * (1 + 1e-6) / (side / PARTS)
    place = ["_px", "_py", "_pz"]
    far = [f"b{c}" for c in place]
    between = sum(F.pow(_part_gap(F.col(c), F.col(c), F.col(f), F.col(f)), 2) for c, f in zip(place, far))
    facing = (
        apart.join(parts.select(F.col("cube").alias("a"), *group_cols, *place), "a")
        .join(parts.select("cube", *place).toDF("b", *far), "b")
        .where(between <= within**2)
    )
    spots = points.select(*group_cols, *place, "lat", "lng")
    return (
        facing.join(spots, [*group_cols, *place])
        .join(spots.toDF(*group_cols, *far, "b_lat", "b_lng"), [*group_cols, *far])
        .where(haversine_km("lat", "lng", "b_lat", "b_lng") <= F.lit(max_km))
        .select("a", "b")
        .distinct()
    )


def linked_components(nodes: DataFrame, group_cols: Sequence[str], max_km: float) -> DataFrame:
    """Clusters of nodes linked by chains of nodes at most ``max_km`` apart, within each group.

    ``nodes`` has the group columns, ``id``, ``lat``, ``lng`` (distinct).
    Returns each node with ``component``, the smallest id of its cluster,
    and ``size``, the cluster's node count. Groups are matched on non-NULL
    keys. The nodes are written to the checkpoint folder once.
    """
    side = chord_for_km(max_km) / math.sqrt(3.0) * (1 - 1e-9)
    place = [F.floor(v / F.lit(side / PARTS)).cast("bigint").alias(f"_p{a}") for a, v in zip("xyz", unit_vector("lat", "lng"))]
    cube = [F.floor(F.col(f"_p{a}") / PARTS).cast("bigint").alias(f"_c{a}") for a in "xyz"]
    cube_key = [*group_cols, "_cx", "_cy", "_cz"]
    points = write_stage(nodes.select(*group_cols, "id", "lat", "lng"), "points").select("*", *place).select("*", *cube)
    # The smallest latitude and a longitude found with it are a point of the part.
    parts = write_stage(
        points.groupBy(*cube_key, "_px", "_py", "_pz").agg(
            F.min("lat").alias("lat"), F.min_by("lng", "lat").alias("lng"),
            F.min("id").alias("_min_id"), F.count("*").alias("_nodes"),
        ),
        "parts",
    )
    # Written before use, the numbers of the cubes stay the same.
    cubes = write_stage(
        parts.groupBy(*cube_key)
        .agg(F.min("_min_id").alias("_min_id"), F.sum("_nodes").alias("_nodes"))
        .withColumn("cube", F.monotonically_increasing_id()),
        "cubes",
    )
    parts = parts.drop("_min_id", "_nodes").join(cubes.select(*cube_key, "cube"), cube_key)
    pairs = write_stage(_cube_pairs(parts, group_cols, max_km, side), "cube-pairs")
    labels = connected_components(pairs.where("linked").select("a", "b"))
    # A cube without links is a cluster of its own.
    apart = (
        pairs.where("NOT linked")
        .join(labels.toDF("a", "a_label"), "a", "left")
        .join(labels.toDF("b", "b_label"), "b", "left")
        .where(F.coalesce("a_label", "a") != F.coalesce("b_label", "b"))
        .select("a", "b")
    )
    late = write_stage(_late_links(apart, parts, points, group_cols, max_km, side), "links")
    if not late.isEmpty():
        labels = connected_components(labels.toDF("a", "b").union(late))
    labelled = cubes.join(labels.toDF("cube", "label"), "cube", "left").withColumn("label", F.coalesce("label", "cube"))
    clusters = labelled.groupBy("label").agg(F.min("_min_id").alias("component"), F.sum("_nodes").alias("size"))
    cube_clusters = labelled.select(*cube_key, "label").join(clusters, "label")
    return points.join(cube_clusters, cube_key).select(*group_cols, "id", "lat", "lng", "component", "size")
