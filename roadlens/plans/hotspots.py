"""Accident hotspots along streets.

A street is a (city, street) pair. Its points are its reports with both
coordinates, in order of start time (NULL last), then id, lat, lng. The
points are cut into consecutive, non-overlapping triples; a triple is a
hotspot when both of its steps are short. The busiest streets are found from
counts first, and only their points are then numbered: the top-k list holds
at most k rows, so it is broadcast into a semi-join with the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.counting import count_by, keep_keys, null_safe_condition, top_k
from roadlens.operators.filters import has_point
from roadlens.operators.sequence import cut_triples, qualifying, sequence_points, step_distances
from roadlens.schema import HOTSPOT_MAX_STEP_KM, HOTSPOT_SIZE, HOTSPOT_STREETS
from roadlens.sources.reports import TYPED_REPORTS_SQL

_WITH = f"WITH typed_reports AS ({TYPED_REPORTS_SQL})"
STREET = ["city", "street"]
POINT_TYPE = "array<array<struct<lat:double,lng:double>>>"


def street_points(reports: DataFrame) -> DataFrame:
    """Reports with both coordinates, as points: city, street, id, start_time, lat, lng."""
    return has_point(reports).select(
        "city", "street", "id", "start_time",
        F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"),
    )


def busiest_streets(reports: DataFrame, k: int = HOTSPOT_STREETS) -> DataFrame:
    """The k (city, street) pairs with the most reports; ties by city then street, NULL last."""
    return top_k(count_by(reports, *STREET), STREET, k)


BUSIEST_STREETS_SQL = f"""{_WITH}
SELECT city, street, count(*) AS n FROM typed_reports GROUP BY 1, 2
ORDER BY n DESC, city NULLS LAST, street NULLS LAST LIMIT 100"""


def _top_street_triples(reports: DataFrame, k: int, max_step_km: float, size: int) -> tuple[DataFrame, DataFrame]:
    top = busiest_streets(reports, k)
    points = keep_keys(street_points(reports), top, STREET, bounded_by=k)
    triples = qualifying(cut_triples(sequence_points(points, STREET), STREET, size), max_step_km, size)
    return top, triples


def hotspot_triples(
    reports: DataFrame,
    k: int = HOTSPOT_STREETS,
    max_step_km: float = HOTSPOT_MAX_STEP_KM,
) -> DataFrame:
    """The qualifying triples of the k busiest streets, one flat row each with its step distances."""
    _top, triples = _top_street_triples(reports, k, max_step_km, HOTSPOT_SIZE)
    return triples


def _triple_array(size: int):
    return F.array(*(F.struct(F.col(f"lat{i}").alias("lat"), F.col(f"lng{i}").alias("lng")) for i in range(1, size + 1)))


def street_hotspots(
    reports: DataFrame,
    k: int = HOTSPOT_STREETS,
    max_step_km: float = HOTSPOT_MAX_STEP_KM,
    size: int = HOTSPOT_SIZE,
) -> DataFrame:
    """One row per busiest street: its count and its hotspot triples in order (empty when none)."""
    top, triples = _top_street_triples(reports, k, max_step_km, size)
    lists = triples.groupBy(*STREET).agg(
        F.array_sort(F.collect_list(F.struct("chunk", _triple_array(size).alias("points")))).alias("_l")
    )
    t, l = top.alias("t"), lists.alias("l")
    # At most k rows on each side, but a busy street's list can be large, so
    # no broadcast is forced here; adaptive execution broadcasts it only if
    # its measured size is small.
    joined = t.join(l, null_safe_condition(t, l, STREET), "left")
    hotspots = F.coalesce(
        F.transform(F.col("l._l"), lambda x: x["points"]), F.array().cast(POINT_TYPE)
    )
    return joined.select(
        F.col("t.city").alias("city"), F.col("t.street").alias("street"), F.col("t.n").alias("n"),
        hotspots.alias("hotspots"),
    ).orderBy(F.col("n").desc(), F.col("city").asc_nulls_last(), F.col("street").asc_nulls_last())


def hotspot_counts(hotspots: DataFrame) -> DataFrame:
    """Flat view of hotspot lists: city, street, n and the number of triples."""
    return hotspots.select("city", "street", "n", F.size("hotspots").cast("bigint").alias("triples"))


def hotspot_points(
    reports: DataFrame,
    k: int = HOTSPOT_STREETS,
    max_step_km: float = HOTSPOT_MAX_STEP_KM,
) -> DataFrame:
    """One row per point of every hotspot triple of the busiest streets; duplicates kept."""
    return explode_triples(hotspot_triples(reports, k, max_step_km))


def explode_triples(triples: DataFrame, size: int = HOTSPOT_SIZE) -> DataFrame:
    """Three rows per triple row: city, street, lat, lng."""
    return triples.select("city", "street", F.inline(_triple_array(size)))


def flatten_hotspots(hotspots: DataFrame) -> DataFrame:
    """One row per point of nested hotspot lists; empty lists give nothing."""
    return hotspots.select("city", "street", F.inline(F.flatten("hotspots")))


def hotspot_json_text(hotspots: DataFrame) -> DataFrame:
    """Hotspot lists as JSON text (`[[{"lat":..,"lng":..}, ...], ...]`), so a CSV file can hold them."""
    return hotspots.select("city", "street", "n", F.to_json("hotspots").alias("hotspots_json"))


def all_street_hotspots(
    reports: DataFrame, max_step_km: float = HOTSPOT_MAX_STEP_KM, size: int = HOTSPOT_SIZE
) -> DataFrame:
    """Qualifying triples on every named street, not only the busiest; streets need at least one point."""
    named = reports.where(F.col("city").isNotNull() & F.col("street").isNotNull())
    stats = named.groupBy(*STREET).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()).alias("points"),
    ).where(F.col("points") > 0)
    triples = qualifying(
        cut_triples(sequence_points(street_points(named), STREET), STREET, size), max_step_km, size
    )
    per_street = triples.groupBy(*STREET).agg(F.count(F.lit(1)).alias("triples"))
    return stats.join(per_street, STREET, "left").select(
        *STREET, "n", "points", F.coalesce("triples", F.lit(0)).cast("bigint").alias("triples")
    )


def street_point_lists(reports: DataFrame) -> DataFrame:
    """Every street's count and its ordered list of points (empty when it has none).

    One aggregate: each group collects its points with their sort key and
    sorts the list once. The list of one street is a single value, so its
    size is the street's point count.
    """
    has = F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
    keyed = F.when(
        has,
        F.struct(
            F.col("start_time").isNull().alias("t_null"), F.col("start_time").alias("t"),
            F.col("id").alias("id"), F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"),
        ),
    )
    grouped = reports.groupBy(*STREET).agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(keyed)).alias("_pts")
    )
    return grouped.select(
        *STREET, "n",
        F.transform("_pts", lambda p: F.struct(p["lat"].alias("lat"), p["lng"].alias("lng"))).alias("points"),
    )


def street_step_distances(reports: DataFrame) -> DataFrame:
    """Every point of every street with its number and distance from the previous point."""
    seq = step_distances(sequence_points(street_points(reports), STREET))
    return seq.select("city", "street", "id", "start_time", F.col("pos").cast("int").alias("pos"), "lat", "lng", "km")


_ORDERED_POINTS_SQL = """points AS (
  SELECT city, street, id, start_time, start_lat AS lat, start_lng AS lng,
    row_number() OVER (PARTITION BY city, street
      ORDER BY start_time NULLS LAST, id, start_lat, start_lng) - 1 AS pos
  FROM {source} WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL)"""

_HAVERSINE_SQL = """2 * 6371 * asin(least(1.0, sqrt(
  pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))))"""

_TRIPLES_SQL = """triples AS (
  SELECT city, street, CAST(pos // 3 AS INTEGER) AS chunk,
    max(lat) FILTER (WHERE pos % 3 = 0) AS lat1, max(lng) FILTER (WHERE pos % 3 = 0) AS lng1,
    max(lat) FILTER (WHERE pos % 3 = 1) AS lat2, max(lng) FILTER (WHERE pos % 3 = 1) AS lng2,
    max(lat) FILTER (WHERE pos % 3 = 2) AS lat3, max(lng) FILTER (WHERE pos % 3 = 2) AS lng3,
    count(*) AS k
  FROM points GROUP BY city, street, pos // 3),
scored AS (
  SELECT city, street, chunk, lat1, lng1, lat2, lng2, lat3, lng3,
    """ + _HAVERSINE_SQL.format(lat1="lat1", lng1="lng1", lat2="lat2", lng2="lng2") + """ AS km1,
    """ + _HAVERSINE_SQL.format(lat1="lat2", lng1="lng2", lat2="lat3", lng2="lng3") + """ AS km2
  FROM triples WHERE k = 3)"""

HOTSPOT_TRIPLES_SQL = f"""{_WITH},
top AS (
  SELECT city, street FROM typed_reports GROUP BY 1, 2
  ORDER BY count(*) DESC, city NULLS LAST, street NULLS LAST LIMIT 100),
top_reports AS (
  SELECT r.* FROM typed_reports r JOIN top t
  ON r.city IS NOT DISTINCT FROM t.city AND r.street IS NOT DISTINCT FROM t.street),
{_ORDERED_POINTS_SQL.format(source="top_reports")},
{_TRIPLES_SQL}
SELECT * FROM scored WHERE km1 <= 9.995 AND km2 <= 9.995"""

HOTSPOT_POINTS_SQL = f"""{_WITH},
top AS (
  SELECT city, street FROM typed_reports GROUP BY 1, 2
  ORDER BY count(*) DESC, city NULLS LAST, street NULLS LAST LIMIT 100),
top_reports AS (
  SELECT r.* FROM typed_reports r JOIN top t
  ON r.city IS NOT DISTINCT FROM t.city AND r.street IS NOT DISTINCT FROM t.street),
{_ORDERED_POINTS_SQL.format(source="top_reports")},
{_TRIPLES_SQL},
kept AS (SELECT * FROM scored WHERE km1 <= 9.995 AND km2 <= 9.995)
SELECT city, street, lat1 AS lat, lng1 AS lng FROM kept
UNION ALL SELECT city, street, lat2, lng2 FROM kept
UNION ALL SELECT city, street, lat3, lng3 FROM kept"""

ALL_STREET_HOTSPOTS_SQL = f"""{_WITH},
named AS (SELECT * FROM typed_reports WHERE city IS NOT NULL AND street IS NOT NULL),
{_ORDERED_POINTS_SQL.format(source="named")},
{_TRIPLES_SQL},
per_street AS (
  SELECT city, street, count(*) AS triples FROM scored WHERE km1 <= 9.995 AND km2 <= 9.995 GROUP BY 1, 2),
stats AS (
  SELECT city, street, count(*) AS n,
    count(*) FILTER (WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL) AS points
  FROM named GROUP BY 1, 2)
SELECT s.city, s.street, s.n, s.points, CAST(coalesce(p.triples, 0) AS BIGINT) AS triples
FROM stats s LEFT JOIN per_street p ON p.city = s.city AND p.street = s.street
WHERE s.points > 0"""

STREET_STEP_DISTANCES_SQL = f"""{_WITH},
{_ORDERED_POINTS_SQL.format(source="typed_reports")}
SELECT p.city, p.street, p.id, p.start_time, CAST(p.pos AS INTEGER) AS pos, p.lat, p.lng,
  CASE WHEN q.pos IS NOT NULL THEN {_HAVERSINE_SQL.format(lat1="q.lat", lng1="q.lng", lat2="p.lat", lng2="p.lng")} END AS km
FROM points p LEFT JOIN points q
  ON q.city IS NOT DISTINCT FROM p.city AND q.street IS NOT DISTINCT FROM p.street AND q.pos = p.pos - 1"""



def street_hotspot_trend(
    reports: DataFrame, k: int = HOTSPOT_STREETS, max_step_km: float = HOTSPOT_MAX_STEP_KM
) -> DataFrame:
    """Qualifying hotspot triples of the busiest streets per calendar year of the triple's first point.

    Shows whether a street's hotspots are new or persistent. A triple whose
    first point has no start time counts under a NULL year.
    """
    top = busiest_streets(reports, k)
    points = keep_keys(street_points(reports), top, STREET, bounded_by=k)
    triples = qualifying(
        cut_triples(sequence_points(points, STREET), STREET, HOTSPOT_SIZE, first_time_col="start_time"),
        max_step_km,
        HOTSPOT_SIZE,
    )
    return triples.groupBy(*STREET, F.year("first_time").alias("year")).agg(
        F.count(F.lit(1)).alias("triples")
    ).orderBy(F.col("city").asc_nulls_last(), F.col("street").asc_nulls_last(), F.col("year").asc_nulls_last())


STREET_HOTSPOT_TREND_SQL = f"""{_WITH},
top AS (
  SELECT city, street FROM typed_reports GROUP BY 1, 2
  ORDER BY count(*) DESC, city NULLS LAST, street NULLS LAST LIMIT 100),
top_reports AS (
  SELECT r.* FROM typed_reports r JOIN top t
  ON r.city IS NOT DISTINCT FROM t.city AND r.street IS NOT DISTINCT FROM t.street),
{_ORDERED_POINTS_SQL.format(source="top_reports")},
firsts AS (
  SELECT city, street, pos // 3 AS chunk, start_time FROM points WHERE pos % 3 = 0),
{_TRIPLES_SQL}
SELECT s.city, s.street, CAST(year(f.start_time) AS INTEGER) AS year, count(*) AS triples
FROM scored s JOIN firsts f
  ON f.city IS NOT DISTINCT FROM s.city AND f.street IS NOT DISTINCT FROM s.street AND f.chunk = s.chunk
WHERE s.km1 <= 9.995 AND s.km2 <= 9.995
GROUP BY 1, 2, 3"""


def street_point_chunks(reports: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Every street's ordered points in consecutive chunks of at most ``chunk_size``.

    The same points in the same order as ``street_point_lists``, but no row
    holds more than ``chunk_size`` points, so a street with a huge share of
    the table becomes many bounded rows. Returns city, street, chunk (from
    0), first_pos (the number of the chunk's first point) and points.
    """
    seq = sequence_points(street_points(reports), STREET)
    chunked = seq.withColumn("chunk", (F.col("pos") / chunk_size).cast("bigint"))
    grouped = chunked.groupBy(*STREET, "chunk").agg(
        F.min("pos").alias("first_pos"),
        F.array_sort(F.collect_list(F.struct("pos", "lat", "lng"))).alias("_pts"),
    )
    return grouped.select(
        *STREET,
        "chunk",
        "first_pos",
        F.transform("_pts", lambda p: F.struct(p["lat"].alias("lat"), p["lng"].alias("lng"))).alias("points"),
    )
