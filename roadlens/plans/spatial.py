"""Where accidents happen: density grid, nearby pairs and clusters along streets, street name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geo import grid_cell
from roadlens.functions.text import street_key
from roadlens.operators.counting import count_by
from roadlens.operators.filters import has_point, require
from roadlens.operators.proximity import close_pairs, linked_components
from roadlens.sources.reports import TYPED_REPORTS_SQL

_WITH = f"WITH typed_reports AS ({TYPED_REPORTS_SQL})"


def geo_cell_counts(reports: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Accidents per cell of a tenth-of-a-degree grid, for a density map."""
    located = has_point(reports)
    return count_by(
        located,
        grid_cell("start_lat", cells_per_degree).alias("lat_cell"),
        grid_cell("start_lng", cells_per_degree).alias("lng_cell"),
    ).orderBy("lat_cell", "lng_cell")


GEO_CELL_COUNTS_SQL = """SELECT CAST(floor(try_cast(start_lat AS DECIMAL(24, 10)) * 10) AS INTEGER) AS lat_cell,
  CAST(floor(try_cast(start_lng AS DECIMAL(24, 10)) * 10) AS INTEGER) AS lng_cell, count(*) AS n
FROM accident_reports
WHERE try_cast(start_lat AS DOUBLE) IS NOT NULL AND try_cast(start_lng AS DOUBLE) IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""


def hot_cell_scores(reports: DataFrame) -> DataFrame:
    """Getis-Ord Gi* score of every occupied grid cell: how far accidents around it exceed an even spread.

    A cell's neighbourhood is itself and the occupied cells that touch it.
    Every cell sends its count to the nine cells around it, so no join is
    needed. The score is NULL where all cells have equal counts, or where a
    neighbourhood holds all of them.
    """
    cells = geo_cell_counts(reports)
    whole = cells.agg(
        F.struct(
            F.count("*").alias("cells"), F.avg("n").alias("mean"), F.stddev_pop("n").alias("spread"),
            (F.min("n") == F.max("n")).alias("even"),
        )
    ).scalar()
    steps = F.array(*(F.struct(F.lit(i).alias("up"), F.lit(j).alias("right")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    own = F.when((F.col("up") == 0) & (F.col("right") == 0), F.col("n"))
    around = (
        cells.select("*", F.inline(steps))
        .groupBy((F.col("lat_cell") + F.col("up")).alias("lat_cell"), (F.col("lng_cell") + F.col("right")).alias("lng_cell"))
        .agg(F.max(own).alias("own"), F.count("*").alias("cells"), F.sum("n").alias("n_around"))
        .where("own IS NOT NULL")
    )
    size, total = F.col("cells").cast("double"), whole["cells"].cast("double")
    expected_spread = whole["spread"] * F.sqrt((total * size - size * size) / (total - 1))
    score = F.when(~whole["even"] & (size < total), (F.col("n_around") - whole["mean"] * size) / expected_spread)
    return around.select("lat_cell", "lng_cell", F.col("own").alias("n"), "cells", "n_around", score.alias("score"))


HOT_CELL_SCORES_SQL = f"""WITH cells AS ({GEO_CELL_COUNTS_SQL}),
whole AS (SELECT count(*) AS total, avg(n) AS mean, stddev_pop(n) AS spread FROM cells),
around AS (
  SELECT a.lat_cell, a.lng_cell, a.n, count(*) AS cells, CAST(sum(b.n) AS BIGINT) AS n_around
  FROM cells a JOIN cells b ON b.lat_cell BETWEEN a.lat_cell - 1 AND a.lat_cell + 1
    AND b.lng_cell BETWEEN a.lng_cell - 1 AND a.lng_cell + 1
  GROUP BY ALL)
SELECT lat_cell, lng_cell, n, cells, n_around,
  CASE WHEN spread > 0 AND cells < total THEN
    (n_around - mean * cells) / (spread * sqrt((total * cells - cells * cells) / (total - 1))) END AS score
FROM around, whole"""


def nearby_accident_pairs(reports: DataFrame, max_km: float = 0.5, max_minutes: int = 30) -> DataFrame:
    """Pairs of different accidents on one street within ``max_km`` and ``max_minutes`` of each other."""
    points = require(reports, "city", "street", "start_time", "start_lat", "start_lng").select(
        "city", "street", "id", "start_time",
        F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"),
    )
    return close_pairs(points, ["city", "street"], max_km, max_minutes)


_PAIR_HAVERSINE = """2 * 6371 * asin(least(1.0, sqrt(
  pow(sin((radians(b.start_lat) - radians(a.start_lat)) / 2), 2)
  + cos(radians(a.start_lat)) * cos(radians(b.start_lat))
    * pow(sin((radians(b.start_lng) - radians(a.start_lng)) / 2), 2))))"""

NEARBY_ACCIDENT_PAIRS_SQL = f"""{_WITH},
pts AS (SELECT DISTINCT city, street, id, start_time, start_lat, start_lng FROM typed_reports
  WHERE city IS NOT NULL AND street IS NOT NULL AND start_time IS NOT NULL
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL)
SELECT DISTINCT a.city, a.street, a.id AS id_a, b.id AS id_b
FROM pts a JOIN pts b ON a.city = b.city AND a.street = b.street AND a.id < b.id
WHERE abs(date_diff('microsecond', a.start_time, b.start_time)) <= 1800000000
  AND {_PAIR_HAVERSINE} <= 0.5"""


def hotspot_components(reports: DataFrame, max_km: float = 0.5) -> DataFrame:
    """Accidents of each named street grouped into clusters linked by chains of accidents within ``max_km``."""
    nodes = require(reports, "city", "street", "start_lat", "start_lng").select(
        "city", "street", "id", F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng")
    ).distinct()
    return linked_components(nodes, ["city", "street"], max_km)


def street_name_variants(reports: DataFrame) -> DataFrame:
    """Per city and cleaned street name: how many raw spellings map to it, and its accidents."""
    named = require(reports, "city", "street")
    return named.groupBy("city", street_key("street").alias("street_key")).agg(
        F.count_distinct("street").alias("variants"), F.count(F.lit(1)).alias("n")
    ).orderBy("city", "street_key")


STREET_NAME_VARIANTS_SQL = r"""SELECT city,
  lower(regexp_replace(regexp_replace(street, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS street_key,
  count(DISTINCT street) AS variants, count(*) AS n
FROM accident_reports WHERE city IS NOT NULL AND street IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""
