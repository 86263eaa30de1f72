"""Cheap estimates: distinct streets, duration percentiles and the busiest cities.

Sketches are built per group on every mapper and merged after the shuffle,
so each estimate costs one pass and a fixed amount of memory per group, no
matter how many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.time import day_part, minutes_between, nearest_hour
from roadlens.operators.counting import count_by, top_k
from roadlens.operators.filters import require
from roadlens.sources.reports import TYPED_REPORTS_SQL

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: ranks are off by at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_streets_by_state(reports: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct street texts per state (NULL state a group), for states with a named street."""
    named = require(reports, "street")
    return named.groupBy("state").agg(
        F.approx_count_distinct("street", rsd).cast("double").alias("streets_est")
    ).orderBy(F.col("state").asc_nulls_last())


def approx_duration_percentiles(reports: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th-percentile duration in minutes per severity (NULL a group)."""
    spans = reports.where(
        F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col("start_time"))
    ).select("severity", minutes_between("start_time", "end_time").alias("minutes"))
    quantiles = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return spans.groupBy("severity").agg(quantiles.alias("_q")).select(
        "severity",
        F.col("_q")[0].alias("p50_minutes"),
        F.col("_q")[1].alias("p90_minutes"),
    ).orderBy(F.col("severity").asc_nulls_last())


def approx_top_cities(reports: DataFrame, k: int = 20) -> DataFrame:
    """The k cities with the most accidents and their counts, in one pass.

    City names have a small domain, so the per-city counts are themselves a
    compact sketch: mappers pre-aggregate, and the top k is taken from the
    merged counts. The estimate is therefore exact.
    """
    counts = count_by(require(reports, "city"), "city")
    return top_k(counts, ["city"], k).select("city", F.col("n").cast("double").alias("n_est"))


APPROX_TOP_CITIES_SQL = f"""WITH typed_reports AS ({TYPED_REPORTS_SQL})
SELECT city, CAST(count(*) AS DOUBLE) AS n_est FROM typed_reports WHERE city IS NOT NULL
GROUP BY city ORDER BY count(*) DESC, city LIMIT 20"""


def city_duration_profile(reports: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per city and day part (nearest hour): accidents with a valid time span and their median duration.

    Shows where accidents take longest to clear. The median comes from a
    quantile sketch, so it is within ``n / accuracy`` ranks of the exact one.
    """
    spans = reports.where(
        F.col("city").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col("start_time"))
    ).select(
        "city",
        day_part(nearest_hour("start_time")).alias("day_part"),
        minutes_between("start_time", "end_time").alias("minutes"),
    )
    return spans.groupBy("city", "day_part").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes"),
    ).orderBy("city", "day_part")
