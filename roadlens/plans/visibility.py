"""Low-visibility accidents compared across severity bands.

Both bands come from one conditional aggregate over one scan; no join is
needed to put them side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.labels import is_high_band, is_low_band
from roadlens.operators.counting import count_by, count_matrix
from roadlens.operators.filters import is_low_visibility, low_visibility
from roadlens.schema import LOW_VISIBILITY_MILES
from roadlens.sources.reports import TYPED_REPORTS_SQL

_WITH = f"WITH typed_reports AS ({TYPED_REPORTS_SQL})"


def low_visibility_by_state(reports: DataFrame, band: str, max_miles: float = LOW_VISIBILITY_MILES) -> DataFrame:
    """States ranked by low-visibility accidents in the `low` (1-2) or `high` (3-4) severity band."""
    in_band = is_low_band("severity") if band == "low" else is_high_band("severity")
    rows = low_visibility(reports, max_miles).where(in_band)
    return count_by(rows, "state").orderBy(F.col("n").desc(), F.col("state").asc_nulls_last())


def low_visibility_low_severity_by_state(reports: DataFrame) -> DataFrame:
    """States ranked by low-visibility accidents of severity one or two."""
    return low_visibility_by_state(reports, "low")


def low_visibility_high_severity_by_state(reports: DataFrame) -> DataFrame:
    """States ranked by low-visibility accidents of severity three or four."""
    return low_visibility_by_state(reports, "high")


LOW_VISIBILITY_LOW_SEVERITY_BY_STATE_SQL = f"""{_WITH}
SELECT state, count(*) AS n FROM typed_reports WHERE visibility_mi <= 5.0 AND severity IN (1, 2)
GROUP BY 1 ORDER BY n DESC, state NULLS LAST"""

LOW_VISIBILITY_HIGH_SEVERITY_BY_STATE_SQL = f"""{_WITH}
SELECT state, count(*) AS n FROM typed_reports WHERE visibility_mi <= 5.0 AND severity IN (3, 4)
GROUP BY 1 ORDER BY n DESC, state NULLS LAST"""


def visibility_severity_by_state(reports: DataFrame, max_miles: float = LOW_VISIBILITY_MILES) -> DataFrame:
    """Both bands side by side for states that have low-visibility accidents in each band."""
    low_vis = is_low_visibility(max_miles)
    counts = reports.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count_if(low_vis & is_low_band("severity")).alias("n_low"),
        F.count_if(low_vis & is_high_band("severity")).alias("n_high"),
    )
    return counts.where((F.col("n_low") > 0) & (F.col("n_high") > 0)).orderBy("n_low", "state")


VISIBILITY_SEVERITY_BY_STATE_SQL = f"""{_WITH},
counts AS (
  SELECT state,
    count(*) FILTER (WHERE visibility_mi <= 5.0 AND severity IN (1, 2)) AS n_low,
    count(*) FILTER (WHERE visibility_mi <= 5.0 AND severity IN (3, 4)) AS n_high
  FROM typed_reports WHERE state IS NOT NULL GROUP BY 1)
SELECT state, n_low, n_high FROM counts WHERE n_low > 0 AND n_high > 0 ORDER BY n_low, state"""


def low_visibility_monthly(reports: DataFrame, max_miles: float = LOW_VISIBILITY_MILES) -> DataFrame:
    """Monthly low-visibility accidents split by severity band; either count can be 0."""
    low_vis = low_visibility(reports, max_miles).where(
        is_low_band("severity") | is_high_band("severity")
    )
    return low_vis.groupBy(
        F.year("start_time").alias("year"), F.month("start_time").alias("month")
    ).agg(
        F.count_if(is_low_band("severity")).alias("n_low"),
        F.count_if(is_high_band("severity")).alias("n_high"),
    ).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


LOW_VISIBILITY_MONTHLY_SQL = f"""{_WITH}
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
  count(*) FILTER (WHERE severity IN (1, 2)) AS n_low,
  count(*) FILTER (WHERE severity IN (3, 4)) AS n_high
FROM typed_reports WHERE visibility_mi <= 5.0 AND severity IN (1, 2, 3, 4)
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""



# Visibility bands in miles: [0, 1), [1, 3), [3, 5], (5, 10), [10, ...); band 3 ends at the low-visibility limit.
VISIBILITY_BANDS = ("under_1", "1_to_3", "3_to_5", "5_to_10", "10_plus")


def visibility_band(visibility: str = "visibility_mi"):
    """Name of the visibility band of a reading; NULL stays NULL."""
    v = F.col(visibility)
    return (
        F.when(v < 1, "under_1").when(v < 3, "1_to_3").when(v <= 5, "3_to_5").when(v < 10, "5_to_10")
        .when(v >= 10, "10_plus")
    )


def weather_visibility_bands(reports: DataFrame) -> DataFrame:
    """Accidents per weather condition (NULL a group) and visibility band, laid out as a grid.

    One row per weather condition with at least one reading in a band; a
    cell is NULL when the condition has no accident in that band.
    """
    banded = count_by(reports.where(F.col("visibility_mi").isNotNull()), "weather_condition", visibility_band().alias("band"))
    return count_matrix(
        banded, "weather_condition", "band", VISIBILITY_BANDS, tuple(f"vis_{b}" for b in VISIBILITY_BANDS)
    ).orderBy(F.col("weather_condition").asc_nulls_last())


WEATHER_VISIBILITY_BANDS_SQL = f"""{_WITH},
banded AS (
  SELECT weather_condition,
    CASE WHEN visibility_mi < 1 THEN 'under_1' WHEN visibility_mi < 3 THEN '1_to_3'
      WHEN visibility_mi <= 5 THEN '3_to_5' WHEN visibility_mi < 10 THEN '5_to_10' ELSE '10_plus' END AS band
  FROM typed_reports WHERE visibility_mi IS NOT NULL)
SELECT weather_condition,
  {", ".join(f"CAST(sum(1) FILTER (WHERE band = '{b}') AS BIGINT) AS vis_{b}" for b in VISIBILITY_BANDS)}
FROM banded GROUP BY 1"""
