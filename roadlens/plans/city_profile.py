"""One city's profile, road-feature counts and the city/weather/daylight rankings.

The city filter is an equality on a plain column, so it reaches the Parquet
scan as a pushed filter. Road-feature counts take all thirteen flags in one
aggregate over one scan and are then unpivoted to rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.time import day_part, nearest_hour
from roadlens.operators.counting import count_by, count_flags, count_matrix, rank_by_count, top_k
from roadlens.operators.filters import in_city, keep_values
from roadlens.schema import CITY_WEATHER, DAY_PART_NAMES, PROFILE_CITY, ROAD_FEATURE_COLUMNS, ROAD_FEATURES
from roadlens.sources.reports import TYPED_REPORTS_SQL

_WITH = f"WITH typed_reports AS ({TYPED_REPORTS_SQL})"

# DuckDB form of the day part of a start time, by its nearest hour.
_DAY_PART_SQL = """CASE
  WHEN hour(start_time + INTERVAL 30 MINUTE) BETWEEN 5 AND 8 THEN 'Early Morning'
  WHEN hour(start_time + INTERVAL 30 MINUTE) BETWEEN 9 AND 12 THEN 'Late Morning'
  WHEN hour(start_time + INTERVAL 30 MINUTE) BETWEEN 13 AND 15 THEN 'Early Afternoon'
  WHEN hour(start_time + INTERVAL 30 MINUTE) BETWEEN 16 AND 17 THEN 'Late Afternoon'
  WHEN hour(start_time + INTERVAL 30 MINUTE) BETWEEN 18 AND 20 THEN 'Early Evening'
  WHEN hour(start_time + INTERVAL 30 MINUTE) BETWEEN 21 AND 23 THEN 'Night'
  WHEN hour(start_time + INTERVAL 30 MINUTE) BETWEEN 0 AND 4 THEN 'Night' END"""


def _sql_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def city_weather_day_part_counts(
    reports: DataFrame, city: str = PROFILE_CITY, conditions: Sequence[str] = CITY_WEATHER
) -> DataFrame:
    """One city's accidents by listed weather condition and day part (nearest hour), largest first."""
    rows = keep_values(in_city(reports, city), "weather_condition", conditions)
    counts = count_by(rows, "city", "weather_condition", day_part(nearest_hour("start_time")).alias("day_part"))
    return rank_by_count(counts, ["weather_condition", "day_part"])


CITY_WEATHER_DAY_PART_COUNTS_SQL = f"""{_WITH}
SELECT city, weather_condition, {_DAY_PART_SQL} AS day_part, count(*) AS n
FROM typed_reports WHERE city = 'Houston' AND weather_condition IN ({_sql_list(CITY_WEATHER)})
GROUP BY 1, 2, 3 ORDER BY n DESC"""


def city_severity_day_part_counts(reports: DataFrame, city: str = PROFILE_CITY) -> DataFrame:
    """One city's accidents by severity and day part (nearest hour); no weather filter."""
    counts = count_by(
        in_city(reports, city), "city", "severity", day_part(nearest_hour("start_time")).alias("day_part")
    )
    return counts.orderBy(F.col("severity").asc_nulls_last(), F.col("day_part").asc_nulls_last())


CITY_SEVERITY_DAY_PART_COUNTS_SQL = f"""{_WITH}
SELECT city, severity, {_DAY_PART_SQL} AS day_part, count(*) AS n
FROM typed_reports WHERE city = 'Houston' GROUP BY 1, 2, 3"""


def city_top_streets(reports: DataFrame, city: str = PROFILE_CITY, k: int = 20) -> DataFrame:
    """A city's k busiest streets by exact text; ties broken by street, NULL last."""
    return top_k(count_by(in_city(reports, city), "street"), ["street"], k)


CITY_TOP_STREETS_SQL = f"""{_WITH}
SELECT street, count(*) AS n FROM typed_reports WHERE city = 'Houston'
GROUP BY 1 ORDER BY n DESC, street NULLS LAST LIMIT 20"""


def city_road_feature_counts(reports: DataFrame, city: str = PROFILE_CITY) -> DataFrame:
    """Accidents near each of the 13 road features in one city; always 13 rows, zeros kept."""
    return count_flags(in_city(reports, city), [], ROAD_FEATURE_COLUMNS, ROAD_FEATURES, "feature")


def _feature_union_sql(where: str, group: str | None) -> str:
    parts = []
    for flag, name in zip(ROAD_FEATURE_COLUMNS, ROAD_FEATURES):
        if group:
            parts.append(
                f"SELECT {group}, '{name}' AS feature, count(*) FILTER (WHERE {flag}) AS n "
                f"FROM typed_reports {where} GROUP BY {group}"
            )
        else:
            parts.append(
                f"SELECT '{name}' AS feature, count(*) FILTER (WHERE {flag}) AS n FROM typed_reports {where}"
            )
    return "\nUNION ALL ".join(parts)


CITY_ROAD_FEATURE_COUNTS_SQL = f"""{_WITH}
{_feature_union_sql("WHERE city = 'Houston'", None)}"""


def road_feature_counts_by_state(reports: DataFrame) -> DataFrame:
    """Accidents near each road feature for every state (NULL state included); zeros kept."""
    return count_flags(reports, ["state"], ROAD_FEATURE_COLUMNS, ROAD_FEATURES, "feature")


ROAD_FEATURE_COUNTS_BY_STATE_SQL = f"""{_WITH}
{_feature_union_sql("", "state")}"""


def city_weather_light_counts(reports: DataFrame) -> DataFrame:
    """Every (city, weather, daylight) combination ranked by accidents."""
    keys = ["city", "weather_condition", "sunrise_sunset"]
    return rank_by_count(count_by(reports, *keys), keys)


CITY_WEATHER_LIGHT_COUNTS_SQL = f"""{_WITH}
SELECT city, weather_condition, sunrise_sunset, count(*) AS n FROM typed_reports
GROUP BY 1, 2, 3 ORDER BY n DESC"""


def city_weather_light_hour_counts(reports: DataFrame) -> DataFrame:
    """Every (city, weather, daylight, nearest hour) combination ranked by accidents."""
    keys = ["city", "weather_condition", "sunrise_sunset", "hour"]
    counts = count_by(
        reports, "city", "weather_condition", "sunrise_sunset", nearest_hour("start_time").alias("hour")
    )
    return rank_by_count(counts, keys)


CITY_WEATHER_LIGHT_HOUR_COUNTS_SQL = f"""{_WITH}
SELECT city, weather_condition, sunrise_sunset,
  CAST(hour(start_time + INTERVAL 30 MINUTE) AS INTEGER) AS hour, count(*) AS n
FROM typed_reports GROUP BY 1, 2, 3, 4 ORDER BY n DESC"""


DAY_PART_COLUMNS = ("early_morning", "late_morning", "early_afternoon", "late_afternoon", "early_evening", "night")


def weather_day_part_matrix(weather_day_parts: DataFrame) -> DataFrame:
    """Lay (weather, day part) counts out as a grid, one row per weather condition; NULL day parts left out."""
    known = weather_day_parts.where(F.col("day_part").isNotNull()).select("weather_condition", "day_part", "n")
    return count_matrix(known, "weather_condition", "day_part", DAY_PART_NAMES, DAY_PART_COLUMNS).orderBy(
        "weather_condition"
    )


WEATHER_DAY_PART_MATRIX_SQL = f"""{_WITH},
parts AS (
  SELECT weather_condition, {_DAY_PART_SQL} AS day_part, count(*) AS n
  FROM typed_reports WHERE city = 'Houston' AND weather_condition IN ({_sql_list(CITY_WEATHER)})
  GROUP BY 1, 2)
SELECT weather_condition,
  {", ".join(f"CAST(sum(n) FILTER (WHERE day_part = '{p}') AS BIGINT) AS {c}" for p, c in zip(DAY_PART_NAMES, DAY_PART_COLUMNS))}
FROM parts WHERE day_part IS NOT NULL GROUP BY 1 ORDER BY 1"""


SEVERITY_COLUMNS = ("severity_1", "severity_2", "severity_3", "severity_4")


def day_part_severity_matrix(severity_day_parts: DataFrame) -> DataFrame:
    """Lay (day part, severity) counts out as a grid for stacked bars; NULL severities left out."""
    known = severity_day_parts.where(
        F.col("day_part").isNotNull() & F.col("severity").isNotNull()
    ).select("day_part", "severity", "n")
    return count_matrix(known, "day_part", "severity", [1, 2, 3, 4], SEVERITY_COLUMNS).orderBy("day_part")


DAY_PART_SEVERITY_MATRIX_SQL = f"""{_WITH},
parts AS (
  SELECT severity, {_DAY_PART_SQL} AS day_part, count(*) AS n
  FROM typed_reports WHERE city = 'Houston' GROUP BY 1, 2)
SELECT day_part,
  {", ".join(f"CAST(sum(n) FILTER (WHERE severity = {s}) AS BIGINT) AS severity_{s}" for s in range(1, 5))}
FROM parts WHERE day_part IS NOT NULL AND severity IS NOT NULL GROUP BY 1 ORDER BY 1"""


def severity_by_road_feature(reports: DataFrame) -> DataFrame:
    """Accidents near each road feature, per severity level (NULL a group); zero counts kept.

    One aggregate with a conditional count per feature, then unpivoted: the
    table is scanned once.
    """
    return count_flags(reports, ["severity"], ROAD_FEATURE_COLUMNS, ROAD_FEATURES, "feature").select(
        "feature", "severity", "n"
    )


SEVERITY_BY_ROAD_FEATURE_SQL = f"""{_WITH}
SELECT feature, severity, n FROM ({_feature_union_sql("", "severity")})"""
