"""Weather and city rankings, monthly timelines and their grid layouts.

Timelines for a computed top-k aggregate the table at (key, year, month)
grain and derive the top-k list from that aggregate. The list holds at most
k rows, which is what makes broadcasting it safe; Catalyst pushes the
semi-join with it below the aggregate, so the second pass aggregates only
the rows of the k keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.time import month_label, month_name, parse_month_label
from roadlens.operators.counting import count_by, count_matrix, distinct_values, keep_keys, rank_by_count, top_k
from roadlens.operators.filters import keep_values, require
from roadlens.schema import TOP_CITIES, TOP_WEATHER
from roadlens.sources.reports import TYPED_REPORTS_SQL

_WITH = f"WITH typed_reports AS ({TYPED_REPORTS_SQL})"


def _sql_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def weather_condition_ranking(reports: DataFrame) -> DataFrame:
    """Weather conditions ranked by accidents, exact text, rows without a condition left out."""
    return rank_by_count(count_by(require(reports, "weather_condition"), "weather_condition"), ["weather_condition"])


WEATHER_CONDITION_RANKING_SQL = f"""{_WITH}
SELECT weather_condition, count(*) AS n FROM typed_reports WHERE weather_condition IS NOT NULL
GROUP BY 1 ORDER BY n DESC, weather_condition"""


def weather_condition_values(reports: DataFrame) -> DataFrame:
    """Distinct non-NULL weather conditions in ascending order, as chart series keys."""
    return distinct_values(reports, "weather_condition")


WEATHER_CONDITION_VALUES_SQL = f"""{_WITH}
SELECT DISTINCT weather_condition FROM typed_reports WHERE weather_condition IS NOT NULL ORDER BY 1"""


def city_accident_ranking(reports: DataFrame) -> DataFrame:
    """Cities by name ranked by accidents; a missing city is its own group, namesakes merge."""
    return rank_by_count(count_by(reports, "city"), ["city"])


CITY_ACCIDENT_RANKING_SQL = f"""{_WITH}
SELECT city, count(*) AS n FROM typed_reports GROUP BY 1 ORDER BY n DESC, city NULLS LAST"""


def city_state_ranking(reports: DataFrame) -> DataFrame:
    """Cities ranked by accidents, keyed by (city, state) so namesakes stay apart."""
    return rank_by_count(count_by(reports, "city", "state"), ["city", "state"])


CITY_STATE_RANKING_SQL = f"""{_WITH}
SELECT city, state, count(*) AS n FROM typed_reports GROUP BY 1, 2
ORDER BY n DESC, city NULLS LAST, state NULLS LAST"""


def _weather_monthly(reports: DataFrame) -> DataFrame:
    return count_by(
        reports,
        "weather_condition",
        F.year("start_time").alias("year"),
        F.month("start_time").alias("month"),
    )


def _timeline(monthly: DataFrame) -> DataFrame:
    return monthly.select(
        "weather_condition",
        "year",
        "month",
        month_label("year", "month").alias("month_label"),
        "n",
    ).orderBy(
        F.col("year").asc_nulls_last(),
        F.col("month").asc_nulls_last(),
        F.col("n").desc(),
        F.col("weather_condition"),
    )


def weather_monthly_timeline(reports: DataFrame, conditions: Sequence[str] = TOP_WEATHER) -> DataFrame:
    """Monthly accident counts for the listed weather conditions, in time order."""
    return _timeline(_weather_monthly(keep_values(reports, "weather_condition", conditions)))


WEATHER_MONTHLY_TIMELINE_SQL = f"""{_WITH}
SELECT weather_condition, CAST(year(start_time) AS INTEGER) AS year,
  CAST(month(start_time) AS INTEGER) AS month,
  '1/' || CAST(month(start_time) AS VARCHAR) || '/' || CAST(year(start_time) AS VARCHAR) AS month_label,
  count(*) AS n
FROM typed_reports WHERE weather_condition IN ({_sql_list(TOP_WEATHER)})
GROUP BY 1, 2, 3, 4 ORDER BY year NULLS LAST, month NULLS LAST, n DESC"""


def top_weather_monthly_timeline(reports: DataFrame, k: int = 10) -> DataFrame:
    """Monthly counts for the k most frequent weather conditions, found from the data."""
    monthly = _weather_monthly(require(reports, "weather_condition"))
    totals = monthly.groupBy("weather_condition").agg(F.sum("n").alias("n"))
    top = top_k(totals, ["weather_condition"], k)
    return _timeline(keep_keys(monthly, top, ["weather_condition"], bounded_by=k))


TOP_WEATHER_MONTHLY_TIMELINE_SQL = f"""{_WITH},
top AS (
  SELECT weather_condition FROM typed_reports WHERE weather_condition IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, weather_condition LIMIT 10)
SELECT weather_condition, CAST(year(start_time) AS INTEGER) AS year,
  CAST(month(start_time) AS INTEGER) AS month,
  '1/' || CAST(month(start_time) AS VARCHAR) || '/' || CAST(year(start_time) AS VARCHAR) AS month_label,
  count(*) AS n
FROM typed_reports WHERE weather_condition IN (SELECT weather_condition FROM top)
GROUP BY 1, 2, 3, 4 ORDER BY year NULLS LAST, month NULLS LAST, n DESC"""


def _city_monthly(reports: DataFrame) -> DataFrame:
    return count_by(reports, F.month("start_time").alias("month"), "city")


def _with_month_name(monthly: DataFrame) -> DataFrame:
    return monthly.select("month", month_name("month").alias("month_name"), "city", "n").orderBy(
        F.col("month").asc_nulls_last(), F.col("n").desc(), "city"
    )


def top_city_monthly_counts(reports: DataFrame, cities: Sequence[str] = TOP_CITIES) -> DataFrame:
    """Accidents per month of the year for the listed cities, years pooled."""
    return _with_month_name(_city_monthly(keep_values(reports, "city", cities)))


TOP_CITY_MONTHLY_COUNTS_SQL = f"""{_WITH}
SELECT CAST(month(start_time) AS INTEGER) AS month, monthname(start_time) AS month_name, city,
  count(*) AS n
FROM typed_reports WHERE city IN ({_sql_list(TOP_CITIES)})
GROUP BY 1, 2, 3 ORDER BY month NULLS LAST, n DESC, city"""


def computed_top_city_monthly_counts(reports: DataFrame, k: int = 20) -> DataFrame:
    """Accidents per month of the year for the k cities with the most accidents, found from the data."""
    monthly = _city_monthly(require(reports, "city"))
    totals = monthly.groupBy("city").agg(F.sum("n").alias("n"))
    top = top_k(totals, ["city"], k)
    return _with_month_name(keep_keys(monthly, top, ["city"], bounded_by=k))


COMPUTED_TOP_CITY_MONTHLY_COUNTS_SQL = f"""{_WITH},
top AS (
  SELECT city FROM typed_reports WHERE city IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, city LIMIT 20)
SELECT CAST(month(start_time) AS INTEGER) AS month, monthname(start_time) AS month_name, city,
  count(*) AS n
FROM typed_reports WHERE city IN (SELECT city FROM top)
GROUP BY 1, 2, 3 ORDER BY month NULLS LAST, n DESC, city"""


def month_label_dates(timeline: DataFrame) -> DataFrame:
    """Turn a timeline's day-first month labels back into dates, for plotting."""
    return timeline.where(F.col("month_label").isNotNull()).select(
        "weather_condition", parse_month_label("month_label").alias("month_start"), "n"
    )


MONTH_LABEL_DATES_SQL = f"""{_WITH},
timeline AS (
  SELECT weather_condition, year(start_time) AS year, month(start_time) AS month, count(*) AS n
  FROM typed_reports WHERE weather_condition IN ({_sql_list(TOP_WEATHER)}) GROUP BY 1, 2, 3)
SELECT weather_condition, make_date(year, month, 1) AS month_start, n
FROM timeline WHERE year IS NOT NULL"""


MONTH_COLUMNS = tuple(f"month_{m:02d}" for m in range(1, 13))


def city_month_matrix(city_monthly: DataFrame) -> DataFrame:
    """Lay (month, city) counts out as a city by month grid; the NULL month is left out."""
    known = city_monthly.where(F.col("month").isNotNull()).select("city", "month", "n")
    return count_matrix(known, "city", "month", list(range(1, 13)), MONTH_COLUMNS).orderBy("city")


CITY_MONTH_MATRIX_SQL = f"""{_WITH},
monthly AS (
  SELECT month(start_time) AS month, city, count(*) AS n FROM typed_reports
  WHERE city IN ({_sql_list(TOP_CITIES)}) GROUP BY 1, 2)
SELECT city, {", ".join(f"CAST(sum(n) FILTER (WHERE month = {m}) AS BIGINT) AS month_{m:02d}" for m in range(1, 13))}
FROM monthly WHERE month IS NOT NULL GROUP BY city ORDER BY city"""


def weather_severity_profile(reports: DataFrame) -> DataFrame:
    """Per weather condition: accidents, severe ones (3-4), mean severity and mean visibility."""
    return reports.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("severity").isin(3, 4)).alias("n_high"),
        F.avg("severity").alias("mean_severity"),
        F.avg("visibility_mi").alias("mean_visibility"),
    ).orderBy(F.col("n").desc(), F.col("weather_condition").asc_nulls_last())


WEATHER_SEVERITY_PROFILE_SQL = f"""{_WITH}
SELECT weather_condition, count(*) AS n, count(*) FILTER (WHERE severity IN (3, 4)) AS n_high,
  avg(severity) AS mean_severity, avg(visibility_mi) AS mean_visibility
FROM typed_reports GROUP BY 1 ORDER BY n DESC, weather_condition NULLS LAST"""
