"""General accident trends: counts by state, severity and calendar period.

Every report takes the typed reports and returns a small aggregate. Each is
one scan, one partial aggregate per mapper, one shuffle of partial counts and
a sort of the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.labels import severity_label
from roadlens.functions.time import minutes_between, month_name, weekday_name
from roadlens.operators.counting import count_by, rank_by_count
from roadlens.sources.reports import TYPED_REPORTS_SQL

_WITH = f"WITH typed_reports AS ({TYPED_REPORTS_SQL})"


def state_accident_counts(reports: DataFrame) -> DataFrame:
    """All states ranked by accidents, most first; a NULL state is its own group."""
    return rank_by_count(count_by(reports, "state"), ["state"])


STATE_ACCIDENT_COUNTS_SQL = f"""{_WITH}
SELECT state, count(*) AS n FROM typed_reports GROUP BY state
ORDER BY n DESC, state ASC NULLS LAST"""


def state_severity_counts(reports: DataFrame) -> DataFrame:
    """Accidents per (state, severity) pair that occurs, with the level's name; highest severity first."""
    counts = count_by(reports, "state", "severity")
    return counts.select(
        "state", "severity", severity_label("severity").alias("severity_label"), "n"
    ).orderBy(F.col("severity").desc_nulls_last(), F.col("state").asc_nulls_last())


STATE_SEVERITY_COUNTS_SQL = f"""{_WITH}
SELECT state, severity,
  CASE severity WHEN 1 THEN 'Very Low Severity' WHEN 2 THEN 'Low Severity'
    WHEN 3 THEN 'High Severity' WHEN 4 THEN 'Very High Severity' END AS severity_label,
  count(*) AS n
FROM typed_reports GROUP BY state, severity
ORDER BY severity DESC NULLS LAST, state ASC NULLS LAST"""


def yearly_accident_counts(reports: DataFrame) -> DataFrame:
    """Accidents per calendar year of the start time; NULL times form a NULL year."""
    counts = count_by(reports, F.year("start_time").alias("year"))
    return counts.orderBy(F.col("year").asc_nulls_last())


YEARLY_ACCIDENT_COUNTS_SQL = f"""{_WITH}
SELECT CAST(year(start_time) AS INTEGER) AS year, count(*) AS n
FROM typed_reports GROUP BY 1 ORDER BY 1 NULLS LAST"""


def monthly_accident_counts(reports: DataFrame) -> DataFrame:
    """Accidents per month of the year, years pooled, with the month's name."""
    counts = count_by(reports, F.month("start_time").alias("month"))
    return counts.select("month", month_name("month").alias("month_name"), "n").orderBy(
        F.col("month").asc_nulls_last()
    )


MONTHLY_ACCIDENT_COUNTS_SQL = f"""{_WITH}
SELECT CAST(month(start_time) AS INTEGER) AS month, monthname(start_time) AS month_name,
  count(*) AS n
FROM typed_reports GROUP BY 1, 2 ORDER BY 1 NULLS LAST"""


def weekday_accident_counts(reports: DataFrame) -> DataFrame:
    """Accidents per day of the week, Sunday (1) first, with the day's name."""
    counts = count_by(
        reports,
        F.dayofweek("start_time").alias("weekday"),
        weekday_name("start_time").alias("weekday_name"),
    )
    return counts.orderBy(F.col("weekday").asc_nulls_last())


WEEKDAY_ACCIDENT_COUNTS_SQL = f"""{_WITH}
SELECT CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday, dayname(start_time) AS weekday_name,
  count(*) AS n
FROM typed_reports GROUP BY 1, 2 ORDER BY 1 NULLS LAST"""


def hourly_accident_counts(reports: DataFrame) -> DataFrame:
    """Accidents per hour of the day, hours truncated (04:59:59 is hour 4)."""
    counts = count_by(reports, F.hour("start_time").alias("hour"))
    return counts.orderBy(F.col("hour").asc_nulls_last())


HOURLY_ACCIDENT_COUNTS_SQL = f"""{_WITH}
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS n
FROM typed_reports GROUP BY 1 ORDER BY 1 NULLS LAST"""


def state_month_counts(reports: DataFrame) -> DataFrame:
    """Monthly series per state across all years; months without rows have no row."""
    counts = count_by(
        reports, "state", F.year("start_time").alias("year"), F.month("start_time").alias("month")
    )
    return counts.orderBy(
        F.col("state").asc_nulls_last(), F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()
    )


STATE_MONTH_COUNTS_SQL = f"""{_WITH}
SELECT state, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
  count(*) AS n
FROM typed_reports GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""


def weekday_hour_counts(reports: DataFrame) -> DataFrame:
    """Accidents in each cell of a weekday (Sunday 1) by truncated-hour grid."""
    timed = reports.where(F.col("start_time").isNotNull())
    counts = count_by(
        timed, F.dayofweek("start_time").alias("weekday"), F.hour("start_time").alias("hour")
    )
    return counts.orderBy("weekday", "hour")


WEEKDAY_HOUR_COUNTS_SQL = f"""{_WITH}
SELECT CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
  count(*) AS n
FROM typed_reports WHERE start_time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def year_over_year_state_change(reports: DataFrame) -> DataFrame:
    """Each state's yearly count beside the previous year's, with the relative change.

    The self-join is between two copies of the aggregated (state, year)
    counts, a table that grows with states times years, not with rows.
    """
    timed = reports.where(F.col("state").isNotNull() & F.col("start_time").isNotNull())
    yearly = count_by(timed, "state", F.year("start_time").alias("year"))
    prev = yearly.select(
        F.col("state").alias("p_state"), (F.col("year") + 1).alias("p_year"), F.col("n").alias("prev_n")
    )
    joined = yearly.join(
        prev, (yearly["state"] == prev["p_state"]) & (yearly["year"] == prev["p_year"]), "left"
    )
    return joined.select(
        "state",
        "year",
        "n",
        "prev_n",
        ((F.col("n") - F.col("prev_n")) / F.col("prev_n")).cast("double").alias("change"),
    ).orderBy("state", "year")


YEAR_OVER_YEAR_STATE_CHANGE_SQL = f"""{_WITH},
yearly AS (
  SELECT state, CAST(year(start_time) AS INTEGER) AS year, count(*) AS n
  FROM typed_reports WHERE state IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2)
SELECT c.state, c.year, c.n, p.n AS prev_n, (c.n - p.n) / p.n AS change
FROM yearly c LEFT JOIN yearly p ON p.state = c.state AND p.year = c.year - 1
ORDER BY 1, 2"""


def rolling_daily_state_counts(reports: DataFrame) -> DataFrame:
    """Daily counts per state with a trailing seven-calendar-day total.

    The window runs over the daily aggregate, partitioned by state: a state
    holds at most one row per calendar day, however many accidents it has.
    """
    timed = reports.where(F.col("state").isNotNull() & F.col("start_time").isNotNull())
    daily = count_by(timed, "state", F.col("start_time").cast("date").alias("day"))
    week = Window.partitionBy("state").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("state", "day", "n", F.sum("n").over(week).alias("n_7d")).orderBy(
        "state", "day"
    )


ROLLING_DAILY_STATE_COUNTS_SQL = f"""{_WITH},
daily AS (
  SELECT state, CAST(start_time AS DATE) AS day, count(*) AS n
  FROM typed_reports WHERE state IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2)
SELECT a.state, a.day, a.n,
  (SELECT CAST(sum(b.n) AS BIGINT) FROM daily b
   WHERE b.state = a.state AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day) AS n_7d
FROM daily a ORDER BY 1, 2"""


def severity_share_by_state(reports: DataFrame) -> DataFrame:
    """Share of each severity level within each state's accidents.

    The state total is a window over the aggregated (state, severity) rows,
    at most a handful per state.
    """
    counts = count_by(reports, "state", "severity")
    per_state = Window.partitionBy("state")
    return counts.select(
        "state", "severity", "n", (F.col("n") / F.sum("n").over(per_state)).alias("share")
    ).orderBy(F.col("state").asc_nulls_last(), F.col("severity").asc_nulls_last())


SEVERITY_SHARE_BY_STATE_SQL = f"""{_WITH},
counts AS (SELECT state, severity, count(*) AS n FROM typed_reports GROUP BY 1, 2)
SELECT state, severity, n, n / sum(n) OVER (PARTITION BY state) AS share
FROM counts ORDER BY state NULLS LAST, severity NULLS LAST"""


def accident_duration_by_severity(reports: DataFrame) -> DataFrame:
    """Count, mean and longest duration in minutes per severity, over rows with a valid time span."""
    spans = reports.where(
        F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col("start_time"))
    ).select("severity", minutes_between("start_time", "end_time").alias("minutes"))
    return spans.groupBy("severity").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    ).orderBy(F.col("severity").asc_nulls_last())


ACCIDENT_DURATION_BY_SEVERITY_SQL = f"""{_WITH},
spans AS (
  SELECT severity, date_diff('microsecond', start_time, end_time) / 60e6 AS minutes FROM typed_reports
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time)
SELECT severity, count(*) AS n, avg(minutes) AS mean_minutes, max(minutes) AS max_minutes
FROM spans GROUP BY severity ORDER BY severity NULLS LAST"""
