"""Filling in missing weather from the nearest reading in time at the same station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.time import exact_seconds_between, parse_wall_clock, seconds_between

_READING = "struct<reading_time: timestamp_ntz, weather_condition: string>"


def missing_weather_fill(raw: DataFrame) -> DataFrame:
    """Every raw report without a weather condition, with the nearest reading of its station.

    A reading is any report with a station, a weather time and a condition. Of
    two equally near ones the earlier counts, then the smaller text. Reports
    without a station or start time, or whose station has no readings, get
    NULLs.

    Readings and reports are lined up per station and day, so that a busy
    station is spread over many tasks. The last reading before a day and the
    first one after it come from a summary with one row per station and day.
    """
    rows = raw.select(
        "id",
        "airport_code",
        parse_wall_clock("start_time").alias("start_time"),
        parse_wall_clock("weather_timestamp").alias("reading_time"),
        "weather_condition",
    )
    readings = (
        rows.where("airport_code IS NOT NULL AND reading_time IS NOT NULL AND weather_condition IS NOT NULL")
        .groupBy("airport_code", "reading_time")
        .agg(F.min("weather_condition").alias("weather_condition"))
    )
    lacking = rows.where("weather_condition IS NULL").select("id", "airport_code", "start_time")
    placed = F.col("airport_code").isNotNull() & F.col("start_time").isNotNull()
    timeline = (
        readings.select(
            F.lit(None).cast("string").alias("id"),
            "airport_code",
            F.col("reading_time").alias("at"),
            F.struct("reading_time", "weather_condition").alias("reading"),
        )
        .union(lacking.where(placed).select("id", "airport_code", "start_time", F.lit(None).cast(_READING)))
        .withColumn("day", F.to_date("at"))
    )

    same_day = Window.partitionBy("airport_code", "day")
    near = timeline.select(
        "*",
        F.last("reading", ignorenulls=True).over(same_day.orderBy("at")).alias("before"),
        F.last("reading", ignorenulls=True).over(same_day.orderBy(F.desc("at"))).alias("after"),
    ).where("reading IS NULL")
    days = timeline.groupBy("airport_code", "day").agg(F.min("reading").alias("first"), F.max("reading").alias("last"))
    station = Window.partitionBy("airport_code")
    others = (Window.unboundedPreceding, -1)
    around = days.select(
        "airport_code",
        "day",
        F.last("last", ignorenulls=True).over(station.orderBy("day").rowsBetween(*others)).alias("day_before"),
        F.last("first", ignorenulls=True).over(station.orderBy(F.desc("day")).rowsBetween(*others)).alias("day_after"),
    )
    found = near.join(around, ["airport_code", "day"]).select(
        "id",
        "airport_code",
        F.col("at").alias("start_time"),
        F.coalesce("before", "day_before").alias("before"),
        F.coalesce("after", "day_after").alias("after"),
    )
    gap_before = exact_seconds_between("before.reading_time", "start_time")
    gap_after = exact_seconds_between("start_time", "after.reading_time")
    nearest = F.when(F.col("after").isNull() | (gap_before <= gap_after), F.col("before")).otherwise(F.col("after"))
    filled = found.withColumn("nearest", nearest).union(
        lacking.where(~placed).select("*", *[F.lit(None).cast(_READING)] * 3)
    )
    return filled.select(
        "id",
        "airport_code",
        "start_time",
        "nearest.weather_condition",
        "nearest.reading_time",
        F.abs(seconds_between("start_time", "nearest.reading_time")).alias("gap_seconds"),
    )


_WALL_CLOCK_SQL = r"""CASE WHEN regexp_full_match({0}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?')
    THEN try_cast({0} AS TIMESTAMP) END"""

MISSING_WEATHER_FILL_SQL = f"""WITH reports AS (
  SELECT row_number() OVER () AS row_id, id, airport_code, weather_condition,
    {_WALL_CLOCK_SQL.format("start_time")} AS start_time,
    {_WALL_CLOCK_SQL.format("weather_timestamp")} AS reading_time
  FROM accident_reports),
readings AS (
  SELECT DISTINCT airport_code, reading_time, weather_condition FROM reports
  WHERE reading_time IS NOT NULL AND weather_condition IS NOT NULL),
ranked AS (
  SELECT a.row_id, a.id, a.airport_code, a.start_time,
    CASE WHEN a.start_time IS NOT NULL THEN r.weather_condition END AS weather_condition,
    CASE WHEN a.start_time IS NOT NULL THEN r.reading_time END AS reading_time,
    row_number() OVER (PARTITION BY a.row_id ORDER BY
      abs(date_diff('microsecond', a.start_time, r.reading_time)), r.reading_time, r.weather_condition) AS place
  FROM reports a LEFT JOIN readings r ON a.airport_code = r.airport_code
  WHERE a.weather_condition IS NULL)
SELECT id, airport_code, start_time, weather_condition, reading_time,
  abs(date_diff('microsecond', start_time, reading_time)) // 1000000 AS gap_seconds
FROM ranked WHERE place = 1"""
