"""Totals for drilling down on a map, and the busiest moment of each city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.sources.reports import TYPED_REPORTS_SQL

PLACE_LEVELS = ("state", "county", "city", "street")


def place_drilldown_totals(reports: DataFrame) -> DataFrame:
    """Reports and distinct accidents of every place, from the whole table (level 0) down to the street (level 4).

    Columns below a row's level are NULL; a NULL place value is a group of its
    own at its level. Repeats of a report collapse first. The places of each
    id are then taken in order, and the first row of an id in a state, county,
    city or street counts it there. So the levels are summed up from one row
    per street, and no id is copied for every level.
    """
    per_id = reports.groupBy(*PLACE_LEVELS, "id").agg(F.count("*").alias("copies"))
    places = Window.partitionBy("id").orderBy(*PLACE_LEVELS)
    # Level at which this row's place parts from the one before it: 0 for the first row of an id.
    parts_at = F.when(F.row_number().over(places) == 1, 0)
    for level, column in enumerate(PLACE_LEVELS, 1):
        parts_at = parts_at.when(~F.col(column).eqNullSafe(F.lag(column).over(places)), level)
    first_in = [
        F.count_if((F.col("parts_at") <= level) & F.col("id").isNotNull()).alias(f"first_{level}")
        for level in range(len(PLACE_LEVELS) + 1)
    ]
    streets = per_id.withColumn("parts_at", parts_at).groupBy(*PLACE_LEVELS).agg(F.sum("copies").alias("copies"), *first_in)
    n = F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n")
    level = (F.lit(len(PLACE_LEVELS)) - F.bit_count(F.grouping_id())).cast("int")
    accidents = F.element_at(F.array(*(F.sum(f"first_{k}") for k in range(len(PLACE_LEVELS) + 1))), level + 1)
    places_below = streets.rollup(*PLACE_LEVELS).agg(level.alias("level"), n, accidents.alias("accidents"))
    # Without groups an aggregate has a row even over an empty table.
    whole = streets.agg(n, F.coalesce(F.sum("first_0"), F.lit(0)).alias("accidents")).select(
        F.lit(0).alias("level"), *(F.lit(None).cast("string").alias(c) for c in PLACE_LEVELS), "n", "accidents"
    )
    return whole.unionByName(places_below.where("level > 0"))


PLACE_DRILLDOWN_TOTALS_SQL = f"""SELECT CAST(4 - bit_count(grouping(state, county, city, street)) AS INTEGER) AS level,
  state, county, city, street, count(*) AS n, count(DISTINCT id) AS accidents
FROM ({TYPED_REPORTS_SQL}) GROUP BY ROLLUP (state, county, city, street)"""


def peak_open_accidents(reports: DataFrame) -> DataFrame:
    """Per city: the most accidents open at one moment, and the earliest moment with that many.

    An accident is open from its earliest start, included, to its latest end,
    excluded. Every start adds one and every end takes one away. Each day is
    summed up by its net change and its highest point, so a large city is
    sorted one day at a time and only its days meet in one task.
    """
    place = ["city", "state"]
    spans = (
        reports.where("city IS NOT NULL AND state IS NOT NULL AND end_time > start_time")
        .groupBy(*place, "id")
        .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))
    )
    steps = spans.select(
        *place,
        F.inline(
            F.array(
                F.struct(F.col("start_time").alias("at"), F.lit(1).alias("step")),
                F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("step")),
            )
        ),
    )
    moments = steps.groupBy(*place, "at").agg(F.sum("step").alias("step")).withColumn("day", F.to_date("at"))
    within_day = Window.partitionBy(*place, "day").orderBy("at")
    days = (
        moments.withColumn("open", F.sum("step").over(within_day))
        .groupBy(*place, "day")
        .agg(F.sum("step").alias("net"), F.min(F.struct((-F.col("open")).alias("minus_open"), "at")).alias("top"))
    )
    earlier_days = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("net").over(earlier_days), F.lit(0))
    tops = days.select(*place, F.struct((F.col("top.minus_open") - carried).alias("minus_open"), "top.at").alias("top"))
    return (
        tops.groupBy(*place)
        .agg(F.min("top").alias("top"))
        .select(*place, (-F.col("top.minus_open")).alias("peak"), F.col("top.at").alias("peak_start"))
    )


PEAK_OPEN_ACCIDENTS_SQL = f"""WITH spans AS (
  SELECT city, state, id, min(start_time) AS s, max(end_time) AS e FROM ({TYPED_REPORTS_SQL})
  WHERE city IS NOT NULL AND state IS NOT NULL AND end_time > start_time GROUP BY ALL),
open_at AS (
  SELECT a.city, a.state, a.s, count(DISTINCT b.id) AS n
  FROM spans a JOIN spans b ON a.city = b.city AND a.state = b.state AND b.s <= a.s AND a.s < b.e GROUP BY ALL)
SELECT city, state, max(n) AS peak, arg_min(s, (-n, s)) AS peak_start FROM open_at GROUP BY ALL"""
