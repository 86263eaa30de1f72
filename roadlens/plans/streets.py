"""Crossings with many accidents, and how many streets had accidents in any period."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlens.functions.text import street_key
from roadlens.operators.filters import require
from roadlens.session import write_stage
from roadlens.sources.reports import TYPED_REPORTS_SQL

#: Sketches of 2**15 registers estimate with a standard error of about 0.6 percent and take at most 32 KB.
SKETCH_SIZE_LOG2 = 15


def intersection_accident_counts(reports: DataFrame) -> DataFrame:
    """Accidents (``n``) and severe ones (``n_high``) per crossing of two streets of a city.

    The crossing street follows the first " at " of the description and ends
    at a full stop, " - " or " near ". Case, extra spaces and the order of the
    two streets make no difference; a report counts once at a crossing,
    however often it is repeated.
    """
    named = require(reports, "city", "state", "street", "description").select(
        "id", "city", "state", "severity", street_key("street").alias("street"), street_key("description").alias("told")
    )
    after = F.expr("substring(told, instr(told, ' at ') + 4)")
    crossings = named.where("instr(told, ' at ') > 0").withColumn(
        "crossing", F.trim(F.split(after, r"\.| - | near ", 2)[0])
    )
    street_a, street_b = F.least("street", "crossing"), F.greatest("street", "crossing")
    place = ["city", "state", "street_a", "street_b"]
    # Repeats of a report meet first, which also spreads a busy crossing over many tasks.
    accidents = (
        crossings.where("crossing <> '' AND crossing <> street")
        .select("id", "city", "state", street_a.alias("street_a"), street_b.alias("street_b"), "severity")
        .groupBy(*place, "id")
        .agg(F.coalesce(F.max(F.col("severity").isin(3, 4)), F.lit(False)).alias("high"))
    )
    return accidents.groupBy(place).agg(F.count("id").alias("n"), F.count(F.when(F.col("high"), F.col("id"))).alias("n_high"))


def _cleaned(column: str) -> str:
    return rf"lower(regexp_replace(regexp_replace({column}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"


INTERSECTION_ACCIDENT_COUNTS_SQL = rf"""WITH typed_reports AS ({TYPED_REPORTS_SQL}),
named AS (
  SELECT id, city, state, severity, {_cleaned("street")} AS street, {_cleaned("description")} AS told
  FROM typed_reports WHERE city IS NOT NULL AND state IS NOT NULL
), crossings AS (
  SELECT *, trim(regexp_extract(substr(told, instr(told, ' at ') + 4), '^(.*?)(\.| - | near |$)', 1, 's')) AS crossing
  FROM named WHERE instr(told, ' at ') > 0
)
SELECT city, state, least(street, crossing) AS street_a, greatest(street, crossing) AS street_b,
  count(DISTINCT id) AS n, count(DISTINCT id) FILTER (WHERE severity IN (3, 4)) AS n_high
FROM crossings WHERE crossing <> '' AND crossing <> street
GROUP BY 1, 2, 3, 4"""


def daily_street_summaries(reports: DataFrame) -> DataFrame:
    """One row per ``day`` with accidents: a sketch of the ``streets`` that had them, of at most 32 KB.

    Sketches of several days merge into that of the whole period, in which a
    street counts once.
    """
    named = require(reports, "city", "street", "start_time")
    return named.groupBy(F.to_date("start_time").alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("city", "street"), F.lit(SKETCH_SIZE_LOG2)).alias("streets")
    )


def distinct_streets_between(summaries: DataFrame, first_day: datetime.date, last_day: datetime.date) -> float:
    """About how many different streets had accidents from one day to another, both included."""
    within = summaries.where(F.col("day").between(first_day, last_day))
    found = within.agg(F.hll_sketch_estimate(F.hll_union_agg("streets"))).first()[0]
    return float(found or 0)


def distinct_streets_any_period(summaries: DataFrame) -> DataFrame:
    """About how many different streets had accidents in every range of whole months, from daily summaries alone."""
    months = summaries.groupBy(F.trunc("day", "month").alias("last_month")).agg(F.hll_union_agg("streets").alias("streets"))
    # Both windows run over months of the calendar, whose number does not grow with the reports.
    until = Window.orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = months.withColumn("begun", F.collect_list("last_month").over(until))
    ranges = begun.select("last_month", "streets", F.explode("begun").alias("first_month"))
    merged = F.hll_union_agg("streets").over(
        Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranges.select("first_month", "last_month", F.hll_sketch_estimate(merged).cast("double").alias("streets_est"))


def stored_street_summaries(reports: DataFrame) -> DataFrame:
    """Daily summaries written to the checkpoint folder, so that later questions read no reports."""
    return write_stage(daily_street_summaries(reports), "street-summaries")
