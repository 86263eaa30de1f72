"""Data quality: row-level checks for quarantine, and collapsing repeated reports.

Both work on the raw feed converted once; neither needs a per-row Python
function. Deduplication compares whole rows by digest, and copies collapse on
every mapper before the shuffle, so an id repeated a million times ships
partial counts, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.time import parse_wall_clock
from roadlens.schema import DOUBLE_COLUMNS, INT_COLUMNS, ROAD_FEATURE_COLUMNS, TIMESTAMP_COLUMNS, TYPED_COLUMNS
from roadlens.sources.reports import RAW_COLUMNS, TYPED_REPORTS_SQL, typed_reports

CHECKS = ("bad_start_time", "bad_severity", "bad_location")


def check_reasons(raw: DataFrame) -> Column:
    """Names of the failed checks of a raw row, as an array (empty when the row is usable)."""
    start = parse_wall_clock("start_time")
    severity = F.col("severity").try_cast("int")
    lat = F.col("start_lat").try_cast("double")
    lng = F.col("start_lng").try_cast("double")
    bad_location = (
        lat.isNull() | lng.isNull() | ~lat.between(-90.0, 90.0) | ~lng.between(-180.0, 180.0)
    )
    flagged = F.array(
        F.when(start.isNull(), F.lit(CHECKS[0])),
        F.when(~F.coalesce(severity.between(1, 4), F.lit(False)), F.lit(CHECKS[1])),
        F.when(bad_location, F.lit(CHECKS[2])),
    )
    return F.filter(flagged, lambda r: r.isNotNull())


def classify_reports(raw: DataFrame) -> DataFrame:
    """Raw rows, unchanged, with ``reasons``: the array of checks each failed."""
    return raw.select(*RAW_COLUMNS, check_reasons(raw).alias("reasons"))


def validation_failures(classified: DataFrame) -> DataFrame:
    """One row per (input row, failed check): the row's raw id and the check name."""
    return classified.select("id", F.explode("reasons").alias("reason"))


def passing_reports(classified: DataFrame) -> DataFrame:
    """Typed form of the rows that pass every check."""
    return typed_reports(classified.where(F.size("reasons") == 0).select(*RAW_COLUMNS))


VALIDATE_ACCIDENT_REPORTS_SQL = f"""WITH typed_reports AS ({TYPED_REPORTS_SQL}),
checked AS (
  SELECT id, unnest([
    CASE WHEN start_time IS NULL THEN 'bad_start_time' END,
    CASE WHEN severity IS NULL OR severity NOT BETWEEN 1 AND 4 THEN 'bad_severity' END,
    CASE WHEN start_lat IS NULL OR start_lng IS NULL OR start_lat NOT BETWEEN -90 AND 90
      OR start_lng NOT BETWEEN -180 AND 180 THEN 'bad_location' END]) AS reason
  FROM typed_reports)
SELECT id, reason FROM checked WHERE reason IS NOT NULL"""


DEDUP_COLUMNS = ("severity", "start_time", "end_time", "city", "street", "state")


def dedup_reports(typed: DataFrame) -> DataFrame:
    """One row per report id: how many copies it has, how many differ, and one version's values.

    ``versions`` counts distinct whole rows (NULL equal to NULL). The kept
    version is the one with the latest end time, then the highest severity
    (NULLs lowest), then the greatest remaining values; all its columns come
    from that one row. Whole rows are compared by a SHA-256 digest, so only
    the digest and the returned columns are shuffled.
    """
    whole_row = F.sha2(F.to_json(F.struct(*(name for name, _ in TYPED_COLUMNS))), 256)
    kept = F.struct("end_time", "severity", *(c for c in DEDUP_COLUMNS if c not in ("end_time", "severity")))
    per_id = typed.select("id", whole_row.alias("_digest"), kept.alias("_kept")).groupBy("id").agg(
        F.count("*").alias("copies"), F.count_distinct("_digest").alias("versions"), F.max("_kept").alias("_kept")
    )
    return per_id.select("id", "copies", "versions", *(F.col(f"_kept.{c}").alias(c) for c in DEDUP_COLUMNS))


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: NULLs, values that do not convert at ingest, distinct texts and the most common one.

    Of equally common texts the smallest by code point is named. Every column
    has a row, also if it holds only NULLs or the table is empty. The columns
    are turned into (column, value) rows and counted per distinct value first,
    so each text is converted and compared once.
    """
    counts = (
        raw.select(*RAW_COLUMNS).unpivot([], list(RAW_COLUMNS), "column", "value")
        .groupBy("column", "value")
        .agg(F.count("*").alias("n"))
    )
    column, value = F.col("column"), F.col("value")
    converts = (
        F.when(column.isin(*TIMESTAMP_COLUMNS), parse_wall_clock("value").isNotNull())
        .when(column.isin(*DOUBLE_COLUMNS), value.try_cast("double").isNotNull())
        .when(column.isin(*INT_COLUMNS), value.try_cast("int").isNotNull())
        .when(column.isin(*ROAD_FEATURE_COLUMNS), value.isin("True", "False"))
        .otherwise(F.lit(True))
    )
    # NULL is one of the counted values. Its count is taken as a list because Spark can then aggregate by hash:
    # beside sums alone, the smallest text would make it sort all distinct values of a task first.
    profile = counts.groupBy("column").agg(
        F.get(F.collect_list(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.sum(F.when(value.isNotNull() & ~converts, F.col("n"))).alias("unconverted"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(value.isNotNull(), F.struct((-F.col("n")).alias("minus_n"), "value"))).alias("top"),
    )
    columns = raw.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, RAW_COLUMNS))).alias("column"))
    none = F.lit(0).cast("bigint")
    return columns.join(profile, "column", "left").select(
        "column",
        *(F.coalesce(c, none).alias(c) for c in ("nulls", "unconverted", "distinct_values")),
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.minus_n"), none).alias("top_n"),
    )


def _profile_sql(name: str) -> str:
    converted = f"count(r.{name}) - count(t.{name})" if name in dict(TYPED_COLUMNS) else "0"
    return f"""SELECT '{name}' AS column, count(*) - count(r.{name}) AS nulls, {converted} AS unconverted,
  count(DISTINCT r.{name}) AS distinct_values,
  (SELECT {name} FROM accident_reports WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,
  coalesce((SELECT count(*) FROM accident_reports WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY 1 DESC LIMIT 1), 0) AS top_n
FROM accident_reports r POSITIONAL JOIN ({TYPED_REPORTS_SQL}) t"""


COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL ".join(map(_profile_sql, RAW_COLUMNS))
