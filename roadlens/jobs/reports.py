"""The two batch report jobs and the hotspot point extraction job.

Each job reads the raw feed once into a narrow typed table written under the
session's checkpoint folder, which cuts the lineage: every report then scans
compact columnar data instead of re-parsing the feed, and a lost executor
recomputes from that table rather than from the raw text.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans import city_profile, conditions, hotspots, spatial, trends, visibility
from roadlens.session import new_work_dir, remove_own_dir, run_concurrently
from roadlens.sources.csv import read_report, require_absent, write_report, write_table
from roadlens.sources.hotspot_exports import parse_export, read_hotspot_export, write_points
from roadlens.sources.reports import read_raw_reports, typed_reports

_log = logging.getLogger(__name__)

SUMMARY_DDL = "report string, rows bigint, total bigint"

# Columns any trend or hotspot report reads; the staged table keeps only these.
REPORT_COLUMNS = (
    "id", "severity", "start_time", "start_lat", "start_lng", "street", "city", "state",
    "visibility_mi", "weather_condition", "sunrise_sunset",
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
)


@contextmanager
def staged_reports(
    spark: SparkSession, input_path: str, fmt: str | None = None, multi_line: bool = False
) -> Iterator[DataFrame]:
    """The raw feed, converted once into a narrow typed table that is deleted afterwards, also after a failure."""
    staged = new_work_dir(spark, "staged-reports")
    try:
        raw = read_raw_reports(spark, input_path, fmt, multi_line)
        typed_reports(raw).select(*REPORT_COLUMNS).write.parquet(staged)
        yield spark.read.parquet(staged)
    finally:
        remove_own_dir(spark, staged)


# Reports whose rows grow with the feed; they are written in parts.
LARGE_REPORTS = ("hotspot_points", "street_hotspots", "geo_cell_counts", "city_weather_light_hour_counts")

TREND_BUILDERS = {
    "state_accident_counts": trends.state_accident_counts,
    "state_severity_counts": trends.state_severity_counts,
    "yearly_accident_counts": trends.yearly_accident_counts,
    "monthly_accident_counts": trends.monthly_accident_counts,
    "weekday_accident_counts": trends.weekday_accident_counts,
    "hourly_accident_counts": trends.hourly_accident_counts,
    "weather_monthly_timeline": conditions.weather_monthly_timeline,
    "top_city_monthly_counts": conditions.top_city_monthly_counts,
    "visibility_severity_by_state": visibility.visibility_severity_by_state,
    "city_weather_day_part_counts": city_profile.city_weather_day_part_counts,
    "city_severity_day_part_counts": city_profile.city_severity_day_part_counts,
    "city_top_streets": city_profile.city_top_streets,
    "city_road_feature_counts": city_profile.city_road_feature_counts,
}


def trend_reports(reports: DataFrame) -> dict[str, DataFrame]:
    """The thirteen trend reports, by name, over one typed table."""
    return {name: build(reports) for name, build in TREND_BUILDERS.items()}


def _total(df: DataFrame):
    """The sum of a report's counts, or NULL for a report that counts nothing."""
    if "n" in df.columns:
        return F.sum("n")
    if "n_low" in df.columns:
        return F.sum(F.col("n_low") + F.col("n_high"))
    return F.lit(None).cast("bigint")


def _write_and_count(spark: SparkSession, name: str, df: DataFrame, path: str, header: bool) -> tuple:
    """Write one report, then read the written files back for its row count and total."""
    if header:
        write_report(df, path, one_file=name not in LARGE_REPORTS)
    else:
        write_table(df, path)
    back = read_report(spark, path, df.schema, header=header)
    stats = back.agg(F.count(F.lit(1)).alias("rows"), _total(back).alias("total")).first()
    counts = {"n", "n_low"} & set(df.columns)
    return name, int(stats["rows"]), int(stats["total"] or 0) if counts else None


def _write_all(spark: SparkSession, outputs: dict[str, DataFrame], base: str, header: bool) -> DataFrame:
    """Write every report concurrently (each is a small job) and summarise what was written."""
    actions = [
        (lambda n=name, d=df: _write_and_count(spark, n, d, f"{base}/{n}", header)) for name, df in outputs.items()
    ]
    return spark.createDataFrame(run_concurrently(actions), SUMMARY_DDL)


def trend_report_job(
    spark: SparkSession, input_path: str, output_dir: str, fmt: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Compute the thirteen trend reports from a raw feed and write each as one CSV file with a header.

    Each report goes to ``<output_dir>/<report name>``, replacing earlier
    output, so running the job twice gives the same contents. Returns one row
    per report: its name, the rows written and the sum of its counts, read
    back from the written files.
    """
    with staged_reports(spark, input_path, fmt, multi_line) as reports:
        return _write_all(spark, trend_reports(reports), output_dir.rstrip("/"), header=True)


def hotspot_report_job(
    spark: SparkSession, input_path: str, output_dir: str, fmt: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Write the two condition rankings and the street hotspot lists as headerless CSV folders.

    Fails before writing anything if any of the three folders exists.
    Hotspot lists are written as JSON text. Returns one row per report with
    the rows written and the sum of its count column.
    """
    base = output_dir.rstrip("/")
    names = ("city_weather_light_counts", "city_weather_light_hour_counts", "street_hotspots")
    require_absent(spark, [f"{base}/{n}" for n in names])
    builders = report_builders()
    with staged_reports(spark, input_path, fmt, multi_line) as reports:
        return _write_all(spark, {n: builders[n](reports) for n in names}, base, header=False)


def hotspot_point_extraction_job(spark: SparkSession, export_path: str, output_path: str) -> tuple[DataFrame, int]:
    """Read an exported hotspot list by column position and write one CSV row per point, with a header.

    Rows whose list text does not parse give no points and are counted as
    rejected. Replaces earlier output. Returns the written points and the
    number of rejected rows.
    """
    parsed = parse_export(read_hotspot_export(spark, export_path))
    points = hotspots.flatten_hotspots(parsed.where(F.col("hotspots").isNotNull()))
    write_points(points, output_path)
    rejected = parsed.where(F.col("hotspots").isNull()).count()
    if rejected:
        _log.warning("%d hotspot export rows did not parse", rejected)
    return read_report(spark, output_path, "city string, street string, lat double, lng double"), rejected



def report_builders() -> dict:
    """Every flat report a batch run can write, by name, as a function of the typed reports."""
    builders = dict(TREND_BUILDERS)
    builders.update(
        {
            "weather_condition_ranking": conditions.weather_condition_ranking,
            "city_accident_ranking": conditions.city_accident_ranking,
            "city_weather_light_counts": city_profile.city_weather_light_counts,
            "city_weather_light_hour_counts": city_profile.city_weather_light_hour_counts,
            "busiest_streets": hotspots.busiest_streets,
            "street_hotspots": lambda r: hotspots.hotspot_json_text(hotspots.street_hotspots(r)),
            "hotspot_points": hotspots.hotspot_points,
            "geo_cell_counts": spatial.geo_cell_counts,
        }
    )
    return builders


def run_reports(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    names: list[str] | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Compute any named reports (by default the thirteen trend reports) and write each as CSV.

    The raw feed is read and typed once into a staging table; each report
    goes to ``<output_dir>/<name>`` with a header, replacing earlier output, as one
    file or, where its rows grow with the feed, as several. Returns the rows
    written and the total of each report's counts, NULL if it has none.
    """
    builders = report_builders()
    chosen = list(names) if names else list(TREND_BUILDERS)
    unknown = [n for n in chosen if n not in builders]
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    with staged_reports(spark, input_path, fmt) as reports:
        return _write_all(spark, {n: builders[n](reports) for n in chosen}, output_dir.rstrip("/"), header=True)
