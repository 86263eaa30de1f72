"""The fourteen CSV files that the accident dashboard loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.jobs.reports import report_builders, staged_reports
from roadlens.session import list_files, remove_own_dir, replace_file, run_concurrently
from roadlens.sources.csv import read_report, write_report

SUMMARY_DDL = "file string, header string, rows bigint, total bigint"
MONTH_AND_YEAR = "month || '/' || year"

# File name, the report whose rows it holds, and per CSV column its header and the report's column or expression.
DASHBOARD_FILES = (
    ("accidents_total_for_all_states", "state_accident_counts", {"State": "state", "Total accidents in each state": "n"}),
    ("accidents_by_severity", "state_severity_counts", {"State": "state", "Severity": "severity", "Total Severity": "n"}),
    ("year_count", "yearly_accident_counts", {"YEAR": "year", "ACCIDENTS": "n"}),
    ("accidents_month", "monthly_accident_counts", {"MONTH": "month_name", "ACCIDENTS": "n"}),
    ("week_days_count", "weekday_accident_counts", {"week_day": "weekday_name", "total_accidents": "n"}),
    ("count_hour", "hourly_accident_counts", {"hour_df": "hour", "total_accidents": "n"}),
    ("weather_month", "weather_monthly_timeline",
     {"Weather_Condition": "weather_condition", "weather_acc": "n", "mon_year": MONTH_AND_YEAR}),
    ("top_cities", "top_city_monthly_counts", {"month": "month_name", "City": "city", "total_acc": "n"}),
    ("l_h_visibility", "visibility_severity_by_state", {"States": "state", "Low": "n_low", "High": "n_high"}),
    ("day_time", "city_weather_day_part_counts",
     {"City": "city", "Weather_Condition": "weather_condition", "hour": "day_part", "num_accidents": "n"}),
    ("houston_sev", "city_severity_day_part_counts",
     {"City": "city", "Severity": "severity", "hour": "day_part", "total_acc_per_Sev": "n"}),
    ("houston_streets", "city_top_streets", {"Street": "street", "total_acc_in_streets": "n"}),
    ("houston_features", "city_road_feature_counts", {"type": "feature", "count": "n"}),
    ("mapbox_2", "hotspot_points", {"City": "city", "Street": "street", "lat": "lat", "long": "lng"}),
)


def dashboard_data_job(
    spark: SparkSession, input_path: str, output_dir: str, fmt: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Write ``<output_dir>/<file>.csv`` for every dashboard file, replacing earlier ones.

    Returns one row per file: its name, header, data rows and the sum of its
    counts, read back from what was written. The file of map points counts
    nothing and has a NULL total.
    """
    output = output_dir.rstrip("/")
    staging = f"{output}/_staging-{uuid.uuid4().hex}"
    builders = report_builders()

    def write(name: str, report: DataFrame, columns: dict[str, str]) -> tuple:
        table = report.select(*(F.expr(source).alias(header) for header, source in columns.items()))
        write_report(table, f"{staging}/{name}")
        [part] = list_files(spark, f"{staging}/{name}", ".csv")
        replace_file(spark, part, f"{output}/{name}.csv")
        counts = [F.col(f"`{header}`") for header, source in columns.items() if source in ("n", "n_low", "n_high")]
        total = F.coalesce(F.sum(sum(counts)), F.lit(0)) if counts else F.lit(None)
        written = read_report(spark, f"{output}/{name}.csv", table.schema).agg(F.count("*"), total.cast("bigint")).first()
        return name, ",".join(columns), *written

    with staged_reports(spark, input_path, fmt, multi_line) as reports:
        try:
            summary = run_concurrently(
                [
                    lambda name=name, report=report, columns=columns: write(name, builders[report](reports), columns)
                    for name, report, columns in DASHBOARD_FILES
                ]
            )
        finally:
            remove_own_dir(spark, staging)
    return spark.createDataFrame(summary, SUMMARY_DDL)
