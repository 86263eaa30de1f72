"""Command line of the report jobs.

    python -m roadlens.jobs trend INPUT OUTPUT
    spark-submit roadlens/jobs/__main__.py hotspot INPUT OUTPUT

INPUT is a raw feed (CSV with a header, or Parquet), OUTPUT the folder that
gets one folder per report, or for ``dashboard`` one file. The status is 0 once all reports are written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roadlens.jobs.dashboard import dashboard_data_job
from roadlens.jobs.reports import hotspot_report_job, trend_report_job
from roadlens.session import path_exists

JOBS = {"trend": trend_report_job, "hotspot": hotspot_report_job, "dashboard": dashboard_data_job}


def main(args: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens.jobs", description="Write accident reports from a raw feed.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input", help="raw feed: CSV with a header, or Parquet")
    parser.add_argument("output", help="folder for the reports")
    parser.add_argument(
        "--splittable", action="store_true", help="the CSV has no line breaks inside values, so large files can be split"
    )
    given = parser.parse_args(args)
    spark = SparkSession.builder.appName(f"roadlens {given.job} reports").getOrCreate()
    if not path_exists(spark, given.input):
        print(f"no such input: {given.input}", file=sys.stderr)
        return 2
    try:
        summary = JOBS[given.job](spark, given.input, given.output, multi_line=not given.splittable)
    except Exception as error:
        print(f"{given.job} reports failed: {error}", file=sys.stderr)
        return 1
    for row in summary.collect():
        print(f"{row[0]}: {row['rows']} rows, total {row['total']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
