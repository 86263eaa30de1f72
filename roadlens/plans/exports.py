"""Report exports that a chart layer reloads: a CSV round trip and one folder per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans.trends import STATE_ACCIDENT_COUNTS_SQL, state_accident_counts, state_severity_counts
from roadlens.sources.csv import read_report, write_report, write_series
from roadlens.sources.reports import TYPED_REPORTS_SQL

STATE_COUNTS_DDL = "state string, n bigint"

# The reloaded CSV equals the state counts themselves.
REPORT_CSV_ROUND_TRIP_SQL = STATE_ACCIDENT_COUNTS_SQL

SEVERITY_SERIES_EXPORT_SQL = f"""WITH typed_reports AS ({TYPED_REPORTS_SQL})
SELECT state, severity, count(*) AS n FROM typed_reports GROUP BY 1, 2"""


def report_csv_round_trip(spark: SparkSession, reports: DataFrame, path: str) -> DataFrame:
    """Write state counts as one CSV file with a header, replacing old output, and reload them with their schema."""
    write_report(state_accident_counts(reports), path)
    return read_report(spark, path, STATE_COUNTS_DDL)


def severity_series_export(spark: SparkSession, reports: DataFrame, path: str) -> DataFrame:
    """Write state-by-severity counts as one CSV folder per severity (NULL in its own), and read all back.

    ``partitionBy`` puts each severity in ``severity=<value>``; a NULL
    severity goes to the default partition folder and reads back as NULL.
    """
    counts = state_severity_counts(reports).select("state", "severity", "n")
    write_series(counts, "severity", path)
    back = read_report(spark, path, "state string, n bigint, severity int")
    return back.select("state", "severity", "n")
