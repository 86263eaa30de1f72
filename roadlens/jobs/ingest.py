"""Batch jobs that turn a raw feed into tables: typed ingest, validation with quarantine, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans.changes import current_reports
from roadlens.plans.quality import classify_reports, dedup_reports, passing_reports, validation_failures
from roadlens.session import run_concurrently
from roadlens.sources.reports import read_raw_reports, typed_reports
from roadlens.sources.updates import read_updates


def ingest_reports(spark: SparkSession, input_path: str, output_path: str, fmt: str | None = None) -> DataFrame:
    """Read raw reports by header name, convert each column once and write the typed table as Parquet.

    Replaces earlier output at ``output_path``; returns the written table.
    """
    typed_reports(read_raw_reports(spark, input_path, fmt)).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def validate_reports(
    spark: SparkSession,
    input_path: str,
    typed_path: str,
    quarantine_path: str,
    fmt: str | None = None,
) -> DataFrame:
    """Split raw reports by the three usability checks.

    Rows passing every check are written, typed, to ``typed_path``; failing
    rows are written unchanged, with their ``reasons``, to
    ``quarantine_path``. Returns one (id, reason) row per failed check, read
    from the quarantine. Each output is one pass over the input.
    """
    classified = classify_reports(read_raw_reports(spark, input_path, fmt))
    run_concurrently(
        [
            lambda: passing_reports(classified).write.mode("overwrite").parquet(typed_path),
            lambda: classified.where("size(reasons) > 0").write.mode("overwrite").parquet(quarantine_path),
        ]
    )
    return validation_failures(spark.read.parquet(quarantine_path))


def dedup_report_table(spark: SparkSession, input_path: str, output_path: str, fmt: str | None = None) -> DataFrame:
    """Collapse repeated reports to one row per id and write the result as Parquet."""
    dedup_reports(typed_reports(read_raw_reports(spark, input_path, fmt))).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def merge_report_updates(
    spark: SparkSession, reports_path: str, updates_path: str, current_path: str, fmt: str | None = None
) -> DataFrame:
    """Apply the change feed to the raw reports and write the current reports table as Parquet.

    Re-sent messages count once, deleted reports are removed, inserts and
    updates are upserted. Replaces the table at ``current_path`` and returns it.
    """
    reports = typed_reports(read_raw_reports(spark, reports_path, fmt))
    current_reports(reports, read_updates(spark, updates_path)).write.mode("overwrite").parquet(current_path)
    return spark.read.parquet(current_path)


def current_report_table(
    spark: SparkSession, reports_path: str, updates_path: str, output_dir: str, fmt: str | None = None
) -> DataFrame:
    """Build the clean table of current reports from a raw feed and its change feed.

    Raw rows that fail a check go unchanged, with their ``reasons``, to
    ``<output_dir>/quarantine``. The change feed is applied to the others, and
    the result goes to ``<output_dir>/current``, in folders by ``start_year``
    and ``state_folder``. A folder name cannot tell empty from missing text, so
    the table keeps ``state`` itself as well. Earlier output is replaced.

    Returns the reports in the written table per year and state, and how many
    of them a message has changed.
    """
    quarantine, current = (f"{output_dir.rstrip('/')}/{name}" for name in ("quarantine", "current"))
    classified = classify_reports(read_raw_reports(spark, reports_path, fmt))
    merged = current_reports(passing_reports(classified), read_updates(spark, updates_path))
    folders = ["start_year", "state_folder"]
    laid_out = merged.withColumns(
        {"start_year": F.year("start_time"), "state_folder": F.nullif("state", F.lit(""))}
    ).hint("rebalance", *folders)
    run_concurrently(
        [
            lambda: classified.where("size(reasons) > 0").write.mode("overwrite").parquet(quarantine),
            lambda: laid_out.write.mode("overwrite").partitionBy(*folders).parquet(current),
        ]
    )
    written = spark.read.schema(laid_out.schema).parquet(current)
    return written.groupBy(F.year("start_time").alias("year"), "state").agg(
        F.count("*").alias("n"), F.count("last_update_id").alias("n_changed")
    )
