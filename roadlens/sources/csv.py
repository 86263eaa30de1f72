"""CSV sinks and readers for finished reports.

Reports are written RFC 4180 style (a double quote escapes a double quote),
and NULL is written as an empty field, so a reload with the declared schema
gives back NULL rather than an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadlens.session import path_exists

# How every report is written: RFC 4180 quoting, and text kept exactly as it
# is (Spark's writer would otherwise trim leading and trailing spaces, and
# `Oak St ` is not `Oak St`).
CSV_WRITE_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report(df: DataFrame, path: str, one_file: bool = True) -> None:
    """Write CSV with a header into ``path``, replacing earlier output: one file, or one per partition.

    For one file, ``coalesce(1)`` narrows only the last stage, after the report's own
    shuffle, so the aggregation upstream keeps its parallelism; a sorted
    report keeps its order because coalescing concatenates the range
    partitions in order. Use it for reports that are small by construction.
    """
    (
        (df.coalesce(1) if one_file else df)
        .write.mode("overwrite")
        .option("header", True)
        .options(**CSV_WRITE_OPTIONS)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, header: bool = False) -> None:
    """Write multi-part CSV, headerless by default; fails if ``path`` already exists."""
    df.write.mode("errorifexists").option("header", header).options(**CSV_WRITE_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: str | StructType, header: bool = True) -> DataFrame:
    """Read a CSV report back with its declared schema (no inference)."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def require_absent(spark: SparkSession, paths: list[str]) -> None:
    """Fail before anything is written if any output path already exists."""
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output already exists: {taken}")


def write_series(df: DataFrame, key: str, path: str) -> None:
    """Write one CSV folder (with a header) per value of ``key``, replacing earlier output.

    A NULL key goes to the default partition folder and reads back as NULL.
    """
    df.write.mode("overwrite").partitionBy(key).option("header", True).options(**CSV_WRITE_OPTIONS).csv(path)
