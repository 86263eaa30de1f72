"""Exported hotspot lists: headerless rows of city, street, count and list text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.text import parse_hotspot_text
from roadlens.sources.csv import CSV_WRITE_OPTIONS
from roadlens.sources.reports import table_path

EXPORTS_TABLE = "hotspot_exports"
EXPORT_DDL = "city string, street string, no_of_accidents string, blind_spots string"


def read_hotspot_export(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read an export by column position: city, street, count, list text.

    CSV exports carry no header, so the schema is declared; Parquet columns
    are renamed by position as well.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    names = [f.split()[0] for f in EXPORT_DDL.split(", ")]
    if fmt == "csv":
        raw = spark.read.schema(EXPORT_DDL).option("header", False).option("escape", '"').csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    first_four = raw.columns[:4]
    return raw.select(*(F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(first_four, names)))


def load_hotspot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``hotspot_exports`` table of a folder of tables."""
    return read_hotspot_export(spark, table_path(tables_dir, EXPORTS_TABLE))


def parse_export(export: DataFrame) -> DataFrame:
    """Typed export rows: count as bigint (NULL unless digits) and the list parsed, NULL if it does not parse."""
    count = F.when(F.col("no_of_accidents").rlike(r"^\d+$"), F.col("no_of_accidents").try_cast("bigint"))
    return export.select(
        "city",
        "street",
        count.alias("n"),
        parse_hotspot_text("blind_spots").alias("hotspots"),
    )


def write_points(points: DataFrame, path: str) -> None:
    """Write flat hotspot points as CSV with a header, replacing earlier output."""
    points.write.mode("overwrite").option("header", True).options(**CSV_WRITE_OPTIONS).csv(path)
