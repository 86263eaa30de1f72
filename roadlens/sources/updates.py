"""The change feed of accident reports: inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from roadlens.functions.time import parse_wall_clock
from roadlens.sources.reports import table_path

UPDATES_TABLE = "report_updates"

UPDATES_DDL = (
    "update_id bigint, id string, op string, source string, sent_at timestamp_ntz, "
    "received_at timestamp_ntz, severity string, end_time string, "
    "weather_condition string, visibility_mi string, description string"
)

UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", LongType()), StructField("id", StringType()), StructField("op", StringType()),
        StructField("source", StringType()), StructField("sent_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *(StructField(c, StringType()) for c in ("severity", "end_time", "weather_condition", "visibility_mi", "description")),
    ]
)


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """Read change messages as delivered (values still text)."""
    raw = spark.read.parquet(path)
    return raw.select(
        "update_id", "id", "op", "source",
        F.col("sent_at").cast("timestamp_ntz").alias("sent_at"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        "severity", "end_time", "weather_condition", "visibility_mi", "description",
    )


def load_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``report_updates`` table of a folder of tables."""
    return read_updates(spark, table_path(tables_dir, UPDATES_TABLE))


def typed_update_values(updates: DataFrame) -> DataFrame:
    """Convert message values as ingest converts report columns, keeping whether each was given.

    ``<field>_given`` is true when the message carried text for the field;
    the converted value is in ``<field>``.
    """
    return updates.select(
        "update_id", "id", "op", "source", "sent_at", "received_at",
        F.col("severity").isNotNull().alias("severity_given"),
        F.col("severity").try_cast("int").alias("severity"),
        F.col("end_time").isNotNull().alias("end_time_given"),
        parse_wall_clock("end_time").alias("end_time"),
        F.col("weather_condition").isNotNull().alias("weather_condition_given"),
        F.col("weather_condition").alias("weather_condition"),
        F.col("visibility_mi").isNotNull().alias("visibility_mi_given"),
        F.col("visibility_mi").try_cast("double").alias("visibility_mi"),
        F.col("description").isNotNull().alias("description_given"),
        F.col("description").alias("description"),
    )


def unique_messages(updates: DataFrame) -> DataFrame:
    """One row per update_id: re-sent copies differ only in received_at, and the earliest is kept."""
    first_seen = F.min_by(F.struct(*[c for c in updates.columns if c != "update_id"]), "received_at")
    return (
        updates.groupBy("update_id")
        .agg(first_seen.alias("m"))
        .select("update_id", "m.*")
    )
