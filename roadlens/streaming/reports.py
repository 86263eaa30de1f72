"""Streaming report jobs: running counts, hourly windows, deduplication, late-message quarantine, ingest.

Each job runs a Structured Streaming query until it has caught up with its
source (``availableNow``), with progress and operator state in a checkpoint
folder; run again with the same folders, it resumes after the last committed
batch and neither loses nor repeats rows.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from roadlens.functions.time import exact_seconds_between
from roadlens.schema import RAW_COLUMNS
from roadlens.session import is_file, list_files, oldest_file, path_exists
from roadlens.sources.reports import TYPED_REPORTS_SQL, bind_raw_columns, snake_name, typed_reports
from roadlens.sources.updates import UPDATES_SCHEMA
from roadlens.streaming.io import batch_folder_writer, latest_per_key, run_until_caught_up, snapshot_latest, stream_files

RAW_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_COLUMNS])
STATE_COUNTS_SCHEMA = StructType([StructField("state", StringType()), StructField("n", LongType())])
CITY_WINDOWS_SCHEMA = StructType(
    [StructField("city", StringType()), StructField("window_start", TimestampNTZType()), StructField("n", LongType())]
)
DEDUP_SCHEMA = StructType(
    [
        StructField("id", StringType()), StructField("severity", IntegerType()),
        StructField("start_time", TimestampNTZType()), StructField("city", StringType()),
        StructField("street", StringType()),
    ]
)
LATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()), StructField("id", StringType()),
        StructField("sent_at", TimestampNTZType()), StructField("received_at", TimestampNTZType()),
        StructField("delay_seconds", LongType()),
    ]
)


def typed_report_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw report files as they land, typed exactly as the batch ingest types them.

    Columns are bound by the header that the feed has when the stream starts,
    in whatever order and spelling. A file with another header stops the
    stream with an error.
    """
    raw = stream_files(spark, source, feed_schema(spark, source, fmt), fmt, max_files_per_trigger)
    return typed_reports(bind_raw_columns(raw))


def feed_schema(spark: SparkSession, source: str, fmt: str) -> StructType:
    """Column names and types of the files in a feed; the standard ones while it has no file.

    For CSV the first file that landed decides, so later ones are held to it.
    Raises an error if Parquet files spell a column in different ways, since
    the rows of one of them would then read as NULL.
    """
    if not is_file(spark, source) and not list_files(spark, source):
        return RAW_SCHEMA
    if fmt == "csv":
        first = source if is_file(spark, source) else oldest_file(spark, source)
        return spark.read.option("header", True).option("escape", '"').csv(first).schema
    schema = spark.read.format(fmt).option("mergeSchema", True).load(source).schema
    spellings = Counter(snake_name(c) for c in schema.names)
    mixed = [c for c, n in spellings.items() if n > 1]
    if mixed:
        raise ValueError(f"files of the feed name these columns differently: {mixed}")
    return schema


def stream_state_counts(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, fmt: str = "parquet", snapshot_after: int = 20
) -> DataFrame:
    """Keep running accident counts per state (NULL a group) as reports stream in; returns the current counts.

    The counts live in the query's state store; each batch writes the states
    it changed, and the newest row per state is the current count.
    """
    counts = typed_report_stream(spark, source, fmt).groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_folder_writer(out_dir))
    run_until_caught_up(writer, checkpoint)
    snapshot_latest(spark, out_dir, ["state"], STATE_COUNTS_SCHEMA, snapshot_after)
    return latest_per_key(spark, out_dir, ["state"], STATE_COUNTS_SCHEMA)


def stream_hourly_city_windows(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, fmt: str = "parquet", snapshot_after: int = 20
) -> DataFrame:
    """Count streamed reports per city in hourly event-time windows; late rows still count.

    No watermark is set, because every late report must still be counted;
    the window state is bounded by cities times hours, not by rows.
    """
    timed = typed_report_stream(spark, source, fmt).where(F.col("start_time").isNotNull())
    windows = timed.groupBy("city", F.window("start_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n")
    ).select("city", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "n")
    writer = windows.writeStream.outputMode("update").foreachBatch(batch_folder_writer(out_dir))
    run_until_caught_up(writer, checkpoint)
    snapshot_latest(spark, out_dir, ["city", "window_start"], CITY_WINDOWS_SCHEMA, snapshot_after)
    return latest_per_key(spark, out_dir, ["city", "window_start"], CITY_WINDOWS_SCHEMA)


def stream_dedup_reports(spark: SparkSession, source: str, out_dir: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Pass on each report id once, appending passed rows to a Parquet table; returns that table.

    Seen ids are kept in the state store across restarts. They are never
    expired, since an id must never pass twice; at large scale the session
    should use the RocksDB state store.
    """
    rows = typed_report_stream(spark, source, fmt).select(*DEDUP_SCHEMA.fieldNames())
    writer = rows.dropDuplicates(["id"]).writeStream.outputMode("append").format("parquet").option("path", out_dir)
    run_until_caught_up(writer, checkpoint)
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], DEDUP_SCHEMA)
    return spark.read.schema(DEDUP_SCHEMA).parquet(out_dir)


def stream_late_update_quarantine(
    spark: SparkSession,
    source: str,
    quarantine_dir: str,
    on_time_dir: str,
    checkpoint: str,
    max_delay_seconds: int = 86_400,
) -> DataFrame:
    """Set aside change messages received more than a day after they were sent; pass the rest on.

    Late messages go to the quarantine table with their delay in whole
    seconds, on-time ones to the pass-through table. Returns the quarantine.
    """
    messages = stream_files(spark, source, UPDATES_SCHEMA)
    delay = exact_seconds_between("sent_at", "received_at")
    flagged = messages.withColumn("_late", delay > F.lit(max_delay_seconds)).withColumn(
        "delay_seconds", delay.cast("bigint")
    )

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where("_late").select(*LATE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            f"{quarantine_dir.rstrip('/')}/batch_id={batch_id}"
        )
        batch.where("NOT _late").drop("_late", "delay_seconds").write.mode("overwrite").parquet(
            f"{on_time_dir.rstrip('/')}/batch_id={batch_id}"
        )
        batch.unpersist()

    run_until_caught_up(flagged.writeStream.foreachBatch(route), checkpoint)
    if not path_exists(spark, quarantine_dir):
        return spark.createDataFrame([], LATE_SCHEMA)
    return spark.read.parquet(quarantine_dir).select(*LATE_SCHEMA.fieldNames())


def incremental_report_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Type raw report files batch by batch as they land and append them to a Parquet table.

    The file sink records each committed batch in its own log, so a batch
    cut off by a stop is rewritten whole once after the restart and a
    finished one is never appended again. Returns the typed table.
    """
    typed = typed_report_stream(spark, source, fmt, max_files_per_trigger)
    writer = typed.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    run_until_caught_up(writer, checkpoint)
    return spark.read.parquet(out_dir)


STREAM_HOURLY_CITY_WINDOWS_SQL = f"""WITH typed_reports AS ({TYPED_REPORTS_SQL})
SELECT city, date_trunc('hour', start_time) AS window_start, count(*) AS n
FROM typed_reports WHERE start_time IS NOT NULL GROUP BY 1, 2"""

STREAM_LATE_UPDATE_QUARANTINE_SQL = """SELECT update_id, id, sent_at, received_at,
  date_diff('microsecond', sent_at, received_at) // 1000000 AS delay_seconds
FROM report_updates WHERE date_diff('microsecond', sent_at, received_at) > 86400000000"""
