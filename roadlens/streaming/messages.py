"""Watching the change feed: sources that fell silent, and reports that nobody answered.

Messages arrive late, repeated and out of order, and none of that may change
what the jobs say in the end. So their state is a summary that does not depend
on the order, kept in the query's state store; each batch writes the summaries
it changed, and the answer is read from the newest ones.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, TimestampNTZType

from roadlens.functions.time import exact_seconds_between, hour_start
from roadlens.sources.reports import TYPED_REPORTS_SQL
from roadlens.sources.updates import UPDATES_SCHEMA
from roadlens.streaming.io import batch_folder_writer, latest_per_key, run_until_caught_up, snapshot_latest, stream_files
from roadlens.streaming.reports import typed_report_stream

HEARD_SCHEMA = (
    StructType().add("source", "string").add("hour", "timestamp_ntz").add("first", "timestamp_ntz").add("last", "timestamp_ntz")
)
MESSAGE = StructType().add("sent_at", "timestamp_ntz").add("update_id", "long")
ANSWERS_SCHEMA = (
    StructType().add("id", "string").add("day", "date")
    .add("starts", ArrayType(TimestampNTZType())).add("messages", ArrayType(MESSAGE))
)
SILENCE_SECONDS = 3600


def _kept_current(
    spark: SparkSession, summaries: DataFrame, keys: list[str], schema: StructType, out_dir: str, checkpoint: str, snapshot_after: int
) -> DataFrame:
    """Run a stream of changed summaries until it has caught up, and return the newest one of each key."""
    run_until_caught_up(summaries.writeStream.outputMode("update").foreachBatch(batch_folder_writer(out_dir)), checkpoint)
    snapshot_latest(spark, out_dir, keys, schema, snapshot_after)
    return latest_per_key(spark, out_dir, keys, schema)


def silent_feed_alerts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    snapshot_after: int = 20,
) -> DataFrame:
    """Silences of more than an hour per source: from when, and when it was heard again (NULL: not yet).

    A silence that long begins in one hour of the clock and ends in another,
    so the first and last message of each hour are all that has to be kept. A
    source is still silent if another one was heard over an hour after it.
    """
    messages = stream_files(spark, source, UPDATES_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    heard = messages.groupBy("source", hour_start("received_at").alias("hour")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    hours = _kept_current(spark, heard, ["source", "hour"], HEARD_SCHEMA, out_dir, checkpoint, snapshot_after)
    latest = hours.agg(F.max("last")).first()[0]
    next_heard = F.lead("first").over(Window.partitionBy("source").orderBy("hour"))
    silences = hours.select("source", F.col("last").alias("silent_from"), next_heard.alias("resumed_at"))
    until = F.coalesce("resumed_at", F.lit(latest).cast("timestamp_ntz"))
    return silences.where(exact_seconds_between("silent_from", until) > SILENCE_SECONDS)


SILENT_FEED_ALERTS_SQL = """WITH heard AS (
  SELECT source, received_at AS silent_from, lead(received_at) OVER (PARTITION BY source ORDER BY received_at) AS resumed_at,
    max(received_at) OVER () AS latest FROM report_updates)
SELECT source, silent_from, resumed_at FROM heard
WHERE coalesce(resumed_at, latest) - silent_from > INTERVAL 1 HOUR"""


def reports_awaiting_update(
    spark: SparkSession,
    reports_source: str,
    updates_source: str,
    out_dir: str,
    checkpoint: str,
    now: datetime | None = None,
    answer_days: int = 7,
    max_files_per_trigger: int | None = None,
    snapshot_after: int = 20,
) -> DataFrame:
    """Each report with the first change message sent within ``answer_days`` of its start, or NULLs if none was.

    A report without an answer is listed once its time is over at ``now``; by
    default all times are over. Should a message come late, the next run lists
    it. What is known about an id is kept by day, so that no summary grows with
    all messages of a busy id.
    """
    started = typed_report_stream(spark, reports_source, max_files_per_trigger=max_files_per_trigger)
    sent = stream_files(spark, updates_source, UPDATES_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    nothing = F.lit(None).cast("timestamp_ntz")
    events = started.select("id", "start_time", nothing.alias("sent_at"), F.lit(None).cast("bigint").alias("update_id")).union(
        sent.select("id", nothing, "sent_at", "update_id")
    )
    known = (
        events.withColumn("day", F.to_date(F.coalesce("start_time", "sent_at")))
        .where("day IS NOT NULL")
        .groupBy("id", "day")
        .agg(
            F.collect_set("start_time").alias("starts"),
            F.collect_set(F.when(F.col("sent_at").isNotNull(), F.struct("sent_at", "update_id"))).alias("messages"),
        )
    )
    days = _kept_current(spark, known, ["id", "day"], ANSWERS_SCHEMA, out_dir, checkpoint, snapshot_after)
    # A report is answered by a message of its own day, or else by the first one of a later day.
    passed_on = F.explode(F.sequence(F.date_sub("day", answer_days), "day"))
    later = (
        days.where("id IS NOT NULL AND size(messages) > 0")
        .select("id", F.col("day").alias("sent_day"), F.array_min("messages").alias("message"), passed_on.alias("day"))
        .where("day < sent_day")
        .groupBy("id", "day")
        .agg(F.min("message").alias("later"))
    )
    reports = days.join(later, ["id", "day"], "left").select("id", "messages", "later", F.explode("starts").alias("start_time"))

    def in_time(message: Column) -> Column:
        return exact_seconds_between("start_time", message["sent_at"]).between(0, answer_days * 86_400)

    same_day = F.when(F.col("id").isNotNull(), F.array_min(F.filter("messages", in_time)))
    answer = F.coalesce(same_day, F.when(in_time(F.col("later")), F.col("later")))
    answered = reports.select("id", "start_time", answer.alias("answer"))
    if now is not None:
        over = exact_seconds_between("start_time", F.lit(now).cast("timestamp_ntz")) > answer_days * 86_400
        answered = answered.where(F.col("answer").isNotNull() | over)
    return answered.select("id", "start_time", "answer.update_id", "answer.sent_at")


REPORTS_AWAITING_UPDATE_SQL = f"""SELECT r.id, r.start_time,
  arg_min(u.update_id, (u.sent_at, u.update_id)) AS update_id, min(u.sent_at) AS sent_at
FROM (SELECT DISTINCT id, start_time FROM ({TYPED_REPORTS_SQL}) WHERE start_time IS NOT NULL) r
LEFT JOIN report_updates u ON u.id = r.id AND u.sent_at BETWEEN r.start_time AND r.start_time + INTERVAL 7 DAY
GROUP BY 1, 2"""
