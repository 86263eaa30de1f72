"""Every state an accident report has had, with the time each held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.changes import latest_version
from roadlens.sources.updates import typed_update_values, unique_messages

VERSION_FIELDS = ("severity", "end_time", "weather_condition", "visibility_mi")


def report_version_history(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version of each report, numbered from 1 in the order its messages applied.

    A base report starts with a version that has no ``update_id`` and no
    ``valid_from``. Every applied insert or update starts the next one and
    carries over the fields it does not give; text that does not convert sets
    NULL. A delete ends the version and starts none; an insert after it begins
    with NULL fields. Updates and deletes of an absent report leave no trace.
    ``valid_to`` is when the next applied message was sent. One report's
    messages are put in order in one task.
    """
    base = latest_version(reports, VERSION_FIELDS).select(
        "id", F.lit("base").alias("op"), *VERSION_FIELDS, *(F.lit(True).alias(f"{f}_given") for f in VERSION_FIELDS)
    )
    messages = typed_update_values(unique_messages(updates)).drop("source", "received_at", "description", "description_given")
    events = messages.unionByName(base, allowMissingColumns=True)

    # The base row has neither time nor message id, so it comes first.
    in_order = Window.partitionBy("id").orderBy(F.asc_nulls_first("sent_at"), F.asc_nulls_first("update_id"))
    turning_point = F.when(F.col("op") != "update", F.col("op"))
    applied = (
        events.withColumn("state", F.last(turning_point, ignorenulls=True).over(in_order))
        .withColumn("life", F.count_if(F.col("op") == "delete").over(in_order))
        .where("state <> 'delete' OR op = 'delete'")
    )

    def carried(field: str) -> Column:
        given = F.when(F.col(f"{field}_given") & (F.col("op") != "delete"), F.struct("life", field))
        latest = F.last(given, ignorenulls=True).over(in_order)
        return F.when(latest["life"] == F.col("life"), latest[field]).alias(field)

    versions = applied.select(
        "id",
        F.count_if(F.col("op") != "delete").over(in_order).cast("int").alias("version"),
        "update_id",
        F.col("sent_at").alias("valid_from"),
        F.lead("sent_at").over(in_order).alias("valid_to"),
        *(carried(f) for f in VERSION_FIELDS),
        "op",
    )
    return versions.where("op <> 'delete'").drop("op")
