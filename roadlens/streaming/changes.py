"""Applying the streamed change feed to the reports as messages arrive.

Messages can arrive late and out of order, yet they apply in order of
(sent_at, update_id). So a micro-batch does not patch rows in place: it
appends its messages to a message log and recomputes the current state of
just the ids it touched, from their base row and all their logged messages,
with the same operator as the batch merge. The result is independent of
arrival order and batching.

The current table is kept merge-on-read, in folders bucketed by a hash
of the id:

* ``layout``: the number of buckets, kept with the table.
* ``base/bucket=<b>``: the starting reports, one row per id, written once.
* ``log/epoch=<e>/bucket=<b>``: the unique messages of batch ``e``.
* ``delta/epoch=<e>/bucket=<b>``: the recomputed rows of the ids batch ``e``
  touched, with ``present`` false for ids that no longer exist.

A batch writes only rows of ids it touched and reads only the buckets they
fall in; it never rewrites the table. The current table is the newest delta
row of each id, or its base row if no batch touched it. Once enough deltas
have accumulated, a snapshot of the current table (``snapshot/epoch=<e>``)
is written, and reads start from the newest snapshot and merge only the
deltas after it.

Every write of a batch goes to folders named by its batch id, in overwrite
mode, so a batch re-run after a failure redoes exactly the same work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.changes import apply_changes, latest_version
from roadlens.plans.changes import APPLY_REPORT_UPDATES_SQL, BASE_COLUMNS, CURRENT_COLUMNS, FIXED_FIELDS, VALUE_FIELDS
from roadlens.schema import TYPED_COLUMNS
from roadlens.session import list_partition_values, path_exists
from roadlens.sources.reports import read_raw_reports, typed_reports
from roadlens.sources.updates import UPDATES_SCHEMA, typed_update_values, unique_messages
from roadlens.streaming.io import run_until_caught_up, stream_files

BUCKETS = 64
OUTPUT_COLUMNS = (*CURRENT_COLUMNS, "last_update_id")
_TYPES = dict(TYPED_COLUMNS) | {"last_update_id": "bigint"}
#: Columns of the stored tables. They are named on reading, since a table without rows has no files to tell them.
TABLE_DDL = ", ".join(f"{c} {_TYPES[c]}" for c in OUTPUT_COLUMNS) + ", bucket int"
DELTA_DDL = f"{TABLE_DDL}, present boolean, epoch int"


def bucket_of(id_col: str = "id", buckets: int = BUCKETS):
    """Bucket of a report id: a stable hash, modulo the bucket count."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)).cast("int")


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {k: f"{root}/{k}" for k in ("layout", "base", "log", "delta", "snapshot", "counts")}


def _write_base(spark: SparkSession, reports_path: str, base_dir: str, buckets: int) -> None:
    typed = typed_reports(read_raw_reports(spark, reports_path))
    base = latest_version(typed, BASE_COLUMNS).select(
        *CURRENT_COLUMNS, F.lit(None).cast("bigint").alias("last_update_id")
    )
    base.withColumn("bucket", bucket_of(buckets=buckets)).write.mode("overwrite").partitionBy("bucket").parquet(base_dir)


def _kept_buckets(spark: SparkSession, root: str, buckets: int) -> int:
    """The bucket count the table was laid out with; a new table takes the given one and keeps it."""
    layout = _paths(root)["layout"]
    if not path_exists(spark, f"{layout}/_SUCCESS"):
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(layout)
    return spark.read.parquet(layout).first()["buckets"]


def _unique_typed(history: DataFrame) -> DataFrame:
    """Logged messages are typed already; copies sent again in later batches still count once."""
    first_seen = F.min_by(F.struct(*[c for c in history.columns if c != "update_id"]), "received_at")
    return history.groupBy("update_id").agg(first_seen.alias("m")).select("update_id", "m.*")


def _apply_batch(spark: SparkSession, root: str, buckets: int):
    paths = _paths(root)

    def apply(batch: DataFrame, epoch: int) -> None:
        messages = typed_update_values(unique_messages(batch)).withColumn("bucket", bucket_of(buckets=buckets))
        messages.write.mode("overwrite").partitionBy("bucket").parquet(f"{paths['log']}/epoch={epoch}")
        logged = spark.read.schema(messages.schema).parquet(f"{paths['log']}/epoch={epoch}")
        # At most one row per bucket: the buckets this batch touched.
        touched = sorted(r["bucket"] for r in logged.select("bucket").distinct().collect())
        if not touched:
            return
        touched_ids = logged.select("id", "bucket").distinct()
        in_touched = F.col("bucket").isin(touched)
        history = (
            spark.read.parquet(paths["log"])
            .where(in_touched & (F.col("epoch") <= epoch))
            .join(touched_ids, ["id", "bucket"], "left_semi")
            .drop("bucket", "epoch")
        )
        base = (
            spark.read.schema(TABLE_DDL).parquet(paths["base"])
            .where(in_touched)
            .join(touched_ids, ["id", "bucket"], "left_semi")
            .drop("bucket", "last_update_id")
        )
        recomputed = apply_changes(base, _unique_typed(history), VALUE_FIELDS, FIXED_FIELDS).select(
            *OUTPUT_COLUMNS, F.lit(True).alias("present")
        )
        gone = touched_ids.join(recomputed.select("id"), "id", "left_anti").select(
            "id", F.lit(False).alias("present")
        )
        delta = recomputed.unionByName(gone, allowMissingColumns=True).withColumn("bucket", bucket_of(buckets=buckets))
        delta.write.mode("overwrite").partitionBy("bucket").parquet(f"{paths['delta']}/epoch={epoch}")

    return apply


def _epochs(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(v) for v in list_partition_values(spark, folder, "epoch"))


def read_current(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The current reports: each id's newest delta row, or its base row if no batch touched it.

    Reading starts from the newest snapshot, if there is one, and merges only
    later deltas. Deleted ids (a newest delta row that is not present) are
    left out. The newest row per id is a ``max_by`` aggregate, combined on
    every mapper. With ``before``, the reports as they were before that epoch.
    """
    paths = _paths(root)
    known = lambda folder: [e for e in _epochs(spark, paths[folder]) if before is None or e < before]
    snapshots = known("snapshot")
    if snapshots:
        base = spark.read.parquet(f"{paths['snapshot']}/epoch={snapshots[-1]}").select(*OUTPUT_COLUMNS)
    else:
        base = spark.read.schema(TABLE_DDL).parquet(paths["base"]).select(*OUTPUT_COLUMNS)
    later = [e for e in known("delta") if not snapshots or e > snapshots[-1]]
    if not later:
        return base
    deltas = spark.read.option("basePath", paths["delta"]).schema(DELTA_DDL).parquet(
        *(f"{paths['delta']}/epoch={e}" for e in later)
    )
    values = [c for c in OUTPUT_COLUMNS if c != "id"] + ["present"]
    newest = deltas.groupBy("id").agg(F.max_by(F.struct(*values), "epoch").alias("_v")).select("id", "_v.*")
    untouched = base.join(newest.select("id"), "id", "left_anti")
    return untouched.unionByName(newest.where(F.col("present")).select(*OUTPUT_COLUMNS))


def stream_apply_updates(
    spark: SparkSession,
    reports_path: str,
    updates_source: str,
    root: str,
    checkpoint: str,
    buckets: int = BUCKETS,
    max_files_per_trigger: int | None = None,
    snapshot_after: int = 20,
) -> DataFrame:
    """Apply the streamed change feed to the reports and return the current table.

    The base table is written once, in ``buckets`` buckets; a restarted run
    finds it, keeps its bucket count whatever ``buckets`` says, and resumes
    the stream from its checkpoint. After catching up, a snapshot is written if
    ``snapshot_after`` deltas have accumulated since the last one.
    """
    paths = _paths(root)
    buckets = _kept_buckets(spark, root, buckets)
    if not path_exists(spark, f"{paths['base']}/_SUCCESS"):
        _write_base(spark, reports_path, paths["base"], buckets)
    stream = stream_files(spark, updates_source, UPDATES_SCHEMA, "parquet", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(_apply_batch(spark, root, buckets)), checkpoint)
    maybe_snapshot(spark, root, snapshot_after)
    return read_current(spark, root)


def maybe_snapshot(spark: SparkSession, root: str, snapshot_after: int) -> bool:
    """Write a snapshot of the current table once ``snapshot_after`` deltas have piled up since the last one.

    The snapshot is named by the newest delta epoch it includes, so later
    reads skip every delta up to it. Returns whether a snapshot was written.
    """
    paths = _paths(root)
    snapshots = _epochs(spark, paths["snapshot"])
    pending = [e for e in _epochs(spark, paths["delta"]) if not snapshots or e > snapshots[-1]]
    if len(pending) < max(1, snapshot_after):
        return False
    read_current(spark, root).write.mode("overwrite").parquet(f"{paths['snapshot']}/epoch={pending[-1]}")
    return True


COUNTS_DDL = "state string, year int, month int, severity int, n bigint"


def _counts(reports: DataFrame, weight: int | str = 1) -> DataFrame:
    """Weighted number of reports per state, year, month and severity; NULLs are groups."""
    keys = ("state", F.year("start_time").alias("year"), F.month("start_time").alias("month"), "severity")
    weight = F.lit(weight) if isinstance(weight, int) else F.col(weight)
    return reports.groupBy(*keys).agg(F.sum(weight).cast("bigint").alias("n"))


def _apply_and_count(spark: SparkSession, root: str, buckets: int):
    apply_updates, paths = _apply_batch(spark, root, buckets), _paths(root)

    def apply(batch: DataFrame, epoch: int) -> None:
        apply_updates(batch, epoch)
        if epoch not in _epochs(spark, paths["delta"]):
            return  # the batch had no message
        changed = spark.read.schema(DELTA_DDL).parquet(f"{paths['delta']}/epoch={epoch}")
        new = changed.where("present").select("state", "start_time", "severity", F.lit(1).alias("change"))
        old = read_current(spark, root, before=epoch).join(changed.select("id"), "id", "left_semi")
        changes = _counts(new.union(old.select("state", "start_time", "severity", F.lit(-1))), "change").where("n <> 0")
        changes.write.mode("overwrite").parquet(f"{paths['counts']}/epoch={epoch}")

    return apply


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The current counts: those of the starting table and all changes since, added up."""
    total = spark.read.schema(COUNTS_DDL).parquet(_paths(root)["counts"])
    return total.groupBy("state", "year", "month", "severity").agg(F.sum("n").alias("n")).where("n > 0")


def counts_kept_by_changes(
    spark: SparkSession,
    reports_path: str,
    updates_source: str,
    root: str,
    checkpoint: str,
    buckets: int = BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep accident counts per state, month and severity current while the change feed streams in.

    The reports are counted once. From then on each batch takes the reports it
    changed out of their old group and puts them into the new one, and only
    these signed changes are written. They go to a folder named by the batch,
    so a batch that is run again after a stop replaces them. The folders are
    those of ``stream_apply_updates``, with ``counts/epoch=<e>`` beside them.
    """
    paths = _paths(root)
    buckets = _kept_buckets(spark, root, buckets)
    if not path_exists(spark, f"{paths['base']}/_SUCCESS"):
        _write_base(spark, reports_path, paths["base"], buckets)
    if not path_exists(spark, f"{paths['counts']}/epoch=-1/_SUCCESS"):
        _counts(spark.read.schema(TABLE_DDL).parquet(paths["base"])).write.mode("overwrite").parquet(f"{paths['counts']}/epoch=-1")
    stream = stream_files(spark, updates_source, UPDATES_SCHEMA, "parquet", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(_apply_and_count(spark, root, buckets)), checkpoint)
    return read_counts(spark, root)


COUNTS_KEPT_BY_CHANGES_SQL = f"""SELECT state, CAST(year(start_time) AS INTEGER) AS year,
  CAST(month(start_time) AS INTEGER) AS month, severity, count(*) AS n
FROM ({APPLY_REPORT_UPDATES_SQL}) GROUP BY 1, 2, 3, 4"""
