"""Stream sources and idempotent micro-batch sinks.

Sources are file streams over a landing folder (or one file in a folder);
their offsets live in the query's checkpoint, so a restarted query resumes
after the last committed batch.

``foreachBatch`` sinks write each micro-batch to its own folder named by the
batch id, in overwrite mode. A batch that is re-run after a failure rewrites
the same folder, so no row is written twice; readers assemble the result
from the folders.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.session import is_file, list_partition_values


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over ``path``: a landing folder, or one file (matched by name inside its folder).

    CSV files are read with RFC 4180 quoting; a header that differs from the
    schema is an error.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("enforceSchema", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.load(path)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a query that processes everything available, in as many batches as it needs, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_folder_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<out_dir>/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def _snapshot_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}_snapshots"


def _ids(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(v) for v in list_partition_values(spark, folder, "batch_id"))


def latest_per_key(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """From update-mode batch folders, each key's row from the latest batch that updated it.

    Reading starts from the newest snapshot (see ``snapshot_latest``) and
    merges only the batch folders after it.
    """
    snapshots = _ids(spark, _snapshot_dir(out_dir))
    later = [b for b in _ids(spark, out_dir) if not snapshots or b > snapshots[-1]]
    parts = []
    if snapshots:
        snapshot = spark.read.parquet(f"{_snapshot_dir(out_dir)}/batch_id={snapshots[-1]}")
        parts.append(snapshot.select(*schema.fieldNames(), F.lit(snapshots[-1]).alias("batch_id")))
    if later:
        batches = spark.read.option("basePath", out_dir).parquet(*(f"{out_dir.rstrip('/')}/batch_id={b}" for b in later))
        parts.append(batches.select(*schema.fieldNames(), F.col("batch_id").cast("int").alias("batch_id")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *(F.col(f"_v.{c}").alias(c) for c in values)).select(*schema.fieldNames())


def snapshot_latest(
    spark: SparkSession, out_dir: str, keys: Sequence[str], schema: StructType, snapshot_after: int = 20
) -> bool:
    """Write the newest row per key as a snapshot once ``snapshot_after`` batch folders follow the last one.

    Later reads then merge the snapshot with the newer folders only. Returns
    whether a snapshot was written.
    """
    snapshots = _ids(spark, _snapshot_dir(out_dir))
    later = [b for b in _ids(spark, out_dir) if not snapshots or b > snapshots[-1]]
    if len(later) < max(1, snapshot_after):
        return False
    latest = latest_per_key(spark, out_dir, keys, schema)
    latest.write.mode("overwrite").parquet(f"{_snapshot_dir(out_dir)}/batch_id={later[-1]}")
    return True
