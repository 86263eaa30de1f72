"""Where jobs keep their state: output folders, checkpoints and stream progress.

Every path comes from the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for lineage cuts and streaming state. Only a session
that runs in one process may leave that setting out: the library then uses a
temporary folder and says so in a warning. With separate executors, which
would each write to their own disk, it raises an error instead.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not runs_in_one_process(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the driver and all executors share; "
                f"executors of {sc.master} cannot see each other's local folders"
            )
        root = tempfile.mkdtemp(prefix="roadlens-checkpoints-")
        _log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def runs_in_one_process(master: str) -> bool:
    """Whether a master URL means that driver and executors are one process, as ``local[8]`` does."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/roadlens/{name}-{uuid.uuid4().hex[:12]}"


def write_stage(df: DataFrame, name: str, partition_by: str | None = None, compression: str | None = None) -> DataFrame:
    """Write an intermediate result under the checkpoint folder and return the written table.

    Later steps read the files instead of computing the result again, also
    when executors are lost.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly inside a folder, sorted by name, skipping hidden and marker files."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    names = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            names.append(status.getPath().toString())
    return sorted(names)


def oldest_file(spark: SparkSession, folder: str) -> str:
    """The data file of a folder that was there first; ties go by name."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = list_files(spark, folder)
    return min(files, key=lambda f: (fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(f)).getModificationTime(), f))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (a staging table)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to a path on the same file system, replacing a file that is there already."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    files = hadoop.FileContext.getFileContext(hadoop.Path(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(hadoop.Path(source), hadoop.Path(target), overwrite)


def run_concurrently(actions, max_workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads, so small jobs overlap on the cluster.

    Returns the actions' results in order; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names an existing file (rather than a folder)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Values of a ``<column>=<value>`` partition level directly inside a folder, for completed writes only."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    values = []
    prefix = f"{column}="
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                values.append(name[len(prefix):])
    return values
