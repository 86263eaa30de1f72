"""Streaming jobs: final results equal their batch counterparts, across batches and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlens import runs
from roadlens.functions.time import hour_start
from roadlens.plans import changes, trends
from roadlens.sources.reports import load_reports, read_raw_reports, table_path, typed_reports
from roadlens.streaming import changes as stream_changes
from roadlens.streaming import reports as stream_reports

from conftest import assert_same_rows


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _split_into_files(spark, source: str, folder: str, parts: int) -> list[str]:
    """Lay a table out as several Parquet files, to be dropped into a landing folder one by one."""
    staging = os.path.join(folder, "staging")
    spark.read.parquet(source).repartition(parts).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _land(files: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(landing, os.path.basename(f)))


def test_stream_state_counts_survive_restart(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="roadlens-stream-")
    files = _split_into_files(spark, table_path(sf_small, "accident_reports"), folder, 4)
    landing, out, cp = (os.path.join(folder, d) for d in ("landing", "out", "cp"))
    _land(files[:2], landing)
    stream_reports.stream_state_counts(spark, landing, out, cp).collect()
    _land(files[2:], landing)
    final = stream_reports.stream_state_counts(spark, landing, out, cp)
    assert _rows(final) == _rows(trends.state_accident_counts(load_reports(spark, sf_small)))


def test_stream_state_counts_with_snapshots(spark, sf_small):
    """Snapshots of the newest counts change nothing in what readers see."""
    folder = tempfile.mkdtemp(prefix="roadlens-stream-")
    files = _split_into_files(spark, table_path(sf_small, "accident_reports"), folder, 5)
    landing, out, cp = (os.path.join(folder, d) for d in ("landing", "out", "cp"))
    expected = _rows(trends.state_accident_counts(load_reports(spark, sf_small)))
    for chunk in (files[:2], files[2:4], files[4:]):
        _land(chunk, landing)
        final = stream_reports.stream_state_counts(spark, landing, out, cp, snapshot_after=1)
    assert os.path.isdir(out + "_snapshots")
    assert _rows(final) == expected


def test_stream_state_counts_runner(spark, sf_small):
    final = runs.stream_state_counts(spark, sf_small)
    assert _rows(final) == _rows(trends.state_accident_counts(load_reports(spark, sf_small)))


def test_stream_hourly_city_windows(spark, odd_dir):
    final = runs.stream_hourly_city_windows(spark, odd_dir)
    reports = load_reports(spark, odd_dir).where(F.col("start_time").isNotNull())
    expected = reports.groupBy("city", hour_start("start_time").alias("window_start")).agg(F.count(F.lit(1)).alias("n"))
    assert _rows(final) == _rows(expected)


def test_stream_dedup_passes_each_id_once(spark, odd_dir):
    final = runs.stream_dedup_reports(spark, odd_dir)
    reports = load_reports(spark, odd_dir).select("id", "severity", "start_time", "city", "street")
    ids = [r["id"] for r in final.collect()]
    assert len(ids) == len(set(ids)) == reports.select("id").distinct().count()
    candidates = set(tuple(r) for r in reports.collect())
    assert all(tuple(r) in candidates for r in final.collect())


def test_stream_late_update_quarantine(spark, odd_dir):
    assert_same_rows(
        runs.stream_late_update_quarantine(spark, odd_dir), odd_dir, stream_reports.STREAM_LATE_UPDATE_QUARANTINE_SQL
    )


def test_incremental_ingest_restart_appends_each_batch_once(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="roadlens-ingest-")
    files = _split_into_files(spark, table_path(odd_dir, "accident_reports"), folder, 5)
    landing, out, cp = (os.path.join(folder, d) for d in ("landing", "out", "cp"))
    _land(files[:3], landing)
    stream_reports.incremental_report_ingest(spark, landing, out, cp, max_files_per_trigger=1).count()
    stream_reports.incremental_report_ingest(spark, landing, out, cp, max_files_per_trigger=1).count()
    _land(files[3:], landing)
    final = stream_reports.incremental_report_ingest(spark, landing, out, cp, max_files_per_trigger=1)
    assert _rows(final) == _rows(load_reports(spark, odd_dir))


def test_stream_apply_updates_matches_batch_merge(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="roadlens-merge-")
    files = _split_into_files(spark, table_path(odd_dir, "report_updates"), folder, 4)
    landing, out, cp = (os.path.join(folder, d) for d in ("landing", "out", "cp"))
    _land(files[:2], landing)
    reports_path = table_path(odd_dir, "accident_reports")
    stream_changes.stream_apply_updates(spark, reports_path, landing, out, cp, buckets=8, max_files_per_trigger=1)
    _land(files[2:], landing)
    # The restart asks for another bucket count; the table keeps its own.
    final = stream_changes.stream_apply_updates(spark, reports_path, landing, out, cp, buckets=12, max_files_per_trigger=1)
    assert_same_rows(final, odd_dir, changes.APPLY_REPORT_UPDATES_SQL)


def test_stream_apply_updates_snapshot_keeps_result(spark, odd_dir):
    """With a snapshot after every second batch, the current table still equals the batch merge."""
    folder = tempfile.mkdtemp(prefix="roadlens-merge-")
    files = _split_into_files(spark, table_path(odd_dir, "report_updates"), folder, 5)
    landing, out, cp = (os.path.join(folder, d) for d in ("landing", "out", "cp"))
    reports_path = table_path(odd_dir, "accident_reports")
    for chunk in (files[:2], files[2:4], files[4:]):
        _land(chunk, landing)
        final = stream_changes.stream_apply_updates(
            spark, reports_path, landing, out, cp, buckets=8, max_files_per_trigger=1, snapshot_after=2
        )
    assert os.path.isdir(os.path.join(out, "snapshot"))
    assert_same_rows(final, odd_dir, changes.APPLY_REPORT_UPDATES_SQL)


def test_stream_dedup_remembers_ids_across_restarts(spark, odd_dir):
    """Rows of one id split over two runs of the stream still pass only once."""
    folder = tempfile.mkdtemp(prefix="roadlens-dedup-")
    source = table_path(odd_dir, "accident_reports")
    staging = os.path.join(folder, "staging")
    raw = spark.read.parquet(source)
    # Two files holding every row, so each id (and its repeats) arrives in both runs.
    raw.coalesce(1).write.parquet(os.path.join(staging, "first"))
    raw.coalesce(1).write.parquet(os.path.join(staging, "second"))
    files = [
        os.path.join(staging, part, f)
        for part in ("first", "second")
        for f in os.listdir(os.path.join(staging, part))
        if f.endswith(".parquet")
    ]
    landing, out, cp = (os.path.join(folder, d) for d in ("landing", "out", "cp"))
    shutil.copytree(os.path.dirname(files[0]), landing, ignore=shutil.ignore_patterns("_*", ".*"))
    stream_reports.stream_dedup_reports(spark, landing, out, cp).count()
    shutil.copy(files[1], os.path.join(landing, "again-" + os.path.basename(files[1])))
    final = stream_reports.stream_dedup_reports(spark, landing, out, cp)
    ids = [r["id"] for r in final.collect()]
    assert len(ids) == len(set(ids)) == raw.select("id").distinct().count()


def _original_headers(raw):
    """The feed in reverse column order, with capitalised headers such as `Start_Time`."""
    return raw.select([F.col(c).alias(c.title()) for c in reversed(raw.columns)])


def test_streamed_feeds_bind_columns_by_header(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="roadlens-headers-")
    raw = _original_headers(spark.read.parquet(table_path(odd_dir, "accident_reports"))).where("Id IS NOT NULL").limit(300)
    raw = raw.select([F.regexp_replace(c, "[\\r\\n]", " ").alias(c) for c in raw.columns])
    for fmt in ("csv", "parquet"):
        landing, out, cp = (os.path.join(folder, fmt, d) for d in ("landing", "out", "cp"))
        raw.coalesce(1).write.option("header", True).option("escape", '"').format(fmt).save(landing)
        got = stream_reports.incremental_report_ingest(spark, landing, out, cp, fmt=fmt)
        assert _rows(got) == _rows(typed_reports(read_raw_reports(spark, landing, fmt)))
        assert got.where("id LIKE 'A-%'").count() == 300
        other = raw.select(sorted(raw.columns)).withColumnRenamed("Visibility_Mi", "Visibility(mi)")
        other.coalesce(1).write.mode("append").option("header", True).option("escape", '"').format(fmt).save(landing)
        with pytest.raises(Exception):
            stream_reports.incremental_report_ingest(spark, landing, out, cp, fmt=fmt)
