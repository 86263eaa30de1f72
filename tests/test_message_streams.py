"""Streaming jobs over the change feed: the same result as SQL, whatever the batches, restarts and order."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

import pytest

from roadlens.schema import RAW_COLUMNS
from roadlens.sources.reports import table_path
from roadlens.sources.updates import UPDATES_SCHEMA
from roadlens.streaming import changes, messages

from conftest import assert_same_rows
from test_streaming import _land, _rows, _split_into_files


@pytest.fixture
def feed(spark, odd_dir):
    """Both tables in parts, and folders where they land."""
    root = tempfile.mkdtemp(prefix="roadlens-messages-")
    updates = _split_into_files(spark, table_path(odd_dir, "report_updates"), os.path.join(root, "u"), 4)
    reports = _split_into_files(spark, table_path(odd_dir, "accident_reports"), os.path.join(root, "r"), 2)
    landed = [os.path.join(root, name) for name in ("updates", "reports")]
    return updates[::-1], reports, *landed, os.path.join(root, "out"), os.path.join(root, "checkpoint")


def test_silences(spark, odd_dir, feed):
    updates, _, landing, _, out, checkpoint = feed
    for files in (updates[:1], updates[1:]):
        _land(files, landing)
        found = messages.silent_feed_alerts(spark, landing, out, checkpoint, max_files_per_trigger=1, snapshot_after=2)
    assert_same_rows(found, odd_dir, messages.SILENT_FEED_ALERTS_SQL)


def test_awaited_updates(spark, odd_dir, feed):
    updates, reports, updates_landing, reports_landing, out, checkpoint = feed
    run = lambda **options: messages.reports_awaiting_update(
        spark, reports_landing, updates_landing, out, checkpoint, max_files_per_trigger=1, **options
    )
    _land(reports[:1], reports_landing)
    _land(updates[:2], updates_landing)
    early = run(now=datetime(2000, 1, 1)).collect()
    assert early and all(r.update_id is not None for r in early)  # the others may still be answered
    _land(reports[1:], reports_landing)
    _land(updates[2:], updates_landing)
    assert_same_rows(run(), odd_dir, messages.REPORTS_AWAITING_UPDATE_SQL)


def test_answers_of_the_same_and_of_later_days(spark, tmp_path):
    """Made-up reports and messages around midnight and the end of the week."""
    at = lambda day, *time: datetime(2020, 3, day, *time)
    reports = [("a", at(1, 12)), ("a", at(1, 12)), ("a", at(1, 20)), ("b", at(1, 12)), ("c", at(1, 12)), ("d", at(1, 12)), (None, at(1, 12)), ("e", None)]
    sent = [
        (9, "a", at(1, 11)), (8, "a", at(1, 12)), (7, "a", at(1, 12)), (7, "a", at(1, 12)), (5, "a", at(3, 9)), (6, "a", at(3, 8)), (4, "a", at(4, 1)),
        (3, "b", at(8, 12)), (2, "c", at(8, 12, 0, 1)), (None, "d", at(2, 1)), (1, "d", at(2, 2)), (10, None, at(1, 13)), (11, "f", at(1, 13)), (12, "b", None),
    ]
    folders = [str(tmp_path / name) for name in ("reports", "updates", "out", "checkpoint")]
    row = lambda id, start: [id if c == "id" else start and str(start) if c == "start_time" else None for c in RAW_COLUMNS]
    spark.createDataFrame([row(*r) for r in reports], ", ".join(f"{c} string" for c in RAW_COLUMNS)).write.parquet(folders[0])
    spark.createDataFrame([(n, id, None, None, t, t, *[None] * 5) for n, id, t in sent], UPDATES_SCHEMA).write.parquet(folders[1])
    found = messages.reports_awaiting_update(spark, *folders)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            ("a", at(1, 12), 7, at(1, 12)), ("a", at(1, 20), 6, at(3, 8)), ("b", at(1, 12), 3, at(8, 12)),
            ("c", at(1, 12), None, None), ("d", at(1, 12), None, at(2, 1)), (None, at(1, 12), None, None),
        ],
        key=str,
    )
    # Reports stay where their day is, instead of being sent to each day of the week and gathered again.
    assert "hashpartitioning(id, start_time" not in re.sub(r"#\d+L?", "", found._jdf.queryExecution().executedPlan().toString())


def test_counts_follow_the_changes(spark, odd_dir, feed):
    updates, _, landing, _, out, checkpoint = feed
    reports = table_path(odd_dir, "accident_reports")
    for files in (updates[:1], updates[1:3], updates[3:]):
        _land(files, landing)
        found = changes.counts_kept_by_changes(spark, reports, landing, out, checkpoint, buckets=4, max_files_per_trigger=1)
        current = changes._counts(changes.read_current(spark, out))
        assert _rows(found) == _rows(current)  # after every run, not just at the end
    assert_same_rows(found, odd_dir, changes.COUNTS_KEPT_BY_CHANGES_SQL)
