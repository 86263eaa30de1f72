"""Merging the change feed and measuring its latency, against SQL written independently."""

from __future__ import annotations

from datetime import datetime

import pytest

from roadlens import runs
from roadlens.plans import changes

from conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd_dir"])
def test_apply_report_updates_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(runs.apply_report_updates(spark, tables_dir), tables_dir, changes.APPLY_REPORT_UPDATES_SQL)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_update_latency_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(runs.update_latency_by_source(spark, tables_dir), tables_dir, changes.UPDATE_LATENCY_BY_SOURCE_SQL)


REPORT_ROWS = "id string, severity int, start_time timestamp_ntz, end_time timestamp_ntz, city string, state string, weather_condition string, visibility_mi double, description string"
UPDATE_ROWS = (
    "update_id bigint, id string, op string, source string, sent_at timestamp_ntz, received_at timestamp_ntz, "
    "severity string, end_time string, weather_condition string, visibility_mi string, description string"
)


def _t(h):
    return datetime(2020, 1, 1, h)


def test_change_sequences(spark):
    """Hand-made sequences: delete then re-insert, update of an absent id, late message, re-sent copy."""
    from roadlens.operators.changes import apply_changes, latest_version
    from roadlens.sources.updates import typed_update_values, unique_messages

    base = spark.createDataFrame(
        [
            ("A", 2, _t(0), _t(1), "X", "TX", "Fair", 10.0, "base A"),
            ("B", 3, _t(0), _t(1), "Y", "CA", "Rain", 2.0, "base B"),
            ("C", 1, _t(0), _t(1), "Z", "NC", None, None, "base C"),
        ],
        REPORT_ROWS,
    )
    msgs = spark.createDataFrame(
        [
            # A: update, then delete, then an ignored update, then re-insert with only severity.
            (1, "A", "update", "S1", _t(2), _t(2), "4", None, None, None, "upd"),
            (2, "A", "delete", "S1", _t(3), _t(3), None, None, None, None, None),
            (3, "A", "update", "S1", _t(4), _t(4), None, None, "Snow", None, None),
            (4, "A", "insert", "S1", _t(5), _t(5), "1", None, None, None, None),
            # B: two updates, the later one received first; a re-sent copy of the first.
            (6, "B", "update", "S2", _t(7), _t(7), None, None, "Fog", None, None),
            (5, "B", "update", "S2", _t(6), _t(8), "1", None, "Haze", None, None),
            (5, "B", "update", "S2", _t(6), _t(9), "1", None, "Haze", None, None),
            # D: updates of an absent id are ignored; E: insert creates.
            (7, "D", "update", "S3", _t(2), _t(2), "2", None, None, None, None),
            (8, "E", "insert", "S3", _t(2), _t(2), "3", None, "Clear", "5.0", "new"),
            (9, "E", "insert", "S3", _t(3), _t(3), None, None, None, None, "again"),
            # C: deleted for good.
            (10, "C", "delete", "S1", _t(2), _t(2), None, None, None, None, None),
        ],
        UPDATE_ROWS,
    )
    merged = apply_changes(
        latest_version(base, base.columns),
        typed_update_values(unique_messages(msgs)),
        changes.VALUE_FIELDS,
        changes.FIXED_FIELDS,
    )
    got = {r["id"]: r.asDict() for r in merged.collect()}
    assert set(got) == {"A", "B", "E"}
    assert got["A"]["severity"] == 1 and got["A"]["city"] is None and got["A"]["weather_condition"] is None
    assert got["A"]["description"] is None and got["A"]["last_update_id"] == 4
    assert got["B"]["severity"] == 1 and got["B"]["weather_condition"] == "Fog" and got["B"]["city"] == "Y"
    assert got["B"]["last_update_id"] == 6
    assert got["E"]["severity"] == 3 and got["E"]["description"] == "again" and got["E"]["visibility_mi"] == 5.0
