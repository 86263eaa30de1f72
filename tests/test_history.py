"""Version history against a plain replay of the messages, and its law with the change merge."""

from __future__ import annotations

from collections import Counter

import pytest

from roadlens import runs
from roadlens.operators.changes import latest_version
from roadlens.plans.history import VERSION_FIELDS
from roadlens.sources.reports import load_reports
from roadlens.sources.updates import load_updates, typed_update_values, unique_messages


def _replayed(base: dict, messages: list) -> Counter:
    """All versions, by applying the messages one by one."""
    state, current, versions = dict(base), {}, {}

    def start(key, update_id, sent_at):
        row = [key, len(versions.setdefault(key, [])) + 1, update_id, sent_at, None, *state[key]]
        versions[key].append(row)
        current[key] = row

    for key in base:
        start(key, None, None)
    for m in sorted(messages, key=lambda m: (m["sent_at"], m["update_id"])):
        key = m["id"]
        if m["op"] != "insert" and key not in state:
            continue
        if key in state:
            current[key][4] = m["sent_at"]
        if m["op"] == "delete":
            del state[key]
            continue
        old = state.get(key, (None,) * len(VERSION_FIELDS))
        state[key] = tuple(m[f] if m[f"{f}_given"] else o for f, o in zip(VERSION_FIELDS, old))
        start(key, m["update_id"], m["sent_at"])
    return Counter(tuple(row) for rows in versions.values() for row in rows)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_history_equals_replay(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    base = latest_version(load_reports(spark, tables_dir), VERSION_FIELDS).collect()
    messages = typed_update_values(unique_messages(load_updates(spark, tables_dir))).collect()
    found = runs.report_version_history(spark, tables_dir).collect()
    assert Counter(tuple(r) for r in found) == _replayed({r["id"]: tuple(r)[1:] for r in base}, messages)

    current = {r["id"] for r in runs.apply_report_updates(spark, tables_dir).select("id").collect()}
    assert {r["id"] for r in found if r["valid_to"] is None} == current
