"""The job that keeps the current reports table, and the one that writes the dashboard's files."""

from __future__ import annotations

import csv
import os
import tempfile
from collections import Counter

import pytest

from roadlens import runs
from roadlens.jobs.dashboard import DASHBOARD_FILES, dashboard_data_job
from roadlens.jobs.ingest import current_report_table
from roadlens.plans.changes import current_reports
from roadlens.plans.quality import classify_reports, column_quality_profile
from roadlens.schema import RAW_COLUMNS
from roadlens.sources.reports import read_raw_reports, table_path, typed_reports
from roadlens.sources.updates import load_updates


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_current_table_and_quarantine(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    out = tempfile.mkdtemp(prefix="roadlens-current-")
    paths = table_path(tables_dir, "accident_reports"), table_path(tables_dir, "report_updates"), out
    first = current_report_table(spark, *paths).collect()
    assert Counter(current_report_table(spark, *paths).collect()) == Counter(first)

    raw = classify_reports(read_raw_reports(spark, paths[0]))
    failing = Counter(map(str, raw.where("size(reasons) > 0").collect()))
    assert Counter(map(str, spark.read.parquet(f"{out}/quarantine").collect())) == failing

    base = typed_reports(raw.where("size(reasons) = 0"))
    expected = current_reports(base, load_updates(spark, tables_dir)).collect()
    table = spark.read.parquet(f"{out}/current").drop("start_year", "state_folder")
    assert Counter(map(str, table.collect())) == Counter(map(str, expected))
    places = Counter((r["start_time"] and r["start_time"].year, r["state"]) for r in expected)
    assert {(r["year"], r["state"]): r["n"] for r in first} == places
    assert sum(r["n_changed"] for r in first) == sum(r["last_update_id"] is not None for r in expected)
    assert any(name.startswith("start_year=") for name in os.listdir(f"{out}/current"))


def test_dashboard_files(spark, sf_small):
    out = tempfile.mkdtemp(prefix="roadlens-dashboard-")
    with open(f"{out}/year_count.csv", "w") as earlier:
        earlier.write("an earlier file\n")
    summary = {r["file"]: r for r in dashboard_data_job(spark, table_path(sf_small, "accident_reports"), out).collect()}
    assert {n for n in os.listdir(out) if not n.startswith(".")} == {f"{name}.csv" for name, *_ in DASHBOARD_FILES}
    for name, report, columns in DASHBOARD_FILES:
        with open(f"{out}/{name}.csv", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == list(columns) and summary[name]["header"] == ",".join(columns)
        assert len(rows) == summary[name]["rows"]
        expected = getattr(runs, report)(spark, sf_small).selectExpr(*columns.values()).collect()
        assert Counter(map(tuple, rows)) == Counter(tuple("" if v is None else str(v) for v in r) for r in expected)
        numbers = [i for i, source in enumerate(columns.values()) if source in ("n", "n_low", "n_high")]
        assert summary[name]["total"] == (sum(int(r[i]) for r in rows for i in numbers) if numbers else None)


def test_profile_of_columns_needs_no_sorted_values(spark):
    """Made-up reports: NULLs, empty texts, equally common texts, values that do not convert, and one row twice."""
    given = [("a", "2"), ("a", "x"), ("b", None), ("b", "2"), ("", "3"), (None, "3"), ("b", "x"), ("a", "2.5"), ("a", "2.5")]
    row = lambda id, severity: [id if c == "id" else severity if c == "severity" else None for c in RAW_COLUMNS]
    raw = spark.createDataFrame([row(*g) for g in given], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    profile = column_quality_profile(raw)
    found = {r["column"]: tuple(r)[1:] for r in profile.collect()}
    assert found.pop("id") == (1, 0, 3, "a", 4)
    assert found.pop("severity") == (1, 4, 4, "2", 2)
    assert len(found) == len(RAW_COLUMNS) - 2 and set(found.values()) == {(9, 0, 0, None, 0)}
    none = {tuple(r)[1:] for r in column_quality_profile(raw.limit(0)).collect()}
    assert none == {(0, 0, 0, None, 0)}
    # A task that sorts its values holds them a second time, or spills them.
    assert "SortAggregate" not in profile._jdf.queryExecution().executedPlan().toString()
