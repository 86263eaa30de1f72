"""Hotspot detection: DuckDB SQL, hand-made street cases and brute-force checks."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadlens import runs
from roadlens.plans import hotspots
from roadlens.sources.reports import load_reports

from conftest import assert_same_rows

SQL_CASES = {
    "busiest_streets": hotspots.BUSIEST_STREETS_SQL,
    "hotspot_triples": hotspots.HOTSPOT_TRIPLES_SQL,
    "hotspot_points": hotspots.HOTSPOT_POINTS_SQL,
    "all_street_hotspots": hotspots.ALL_STREET_HOTSPOTS_SQL,
    "street_step_distances": hotspots.STREET_STEP_DISTANCES_SQL,
    "street_hotspot_trend": hotspots.STREET_HOTSPOT_TREND_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_hotspot_report_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(runs, name)(spark, tables_dir), tables_dir, SQL_CASES[name])


REPORT_DDL = (
    "id string, city string, street string, start_time timestamp_ntz, "
    "start_lat double, start_lng double"
)


def _street(spark, lats, city="Testville", street="Main St", t0=datetime(2020, 1, 1)):
    rows = [
        (f"A-{i:03d}", city, street, t0 + timedelta(minutes=i), None if lat is None else float(lat), 0.0)
        for i, lat in enumerate(lats)
    ]
    return spark.createDataFrame(rows, REPORT_DDL)


@pytest.mark.parametrize(
    "lats, expected",
    [
        ([0, 0.01, 0.02], 1),  # the basic case
        ([0, 0.08, 0.16], 1),  # each step 8.9 km; the 17.8 km between the ends is not tested
        ([0, 0, 0.0898], 1),  # 9.985 km rounds to 9.99
        ([0, 0, 0.0899], 0),  # 9.996 km rounds to 10.00
        ([0, 0.01], 0),  # too few points; the street keeps its row
        ([1, 0, 0.01, 0.02], 0),  # triples do not slide
        ([0, 0, 0, 5, 5, 5, 5], 2),  # gap between triples and leftover point ignored
        ([0, None, 0.01, 0.02], 1),  # the point without a latitude is skipped
    ],
)
def test_street_hotspot_cases(spark, lats, expected):
    df = hotspots.street_hotspots(_street(spark, lats))
    rows = df.collect()
    assert len(rows) == 1
    assert rows[0]["n"] == len(lats)
    assert len(rows[0]["hotspots"]) == expected
    assert all(len(t) == 3 for t in rows[0]["hotspots"])


def test_duplicate_points_are_kept(spark):
    pts = hotspots.flatten_hotspots(hotspots.street_hotspots(_street(spark, [0, 0, 0, 5, 5, 5, 5])))
    assert pts.count() == 6
    assert sorted(r["lat"] for r in pts.collect()) == [0, 0, 0, 5, 5, 5]


def test_numbering_spans_hour_buckets(spark):
    """Points spread over many hours are numbered as one sequence per street."""
    t0 = datetime(2020, 1, 1)
    rows = [(f"A-{i:03d}", "C", "S", t0 + timedelta(minutes=17 * i), 1.0 + i * 1e-4, 2.0) for i in range(60)]
    rows.append(("A-999", "C", "S", None, 1.5, 2.0))
    df = spark.createDataFrame(rows, REPORT_DDL)
    steps = hotspots.street_step_distances(df).orderBy("pos").collect()
    assert [r["pos"] for r in steps] == list(range(61))
    assert [r["id"] for r in steps] == [f"A-{i:03d}" for i in range(60)] + ["A-999"]
    assert steps[0]["km"] is None
    assert all(r["km"] is not None for r in steps[1:])


def test_untimed_points_follow_id_order_across_sub_buckets(spark):
    """Points without a start time come last, in id order, even when their ids fall in different sub-buckets."""
    timed = [(f"T-{i}", "C", "S", datetime(2020, 1, 1, i), 1.0, 2.0) for i in range(3)]
    ids = [f"{p}-{n:04d}-x" for p in ("A", "AB", "B", "Z9") for n in (7, 12, 300)] + ["A", "Zz"]
    untimed = [(i, "C", "S", None, 1.0, 2.0) for i in ids]
    df = spark.createDataFrame(timed + untimed, REPORT_DDL)
    steps = hotspots.street_step_distances(df).orderBy("pos").collect()
    assert [r["id"] for r in steps] == [t[0] for t in timed] + sorted(ids)
    assert [r["pos"] for r in steps] == list(range(len(steps)))


def test_street_point_lists_brute_force(spark, odd_dir):
    reports = load_reports(spark, odd_dir)
    got = {(r["city"], r["street"]): (r["n"], [(p["lat"], p["lng"]) for p in r["points"]])
           for r in hotspots.street_point_lists(reports).collect()}
    rows = reports.select("id", "city", "street", "start_time", "start_lat", "start_lng").collect()
    expected: dict = {}
    for r in rows:
        expected.setdefault((r["city"], r["street"]), []).append(r)
    assert set(got) == set(expected)
    for key, group in expected.items():
        pts = [r for r in group if r["start_lat"] is not None and r["start_lng"] is not None]
        pts.sort(key=lambda r: (r["start_time"] is None, r["start_time"] or datetime.min, r["id"], r["start_lat"], r["start_lng"]))
        assert got[key] == (len(group), [(r["start_lat"], r["start_lng"]) for r in pts])


def test_hotspot_json_round_trip(spark, sf_small):
    reports = load_reports(spark, sf_small)
    lists = hotspots.street_hotspots(reports)
    text = hotspots.hotspot_json_text(lists)
    by_key = {(r["city"], r["street"]): r for r in lists.collect()}
    for r in text.collect():
        parsed = json.loads(r["hotspots_json"])
        original = by_key[(r["city"], r["street"])]["hotspots"]
        assert [[(p["lat"], p["lng"]) for p in t] for t in parsed] == [
            [(p["lat"], p["lng"]) for p in t] for t in original
        ]


def test_street_hotspots_consistent_with_triples(spark, odd_dir):
    reports = load_reports(spark, odd_dir)
    lists = hotspots.hotspot_counts(hotspots.street_hotspots(reports))
    triples = hotspots.hotspot_triples(reports).groupBy("city", "street").count()
    busiest = hotspots.busiest_streets(reports)
    assert lists.count() == busiest.count()
    per_street = {(r["city"], r["street"]): r["count"] for r in triples.collect()}
    for r in lists.collect():
        assert r["triples"] == per_street.get((r["city"], r["street"]), 0)
    assert lists.agg(F.sum("triples")).first()[0] * 3 == hotspots.hotspot_points(reports).count()


def test_point_chunks_reassemble_point_lists(spark, odd_dir):
    reports = load_reports(spark, odd_dir)
    lists = {(r["city"], r["street"]): [(p["lat"], p["lng"]) for p in r["points"]]
             for r in hotspots.street_point_lists(reports).collect() if r["points"]}
    chunks: dict = {}
    for r in hotspots.street_point_chunks(reports, chunk_size=7).collect():
        assert len(r["points"]) <= 7 and r["first_pos"] == r["chunk"] * 7
        chunks.setdefault((r["city"], r["street"]), []).append((r["chunk"], [(p["lat"], p["lng"]) for p in r["points"]]))
    rebuilt = {k: [pt for _, pts in sorted(v) for pt in pts] for k, v in chunks.items()}
    assert rebuilt == lists
