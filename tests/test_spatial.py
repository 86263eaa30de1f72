"""Density grid, nearby pairs, street clusters, name variants and the estimates."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from roadlens import runs
from roadlens.plans import approx, spatial
from roadlens.sources.reports import TYPED_REPORTS_SQL, load_reports, table_path

from conftest import assert_same_rows

SQL_CASES = {
    "geo_cell_counts": spatial.GEO_CELL_COUNTS_SQL,
    "nearby_accident_pairs": spatial.NEARBY_ACCIDENT_PAIRS_SQL,
    "street_name_variants": spatial.STREET_NAME_VARIANTS_SQL,
    "approx_top_cities": approx.APPROX_TOP_CITIES_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_spatial_report_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(runs, name)(spark, tables_dir), tables_dir, SQL_CASES[name])


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dlat, dlng = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlng / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_hotspot_components_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {(r["city"], r["street"], r["id"], r["lat"], r["lng"]): (r["component"], r["size"])
           for r in runs.hotspot_components(spark, tables_dir).collect()}
    nodes = {
        (r["city"], r["street"], r["id"], r["start_lat"], r["start_lng"])
        for r in load_reports(spark, tables_dir).collect()
        if r["city"] is not None and r["street"] is not None and r["start_lat"] is not None and r["start_lng"] is not None
    }
    assert set(got) == nodes
    by_street: dict = {}
    for n in nodes:
        by_street.setdefault(n[:2], []).append(n)
    for members in by_street.values():
        parent = {n: n for n in members}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for i, a in enumerate(members):
            for b in members[i + 1:]:
                if _haversine(a[3:], b[3:]) <= 0.5:
                    parent[find(a)] = find(b)
        groups: dict = {}
        for n in members:
            groups.setdefault(find(n), []).append(n)
        for group in groups.values():
            smallest = min(n[2] for n in group)
            for n in group:
                assert got[n] == (smallest, len(group)), n


def test_approx_distinct_streets_within_five_percent(spark, odd_dir):
    est = {r["state"]: r["streets_est"] for r in runs.approx_distinct_streets_by_state(spark, odd_dir).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW accident_reports AS SELECT * FROM read_parquet('{table_path(odd_dir, 'accident_reports')}')")
    exact = dict(con.execute(
        f"WITH t AS ({TYPED_REPORTS_SQL}) SELECT state, count(DISTINCT street) FROM t WHERE street IS NOT NULL GROUP BY state"
    ).fetchall())
    assert set(est) == set(exact)
    for state, n in exact.items():
        assert abs(est[state] - n) <= 0.05 * n, (state, est[state], n)


def test_approx_percentiles_rank_within_one_percent(spark, odd_dir):
    got = {r["severity"]: (r["p50_minutes"], r["p90_minutes"]) for r in runs.approx_duration_percentiles(spark, odd_dir).collect()}
    reports = load_reports(spark, odd_dir).collect()
    spans: dict = {}
    for r in reports:
        if r["start_time"] and r["end_time"] and r["end_time"] >= r["start_time"]:
            spans.setdefault(r["severity"], []).append((r["end_time"] - r["start_time"]).total_seconds() / 60)
    assert set(got) == set(spans)
    for sev, values in spans.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[sev]):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks, (sev, q, v)
            assert min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * n) + 1, (sev, q, v)


def test_approx_top_cities_counts_close(spark, odd_dir):
    rows = runs.approx_top_cities(spark, odd_dir).collect()
    exact = Counter(r["city"] for r in load_reports(spark, odd_dir).select("city").collect() if r["city"] is not None)
    assert len(rows) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[len(rows) - 1]
    for r in rows:
        assert abs(r["n_est"] - exact[r["city"]]) <= 0.01 * exact[r["city"]]
        assert exact[r["city"]] >= 0.98 * twentieth


def test_city_duration_profile_median_ranks(spark, odd_dir):
    from datetime import timedelta

    got = {(r["city"], r["day_part"]): (r["n"], r["median_minutes"]) for r in runs.city_duration_profile(spark, odd_dir).collect()}
    groups: dict = {}
    for r in load_reports(spark, odd_dir).collect():
        if r["city"] is None or r["start_time"] is None or r["end_time"] is None or r["end_time"] < r["start_time"]:
            continue
        hour = (r["start_time"] + timedelta(minutes=30)).hour
        part = ("Early Morning" if 5 <= hour <= 8 else "Late Morning" if 9 <= hour <= 12 else "Early Afternoon"
                if 13 <= hour <= 15 else "Late Afternoon" if 16 <= hour <= 17 else "Early Evening" if 18 <= hour <= 20 else "Night")
        groups.setdefault((r["city"], part), []).append((r["end_time"] - r["start_time"]).total_seconds() / 60)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n, median = got[key]
        assert n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, median, abs_tol=1e-9)]
        assert ranks and min(abs(r - 0.5 * n) for r in ranks) <= max(1.0, 0.01 * n) + 1
