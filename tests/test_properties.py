"""Property tests: the distributed operators agree with brute force on random small inputs."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadlens.operators.proximity import close_pairs
from roadlens.operators.sequence import sequence_points

POINT_DDL = "city string, street string, id string, start_time timestamp_ntz, lat double, lng double"

# Random points on two streets: times spread over days (some missing), ids
# that repeat, and coordinates clustered so that near pairs occur.
points_strategy = st.lists(
    st.tuples(
        st.sampled_from(["Main St", "Oak Ave"]),
        st.integers(min_value=0, max_value=40),
        st.one_of(st.none(), st.integers(min_value=0, max_value=72 * 60)),
        st.integers(min_value=0, max_value=30),
        st.integers(min_value=0, max_value=30),
    ),
    min_size=1,
    max_size=60,
)


def _rows(raw):
    t0 = datetime(2020, 3, 1)
    return [
        ("Springfield", street, f"A-{ident}", None if minute is None else t0 + timedelta(minutes=minute),
         40.0 + dy * 0.001, -90.0 + dx * 0.001)
        for street, ident, minute, dy, dx in raw
    ]


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dlat, dlng = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dlat / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlng / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=points_strategy)
def test_numbering_matches_a_full_sort(spark, raw):
    rows = _rows(raw)
    got = {
        (r["street"], r["pos"]): (r["id"], r["start_time"], r["lat"], r["lng"])
        for r in sequence_points(spark.createDataFrame(rows, POINT_DDL), ["city", "street"]).collect()
    }
    expected = {}
    for street in {r[1] for r in rows}:
        ordered = sorted(
            (r for r in rows if r[1] == street),
            key=lambda r: (r[3] is None, r[3] or datetime.min, r[2], r[4], r[5]),
        )
        for pos, r in enumerate(ordered):
            expected[(street, pos)] = (r[2], r[3], r[4], r[5])
    assert got == expected


def test_numbering_joins_many_ranges(spark):
    """One street over several ranges, half of its points without a time and with ids that share a long prefix."""
    rows = [
        ("Springfield", "Main St", f"REPORT-2020-{i:05}", None if i % 2 else datetime(2020, 3, 1) + timedelta(minutes=i),
         40.0 + i * 0.001, -90.0)
        for i in range(2000)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = sequence_points(spark.createDataFrame(rows, POINT_DDL), ["city", "street"])
        got = {r["pos"]: (r["id"], r["prev_lat"]) for r in numbered.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = sorted(rows, key=lambda r: (r[3] is None, r[3] or datetime.min, r[2]))
    assert got == {i: (r[2], ordered[i - 1][4] if i else None) for i, r in enumerate(ordered)}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=points_strategy)
def test_close_pairs_match_all_pairs(spark, raw):
    rows = [r for r in _rows(raw) if r[3] is not None]
    if not rows:
        return
    got = {tuple(r) for r in close_pairs(spark.createDataFrame(rows, POINT_DDL), ["city", "street"], 0.5, 30).collect()}
    expected = set()
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[1] != b[1] or a[2] == b[2]:
                continue
            if abs((a[3] - b[3]).total_seconds()) <= 1800 and _haversine(a[4:], b[4:]) <= 0.5:
                expected.add((a[0], a[1], min(a[2], b[2]), max(a[2], b[2])))
    assert got == expected
