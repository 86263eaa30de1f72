"""Crossings against SQL and small cases; distinct streets of a period against exact counts."""

from __future__ import annotations

import datetime

import pytest

from roadlens import runs
from roadlens.plans import streets
from roadlens.sources.reports import load_reports

from conftest import assert_same_rows


@pytest.mark.parametrize("tables", ["odd_dir", "sf_small"])
def test_crossings_are_the_same_as_by_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = runs.intersection_accident_counts(spark, folder)
    assert_same_rows(found, folder, streets.INTERSECTION_ACCIDENT_COUNTS_SQL)


def test_a_crossing_is_the_same_from_both_streets(spark):
    rows = [
        ("1", "Main  St", "Accident on Main St at Oak Ave. Lane blocked at exit.", 2),
        ("1", "Main St", "Accident at OAK   AVE near Exit 3", 3),
        ("2", "oak ave", "Crash at main st - expect delays", 1),
        ("3", "Main St", "Stopped at main st", 4),  # no second street
        ("4", "Main St", "Stopped at . Oak Ave", 4),
        ("5", "Main St", "Nothing told", 4),
        ("6", None, "Crash at Oak Ave", 4),
        ("7", "Main St", None, 4),
        ("8", "Main St", "Crash at Oak Ave", None),
    ]
    reports = spark.createDataFrame(
        [(i, "Town", "TX", s, d, v) for i, s, d, v in rows],
        "id string, city string, state string, street string, description string, severity int",
    )
    found = [tuple(r) for r in streets.intersection_accident_counts(reports).collect()]
    assert found == [("Town", "TX", "main st", "oak ave", 3, 1)]


@pytest.mark.parametrize("tables", ["odd_dir", "sf_small"])
def test_every_range_of_months_is_close_to_the_exact_count(spark, request, tables):
    reports = load_reports(spark, request.getfixturevalue(tables))
    by_month = {}
    for r in reports.where("city IS NOT NULL AND street IS NOT NULL AND start_time IS NOT NULL").collect():
        by_month.setdefault(r["start_time"].date().replace(day=1), set()).add((r["city"], r["street"]))
    exact = {
        (a, b): len(set().union(*(s for m, s in by_month.items() if a <= m <= b))) for a in by_month for b in by_month if a <= b
    }
    found = {tuple(r)[:2]: r["streets_est"] for r in runs.distinct_streets_any_period(spark, request.getfixturevalue(tables)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_summaries_answer_any_range_of_days_and_ignore_repeats(spark):
    day = lambda n: datetime.datetime(2020, 1, n, 12)
    rows = [("a", "x", day(1)), ("a", "x", day(3)), ("a", "y", day(3)), ("b", "x", day(5)), ("b", None, day(5)), ("b", "z", None)]
    reports = spark.createDataFrame(rows * 2, "city string, street string, start_time timestamp")
    kept = streets.stored_street_summaries(reports)
    between = lambda a, b: round(streets.distinct_streets_between(kept, day(a).date(), day(b).date()))
    assert [between(1, 5), between(1, 3), between(2, 2), between(5, 9)] == [3, 2, 0, 1]
    empty = streets.stored_street_summaries(reports.limit(0))
    assert streets.distinct_streets_any_period(empty).count() == 0
