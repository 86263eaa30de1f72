"""Column functions on edge cases, and time-dependent reports under a different session time zone."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from roadlens import runs
from roadlens.functions import text, time
from roadlens.functions.labels import severity_band, severity_label
from roadlens.operators.filters import low_visibility
from roadlens.sources.reports import typed_reports
from roadlens.schema import RAW_COLUMNS


def _one(spark, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl)


def test_wall_clock_parsing(spark):
    df = spark.createDataFrame(
        [("2016-02-08 05:46:00.000000000",), ("2019-02-30 25:61:00",), ("16/03/2018 07:15",), ("",), ("N/A",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(time.parse_wall_clock("s")).collect()]
    assert got == [datetime(2016, 2, 8, 5, 46), None, None, None, None, None]


def test_truncated_and_nearest_hours(spark):
    df = spark.createDataFrame(
        [(datetime(2020, 1, 1, 4, 29, 59),), (datetime(2020, 1, 1, 4, 30),), (datetime(2020, 1, 1, 23, 30),)],
        "t timestamp_ntz",
    )
    rows = df.select(F.hour("t"), time.nearest_hour("t")).collect()
    assert [tuple(r) for r in rows] == [(4, 4), (4, 5), (23, 0)]


def test_nearest_hour_ignores_daylight_saving(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = _one(spark, datetime(2019, 3, 10, 1, 45), "t timestamp_ntz")
        assert df.select(time.nearest_hour("t")).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_day_parts(spark):
    df = spark.createDataFrame([(h,) for h in range(24)] + [(None,)], "h int")
    parts = {r[0]: r[1] for r in df.select("h", time.day_part("h")).collect()}
    assert parts[None] is None
    expected = {}
    for h in range(24):
        expected[h] = (
            "Early Morning" if 5 <= h <= 8 else "Late Morning" if 9 <= h <= 12 else "Early Afternoon" if 13 <= h <= 15
            else "Late Afternoon" if 16 <= h <= 17 else "Early Evening" if 18 <= h <= 20 else "Night"
        )
    assert {h: parts[h] for h in range(24)} == expected


def test_weekday_month_and_labels(spark):
    df = _one(spark, datetime(2020, 1, 5), "t timestamp_ntz")
    row = df.select(F.dayofweek("t"), time.weekday_name("t"), time.month_name(F.lit(2))).first()
    assert tuple(row) == (1, "Sunday", "February")
    labels = spark.createDataFrame([(2016, 2), (None, None)], "y int, m int").select(time.month_label("y", "m")).collect()
    assert [r[0] for r in labels] == ["1/2/2016", None]
    dates = spark.createDataFrame([("1/2/2016",), ("2/2016",)], "s string").select(time.parse_month_label("s")).collect()
    assert [r[0] for r in dates] == [date(2016, 2, 1), date(2016, 2, 1)]


def test_severity_names_and_bands(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (None,)], "s int")
    rows = df.select(severity_label("s"), severity_band("s")).collect()
    assert [tuple(r) for r in rows] == [
        ("Very Low Severity", "low"), ("Low Severity", "low"), ("High Severity", "high"),
        ("Very High Severity", "high"), (None, None), (None, None),
    ]


def test_low_visibility_is_inclusive(spark):
    df = spark.createDataFrame([(5.0,), (5.5,), (10.0,), (None,)], "visibility_mi double")
    assert [r[0] for r in low_visibility(df).collect()] == [5.0]


def test_bad_text_becomes_null_without_error(spark):
    # A made-up raw row whose every value is the unconvertible text "x".
    values = dict.fromkeys(RAW_COLUMNS, "x")
    values.update(amenity="True", bump="False")
    raw = spark.createDataFrame([tuple(values[c] for c in RAW_COLUMNS)], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    row = typed_reports(raw).first()
    assert row["severity"] is None and row["start_time"] is None and row["visibility_mi"] is None
    assert row["crossing"] is None and row["amenity"] is True and row["bump"] is False
    assert row["city"] == "x"


def test_hotspot_text_parsing(spark):
    # Made-up export texts: a complete list, an empty list, and a list cut off mid-way.
    rows = [
        ("[(('1.0', '-2.5'), ('1.1', '-2.6'), ('1.2', '-2.7'))]",),
        ("[]",),
        ("[(('1.0', '-2.5'), ('1.1', '-2.6'), ('1.2', '-2.7')), (('3.0', '4.0'), ('3.1'",),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(text.parse_hotspot_text("s")).collect()]
    assert [[(p["lat"], p["lng"]) for p in t] for t in got[0]] == [[(1.0, -2.5), (1.1, -2.6), (1.2, -2.7)]]
    assert got[1] == []
    assert got[2] is None


TIME_DEPENDENT = (
    "hourly_accident_counts",
    "weekday_hour_counts",
    "city_weather_light_hour_counts",
    "city_severity_day_part_counts",
    "accident_duration_by_severity",
    "rolling_daily_state_counts",
    "street_step_distances",
    "hotspot_triples",
    "nearby_accident_pairs",
    "update_latency_by_source",
    "stream_hourly_city_windows",
    "stream_late_update_quarantine",
)


@pytest.mark.parametrize("name", TIME_DEPENDENT)
def test_results_do_not_depend_on_session_time_zone(spark, odd_dir, name):
    def rows():
        return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in getattr(runs, name)(spark, odd_dir).collect())

    in_utc = rows()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
