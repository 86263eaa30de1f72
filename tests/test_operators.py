"""Generic operators agree with the reports built from them, and the general report job."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from roadlens.jobs.reports import run_reports
from roadlens.operators.counting import align_counts, count_by, count_by_time, distinct_values, regroup
from roadlens.operators.filters import has_feature, in_city
from roadlens.plans import city_profile, conditions, trends, visibility
from roadlens.sources.reports import drop_unused, load_reports, read_raw_reports, table_path


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_aligned_band_rankings_equal_side_by_side_counts(spark, odd_dir):
    reports = load_reports(spark, odd_dir)
    low = visibility.low_visibility_low_severity_by_state(reports).withColumnRenamed("n", "n_low")
    high = visibility.low_visibility_high_severity_by_state(reports).withColumnRenamed("n", "n_high")
    aligned = align_counts(low, high, ["state"]).where(F.col("state").isNotNull())
    assert _rows(aligned) == _rows(visibility.visibility_severity_by_state(reports))


def test_regrouped_hours_equal_coarser_counts(spark, odd_dir):
    reports = load_reports(spark, odd_dir)
    hourly = city_profile.city_weather_light_hour_counts(reports)
    coarse = regroup(hourly, "city", "weather_condition", "sunrise_sunset")
    assert _rows(coarse) == _rows(city_profile.city_weather_light_counts(reports))


def test_count_by_time_equals_calendar_reports(spark, odd_dir):
    reports = load_reports(spark, odd_dir)
    assert _rows(count_by_time(reports, ["year"])) == _rows(trends.yearly_accident_counts(reports))
    assert _rows(count_by_time(reports, ["hour"])) == _rows(trends.hourly_accident_counts(reports))


def test_feature_filter_counts_match_feature_report(spark, odd_dir):
    reports = load_reports(spark, odd_dir)
    houston = in_city(reports, "Houston")
    features = {r["feature"]: r["n"] for r in city_profile.city_road_feature_counts(reports).collect()}
    assert has_feature(houston, "crossing").count() == features["Crossing"]
    assert has_feature(houston, "traffic_signal").count() == features["Traffic_Signal"]


def test_distinct_values_and_unused_columns(spark, odd_dir):
    reports = load_reports(spark, odd_dir)
    assert _rows(distinct_values(reports, "weather_condition")) == _rows(conditions.weather_condition_values(reports))
    raw = read_raw_reports(spark, table_path(odd_dir, "accident_reports"))
    assert len(drop_unused(raw).columns) == 40
    assert _rows(count_by(reports, "state")) == _rows(trends.state_accident_counts(reports))


def test_run_reports_writes_chosen_reports(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="roadlens-run-"), "reports")
    names = ["state_accident_counts", "busiest_streets", "street_hotspots", "geo_cell_counts"]
    summary = {r["report"]: (r["rows"], r["total"]) for r in run_reports(spark, table_path(sf_small, "accident_reports"), out, names).collect()}
    assert set(summary) == set(names)
    total = load_reports(spark, sf_small).count()
    assert summary["state_accident_counts"][1] == total
    assert summary["busiest_streets"][0] == 100
    assert sorted(os.listdir(out)) == sorted(names)
