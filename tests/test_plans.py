"""Physical plans: pruning, pushdown, single scans, bounded broadcasts, no Python in report plans."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter

import pytest

from roadlens import runs
from roadlens.plans import city_profile, hotspots, trends, visibility
from roadlens.sources.reports import load_reports


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


JVM_ONLY = (
    "state_accident_counts", "state_severity_counts", "weekday_accident_counts", "state_month_counts",
    "rolling_daily_state_counts", "weather_monthly_timeline", "top_weather_monthly_timeline",
    "computed_top_city_monthly_counts", "city_month_matrix", "visibility_severity_by_state",
    "city_weather_day_part_counts", "city_road_feature_counts", "road_feature_counts_by_state",
    "busiest_streets", "street_hotspots", "hotspot_triples", "all_street_hotspots", "street_point_lists",
    "street_step_distances", "parse_hotspot_text", "apply_report_updates", "nearby_accident_pairs",
    "geo_cell_counts", "street_name_variants", "approx_duration_percentiles",
)


@pytest.mark.parametrize("name", JVM_ONLY)
def test_report_plans_run_without_python(spark, sf_small, name):
    text = plan_text(getattr(runs, name)(spark, sf_small))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", text)


def test_projection_reaches_the_scan(spark, sf_small):
    text = plan_text(runs.state_accident_counts(spark, sf_small))
    assert "ReadSchema: struct<state:string>" in text


def test_city_filter_is_pushed_into_the_scan(spark, sf_small):
    text = plan_text(runs.city_top_streets(spark, sf_small))
    assert re.search(r"PushedFilters: \[.*EqualTo\(city,Houston\)", text)


@pytest.mark.parametrize(
    "build",
    [visibility.visibility_severity_by_state, city_profile.city_road_feature_counts, trends.weekday_hour_counts],
)
def test_one_scan_per_report(spark, sf_small, build):
    text = plan_text(build(load_reports(spark, sf_small)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_hotspots_broadcast_only_the_top_streets(spark, sf_small):
    text = plan_text(hotspots.street_hotspots(load_reports(spark, sf_small)))
    assert "TakeOrderedAndProject" in text
    assert "BroadcastExchange" in text
    # Points are numbered by a window over (street, range), never over the street alone.
    assert re.search(r"row_number\(\) windowspecdefinition\(_g#\d+, _range#\d+", text)


@pytest.mark.parametrize(
    "name",
    ["state_severity_counts", "street_hotspots", "all_street_hotspots", "street_step_distances"],
)
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name, monkeypatch):
    import roadlens.runs as run_module

    def norm(df):
        return Counter(repr(tuple(r)) for r in df.collect())

    original = norm(getattr(runs, name)(spark, odd_dir))
    real_loader = run_module.load_reports

    def shuffled(session, tables_dir):
        return real_loader(session, tables_dir).repartition(13).sortWithinPartitions("id")

    monkeypatch.setattr(run_module, "load_reports", shuffled)
    assert norm(getattr(runs, name)(spark, odd_dir)) == original


def test_change_merge_does_not_depend_on_partitioning(spark, odd_dir):
    from roadlens.plans.changes import current_reports
    from roadlens.sources.updates import load_updates

    reports, updates = load_reports(spark, odd_dir), load_updates(spark, odd_dir)
    original = Counter(repr(tuple(r)) for r in current_reports(reports, updates).collect())
    shuffled = current_reports(reports.repartition(11), updates.repartition(5).sortWithinPartitions("received_at"))
    assert Counter(repr(tuple(r)) for r in shuffled.collect()) == original
