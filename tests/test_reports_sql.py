"""Every report with DuckDB SQL beside it gives the same rows as that SQL run by DuckDB.

Runs over the smallest tables and over the table copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from roadlens import runs
from roadlens.plans import city_profile, conditions, drilldown, quality, spatial, trends, visibility, weather_fill

from conftest import assert_same_rows

CASES = {
    "state_accident_counts": trends.STATE_ACCIDENT_COUNTS_SQL,
    "state_severity_counts": trends.STATE_SEVERITY_COUNTS_SQL,
    "yearly_accident_counts": trends.YEARLY_ACCIDENT_COUNTS_SQL,
    "monthly_accident_counts": trends.MONTHLY_ACCIDENT_COUNTS_SQL,
    "weekday_accident_counts": trends.WEEKDAY_ACCIDENT_COUNTS_SQL,
    "hourly_accident_counts": trends.HOURLY_ACCIDENT_COUNTS_SQL,
    "state_month_counts": trends.STATE_MONTH_COUNTS_SQL,
    "weekday_hour_counts": trends.WEEKDAY_HOUR_COUNTS_SQL,
    "year_over_year_state_change": trends.YEAR_OVER_YEAR_STATE_CHANGE_SQL,
    "rolling_daily_state_counts": trends.ROLLING_DAILY_STATE_COUNTS_SQL,
    "severity_share_by_state": trends.SEVERITY_SHARE_BY_STATE_SQL,
    "accident_duration_by_severity": trends.ACCIDENT_DURATION_BY_SEVERITY_SQL,
    "weather_condition_ranking": conditions.WEATHER_CONDITION_RANKING_SQL,
    "weather_condition_values": conditions.WEATHER_CONDITION_VALUES_SQL,
    "city_accident_ranking": conditions.CITY_ACCIDENT_RANKING_SQL,
    "city_state_ranking": conditions.CITY_STATE_RANKING_SQL,
    "weather_monthly_timeline": conditions.WEATHER_MONTHLY_TIMELINE_SQL,
    "top_weather_monthly_timeline": conditions.TOP_WEATHER_MONTHLY_TIMELINE_SQL,
    "top_city_monthly_counts": conditions.TOP_CITY_MONTHLY_COUNTS_SQL,
    "computed_top_city_monthly_counts": conditions.COMPUTED_TOP_CITY_MONTHLY_COUNTS_SQL,
    "month_label_dates": conditions.MONTH_LABEL_DATES_SQL,
    "city_month_matrix": conditions.CITY_MONTH_MATRIX_SQL,
    "weather_severity_profile": conditions.WEATHER_SEVERITY_PROFILE_SQL,
    "low_visibility_low_severity_by_state": visibility.LOW_VISIBILITY_LOW_SEVERITY_BY_STATE_SQL,
    "low_visibility_high_severity_by_state": visibility.LOW_VISIBILITY_HIGH_SEVERITY_BY_STATE_SQL,
    "visibility_severity_by_state": visibility.VISIBILITY_SEVERITY_BY_STATE_SQL,
    "low_visibility_monthly": visibility.LOW_VISIBILITY_MONTHLY_SQL,
    "city_weather_day_part_counts": city_profile.CITY_WEATHER_DAY_PART_COUNTS_SQL,
    "city_severity_day_part_counts": city_profile.CITY_SEVERITY_DAY_PART_COUNTS_SQL,
    "city_top_streets": city_profile.CITY_TOP_STREETS_SQL,
    "city_road_feature_counts": city_profile.CITY_ROAD_FEATURE_COUNTS_SQL,
    "road_feature_counts_by_state": city_profile.ROAD_FEATURE_COUNTS_BY_STATE_SQL,
    "city_weather_light_counts": city_profile.CITY_WEATHER_LIGHT_COUNTS_SQL,
    "city_weather_light_hour_counts": city_profile.CITY_WEATHER_LIGHT_HOUR_COUNTS_SQL,
    "weather_day_part_matrix": city_profile.WEATHER_DAY_PART_MATRIX_SQL,
    "day_part_severity_matrix": city_profile.DAY_PART_SEVERITY_MATRIX_SQL,
    "severity_by_road_feature": city_profile.SEVERITY_BY_ROAD_FEATURE_SQL,
    "weather_visibility_bands": visibility.WEATHER_VISIBILITY_BANDS_SQL,
    "place_drilldown_totals": drilldown.PLACE_DRILLDOWN_TOTALS_SQL,
    "peak_open_accidents": drilldown.PEAK_OPEN_ACCIDENTS_SQL,
    "hot_cell_scores": spatial.HOT_CELL_SCORES_SQL,
    "column_quality_profile": quality.COLUMN_QUALITY_PROFILE_SQL,
    "missing_weather_fill": weather_fill.MISSING_WEATHER_FILL_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(runs, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, CASES[name])
