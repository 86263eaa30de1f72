"""Run each named report over a folder of tables.

Each function takes a Spark session and the folder holding the Parquet
tables (``accident_reports.parquet`` and friends) and returns the report as a
lazy DataFrame, except the jobs and streams, which run to completion and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.jobs import dashboard, ingest
from roadlens.jobs import reports as job_reports
from roadlens.plans import (
    approx,
    causes,
    changes,
    city_profile,
    conditions,
    drilldown,
    exports,
    follow_ups,
    history,
    hotspots,
    models,
    patterns,
    quality,
    spatial,
    streets,
    trends,
    visibility,
    weather_fill,
)
from roadlens.sources.updates import UPDATES_TABLE, load_updates
from roadlens.streaming import changes as stream_changes
from roadlens.streaming import messages as stream_messages
from roadlens.streaming import reports as stream_reports
from roadlens.session import new_work_dir
from roadlens.sources.hotspot_exports import EXPORTS_TABLE, load_hotspot_export, parse_export
from roadlens.sources.reports import REPORTS_TABLE, load_reports, read_raw_reports, table_path


def state_accident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All states ranked by accidents, most first; a NULL state is its own group."""
    return trends.state_accident_counts(load_reports(spark, tables_dir))


def state_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per (state, severity) pair that occurs, with the level's name; highest severity first."""
    return trends.state_severity_counts(load_reports(spark, tables_dir))


def yearly_accident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per calendar year of the start time; NULL times form a NULL year."""
    return trends.yearly_accident_counts(load_reports(spark, tables_dir))


def monthly_accident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per month of the year, years pooled, with the month's name."""
    return trends.monthly_accident_counts(load_reports(spark, tables_dir))


def weekday_accident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per day of the week, Sunday (1) first, with the day's name."""
    return trends.weekday_accident_counts(load_reports(spark, tables_dir))


def hourly_accident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per hour of the day, hours truncated (04:59:59 is hour 4)."""
    return trends.hourly_accident_counts(load_reports(spark, tables_dir))


def state_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series per state across all years; months without rows have no row."""
    return trends.state_month_counts(load_reports(spark, tables_dir))


def weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents in each cell of a weekday (Sunday 1) by truncated-hour grid."""
    return trends.weekday_hour_counts(load_reports(spark, tables_dir))


def year_over_year_state_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's yearly count beside the previous year's, with the relative change."""
    return trends.year_over_year_state_change(load_reports(spark, tables_dir))


def rolling_daily_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts per state with a trailing seven-calendar-day total."""
    return trends.rolling_daily_state_counts(load_reports(spark, tables_dir))


def severity_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each severity level within each state's accidents."""
    return trends.severity_share_by_state(load_reports(spark, tables_dir))


def accident_duration_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and longest duration in minutes per severity, over rows with a valid time span."""
    return trends.accident_duration_by_severity(load_reports(spark, tables_dir))


def weather_condition_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather conditions ranked by accidents, exact text, rows without a condition left out."""
    return conditions.weather_condition_ranking(load_reports(spark, tables_dir))


def weather_condition_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL weather conditions in ascending order, as chart series keys."""
    return conditions.weather_condition_values(load_reports(spark, tables_dir))


def city_accident_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities by name ranked by accidents; a missing city is its own group, namesakes merge."""
    return conditions.city_accident_ranking(load_reports(spark, tables_dir))


def city_state_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by accidents, keyed by (city, state) so namesakes stay apart."""
    return conditions.city_state_ranking(load_reports(spark, tables_dir))


def weather_monthly_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly accident counts for the listed weather conditions, in time order."""
    return conditions.weather_monthly_timeline(load_reports(spark, tables_dir))


def top_weather_monthly_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts for the k most frequent weather conditions, found from the data."""
    return conditions.top_weather_monthly_timeline(load_reports(spark, tables_dir))


def top_city_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per month of the year for the listed cities, years pooled."""
    return conditions.top_city_monthly_counts(load_reports(spark, tables_dir))


def computed_top_city_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per month of the year for the k cities with the most accidents, found from the data."""
    return conditions.computed_top_city_monthly_counts(load_reports(spark, tables_dir))


def month_label_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn a timeline's day-first month labels back into dates, for plotting."""
    return conditions.month_label_dates(conditions.weather_monthly_timeline(load_reports(spark, tables_dir)))


def city_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay (month, city) counts out as a city by month grid; the NULL month is left out."""
    return conditions.city_month_matrix(conditions.top_city_monthly_counts(load_reports(spark, tables_dir)))


def weather_severity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather condition: accidents, severe ones (3-4), mean severity and mean visibility."""
    return conditions.weather_severity_profile(load_reports(spark, tables_dir))


def low_visibility_low_severity_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by low-visibility accidents of severity one or two."""
    return visibility.low_visibility_low_severity_by_state(load_reports(spark, tables_dir))


def low_visibility_high_severity_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by low-visibility accidents of severity three or four."""
    return visibility.low_visibility_high_severity_by_state(load_reports(spark, tables_dir))


def visibility_severity_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both bands side by side for states that have low-visibility accidents in each band."""
    return visibility.visibility_severity_by_state(load_reports(spark, tables_dir))


def low_visibility_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly low-visibility accidents split by severity band; either count can be 0."""
    return visibility.low_visibility_monthly(load_reports(spark, tables_dir))


def city_weather_day_part_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One city's accidents by listed weather condition and day part (nearest hour), largest first."""
    return city_profile.city_weather_day_part_counts(load_reports(spark, tables_dir))


def city_severity_day_part_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One city's accidents by severity and day part (nearest hour); no weather filter."""
    return city_profile.city_severity_day_part_counts(load_reports(spark, tables_dir))


def city_top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A city's k busiest streets by exact text; ties broken by street, NULL last."""
    return city_profile.city_top_streets(load_reports(spark, tables_dir))


def city_road_feature_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents near each of the 13 road features in one city; always 13 rows, zeros kept."""
    return city_profile.city_road_feature_counts(load_reports(spark, tables_dir))


def road_feature_counts_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents near each road feature for every state (NULL state included); zeros kept."""
    return city_profile.road_feature_counts_by_state(load_reports(spark, tables_dir))


def city_weather_light_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (city, weather, daylight) combination ranked by accidents."""
    return city_profile.city_weather_light_counts(load_reports(spark, tables_dir))


def city_weather_light_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (city, weather, daylight, nearest hour) combination ranked by accidents."""
    return city_profile.city_weather_light_hour_counts(load_reports(spark, tables_dir))


def weather_day_part_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay (weather, day part) counts out as a grid, one row per weather condition; NULL day parts left out."""
    return city_profile.weather_day_part_matrix(
        city_profile.city_weather_day_part_counts(load_reports(spark, tables_dir))
    )


def day_part_severity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay (day part, severity) counts out as a grid for stacked bars; NULL severities left out."""
    return city_profile.day_part_severity_matrix(
        city_profile.city_severity_day_part_counts(load_reports(spark, tables_dir))
    )


def busiest_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k (city, street) pairs with the most reports; ties by city then street, NULL last."""
    return hotspots.busiest_streets(load_reports(spark, tables_dir))


def street_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per busiest street: its count and its hotspot triples in order (empty when none)."""
    return hotspots.street_hotspots(load_reports(spark, tables_dir))


def hotspot_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per point of every hotspot triple of the busiest streets; duplicates kept."""
    return hotspots.hotspot_points(load_reports(spark, tables_dir))


def hotspot_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The qualifying triples of the k busiest streets, one flat row each with its step distances."""
    return hotspots.hotspot_triples(load_reports(spark, tables_dir))


def hotspot_json_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspot lists as JSON text (`[[{"lat":..,"lng":..}, ...], ...]`), so a CSV file can hold them."""
    return hotspots.hotspot_json_text(hotspots.street_hotspots(load_reports(spark, tables_dir)))


def all_street_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying triples on every named street, not only the busiest; streets need at least one point."""
    return hotspots.all_street_hotspots(load_reports(spark, tables_dir))


def street_point_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every street's count and its ordered list of points (empty when it has none)."""
    return hotspots.street_point_lists(load_reports(spark, tables_dir))


def street_step_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point of every street with its number and distance from the previous point."""
    return hotspots.street_step_distances(load_reports(spark, tables_dir))


def ingest_accident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read raw reports by header name, convert each column once and write the typed table as Parquet."""
    return ingest.ingest_reports(
        spark, table_path(tables_dir, REPORTS_TABLE), new_work_dir(spark, "typed-reports")
    )


def validate_accident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw reports by the three usability checks."""
    return ingest.validate_reports(
        spark,
        table_path(tables_dir, REPORTS_TABLE),
        new_work_dir(spark, "validated-reports"),
        new_work_dir(spark, "quarantined-reports"),
    )


def dedup_accident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse repeated reports to one row per id and write the result as Parquet."""
    return ingest.dedup_report_table(
        spark, table_path(tables_dir, REPORTS_TABLE), new_work_dir(spark, "deduplicated-reports")
    )


def report_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write state counts as one CSV file with a header, replacing old output, and reload them with their schema."""
    return exports.report_csv_round_trip(
        spark, load_reports(spark, tables_dir), new_work_dir(spark, "state-counts-csv")
    )


def severity_series_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write state-by-severity counts as one CSV folder per severity (NULL in its own), and read all back."""
    return exports.severity_series_export(
        spark, load_reports(spark, tables_dir), new_work_dir(spark, "severity-series")
    )


def trend_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the thirteen trend reports from a raw feed and write each as one CSV file with a header."""
    return job_reports.trend_report_job(
        spark, table_path(tables_dir, REPORTS_TABLE), new_work_dir(spark, "trend-reports")
    )


def hotspot_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the two condition rankings and the street hotspot lists as headerless CSV folders."""
    return job_reports.hotspot_report_job(
        spark, table_path(tables_dir, REPORTS_TABLE), new_work_dir(spark, "hotspot-reports")
    )


def hotspot_point_extraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read an exported hotspot list by column position and write one CSV row per point, with a header."""
    points, _rejected = job_reports.hotspot_point_extraction_job(
        spark, table_path(tables_dir, EXPORTS_TABLE), new_work_dir(spark, "hotspot-points")
    )
    return points


def parse_hotspot_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported hotspot rows with the count read as a number and the literal list text parsed (NULL if it does not parse)."""
    return parse_export(load_hotspot_export(spark, tables_dir))


def apply_report_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change feed to the raw reports and write the current reports table as Parquet."""
    return ingest.merge_report_updates(
        spark,
        table_path(tables_dir, REPORTS_TABLE),
        table_path(tables_dir, UPDATES_TABLE),
        new_work_dir(spark, "current-reports"),
    )


def update_latency_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending feed: unique messages, how many arrived over an hour late, and the largest delay."""
    return changes.update_latency_by_source(load_updates(spark, tables_dir))


def geo_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per cell of a tenth-of-a-degree grid, for a density map."""
    return spatial.geo_cell_counts(load_reports(spark, tables_dir))


def nearby_accident_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different accidents on one street within ``max_km`` and ``max_minutes`` of each other."""
    return spatial.nearby_accident_pairs(load_reports(spark, tables_dir))


def hotspot_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents of each named street grouped into clusters linked by chains of accidents within ``max_km``."""
    return spatial.hotspot_components(load_reports(spark, tables_dir))


def street_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and cleaned street name: how many raw spellings map to it, and its accidents."""
    return spatial.street_name_variants(load_reports(spark, tables_dir))


def approx_distinct_streets_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct street texts per state (NULL state a group), for states with a named street."""
    return approx.approx_distinct_streets_by_state(load_reports(spark, tables_dir))


def approx_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile duration in minutes per severity (NULL a group)."""
    return approx.approx_duration_percentiles(load_reports(spark, tables_dir))


def approx_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k cities with the most accidents and their counts, in one pass."""
    return approx.approx_top_cities(load_reports(spark, tables_dir))


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return f"{root}/output", f"{root}/checkpoint"


def stream_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep running accident counts per state (NULL a group) as reports stream in; returns the current counts."""
    out, checkpoint = _stream_dirs(spark, "stream-state-counts")
    return stream_reports.stream_state_counts(spark, table_path(tables_dir, REPORTS_TABLE), out, checkpoint)


def stream_hourly_city_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count streamed reports per city in hourly event-time windows; late rows still count."""
    out, checkpoint = _stream_dirs(spark, "stream-city-windows")
    return stream_reports.stream_hourly_city_windows(spark, table_path(tables_dir, REPORTS_TABLE), out, checkpoint)


def stream_dedup_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass on each report id once, appending passed rows to a Parquet table; returns that table."""
    out, checkpoint = _stream_dirs(spark, "stream-dedup")
    return stream_reports.stream_dedup_reports(spark, table_path(tables_dir, REPORTS_TABLE), out, checkpoint)


def stream_late_update_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside change messages received more than a day after they were sent; pass the rest on."""
    out, checkpoint = _stream_dirs(spark, "stream-late-updates")
    return stream_reports.stream_late_update_quarantine(
        spark, table_path(tables_dir, UPDATES_TABLE), f"{out}/quarantine", f"{out}/on_time", checkpoint
    )


def incremental_report_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type raw report files batch by batch as they land and append them to a Parquet table."""
    out, checkpoint = _stream_dirs(spark, "incremental-ingest")
    return stream_reports.incremental_report_ingest(spark, table_path(tables_dir, REPORTS_TABLE), out, checkpoint)


def stream_apply_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the streamed change feed to the reports and return the current table."""
    out, checkpoint = _stream_dirs(spark, "stream-apply-updates")
    return stream_changes.stream_apply_updates(
        spark, table_path(tables_dir, REPORTS_TABLE), table_path(tables_dir, UPDATES_TABLE), out, checkpoint
    )


def severity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on reports with a valid severity outside the holdout, then score every report."""
    return models.severity_classifier(load_reports(spark, tables_dir))


def accident_duration_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn how long accidents last from what is known when they start, then score every report."""
    return models.accident_duration_prediction(load_reports(spark, tables_dir))


def monthly_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each state's monthly accident counts for ``horizon`` months after the data ends."""
    return models.monthly_count_forecast(load_reports(spark, tables_dir))


def accident_zone_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster accident locations into k zones (k-means on the unit sphere) and assign every report."""
    return models.accident_zone_clusters(load_reports(spark, tables_dir))


def severity_by_road_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents near each road feature, per severity level (NULL a group); zero counts kept."""
    return city_profile.severity_by_road_feature(load_reports(spark, tables_dir))


def weather_visibility_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per weather condition (NULL a group) and visibility band, laid out as a grid."""
    return visibility.weather_visibility_bands(load_reports(spark, tables_dir))


def street_hotspot_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying hotspot triples of the busiest streets per calendar year of the triple's first point."""
    return hotspots.street_hotspot_trend(load_reports(spark, tables_dir))


def street_point_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every street's ordered points in consecutive chunks of at most ``chunk_size``."""
    return hotspots.street_point_chunks(load_reports(spark, tables_dir))


def city_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day part (nearest hour): accidents with a valid time span and their median duration."""
    return approx.city_duration_profile(load_reports(spark, tables_dir))


def place_drilldown_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and distinct accidents of every place, from the whole table down to the street."""
    return drilldown.place_drilldown_totals(load_reports(spark, tables_dir))


def peak_open_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the most accidents open at one moment and when that was first reached."""
    return drilldown.peak_open_accidents(load_reports(spark, tables_dir))


def hot_cell_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Getis-Ord score of every occupied map cell."""
    return spatial.hot_cell_scores(load_reports(spark, tables_dir))


def severe_condition_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of circumstances shared by at least one report in a hundred, and their lift for severe ones."""
    return patterns.severe_condition_patterns(load_reports(spark, tables_dir))


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unconvertible, distinct and most common values of every raw column."""
    return quality.column_quality_profile(read_raw_reports(spark, table_path(tables_dir, REPORTS_TABLE)))


def missing_weather_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports without a weather condition, with the nearest reading of their station."""
    return weather_fill.missing_weather_fill(read_raw_reports(spark, table_path(tables_dir, REPORTS_TABLE)))


def report_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each report has had, with the time it held."""
    return history.report_version_history(load_reports(spark, tables_dir), load_updates(spark, tables_dir))


def current_report_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table of current reports by year and state, and count what each folder holds."""
    return ingest.current_report_table(
        spark,
        table_path(tables_dir, REPORTS_TABLE),
        table_path(tables_dir, UPDATES_TABLE),
        new_work_dir(spark, "current-reports"),
    )


def dashboard_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fourteen CSV files of the dashboard."""
    return dashboard.dashboard_data_job(
        spark, table_path(tables_dir, REPORTS_TABLE), new_work_dir(spark, "dashboard")
    )


def secondary_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents that began near an earlier one still open on the same street."""
    return follow_ups.secondary_accidents(load_reports(spark, tables_dir))


def accident_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which a city had no half hour without a new accident."""
    return follow_ups.accident_waves(load_reports(spark, tables_dir))


def severity_factor_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each weather, light and road condition multiplies the odds of a severe accident."""
    return causes.severity_factor_odds(load_reports(spark, tables_dir))


def trend_break_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a state's level of accidents shifted for a year or more."""
    return causes.trend_break_months(load_reports(spark, tables_dir))


def counts_kept_by_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep counts per state, month and severity current while the change feed streams in."""
    out, checkpoint = _stream_dirs(spark, "stream-kept-counts")
    return stream_changes.counts_kept_by_changes(
        spark, table_path(tables_dir, REPORTS_TABLE), table_path(tables_dir, UPDATES_TABLE), out, checkpoint
    )


def silent_feed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time a source of the streamed change feed was silent for more than an hour."""
    out, checkpoint = _stream_dirs(spark, "stream-silent-feeds")
    return stream_messages.silent_feed_alerts(spark, table_path(tables_dir, UPDATES_TABLE), out, checkpoint)


def reports_awaiting_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each streamed report with its first change message, or none within a week."""
    out, checkpoint = _stream_dirs(spark, "stream-awaited-updates")
    return stream_messages.reports_awaiting_update(
        spark, table_path(tables_dir, REPORTS_TABLE), table_path(tables_dir, UPDATES_TABLE), out, checkpoint
    )


def intersection_accident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per crossing of two streets, with the crossing street read from the description."""
    return streets.intersection_accident_counts(load_reports(spark, tables_dir))


def distinct_streets_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of streets with accidents in every range of months, from stored daily summaries."""
    return streets.distinct_streets_any_period(streets.stored_street_summaries(load_reports(spark, tables_dir)))
