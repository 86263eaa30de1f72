"""The change feed: merging it into the reports, and how late its messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.time import seconds_between
from roadlens.operators.changes import apply_changes, latest_version
from roadlens.schema import UPDATE_VALUE_COLUMNS
from roadlens.sources.reports import TYPED_REPORTS_SQL
from roadlens.sources.updates import typed_update_values, unique_messages

# Base columns the merge needs; rows of an id that tie on end time and severity are ranked by the rest in this order.
BASE_COLUMNS = (
    "end_time", "severity", "start_time", "state", "city", "weather_condition", "visibility_mi", "description",
)
CURRENT_COLUMNS = (
    "id", "severity", "start_time", "end_time", "city", "state",
    "weather_condition", "visibility_mi", "description",
)
VALUE_FIELDS = tuple(name for name, _ in UPDATE_VALUE_COLUMNS)
FIXED_FIELDS = ("start_time", "city", "state")


def current_reports(reports: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change feed to the typed reports; one row per id present at the end.

    Re-sent copies of a message (same update_id) count once.
    """
    base = latest_version(reports, BASE_COLUMNS)
    messages = typed_update_values(unique_messages(updates))
    merged = apply_changes(base, messages, VALUE_FIELDS, FIXED_FIELDS)
    return merged.select(*CURRENT_COLUMNS, "last_update_id")


_TYPED_UPDATES_SQL = r"""SELECT update_id, id, op, sent_at, received_at,
    severity IS NOT NULL AS severity_given, try_cast(severity AS INTEGER) AS severity,
    end_time IS NOT NULL AS end_time_given,
    CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
      THEN try_cast(end_time AS TIMESTAMP) END AS end_time,
    weather_condition IS NOT NULL AS weather_condition_given, weather_condition,
    visibility_mi IS NOT NULL AS visibility_mi_given, try_cast(visibility_mi AS DOUBLE) AS visibility_mi,
    description IS NOT NULL AS description_given, description
  FROM (SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS copy_no
        FROM report_updates) WHERE copy_no = 1"""

_BASE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in BASE_COLUMNS)

APPLY_REPORT_UPDATES_SQL = f"""WITH typed_reports AS ({TYPED_REPORTS_SQL}),
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_BASE_ORDER}) AS rn FROM typed_reports)
  WHERE rn = 1),
msgs AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY sent_at, update_id) AS seq
  FROM ({_TYPED_UPDATES_SQL})),
marks AS (
  SELECT id, max(seq) FILTER (WHERE op = 'delete') AS d FROM msgs GROUP BY id),
starts AS (
  SELECT m.id, k.d, min(m.seq) FILTER (WHERE m.op = 'insert' AND m.seq > coalesce(k.d, 0)) AS i,
    max(m.seq) AS last_seq
  FROM msgs m JOIN marks k USING (id) GROUP BY m.id, k.d),
state AS (
  SELECT coalesce(b.id, s.id) AS id,
    (s.d IS NULL AND b.id IS NOT NULL) AS from_base,
    CASE WHEN s.d IS NULL AND b.id IS NOT NULL THEN 1 ELSE s.i END AS start_seq,
    s.last_seq
  FROM base b FULL OUTER JOIN starts s ON s.id = b.id),
live AS (
  SELECT st.id, st.from_base, st.start_seq, st.last_seq FROM state st
  WHERE st.from_base OR st.start_seq IS NOT NULL),
vals AS (
  SELECT l.id,
    arg_max(m.severity, m.seq) FILTER (WHERE m.severity_given AND m.seq >= l.start_seq) AS severity,
    bool_or(m.severity_given AND m.seq >= l.start_seq) AS has_severity,
    arg_max(m.end_time, m.seq) FILTER (WHERE m.end_time_given AND m.seq >= l.start_seq) AS end_time,
    bool_or(m.end_time_given AND m.seq >= l.start_seq) AS has_end_time,
    arg_max(m.weather_condition, m.seq) FILTER (WHERE m.weather_condition_given AND m.seq >= l.start_seq) AS weather_condition,
    bool_or(m.weather_condition_given AND m.seq >= l.start_seq) AS has_weather_condition,
    arg_max(m.visibility_mi, m.seq) FILTER (WHERE m.visibility_mi_given AND m.seq >= l.start_seq) AS visibility_mi,
    bool_or(m.visibility_mi_given AND m.seq >= l.start_seq) AS has_visibility_mi,
    arg_max(m.description, m.seq) FILTER (WHERE m.description_given AND m.seq >= l.start_seq) AS description,
    bool_or(m.description_given AND m.seq >= l.start_seq) AS has_description,
    arg_max(m.update_id, m.seq) AS last_update_id
  FROM live l LEFT JOIN msgs m ON m.id = l.id GROUP BY l.id)
SELECT l.id,
  CASE WHEN coalesce(v.has_severity, false) THEN v.severity WHEN l.from_base THEN b.severity END AS severity,
  CASE WHEN l.from_base THEN b.start_time END AS start_time,
  CASE WHEN coalesce(v.has_end_time, false) THEN v.end_time WHEN l.from_base THEN b.end_time END AS end_time,
  CASE WHEN l.from_base THEN b.city END AS city,
  CASE WHEN l.from_base THEN b.state END AS state,
  CASE WHEN coalesce(v.has_weather_condition, false) THEN v.weather_condition WHEN l.from_base THEN b.weather_condition END AS weather_condition,
  CASE WHEN coalesce(v.has_visibility_mi, false) THEN v.visibility_mi WHEN l.from_base THEN b.visibility_mi END AS visibility_mi,
  CASE WHEN coalesce(v.has_description, false) THEN v.description WHEN l.from_base THEN b.description END AS description,
  v.last_update_id
FROM live l JOIN vals v ON v.id = l.id LEFT JOIN base b ON b.id = l.id"""


def update_latency_by_source(updates: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per sending feed: unique messages, how many arrived over an hour late, and the largest delay.

    Copies of a message count once, with the earliest receipt.
    """
    unique = unique_messages(updates)
    delay = seconds_between("sent_at", "received_at")
    return unique.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(delay > late_seconds).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
    ).orderBy("source")


UPDATE_LATENCY_BY_SOURCE_SQL = """WITH unique_msgs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS copy_no
                 FROM report_updates) WHERE copy_no = 1),
delays AS (SELECT source, date_diff('microsecond', sent_at, received_at) // 1000000 AS delay FROM unique_msgs)
SELECT source, count(*) AS n, count(*) FILTER (WHERE delay > 3600) AS n_late, max(delay) AS max_delay_seconds
FROM delays GROUP BY source ORDER BY source"""
