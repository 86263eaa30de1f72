"""Calendar and clock expressions over wall-clock timestamps.

All timestamps are ``timestamp_ntz``: a wall-clock reading with no zone. Every
expression here stays in that type (no ``date_trunc``, which returns a zoned
timestamp), so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.schema import DAY_PARTS

# `YYYY-MM-DD HH:MM:SS` with an optional fraction of a second.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str) -> Column:
    """Text to ``timestamp_ntz``; anything not in the feed's format is NULL.

    Impossible dates, day-first dates, `N/A` and empty strings give NULL
    rather than an error, whatever the session's ANSI setting.
    """
    t = _col(text)
    return F.when(t.rlike(WALL_CLOCK_PATTERN), t.try_cast("timestamp_ntz"))


def nearest_hour(ts: Column | str) -> Column:
    """Hour of the wall clock rounded to the nearest hour (04:30 gives 5, 23:30 gives 0)."""
    return F.hour(_col(ts) + F.expr("INTERVAL 30 MINUTES"))


def day_part(hour: Column | str) -> Column:
    """Name of the part of the day an hour falls in; NULL stays NULL."""
    h = _col(hour)
    expr = None
    for first, last, name in DAY_PARTS:
        cond = h.between(first, last)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def month_name(month: Column | str) -> Column:
    """Full English month name (`January`) for a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMMM")


def weekday_name(ts: Column | str) -> Column:
    """Full English day name (`Sunday`) of a timestamp or date."""
    return F.date_format(_col(ts), "EEEE")


def month_label(year: Column | str, month: Column | str) -> Column:
    """Unpadded day-first label `1/<month>/<year>` of a month; NULL if either part is NULL."""
    return F.concat(
        F.lit("1/"), _col(month).cast("string"), F.lit("/"), _col(year).cast("string")
    )


def parse_month_label(label: Column | str) -> Column:
    """Date a day-first label names: `1/2/2016` is 2016-02-01; `2/2016` also reads as 2016-02-01.

    Labels are never read month first.
    """
    text = _col(label)
    return F.coalesce(
        F.try_to_date(text, "d/M/yyyy"), F.try_to_date(text, "M/yyyy")
    )


def hour_start(ts: Column | str) -> Column:
    """The wall-clock timestamp truncated to its hour, still ``timestamp_ntz``."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock seconds from start to end as an exact decimal (microseconds kept).

    Subtracting two ``timestamp_ntz`` values gives a day-time interval on the
    wall clock. ``timestamp_diff`` is avoided on purpose: it converts through
    the session time zone, which shifts wall times inside a daylight-saving
    gap by an hour.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(24,6)")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock minutes from start to end, fractions kept."""
    return exact_seconds_between(start, end).cast("double") / F.lit(60.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole wall-clock seconds from start to end, fractions dropped (toward zero)."""
    return exact_seconds_between(start, end).cast("bigint")


def wall_hour_number(ts: Column | str) -> Column:
    """Hours since 1970-01-01 00:00 on the wall clock; non-decreasing in time, no time zone involved."""
    t = _col(ts)
    return F.unix_date(F.to_date(t)).cast("bigint") * F.lit(24) + F.hour(t)


def wall_minute_number(ts: Column | str) -> Column:
    """Minutes since 1970-01-01 00:00 on the wall clock, no time zone involved."""
    t = _col(ts)
    return wall_hour_number(t) * F.lit(60) + F.minute(t)
