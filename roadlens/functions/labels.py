"""Severity names and bands."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.schema import HIGH_BAND, LOW_BAND, SEVERITY_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def severity_label(severity: Column | str) -> Column:
    """Name of a severity level 1-4; NULL for any other value."""
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in SEVERITY_LABELS.items()))
    return F.try_element_at(lookup, _col(severity))


def is_low_band(severity: Column | str) -> Column:
    """Severity 1 or 2."""
    return _col(severity).isin(*LOW_BAND)


def is_high_band(severity: Column | str) -> Column:
    """Severity 3 or 4."""
    return _col(severity).isin(*HIGH_BAND)


def severity_band(severity: Column | str) -> Column:
    """`low` for 1-2, `high` for 3-4, NULL otherwise."""
    s = _col(severity)
    return F.when(is_low_band(s), "low").when(is_high_band(s), "high")
