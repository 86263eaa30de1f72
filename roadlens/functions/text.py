"""Text expressions: street-name keys and the literal text of exported hotspot lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def street_key(street: Column | str) -> Column:
    """Street text with outer white space removed, inner runs made one space, lower-cased."""
    s = _col(street)
    trimmed = F.regexp_replace(s, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


# One exported point: a pair of quoted decimal strings, `('29.7604', '-95.3698')`.
_NUMBER = r"-?\d+(?:\.\d+)?"
POINT_PATTERN = rf"\(\s*'({_NUMBER})'\s*,\s*'({_NUMBER})'\s*\)"
# One exported triple: three points in parentheses.
TRIPLE_PATTERN = rf"\(\s*{POINT_PATTERN}\s*,\s*{POINT_PATTERN}\s*,\s*{POINT_PATTERN}\s*\)"


def hotspot_text_is_valid(text: Column | str) -> Column:
    """True when the whole text is a bracketed, comma-separated list of point triples.

    Each triple is first replaced by a marker, then the separators between
    markers are removed; the text is valid if only `[T]` or `[]` is left.
    Every regex match is bounded in length, so lists of any size are safe.
    """
    t = _col(text)
    marked = F.regexp_replace(t, TRIPLE_PATTERN, "T")
    joined = F.regexp_replace(marked, r"T\s*,\s*(?=T)", "")
    return joined.rlike(r"^\s*\[\s*T?\s*\]\s*$")


def parse_hotspot_text(text: Column | str) -> Column:
    """Parse exported hotspot text into ``array<array<struct<lat:double,lng:double>>>``.

    `[]` gives an empty array; text that does not parse completely (for
    example a list cut off mid-way) gives NULL, never a partial list.
    """
    t = _col(text)
    # Group k of the triple pattern is coordinate k of every triple, in order:
    # lat1, lng1, lat2, lng2, lat3, lng3. Zipping the six lists gives the
    # triples in one pass, with no per-element lookups into other arrays.
    names = ("lat1", "lng1", "lat2", "lng2", "lat3", "lng3")
    parts = [F.regexp_extract_all(t, F.lit(TRIPLE_PATTERN), k + 1).alias(n) for k, n in enumerate(names)]

    def point(z, i: int) -> Column:
        return F.struct(
            z[f"lat{i}"].cast("double").alias("lat"), z[f"lng{i}"].cast("double").alias("lng")
        )

    triples = F.transform(F.arrays_zip(*parts), lambda z: F.array(point(z, 1), point(z, 2), point(z, 3)))
    return F.when(hotspot_text_is_valid(t), triples)
