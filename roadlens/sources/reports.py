"""Raw accident reports in, typed reports out.

Raw feeds are text with a header. Columns are bound by header name, never by
position, and converted to their types exactly once, here; a value that does
not convert becomes NULL and the row is kept.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from roadlens.functions.time import WALL_CLOCK_PATTERN
from roadlens.session import list_files
from roadlens.schema import (
    DOUBLE_COLUMNS,
    INT_COLUMNS,
    RAW_COLUMNS,
    ROAD_FEATURE_COLUMNS,
    TIMESTAMP_COLUMNS,
    TYPED_COLUMNS,
    UNUSED_COLUMNS,
)

REPORTS_TABLE = "accident_reports"


def snake_name(header: str) -> str:
    """Feed header to column name: `Visibility(mi)` -> `visibility_mi`, `Humidity(%)` -> `humidity_pct`."""
    name = header.strip().replace("(%)", "_pct")
    name = re.sub(r"\((\w+)\)", r"_\1", name)
    return re.sub(r"\W+", "_", name).strip("_").lower()


def table_path(tables_dir: str, table: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


_FORMATS = {".parquet": "parquet", ".csv": "csv", ".orc": "orc", ".json": "json"}


def infer_format(spark: SparkSession, path: str) -> str:
    """File format of a feed, from its name or, for a folder, from the data files inside; CSV if unknown."""
    for suffix, fmt in _FORMATS.items():
        if path.rstrip("/").endswith(suffix):
            return fmt
    for name in list_files(spark, path):
        base = name.rsplit("/", 1)[-1]
        for suffix, fmt in _FORMATS.items():
            if suffix in base:
                return fmt
    return "csv"


def read_raw_reports(
    spark: SparkSession, path: str, fmt: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read raw reports as text, binding columns by header name.

    CSV is read with a header and no type inference; Parquet is read as is.
    Headers are normalised to snake_case, so both `Start_Time` and
    `start_time` bind. Missing columns fail loudly. ``multi_line`` allows
    quoted values with line breaks, at the price of reading each CSV file in
    one task; leave it off for feeds without them so large files split.
    """
    fmt = fmt or infer_format(spark, path)
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .csv(path)
        )
    else:
        raw = spark.read.format(fmt).load(path)
    return bind_raw_columns(raw)


def bind_raw_columns(raw: DataFrame) -> DataFrame:
    """Select the feed's columns by (normalised) name, as text, in feed order.

    A source that already has exactly the feed's names, all text, is used as
    it is.
    """
    if list(raw.columns) == list(RAW_COLUMNS) and all(f.dataType.typeName() == "string" for f in raw.schema.fields):
        return raw
    by_name = {snake_name(c): c for c in raw.columns}
    missing = [c for c in RAW_COLUMNS if c not in by_name]
    if missing:
        raise ValueError(f"raw reports lack columns: {missing}")
    return raw.selectExpr(*(f"CAST(`{by_name[c]}` AS STRING) AS {c}" for c in RAW_COLUMNS))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def typed_sql_expressions() -> list[str]:
    """One Spark SQL expression per typed column, converting the raw text of the same name.

    Timestamps must match the feed's format before they are cast, so
    day-first or impossible dates become NULL; numbers and integers use
    ``try_cast``; flags accept exactly `True` and `False`.
    """
    exprs = []
    for name, _kind in TYPED_COLUMNS:
        if name in TIMESTAMP_COLUMNS:
            value = (
                f"CASE WHEN {name} RLIKE {_sql_text(WALL_CLOCK_PATTERN)} "
                f"THEN try_cast({name} AS TIMESTAMP_NTZ) END"
            )
        elif name in DOUBLE_COLUMNS:
            value = f"try_cast({name} AS DOUBLE)"
        elif name in INT_COLUMNS:
            value = f"try_cast({name} AS INT)"
        elif name in ROAD_FEATURE_COLUMNS:
            value = f"CASE {name} WHEN 'True' THEN true WHEN 'False' THEN false END"
        else:
            value = name
        exprs.append(f"{value} AS {name}")
    return exprs


def typed_reports(raw: DataFrame) -> DataFrame:
    """Convert raw text reports to the typed table: one row per input row, nine unused columns dropped.

    A single projection, so Catalyst prunes it to the columns a report needs
    and the scan reads only those.
    """
    return raw.selectExpr(*typed_sql_expressions())


def load_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed reports of the ``accident_reports`` table in a folder of tables."""
    return typed_reports(read_raw_reports(spark, table_path(tables_dir, REPORTS_TABLE)))


def _duckdb_typed_select() -> str:
    parts = []
    for name, _kind in TYPED_COLUMNS:
        if name in TIMESTAMP_COLUMNS:
            parts.append(
                f"CASE WHEN regexp_full_match({name}, "
                r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') "
                f"THEN try_cast({name} AS TIMESTAMP) END AS {name}"
            )
        elif name in DOUBLE_COLUMNS:
            parts.append(f"try_cast({name} AS DOUBLE) AS {name}")
        elif name in INT_COLUMNS:
            parts.append(f"try_cast({name} AS INTEGER) AS {name}")
        elif name in ROAD_FEATURE_COLUMNS:
            parts.append(f"CASE {name} WHEN 'True' THEN true WHEN 'False' THEN false END AS {name}")
        else:
            parts.append(name)
    return "SELECT " + ", ".join(parts) + " FROM accident_reports"


# DuckDB SQL for the typed reports over a view named accident_reports; the
# form every report's DuckDB SQL starts from.
TYPED_REPORTS_SQL = _duckdb_typed_select()


def drop_unused(raw: DataFrame) -> DataFrame:
    """Raw reports without the nine columns no report uses."""
    return raw.drop(*UNUSED_COLUMNS)
