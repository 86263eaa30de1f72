"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the scale-factor table folders comes from the
TEST_DATA_DIR environment variable; there is no default.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("accident_reports", "report_updates", "hotspot_exports")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadlens-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("roadlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, date):
        return v
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal",):
        return float(v)
    return v


def assert_same_rows(spark_df, tables_dir: str, sql: str, float_tol: float = 1e-6) -> None:
    """The Spark result and the DuckDB SQL give the same multiset of rows and the same column names.

    Floats are compared after sorting both sides by their non-float values,
    within a relative tolerance, since the engines round doubles differently.
    """
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    if Counter(got) == Counter(expected):
        return

    def order(row):
        return tuple((v is None, repr(v)) for v in row)

    for a_row, b_row in zip(sorted(got, key=order), sorted(expected, key=order)):
        for a, b in zip(a_row, b_row):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (a_row, b_row)
            else:
                assert a == b, (a_row, b_row)


def shuffled_rows(df) -> int:
    """Rows that all shuffles of a query write, once it has run."""
    df.collect()

    def count(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count(node.executedPlan())
        if name.startswith("Reused"):
            return 0
        if "QueryStage" in name:
            return count(node.plan())
        written = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        return (written.get().value() if written.isDefined() else 0) + sum(count(children.apply(i)) for i in range(children.size()))

    return count(df._jdf.queryExecution().executedPlan())
