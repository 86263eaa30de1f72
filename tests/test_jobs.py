"""Ingest, validation, deduplication, CSV exports and the batch jobs."""

from __future__ import annotations

import ast
import glob
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from roadlens import runs
from roadlens.jobs import ingest
from roadlens.jobs import reports as job_reports
from roadlens.jobs.__main__ import main
from roadlens.plans import hotspots, quality, trends
from roadlens.sources.hotspot_exports import load_hotspot_export, parse_export
from roadlens.sources.reports import TYPED_REPORTS_SQL, load_reports, table_path

from conftest import assert_same_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="roadlens-job-")


def test_ingest_matches_typed_sql(spark, odd_dir):
    out = os.path.join(_scratch(), "typed")
    typed = ingest.ingest_reports(spark, table_path(odd_dir, "accident_reports"), out)
    assert_same_rows(typed, odd_dir, TYPED_REPORTS_SQL)


def test_ingest_binds_csv_by_header_name(spark):
    """A CSV feed with original header names, reordered columns and bad values is typed by name.

    The feed is made up for the test.
    """
    folder = _scratch()
    path = os.path.join(folder, "feed.csv")
    from roadlens.schema import RAW_COLUMNS

    headers = list(RAW_COLUMNS)
    original = {"visibility_mi": "Visibility(mi)", "humidity_pct": "Humidity(%)", "temperature_f": "Temperature(F)"}
    header_line = [original.get(h, h.title() if h != "id" else "ID") for h in reversed(headers)]
    values = {h: "" for h in headers}
    values.update(id="A-1", severity="unknown", start_time="2016-02-08 05:46:00.000000000",
                  visibility_mi="N/A", humidity_pct="41.0", amenity="True", bump="False", state="TX")
    with open(path, "w") as f:
        f.write(",".join(header_line) + "\n")
        f.write(",".join(values[h] for h in reversed(headers)) + "\n")
    typed = ingest.ingest_reports(spark, path, os.path.join(folder, "out")).first()
    assert typed["id"] == "A-1"
    assert typed["severity"] is None
    assert str(typed["start_time"]) == "2016-02-08 05:46:00"
    assert typed["visibility_mi"] is None
    assert typed["humidity_pct"] == 41.0
    assert typed["amenity"] is True and typed["bump"] is False
    assert typed["state"] == "TX"


def test_validate_matches_sql_and_splits_rows(spark, odd_dir):
    folder = _scratch()
    typed_path, quarantine_path = os.path.join(folder, "ok"), os.path.join(folder, "bad")
    failures = ingest.validate_reports(spark, table_path(odd_dir, "accident_reports"), typed_path, quarantine_path)
    assert_same_rows(failures, odd_dir, quality.VALIDATE_ACCIDENT_REPORTS_SQL)
    total = spark.read.parquet(table_path(odd_dir, "accident_reports")).count()
    assert spark.read.parquet(typed_path).count() + spark.read.parquet(quarantine_path).count() == total


def test_dedup_counts_copies_and_versions(spark, odd_dir):
    out = os.path.join(_scratch(), "dedup")
    dedup = ingest.dedup_report_table(spark, table_path(odd_dir, "accident_reports"), out)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW accident_reports AS SELECT * FROM read_parquet('{table_path(odd_dir, 'accident_reports')}')")
    expected = {
        r[0]: (r[1], r[2])
        for r in con.execute(
            f"WITH t AS ({TYPED_REPORTS_SQL}) SELECT id, count(*), count(DISTINCT t) FROM t GROUP BY id"
        ).fetchall()
    }
    got = {r["id"]: (r["copies"], r["versions"]) for r in dedup.collect()}
    assert got == expected
    single = con.execute(
        f"""WITH t AS ({TYPED_REPORTS_SQL}), v AS (SELECT id FROM t GROUP BY id HAVING count(DISTINCT t) = 1)
        SELECT DISTINCT id, severity, start_time, end_time, city, street, state FROM t WHERE id IN (SELECT id FROM v)"""
    ).fetchall()
    kept = {r["id"]: tuple(r)[3:] for r in dedup.collect()}
    for row in single:
        assert kept[row[0]] == tuple(row[1:])


def test_csv_round_trip_is_lossless(spark, odd_dir):
    back = runs.report_csv_round_trip(spark, odd_dir)
    original = trends.state_accident_counts(load_reports(spark, odd_dir))
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, original.collect()))
    assert back.where(F.col("state").isNull()).count() == original.where(F.col("state").isNull()).count()


def test_severity_series_export(spark, odd_dir):
    back = runs.severity_series_export(spark, odd_dir)
    original = trends.state_severity_counts(load_reports(spark, odd_dir)).drop("severity_label")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, original.collect()))


def test_trend_report_job_writes_one_csv_per_report(spark, sf_small):
    out = os.path.join(_scratch(), "trends")
    source = table_path(sf_small, "accident_reports")
    summary = {r["report"]: (r["rows"], r["total"]) for r in job_reports.trend_report_job(spark, source, out).collect()}
    assert len(summary) == 13
    reports = load_reports(spark, sf_small)
    rows = reports.count()
    for name in ("state_accident_counts", "yearly_accident_counts", "hourly_accident_counts"):
        assert summary[name][1] == rows
    for name in summary:
        files = [f for f in glob.glob(os.path.join(out, name, "*")) if not os.path.basename(f).startswith(("_", "."))]
        assert len(files) == 1 and files[0].endswith(".csv")
    again = {r["report"]: (r["rows"], r["total"]) for r in job_reports.trend_report_job(spark, source, out).collect()}
    assert again == summary


def test_hotspot_report_job_refuses_existing_output(spark, sf_small):
    out = os.path.join(_scratch(), "hotspots")
    source = table_path(sf_small, "accident_reports")
    summary = {r["report"]: (r["rows"], r["total"]) for r in job_reports.hotspot_report_job(spark, source, out).collect()}
    rows = load_reports(spark, sf_small).count()
    assert summary["city_weather_light_counts"][1] == rows
    assert summary["city_weather_light_hour_counts"][1] == rows
    busy = hotspots.street_hotspots(load_reports(spark, sf_small))
    assert summary["street_hotspots"] == tuple(busy.agg(F.count("*"), F.sum("n")).first())
    before = sorted(os.listdir(os.path.join(out, "street_hotspots")))
    with pytest.raises(FileExistsError):
        job_reports.hotspot_report_job(spark, source, out)
    assert sorted(os.listdir(os.path.join(out, "street_hotspots"))) == before


def _literal_points(text):
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None
    return [(float(p[0]), float(p[1])) for t in value for p in t]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_parse_hotspot_text_matches_literal_parser(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    raw = load_hotspot_export(spark, tables_dir).collect()
    parsed = parse_export(load_hotspot_export(spark, tables_dir)).collect()
    assert len(parsed) == len(raw)
    got = Counter(
        (p["city"], p["street"], p["n"], None if p["hotspots"] is None else tuple((q["lat"], q["lng"]) for t in p["hotspots"] for q in t))
        for p in parsed
    )
    expected = Counter(
        (r["city"], r["street"], int(r["no_of_accidents"]) if (r["no_of_accidents"] or "").isdigit() else None,
         None if _literal_points(r["blind_spots"]) is None else tuple(_literal_points(r["blind_spots"])))
        for r in raw
    )
    assert got == expected


def test_point_extraction_job(spark, odd_dir):
    out = os.path.join(_scratch(), "points")
    points, rejected = job_reports.hotspot_point_extraction_job(spark, table_path(odd_dir, "hotspot_exports"), out)
    raw = load_hotspot_export(spark, odd_dir).collect()
    expected = Counter()
    bad = 0
    for r in raw:
        pts = _literal_points(r["blind_spots"])
        if pts is None:
            bad += 1
            continue
        for lat, lng in pts:
            expected[(r["city"], r["street"], lat, lng)] += 1
    assert rejected == bad
    assert Counter(map(tuple, points.collect())) == expected


def test_csv_feed_ingests_like_parquet(spark, odd_dir):
    """The whole dirty table, written as CSV with a header, types exactly as the Parquet copy does."""
    folder = _scratch()
    feed = os.path.join(folder, "feed")
    from roadlens.sources.csv import CSV_WRITE_OPTIONS

    spark.read.parquet(table_path(odd_dir, "accident_reports")).write.option("header", True).options(**CSV_WRITE_OPTIONS).csv(feed)
    from_csv = ingest.ingest_reports(spark, feed, os.path.join(folder, "typed"), fmt="csv")
    from_parquet = load_reports(spark, odd_dir)
    assert Counter(tuple(r) for r in from_csv.collect()) == Counter(tuple(r) for r in from_parquet.collect())


def test_csv_values_with_commas_quotes_and_line_breaks(spark):
    """A made-up row whose description holds a comma, quotes and a line break."""
    from roadlens.schema import RAW_COLUMNS
    from roadlens.sources.reports import read_raw_reports

    folder = _scratch()
    path = os.path.join(folder, "feed.csv")
    values = dict.fromkeys(RAW_COLUMNS, "")
    values.update(id="A-9", description='Lane closed, "right" side\nuse detour', state="TX")

    def quote(v):
        return '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\n') else v

    with open(path, "w") as f:
        f.write(",".join(RAW_COLUMNS) + "\n")
        f.write(",".join(quote(values[c]) for c in RAW_COLUMNS) + "\n")
    row = read_raw_reports(spark, path, multi_line=True).first()
    assert row["description"] == 'Lane closed, "right" side\nuse detour'
    assert row["state"] == "TX"


def test_report_csv_keeps_outer_spaces(spark):
    """Street texts that differ only by a trailing space stay distinct after a CSV round trip."""
    from roadlens.sources.csv import read_report, write_report

    path = os.path.join(_scratch(), "streets")
    df = spark.createDataFrame([("Oak St", 2), ("Oak St ", 1), (" Oak St", 1)], "street string, n bigint")
    write_report(df, path)
    assert sorted(tuple(r) for r in read_report(spark, path, "street string, n bigint").collect()) == sorted(
        tuple(r) for r in df.collect()
    )


def test_feed_format_is_found_inside_a_folder(spark, sf_small):
    from roadlens.sources.reports import infer_format

    folder = os.path.join(_scratch(), "typed_feed")
    spark.read.parquet(table_path(sf_small, "accident_reports")).write.parquet(folder)
    assert infer_format(spark, folder) == "parquet"
    assert infer_format(spark, table_path(sf_small, "accident_reports")) == "parquet"
    typed = ingest.ingest_reports(spark, folder, os.path.join(_scratch(), "out"))
    assert typed.count() == spark.read.parquet(folder).count()


def test_point_extraction_from_headerless_csv_export(spark, odd_dir):
    """The export as it is shipped: headerless CSV whose list text holds commas and quotes."""
    from roadlens.sources.csv import CSV_WRITE_OPTIONS

    folder = _scratch()
    export = os.path.join(folder, "export")
    spark.read.parquet(table_path(odd_dir, "hotspot_exports")).write.options(**CSV_WRITE_OPTIONS).csv(export)
    points, rejected = job_reports.hotspot_point_extraction_job(spark, export, os.path.join(folder, "points"))
    from_parquet, rejected_parquet = job_reports.hotspot_point_extraction_job(
        spark, table_path(odd_dir, "hotspot_exports"), os.path.join(folder, "points_parquet")
    )
    assert rejected == rejected_parquet
    assert Counter(map(tuple, points.collect())) == Counter(map(tuple, from_parquet.collect()))


def test_empty_report_is_one_csv_file_with_header(spark):
    from roadlens.sources.csv import write_report

    path = os.path.join(_scratch(), "empty")
    write_report(spark.createDataFrame([], "street string, n bigint"), path)
    files = [f for f in glob.glob(os.path.join(path, "*")) if not os.path.basename(f).startswith(("_", "."))]
    assert len(files) == 1
    with open(files[0]) as f:
        assert f.read() == "street,n\n"


def test_hotspot_job_json_lists_survive_headerless_csv(spark, sf_small):
    """The JSON hotspot lists written by the job parse back to the same triples."""
    import json

    from roadlens.plans import hotspots
    from roadlens.sources.csv import read_report

    out = os.path.join(_scratch(), "hotspots")
    job_reports.hotspot_report_job(spark, table_path(sf_small, "accident_reports"), out)
    written = read_report(
        spark, os.path.join(out, "street_hotspots"), "city string, street string, n bigint, hotspots_json string", header=False
    ).collect()
    expected = {
        (r["city"], r["street"]): [[(p["lat"], p["lng"]) for p in t] for t in r["hotspots"]]
        for r in hotspots.street_hotspots(load_reports(spark, sf_small)).collect()
    }
    assert len(written) == len(expected)
    for r in written:
        parsed = [[(p["lat"], p["lng"]) for p in t] for t in json.loads(r["hotspots_json"])]
        assert parsed == expected[(r["city"], r["street"])]


def test_run_reports_rejects_unknown_names(spark, sf_small):
    from roadlens.jobs.reports import run_reports

    with pytest.raises(ValueError):
        run_reports(spark, table_path(sf_small, "accident_reports"), os.path.join(_scratch(), "x"), ["no_such_report"])


def test_every_report_can_be_written(spark, sf_small):
    out, names = os.path.join(_scratch(), "all"), list(job_reports.report_builders())
    summary = {r["report"]: r for r in job_reports.run_reports(spark, table_path(sf_small, "accident_reports"), out, names).collect()}
    reports = load_reports(spark, sf_small)
    for name, build in job_reports.report_builders().items():
        assert summary[name]["rows"] == build(reports).count(), name
    assert summary["hotspot_points"]["total"] is None


def test_jobs_start_from_the_command_line(spark, sf_small, capsys):
    out, source = os.path.join(_scratch(), "reports"), table_path(sf_small, "accident_reports")
    assert main(["hotspot", source, out]) == 0
    assert "street_hotspots" in capsys.readouterr().out
    assert main(["hotspot", source, out]) == 1 and "already exists" in capsys.readouterr().err
    assert main(["trend", source + "-missing", out]) == 2
    with pytest.raises(SystemExit):
        main(["trend", source])
