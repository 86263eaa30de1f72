"""Classifier held-out accuracy, forecast against a brute-force refit, zones against nearest centres."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from roadlens import runs
from roadlens.plans import models
from roadlens.sources.reports import load_reports


def test_severity_classifier_scores_every_report(spark, sf_mid):
    scored = runs.severity_classifier(spark, sf_mid)
    reports = load_reports(spark, sf_mid)
    assert scored.count() == reports.count()
    row = models.holdout_accuracy(scored).first()
    # The table's severities carry little signal; the model must not do worse than guessing the majority.
    assert row["accuracy"] >= row["baseline"] - 0.01
    predicted = {r["predicted_severity"] for r in scored.select("predicted_severity").distinct().collect()}
    assert predicted <= {1, 2, 3, 4}


def test_severity_classifier_learns_a_planted_rule(spark):
    """Made-up reports whose severity follows visibility and junctions; held-out accuracy must be high."""
    from datetime import datetime, timedelta

    from roadlens.schema import TYPED_DDL

    rng = np.random.default_rng(5)
    names = [c.split()[0] for c in TYPED_DDL.split(", ")]
    rows = []
    for i in range(3000):
        visibility = float(rng.choice([0.5, 2.0, 10.0]))
        junction = bool(rng.random() < 0.5)
        severity = 4 if visibility < 1 else (3 if junction else 2)
        values = dict.fromkeys(names)
        values.update(
            id=f"T-{i}", severity=severity, start_time=datetime(2020, 1, 1) + timedelta(minutes=37 * i),
            visibility_mi=visibility, junction=junction, state=str(rng.choice(["TX", "CA"])),
            weather_condition=str(rng.choice(["Fair", "Rain"])), sunrise_sunset="Day",
        )
        for flag in ("amenity", "bump", "crossing", "give_way", "no_exit", "railway", "roundabout",
                     "station", "stop", "traffic_calming", "traffic_signal", "turning_loop"):
            values[flag] = False
        rows.append(tuple(values[n] for n in names))
    reports = spark.createDataFrame(rows, TYPED_DDL)
    row = models.holdout_accuracy(models.severity_classifier(reports)).first()
    assert row["accuracy"] >= 0.95


def test_forecast_matches_numpy_refit(spark, sf_small):
    forecast = {(r["state"], r["months_ahead"]): r["n_forecast"] for r in runs.monthly_count_forecast(spark, sf_small).collect()}
    rows = load_reports(spark, sf_small).where("state IS NOT NULL AND start_time IS NOT NULL").select("state", "start_time").collect()
    counts: dict = defaultdict(int)
    for r in rows:
        counts[(r["state"], r["start_time"].year * 12 + r["start_time"].month - 1)] += 1
    last_t = max(t for _, t in counts)
    states = {s for s, _ in counts}
    assert {s for s, _ in forecast} == states
    for state in states:
        first_t = min(t for s, t in counts if s == state)
        ts = np.arange(first_t, last_t + 1, dtype=float)
        ns = np.array([counts.get((state, int(t)), 0) for t in ts], dtype=float)
        if len(ts) > 1 and np.ptp(ts) > 0:
            slope, intercept = np.polyfit(ts, ns, 1)
        else:
            slope, intercept = 0.0, float(ns.mean())
        fit = intercept + slope * ts
        season = defaultdict(list)
        for t, n, f in zip(ts, ns, fit):
            season[int(t) % 12].append(n - f)
        for step in range(1, 13):
            t = last_t + step
            expected = max(0.0, intercept + slope * t + (np.mean(season[t % 12]) if season[t % 12] else 0.0))
            assert forecast[(state, step)] == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_zones_assign_every_report_to_nearest_centre(spark, sf_small):
    zones = runs.accident_zone_clusters(spark, sf_small).collect()
    reports = load_reports(spark, sf_small)
    assert len(zones) == reports.count()
    centres = {}
    for r in zones:
        if r["zone"] is not None:
            centres[r["zone"]] = (r["zone_lat"], r["zone_lng"])

    def vec(lat, lng):
        p, q = math.radians(lat), math.radians(lng)
        return np.array([math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)])

    centre_vecs = {z: vec(*c) for z, c in centres.items()}
    for r in zones:
        if r["lat"] is None or r["lng"] is None:
            assert r["zone"] is None
            continue
        v = vec(r["lat"], r["lng"])
        dists = {z: float(np.linalg.norm(v - c / np.linalg.norm(c) * np.linalg.norm(c))) for z, c in centre_vecs.items()}
        best = min(dists.values())
        assert dists[r["zone"]] <= best + 1e-6


def test_duration_prediction_learns_planted_durations(spark):
    """Made-up reports that last ten times as long in snow; held-out predictions must follow."""
    from datetime import datetime, timedelta

    from roadlens.schema import TYPED_COLUMNS

    rng = np.random.default_rng(8)
    rows = []
    for i in range(1500):
        snow, start = bool(rng.random() < 0.5), datetime(2020, 1, 1) + timedelta(minutes=37 * i)
        values = dict.fromkeys(name for name, _ in TYPED_COLUMNS)
        minutes = (300 if snow else 30) * float(rng.uniform(0.9, 1.1))
        values.update(id=f"T-{i}", start_time=start, end_time=start + timedelta(minutes=minutes),
                      weather_condition="Snow" if snow else "Fair", visibility_mi=5.0)
        rows.append(tuple(values.values()))
    reports = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in TYPED_COLUMNS))
    held = models.accident_duration_prediction(reports).where("is_holdout").collect()
    assert len(held) > 100
    assert all(abs(r["predicted_minutes"] / r["minutes"] - 1) < 0.25 for r in held)


def test_duration_prediction_scores_every_report(spark, odd_dir):
    scored = runs.accident_duration_prediction(spark, odd_dir)
    assert scored.count() == load_reports(spark, odd_dir).count()
    assert scored.where("predicted_minutes IS NULL OR predicted_minutes < 0").count() == 0
