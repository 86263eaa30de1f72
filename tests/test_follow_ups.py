"""Accidents that follow others, causes and trend breaks against SQL and plain computations."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from roadlens import runs
from roadlens.plans import causes
from roadlens.schema import TOP_WEATHER
from roadlens.sources.reports import load_reports


def test_odds_are_those_of_the_fitted_regression(spark, sf_small):
    """The log-likelihood less half the squared coefficients has no slope at the coefficients found."""
    reports = load_reports(spark, sf_small)
    got = {r.factor: r for r in causes.severity_factor_odds(reports).collect()}
    rows = reports.where("severity between 1 and 4").collect()
    flags = [name for name in got if name not in (*TOP_WEATHER, "Night", "Low_Visibility")]
    x = np.array(
        [
            [bool(r[f.lower()]) for f in flags]
            + [r.sunrise_sunset == "Night", (r.visibility_mi if r.visibility_mi is not None else 99) <= 5.0]
            + [r.weather_condition == w for w in TOP_WEATHER]
            for r in rows
        ],
        float,
    )
    names = [*flags, "Night", "Low_Visibility", *TOP_WEATHER]
    assert len(names) == 25 and [got[n].n for n in names] == x.sum(0).tolist()
    x, y = np.c_[x, np.ones(len(x))], np.array([r.severity > 2 for r in rows], float)
    beta, free = np.zeros(26), np.diag([1.0] * 25 + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + free, x.T @ (y - p) - free @ beta)
    assert [got[n].odds_ratio for n in names] == pytest.approx(np.exp(beta[:25]), rel=1e-5)


def test_odds_without_severe_reports(spark, sf_small):
    rows = causes.severity_factor_odds(load_reports(spark, sf_small).where("severity < 3")).collect()
    assert len(rows) == 25 and all(r.odds_ratio is None for r in rows)


def test_breaks_are_the_cheapest():
    rng = random.Random(8)
    for _ in range(60):
        n = rng.randrange(1, 17)
        counts = [float(rng.randrange(4) + (6 if i > n // 2 and rng.random() < 0.9 else 0)) for i in range(n)]
        price = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / max(n - 1, 1) * math.log(n)

        def cost(cuts):
            runs = [counts[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            return sum(sum((c - sum(run) / len(run)) ** 2 for c in run) for run in runs) + price * len(cuts)

        choices = [
            cuts
            for k in range(n // 4 + 1)
            for cuts in itertools.combinations(range(n), k)
            if all(b - a >= 4 for a, b in zip((0, *cuts), (*cuts, n))) or not cuts
        ]
        least = min(map(cost, choices))
        wanted = min((len(cuts), cuts) for cuts in choices if math.isclose(cost(cuts), least, rel_tol=1e-9, abs_tol=1e-9))[1]
        assert causes.cheapest_breaks(counts, 4) == (list(wanted) if n >= 8 else [])


def test_a_shifted_state_has_one_break(spark):
    counts = [2, 3] * 9 + [9, 8] * 8
    rows = [("CA", f"{2016 + i // 12}-{i % 12 + 1:02d}-15") for i, n in enumerate(counts) for _ in range(n)] + [("TX", "2016-01-01"), (None, "2016-01-01")]
    reports = spark.createDataFrame(rows, "state string, day string").selectExpr("state", "cast(day as timestamp_ntz) as start_time")
    (found,) = causes.trend_break_months(reports).collect()
    assert (found.state, str(found.month), found.mean_before, found.mean_after) == ("CA", "2017-07-01", 2.5, 8.5)
