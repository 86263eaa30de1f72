"""Common combinations of circumstances against counting every subset of every report."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from roadlens import runs
from roadlens.plans.patterns import circumstances
from roadlens.sources.reports import load_reports


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_patterns_equal_plain_counts(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = load_reports(spark, tables_dir).select(circumstances().alias("items"), "severity").collect()
    n, high = Counter(), Counter()
    for items, severity in rows:
        for size in range(1, len(items) + 1):
            for part in combinations(sorted(items), size):
                n[part] += 1
                high[part] += severity in (3, 4)
    share = sum(r["severity"] in (3, 4) for r in rows) / len(rows)
    expected = {
        " + ".join(p): (len(p), n[p], high[p], pytest.approx(high[p] / n[p] / share)) for p in n if 100 * n[p] >= len(rows)
    }
    found = {r["pattern"]: tuple(r)[1:] for r in runs.severe_condition_patterns(spark, tables_dir).collect()}
    assert found == expected
