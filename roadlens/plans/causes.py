"""What goes with severe accidents, and when a state's level of accidents shifted."""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.schema import HIGH_BAND, LOW_VISIBILITY_MILES, ROAD_FEATURE_COLUMNS, ROAD_FEATURES, TOP_WEATHER
from roadlens.session import write_stage


def severity_factor_odds(reports: DataFrame) -> DataFrame:
    """How much each factor multiplies the odds of a severe accident, the other factors being equal.

    The factors are the road features, night, low visibility and the listed
    weather conditions; NULL counts as absent. Reports with the same factors
    are counted together, so the regression fits a small table, whatever the
    number of reports. Its squared coefficients are held down with weight one
    half, which keeps the ratio of a rare factor finite.
    """
    present = {name: F.col(flag) for flag, name in zip(ROAD_FEATURE_COLUMNS, ROAD_FEATURES)}
    present |= {"Night": F.col("sunrise_sunset") == "Night", "Low_Visibility": F.col("visibility_mi") <= LOW_VISIBILITY_MILES}
    present |= {condition: F.col("weather_condition") == condition for condition in TOP_WEATHER}
    columns = [f"factor_{i}" for i in range(len(present))]
    rows = reports.where(F.col("severity").between(1, 4)).select(
        F.col("severity").isin(*HIGH_BAND).cast("double").alias("severe"),
        *(F.coalesce(p, F.lit(False)).cast("double").alias(c) for c, p in zip(columns, present.values())),
    )
    patterns = write_stage(rows.groupBy("severe", *columns).agg(F.count("*").cast("double").alias("n")), "factor-patterns")
    totals = patterns.agg(F.sum("n"), F.sum(F.col("n") * F.col("severe")), *(F.sum(F.col("n") * F.col(c)) for c in columns)).first()
    n, severe, *having = (total or 0 for total in totals)
    ratios = [None] * len(columns)
    if 0 < severe < n:
        regression = LogisticRegression(
            labelCol="severe", weightCol="n", regParam=1 / n, standardization=False, tol=1e-12, maxIter=1000
        )
        model = regression.fit(VectorAssembler(inputCols=columns, outputCol="features").transform(patterns))
        ratios = [math.exp(c) for c in model.coefficients]
    found = [(name, int(count), ratio) for name, count, ratio in zip(present, having, ratios)]
    return reports.sparkSession.createDataFrame(found, "factor string, n bigint, odds_ratio double")


def cheapest_breaks(counts: list[float], least_months: int = 12) -> list[int]:
    """Where a series is cut into runs so that squared distances from the runs' means and a price per cut are least.

    The price grows with the usual difference between neighbours. Costs within
    one part in a billion are equal; then fewer cuts win, then earlier ones.
    """
    n = len(counts)
    if n < 2 * least_months:
        return []
    price = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) * math.log(n)
    mean = sum(counts) / n
    sums, squares = [0.0], [0.0]
    for count in counts:  # distances from the overall mean keep the sums small
        sums.append(sums[-1] + count - mean)
        squares.append(squares[-1] + (count - mean) ** 2)

    def better(one: tuple[float, list[int]], other: tuple[float, list[int]]) -> bool:
        if math.isclose(one[0], other[0], rel_tol=1e-9, abs_tol=1e-12):
            return (len(one[1]), one[1]) < (len(other[1]), other[1])
        return one[0] < other[0]

    best: dict[int, tuple[float, list[int]]] = {n: (0.0, [])}  # cost and cuts from each month to the end
    for start in range(n - least_months, -1, -1):
        for end in (*range(start + least_months, n - least_months + 1), n):
            run = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, cuts = best[end]
            found = (run + cost + price, [end, *cuts]) if end < n else (run, [])
            if start not in best or better(found, best[start]):
                best[start] = found
    return best[0][1]


def trend_break_months(reports: DataFrame, least_months: int = 12) -> DataFrame:
    """Months in which a state's monthly number of accidents shifted for ``least_months`` or more.

    Months without accidents count as zero. A state's series has one number
    per month, so each is searched in one piece. Returns the first month after
    each break and the mean count of the runs before and after it.
    """
    month = F.year("start_time") * 12 + F.month("start_time") - 1
    monthly = reports.where("state IS NOT NULL AND start_time IS NOT NULL").groupBy("state", month.alias("t")).agg(F.count("*").alias("n"))

    def breaks(series: pd.DataFrame) -> pd.DataFrame:
        first = int(series["t"].min())
        counts = series.set_index("t")["n"].reindex(range(first, int(series["t"].max()) + 1), fill_value=0).astype(float).tolist()
        cuts = cheapest_breaks(counts, least_months)
        edges = [0, *cuts, len(counts)]
        means = [sum(counts[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        months = [date((first + cut) // 12, (first + cut) % 12 + 1, 1) for cut in cuts]
        return pd.DataFrame({"state": series["state"].iloc[0], "month": pd.Series(months, dtype=object), "mean_before": means[:-1], "mean_after": means[1:]})

    return monthly.groupBy("state").applyInPandas(breaks, "state string, month date, mean_before double, mean_after double")
