"""Combinations of circumstances that are common among accidents, and how often they go with severe ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.time import day_part, nearest_hour
from roadlens.schema import HIGH_BAND, ROAD_FEATURE_COLUMNS, ROAD_FEATURES
from roadlens.session import write_stage


def circumstances() -> Column:
    """A report's weather, light, part of the day and road features as a sorted array of items."""
    return F.array_sort(
        F.array_compact(
            F.array(
                F.concat(F.lit("weather:"), "weather_condition"),
                F.concat(F.lit("light:"), "sunrise_sunset"),
                F.concat(F.lit("part:"), day_part(nearest_hour("start_time"))),
                *(F.when(F.col(flag), F.lit(name)) for flag, name in zip(ROAD_FEATURE_COLUMNS, ROAD_FEATURES)),
            )
        )
    )


def _subsets(items: str) -> Column:
    """All non-empty subsets of a sorted array, each sorted."""
    nothing = F.array(F.array().cast("array<string>"))
    subsets = F.aggregate(
        items, nothing, lambda found, item: F.concat(found, F.transform(found, lambda part: F.array_append(part, item)))
    )
    return F.filter(subsets, lambda part: F.size(part) > 0)


def severe_condition_patterns(reports: DataFrame, min_pct: int = 1) -> DataFrame:
    """Every set of circumstances that at least ``min_pct`` percent of all reports share.

    ``lift`` is the share of severity 3 and 4 among a pattern's reports over
    that among all reports, NULL if no report is that severe.

    Reports are first counted per distinct combination. A report has at most
    16 items, so few items can be common enough, and only these form subsets.
    """
    high = F.coalesce(F.col("severity").isin(*HIGH_BAND), F.lit(False))
    combinations = write_stage(
        reports.select(circumstances().alias("items"), high.alias("high"))
        .groupBy("items")
        .agg(F.count("*").alias("n"), F.count_if("high").alias("n_high")),
        "circumstances",
    )
    total = combinations.agg(F.sum("n")).scalar()
    total_high = combinations.agg(F.sum("n_high")).scalar()
    common = (
        combinations.select(F.explode("items").alias("item"), "n")
        .groupBy("item")
        .agg(F.sum("n").alias("n"))
        .where(100 * F.col("n") >= min_pct * total)
        .agg(F.collect_list("item"))
        .scalar()
    )
    counted = (
        combinations.groupBy(F.array_intersect("items", common).alias("items"))
        .agg(F.sum("n").alias("n"), F.sum("n_high").alias("n_high"))
        .select(F.explode(_subsets("items")).alias("items"), "n", "n_high")
        .groupBy("items")
        .agg(F.sum("n").alias("n"), F.sum("n_high").alias("n_high"))
        .where(100 * F.col("n") >= min_pct * total)
    )
    return counted.select(
        F.array_join("items", " + ").alias("pattern"),
        F.size("items").alias("size"),
        "n",
        "n_high",
        F.when(total_high > 0, (F.col("n_high") / F.col("n")) / (total_high / total)).alias("lift"),
    )
