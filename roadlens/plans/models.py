"""Learned views of the accident table: severity and duration models, monthly forecasts and location zones.

All train and score with Spark: ``pyspark.ml`` pipelines for the
two models and the zones, and built-in regression aggregates for the
forecast. Nothing reaches the driver but model coefficients and one scalar
(the last month of the data).
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geo import unit_vector
from roadlens.functions.time import day_part, minutes_between, nearest_hour
from roadlens.schema import ROAD_FEATURE_COLUMNS

# Share of report ids (by a stable hash) held out from training, in tenths.
HOLDOUT_TENTHS = 2


def _holdout(id_col: str = "id"):
    """Deterministic split by id, so every copy of a report falls on the same side."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(10)) < HOLDOUT_TENTHS


CATEGORIES = ("weather", "state_key", "day_part", "light")
#: Slots that the category values are hashed into; weather texts are free text, so no list of them is kept.
CATEGORY_SLOTS = 4096


def starting_conditions(reports: DataFrame, *kept: str) -> DataFrame:
    """What is known when an accident starts: weather, visibility, road features, place and time of day.

    ``kept`` names further columns to carry along.
    """
    flags = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f"f_{f}") for f in ROAD_FEATURE_COLUMNS]
    return reports.select(
        "id",
        *kept,
        F.coalesce("weather_condition", F.lit("unknown")).alias("weather"),
        "visibility_mi",
        F.coalesce("state", F.lit("unknown")).alias("state_key"),
        F.coalesce(day_part(nearest_hour("start_time")), F.lit("unknown")).alias("day_part"),
        F.coalesce("sunrise_sunset", F.lit("unknown")).alias("light"),
        *flags,
        _holdout().alias("is_holdout"),
    )


def on_conditions(model: Estimator) -> Pipeline:
    """Hash the categories, impute visibility, and fit ``model`` on the column ``features``."""
    hasher = FeatureHasher(inputCols=list(CATEGORIES), outputCol="categories", numFeatures=CATEGORY_SLOTS)
    imputer = Imputer(inputCols=["visibility_mi"], outputCols=["visibility_filled"], strategy="median")
    assembler = VectorAssembler(
        inputCols=["categories", "visibility_filled", *(f"f_{f}" for f in ROAD_FEATURE_COLUMNS)], outputCol="features"
    )
    return Pipeline(stages=[hasher, imputer, assembler, model])


def severity_classifier(reports: DataFrame, max_iter: int = 50) -> DataFrame:
    """Train on reports with a valid severity outside the holdout, then score every report.

    Returns id, the recorded severity, the predicted severity (1-4), the
    model's probability for it and whether the report was held out. Without
    a report to learn from, predictions are NULL.
    """
    features = starting_conditions(reports, "severity")
    labelled = features.where(F.col("severity").between(1, 4)).withColumn(
        "label", (F.col("severity") - 1).cast("double")
    )
    learned = labelled.where(~F.col("is_holdout"))
    if learned.isEmpty():
        unknown = F.lit(None).cast("int").alias("predicted_severity"), F.lit(None).cast("double").alias("confidence")
        return features.select("id", "severity", *unknown, "is_holdout")
    regression = LogisticRegression(maxIter=max_iter, regParam=0.01, family="multinomial")
    model = on_conditions(regression).fit(learned)
    scored = model.transform(features.withColumn("label", F.lit(0.0)))
    probability = vector_to_array("probability")
    return scored.select(
        "id",
        "severity",
        (F.col("prediction").cast("int") + 1).alias("predicted_severity"),
        F.array_max(probability).alias("confidence"),
        "is_holdout",
    )


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy of the classifier on held-out labelled reports, beside the majority-class baseline."""
    held = scored.where(F.col("is_holdout") & F.col("severity").between(1, 4))
    per_class = held.groupBy("severity").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("severity") == F.col("predicted_severity")).alias("correct"),
    )
    return per_class.agg(
        (F.sum("correct") / F.sum("n")).alias("accuracy"), (F.max("n") / F.sum("n")).alias("baseline")
    )


def accident_duration_prediction(reports: DataFrame, max_iter: int = 50) -> DataFrame:
    """Predict how many minutes each accident lasts from what is known when it starts.

    A linear model of the logarithm of the duration, so that a few accidents
    lasting for weeks do not drown the rest; a prediction is therefore close
    to the median of such accidents. Reports with an end after their start,
    outside the holdout, are learned from. Returns every report's id, its
    recorded minutes (NULL without a valid time span), the predicted minutes
    (NULL without a report to learn from) and whether the report was held out.
    """
    lasted = F.when(F.col("end_time") > F.col("start_time"), minutes_between("start_time", "end_time"))
    conditions = starting_conditions(reports.withColumn("minutes", lasted), "minutes")
    known = conditions.where("minutes IS NOT NULL AND NOT is_holdout").withColumn("label", F.log1p("minutes"))
    if known.isEmpty():
        return conditions.select("id", "minutes", F.lit(None).cast("double").alias("predicted_minutes"), "is_holdout")
    model = on_conditions(LinearRegression(maxIter=max_iter, regParam=0.01)).fit(known)
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_minutes")
    return model.transform(conditions).select("id", "minutes", predicted, "is_holdout")


def _month_index(year, month):
    return year * 12 + month - 1


def monthly_count_forecast(reports: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast each state's monthly accident counts for ``horizon`` months after the data ends.

    Per state: a least-squares linear trend over its monthly series (months
    without accidents count as zero, from the state's first month to the last
    month of the data), plus the state's average deviation from the trend in
    each calendar month. Forecasts are floored at zero. Returns state, year,
    month, the month's position after the end (1 = first month after) and
    the forecast.
    """
    timed = reports.where(F.col("state").isNotNull() & F.col("start_time").isNotNull())
    monthly = timed.groupBy("state", _month_index(F.year("start_time"), F.month("start_time")).alias("t")).agg(
        F.count(F.lit(1)).alias("n")
    )
    span = monthly.groupBy("state").agg(F.min("t").alias("first_t"))
    # The last month of the data: one scalar, read once.
    last_month = monthly.agg(F.max("t")).first()[0]
    grid = span.select(
        "state", F.lit(last_month).alias("last_t"), F.explode(F.sequence("first_t", F.lit(last_month))).alias("t")
    )
    series = grid.join(monthly, ["state", "t"], "left").select(
        "state", "t", "last_t", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("n")
    )
    trend = series.groupBy("state").agg(
        F.regr_slope("n", "t").alias("slope"),
        F.regr_intercept("n", "t").alias("intercept"),
        F.avg("n").alias("mean_n"),
        F.first("last_t").alias("last_t"),
    )
    fitted = series.join(trend.select("state", "slope", "intercept", "mean_n"), "state").withColumn(
        "fit", F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean_n"))
    )
    season = fitted.groupBy("state", (F.col("t") % 12).alias("moy")).agg(F.avg(F.col("n") - F.col("fit")).alias("season"))
    ahead = trend.select("state", "slope", "intercept", "mean_n", "last_t", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    future = ahead.withColumn("t", F.col("last_t") + F.col("step")).join(
        season, (F.col("t") % 12 == season["moy"]) & (ahead["state"] == season["state"]), "left"
    ).select(ahead["state"], "t", "step", "slope", "intercept", "mean_n", "season")
    base = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean_n"))
    forecast = F.greatest(F.lit(0.0), base + F.coalesce(F.col("season"), F.lit(0.0)))
    return future.select(
        "state",
        (F.floor(F.col("t") / 12)).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        F.col("step").cast("int").alias("months_ahead"),
        forecast.alias("n_forecast"),
    ).orderBy("state", "months_ahead")


def accident_zone_clusters(reports: DataFrame, k: int = 50, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster accident locations into k zones (k-means on the unit sphere) and assign every report.

    Points are clustered as 3-D unit vectors, so distances are chord lengths
    and zones near the poles or the date line are not distorted. Reports
    without both coordinates get a NULL zone. Returns id, lat, lng, zone and
    the zone centre's latitude and longitude.
    """
    x, y, z = unit_vector("start_lat", "start_lng")
    located = reports.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()).select(
        "id", F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"), x.alias("x"), y.alias("y"), z.alias("z")
    )
    assembled = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(located)
    if located.isEmpty():
        nowhere = F.lit(None).cast("int").alias("zone"), *(F.lit(None).cast("double").alias(c) for c in ("zone_lat", "zone_lng"))
        return reports.select("id", F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"), *nowhere)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="zone").fit(assembled)
    centres = [
        (i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())
    ]
    spark = reports.sparkSession
    centre_df = spark.createDataFrame(centres, "zone int, cx double, cy double, cz double").select(
        "zone",
        F.degrees(F.asin(F.col("cz") / F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2))).alias("zone_lat"),
        F.degrees(F.atan2("cy", "cx")).alias("zone_lng"),
    )
    assigned = model.transform(assembled).select("id", "lat", "lng", F.col("zone").cast("int").alias("zone"))
    # The centre table holds k rows, a bound fixed by the caller.
    zoned = assigned.join(F.broadcast(centre_df), "zone", "left")
    unlocated = reports.where(F.col("start_lat").isNull() | F.col("start_lng").isNull()).select(
        "id",
        F.col("start_lat").alias("lat"),
        F.col("start_lng").alias("lng"),
        F.lit(None).cast("int").alias("zone"),
        F.lit(None).cast("double").alias("zone_lat"),
        F.lit(None).cast("double").alias("zone_lng"),
    )
    return zoned.select("id", "lat", "lng", "zone", "zone_lat", "zone_lng").unionByName(unlocated)
