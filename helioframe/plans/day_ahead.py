"""GHI of the whole coming day, forecast at midnight for every sensor.

At midnight, all readings of earlier days are known, and of the coming day only what astronomy and the clear-sky model
tell. The forecast scales the clear-sky irradiance by how clear recent days were, at the same time of day and as a whole.
One linear model, shared by all sensors, learns from their train days how far to trust each of these.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.stats import nan_to_null
from helioframe.session import written
from helioframe.sources.readings import current_readings

TRAIN_SHARE = 0.8
SOLAR_CONSTANT = 1361.0
BRIGHTEST = 1.5  # clearness beyond this comes from faulty readings
# How many earlier days, and how many earlier values at the same time of day, tell how clear it will be.
RECENT_DAYS, RECENT_VALUES = 3, 21
FEATURES = ("clear", "like_recent_days", "like_this_time")


def _clear_sky() -> Column:
    """The clear-sky GHI of a row; where it is missing, what the height of the sun lets expect."""
    height = F.cos(F.radians(nan_to_null("solar_zenith_angle")))
    return F.coalesce(nan_to_null("clearsky_ghi"), F.greatest(F.lit(0.0), 0.75 * SOLAR_CONSTANT * height))


def midnight_features(current: DataFrame) -> DataFrame:
    """Per sensor and reading: ``actual``, ``baseline`` (the last value at this time of day), ``is_train`` and the features.

    The features are the row's clear-sky GHI as it is and times the clearness of earlier days and values, so all are 0 at
    night. Where no earlier row tells, the sky is taken as clear.
    """
    rows = current.select("sensor_id", "ts", F.to_date("ts").alias("day"), nan_to_null("ghi").alias("actual"), _clear_sky().alias("clear"))
    rows = rows.where(F.col("actual").isNotNull())
    clock = Window.partitionBy("sensor_id", F.hour("ts"), F.minute("ts")).orderBy("ts")
    days = Window.partitionBy("sensor_id").orderBy("day")
    per_day = rows.groupBy("sensor_id", "day").agg(F.sum(F.when(F.col("clear").isNotNull(), F.col("actual"))).alias("got"), F.sum("clear").alias("could"))

    def clearness(window, measured: str, clear: str, n: int) -> Column:
        span = window.rowsBetween(-n, -1)
        expected = F.sum(clear).over(span)
        return F.least(F.coalesce(F.when(expected > 0, F.sum(measured).over(span) / expected), F.lit(1.0)), F.lit(BRIGHTEST))

    per_day = per_day.select(
        "sensor_id", "day", (F.row_number().over(days) <= F.floor(TRAIN_SHARE * F.count("*").over(Window.partitionBy("sensor_id")))).alias("is_train"),
        clearness(days, "got", "could", RECENT_DAYS).alias("days"))
    at_time = rows.select("*", F.lag("actual").over(clock).alias("baseline"),
                          F.coalesce("clear", F.lag("clear", 1).over(clock), F.lit(0.0)).alias("sky"),
                          clearness(clock, "actual", "clear", RECENT_VALUES).alias("values"))
    joined = at_time.join(per_day, ["sensor_id", "day"])
    return joined.select("sensor_id", "ts", "actual", "baseline", "is_train", F.col("sky").alias("clear"),
                         (F.col("sky") * F.col("days")).alias("like_recent_days"), (F.col("sky") * F.col("values")).alias("like_this_time"))


def day_ahead_from(current: DataFrame) -> DataFrame:
    """Forecasts for every reading of each sensor's test days, the last fifth of its days with a GHI value.

    Without any train day, the forecast is the clear-sky GHI times the clearness of the days before.
    """
    frame = written(midnight_features(current), "midnight-features")
    train, test = frame.where("is_train"), frame.where("NOT is_train")
    if train.isEmpty():
        return test.select("sensor_id", "ts", "actual", "baseline", F.col("like_recent_days").alias("predicted"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LinearRegression(labelCol="actual", predictionCol="raw", fitIntercept=False, regParam=1.0)
    fitted = model.fit(vector.transform(train).select("features", "actual")).transform(vector.transform(test))
    return fitted.select("sensor_id", "ts", "actual", "baseline", F.greatest("raw", F.lit(0.0)).alias("predicted"))


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's GHI for whole days ahead, next to the latest earlier value at the same time of day."""
    return day_ahead_from(current_readings(spark, data_dir))
