"""Seasonal-ARIMA forecasting jobs: daily irradiance series, per-season segments, monthly passenger routes
and monthly station precipitation with a temperature regressor.

Orders come from the stored spec table. Every series is split by rows: the first floor(0.8·n) rows train,
the rest test. Forecasts are the fitted model's expectations over the whole test part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators import arima as A
from helioframe.operators import forecasting as FC
from helioframe.operators import scaling as Sc
from helioframe.operators.ordered import with_positions
from helioframe.plans.daily_jobs import KEYS as DAILY_KEYS
from helioframe.plans.daily_jobs import daily_series
from helioframe.sources.monthly import passenger_months, weather_rows
from helioframe.sources.season_files import load_season_files
from helioframe.sources.tables import read_table

TEST_SIZE = 0.2
# Segment of the spec table used for each file season.
SEASON_SEGMENTS = {"winter": "winter", "spring": "spring", "summer": "summer", "autumn": "fall"}


def _specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.specs_from_table(read_table(spark, data_dir, "model_specs"))


def with_part(frame: DataFrame, keys, pos="pos") -> DataFrame:
    """Adds ``part``: train for the first floor(0.8·n) positions of each key, test for the rest."""
    n = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n") * (1.0 - TEST_SIZE))
    return frame.join(n, list(keys)).withColumn("part", F.when(F.col(pos) < cut, "train").otherwise("test")).drop("_n")


def daily_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    s = daily_series(spark, data_dir)
    return s.withColumn("part", F.when(F.col("pos") < F.col("n_train"), "train").otherwise("test")) \
        .withColumn("segment", F.lit("daily")).withColumnRenamed("ghi", "y")


def daily_fits(spark: SparkSession, data_dir: str, models=("arima",)) -> DataFrame:
    specs = _specs(spark, data_dir).where(F.col("segment") == "daily").where(F.col("model").isin(*models))
    return FC.fit_forecast(daily_frame(spark, data_dir), specs, DAILY_KEYS, "y", join_on=["segment"], carry=["day"])


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(2,0,1) with a constant per daily series, forecasting the whole test part."""
    return daily_fits(spark, data_dir, ("arima",)).select(
        *DAILY_KEYS, "model", "pos", "day", "step", "actual", "predicted", "status")


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood, AIC, BIC and one-step train RMSE of the daily ARIMA and SARIMA fits."""
    fc = daily_fits(spark, data_dir, ("arima", "sarima"))
    return FC.fit_statistics(fc, DAILY_KEYS).select(*DAILY_KEYS, "model", "n_train", "loglik", "aic", "bic",
                                                    "train_rmse", "status")


def segment_frame(days: DataFrame) -> DataFrame:
    """Daily rows with a GHI value as one ordered series ``y`` per daily series and season, split into train and test."""
    keys = [*DAILY_KEYS, "season"]
    days = days.where(F.col("ghi").isNotNull() & ~F.isnan("ghi")).withColumnRenamed("ghi", "y")
    return with_part(with_positions(days, keys, ["day"], F.date_trunc("month", "day")), keys)


def order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ARIMA order that suits each daily series and season best: AIC of all p and q up to 3 on its train rows."""
    return FC.search_orders(segment_frame(load_season_files(spark, data_dir)), [*DAILY_KEYS, "season"])


def forecast_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA and SARIMA per daily series and season, each with that season's orders."""
    seg = F.create_map(*[x for k, v in SEASON_SEGMENTS.items() for x in (F.lit(k), F.lit(v))])[F.col("season")]
    keys = [*DAILY_KEYS, "season"]
    framed = segment_frame(load_season_files(spark, data_dir)).withColumn("segment", seg)
    specs = _specs(spark, data_dir).where(F.col("model").isin("arima", "sarima"))
    fc = FC.fit_forecast(framed, specs, keys, "y", join_on=["segment"])
    return fc.select(*keys, "model", "pos", "step", "actual", "predicted", "status")


def passenger_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    months = passenger_months(spark, data_dir).where(F.col("passengers").isNotNull())
    framed = with_positions(months, ["route_id"], ["month_start"], F.date_trunc("year", "month_start"))
    return with_part(framed, ["route_id"]).withColumn("y", F.col("passengers").cast("double")) \
        .withColumn("segment", F.lit("all"))


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA (1,1,1)(1,1,0,12) per route's monthly passengers; routes under 36 train months are too short."""
    specs = _specs(spark, data_dir).where(
        (F.col("segment") == "all") & (F.col("model") == "sarima") & (F.col("sq") == 0))
    fc = FC.fit_forecast(passenger_frame(spark, data_dir), specs, ["route_id"], "y", join_on=["segment"],
                         min_train=36, carry=["month_start"])
    return fc.select("route_id", "model", "pos", "month_start", "step", "actual", "predicted", "status")


# The model of ``passenger_outlook`` for log passengers, and the z value of its 95% intervals.
OUTLOOK_ORDER = A.Order(p=1, d=1, q=1, sp=1, sd=1, period=12)
OUTLOOK_MONTHS, OUTLOOK_MIN_MONTHS, OUTLOOK_Z = 12, 36, 1.96


def outlook_from(months: DataFrame) -> DataFrame:
    """The next twelve months of each route in ``months`` (route_id, month_start, passengers), with 95% intervals."""
    counted = months.where(F.col("passengers") > 0)
    framed = with_positions(counted, ["route_id"], ["month_start"], F.date_trunc("year", "month_start"))
    ahead = FC.outlook(framed.withColumn("y", F.ln("passengers")), ["route_id"], OUTLOOK_ORDER, OUTLOOK_MONTHS, OUTLOOK_MIN_MONTHS)
    last = counted.groupBy("route_id").agg(F.max("month_start").alias("last_month"))
    ar, ma, seasonal_ar = (F.get("params", F.lit(k)) for k in range(3))
    bound = lambda z: F.exp(F.col("expected") + z * F.col("error"))
    return ahead.join(last, "route_id").select(
        "route_id", F.add_months("last_month", F.col("step")).alias("month_start"), "step", bound(0).alias("predicted"),
        bound(-OUTLOOK_Z).alias("lower"), bound(OUTLOOK_Z).alias("upper"), ar.alias("ar"), ma.alias("ma"),
        seasonal_ar.alias("seasonal_ar"), "variance", "loglik", "status")


def passenger_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per route for the twelve months after its last one, from its whole history.

    Routes with fewer than 36 months with passengers are too short.
    """
    return outlook_from(passenger_months(spark, data_dir))


def weather_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = weather_rows(spark, data_dir).where(
        F.col("precipitation").isNotNull() & ~F.isnan("precipitation") & F.col("temperature").isNotNull()
        & ~F.isnan("temperature"))
    framed = with_positions(rows, ["station_id"], ["year", "month"], F.col("year"))
    return with_part(framed, ["station_id"]).withColumn("y", F.col("precipitation")).withColumn("segment", F.lit("all"))


def sarimax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation regressed on temperature with seasonal ARIMA (1,1,1)(1,1,1,12) errors, per station.

    Forecasts use the observed test temperatures.
    """
    specs = FC.spec_frame(spark, [dict(segment="all", model="sarimax", p=1, d=1, q=1, sp=1, sd=1, sq=1, period=12,
                                       constant=False)])
    fc = FC.fit_forecast(weather_frame(spark, data_dir), specs, ["station_id"], "y", exog=["temperature"],
                         join_on=["segment"], carry=["year", "month"])
    return fc.select("station_id", "model", "pos", "year", "month", "step", "actual", "predicted", "status")


def walk_forward(spark: SparkSession, data_dir: str, block: int = 8) -> DataFrame:
    """One-step ARIMA(1,1,1) forecasts over each route's test months, refitting on the growing history."""
    order = A.Order(p=1, d=1, q=1)
    wf = FC.walk_forward(passenger_frame(spark, data_dir), ["route_id"], order, "y", block=block, carry=["month_start"])
    return wf.select("route_id", "pos", "month_start", "actual", "predicted", "status")


def scaling_impact_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily ARIMA(2,0,1) fitted to raw, z-score and min-max scaled GHI, scored in original units.

    Scaling statistics come from train rows only (population std); the scaling method is one more key, so
    all three fits of every series run in parallel.
    """
    frame = daily_frame(spark, data_dir).withColumn("ghi", F.col("y"))
    methods = []
    for method in ("raw", "zscore", "minmax"):
        if method == "raw":
            scaled = frame.withColumn("method", F.lit(method))
        else:
            stats = Sc.scaling_stats(frame.where(F.col("part") == "train"), ["y"], DAILY_KEYS, method, ddof=0)
            a, b = F.col("_a_y"), F.col("_b_y")
            denom = (b - a) if method == "minmax" else b
            scaled = frame.join(stats, DAILY_KEYS).withColumn(
                "y", F.when(denom == 0, 0.0).otherwise((F.col("y") - a) / denom)).withColumn("method", F.lit(method))
            scaled = scaled.drop("_a_y", "_b_y")
        methods.append(scaled)
    allm = methods[0]
    for m in methods[1:]:
        allm = allm.unionByName(m)
    keys = [*DAILY_KEYS, "method"]
    specs = _specs(spark, data_dir).where((F.col("segment") == "daily") & (F.col("model") == "arima"))
    fc = FC.fit_forecast(allm, specs, keys, "y", join_on=["segment"], carry=["ghi"])
    # Back to original units with the same train statistics.
    stats_z = Sc.scaling_stats(frame.where(F.col("part") == "train"), ["y"], DAILY_KEYS, "zscore", ddof=0) \
        .withColumn("method", F.lit("zscore"))
    stats_m = Sc.scaling_stats(frame.where(F.col("part") == "train"), ["y"], DAILY_KEYS, "minmax") \
        .withColumn("method", F.lit("minmax"))
    st = stats_z.unionByName(stats_m)
    j = fc.join(st, keys, "left")
    a, b, m = F.col("_a_y"), F.col("_b_y"), F.col("method")
    inv = lambda c: (F.when(m == "raw", F.col(c)).when(m == "minmax", F.col(c) * (b - a) + a)
                     .otherwise(F.col(c) * b + a))
    orig = j.withColumn("predicted", inv("predicted")).withColumn("actual", F.col("ghi"))
    return FC.metrics_from_forecasts(orig, keys).select(*keys, "rmse", "mae", "r2")
