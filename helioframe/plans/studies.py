"""Forecasting studies: several models fitted to every series at once and scored side by side.

Each study is a composition of the feature, diagnostic, model and evaluation operators. Every series is
split by rows (the first 80% train), each model is fitted to all series in parallel (one grouped Arrow
task per series and model, or one distributed MLlib fit shared by all series), and the results are
scored per series and model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.stats import nan_to_null
from helioframe.operators import arima as A
from helioframe.operators import diagnostics as D
from helioframe.operators import evaluation as Ev
from helioframe.operators import forecasting as FC
from helioframe.operators import regression as Rg
from helioframe.operators import scaling as Sc
from helioframe.operators.features import lag_exprs, lookback_features, season_columns
from helioframe.operators.ordered import month_block, with_positions
from helioframe.plans import forecast_jobs as fj
from helioframe.plans import monthly_jobs as mj
from helioframe.plans import readings_models as rm
from helioframe.session import written
from helioframe.sources.readings import current_readings
from helioframe.sources.season_files import load_season_files
from helioframe.sources.tables import read_table

# Boosting presets (rounds, step, depth) of the monthly studies.
PASSENGER_BOOSTING = (100, 0.3, 5)
WEATHER_BOOSTING = (100, 0.1, 5)
# Precipitation lags (in months) of the weather boosting model.
WEATHER_LAGS = (1, 7, 30, 90)


def _specs(spark: SparkSession, data_dir: str, segment: str, *models: str) -> DataFrame:
    specs = FC.specs_from_table(read_table(spark, data_dir, "model_specs"))
    return specs.where((F.col("segment") == segment) & F.col("model").isin(*models))


def _is_day() -> F.Column:
    """Daytime known before the reading: the clear-sky model expects sun, or the sun is above the horizon."""
    return F.coalesce(nan_to_null("clearsky_ghi") > 0, nan_to_null("solar_zenith_angle") < 90, F.lit(False))


def two_regime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daytime GHI forecast by the daytime ARIMA, night predicted as 0, recombined in time order per sensor.

    Each sensor's rows with a GHI value are split by time (first 80% train). The daytime rows are renumbered
    on their own and the daytime ARIMA is fitted to their train part and forecasts all their test rows; test
    rows at night get 0. Day and night are told apart by the clear-sky irradiance and the sun's zenith angle,
    which are known in advance, not by the measured GHI.
    """
    cur = current_readings(spark, data_dir)
    rows = cur.select("sensor_id", "ts", nan_to_null("ghi").alias("y"), _is_day().alias("is_day")) \
        .where(F.col("y").isNotNull())
    split = fj.with_part(with_positions(rows, ["sensor_id"], ["ts"], month_block("ts"), name="row_pos"),
                         ["sensor_id"], pos="row_pos").drop("_blk")
    day = with_positions(split.where("is_day"), ["sensor_id"], ["ts"], month_block("ts")).withColumn(
        "segment", F.lit("daytime"))
    fc = FC.fit_forecast(day, _specs(spark, data_dir, "daytime", "arima"), ["sensor_id"], "y", join_on=["segment"],
                         carry=["ts"])
    day_out = fc.select("sensor_id", "ts", F.lit("day").alias("regime"), "actual", "predicted", "status")
    night_out = split.where((F.col("part") == "test") & ~F.col("is_day")).select(
        "sensor_id", "ts", F.lit("night").alias("regime"), F.col("y").alias("actual"), F.lit(0.0).alias("predicted"),
        F.lit("ok").alias("status"))
    return day_out.unionByName(night_out)


def hourly_regression_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted GHI model from lags, prior rolling means and cyclical time: test errors and residuals per sensor."""
    _, pred = rm.fit_ghi_model(spark, data_dir)
    fc = pred.select("sensor_id", F.lit("boosted_trees").alias("model"), "pos", F.col("ghi").alias("actual"),
                     "predicted")
    fc = written(fc, "hourly-forecasts")  # errors and residuals both read them
    metrics = Ev.error_metrics(fc, ["sensor_id"])
    res = F.col("actual") - F.col("predicted")
    spread = fc.groupBy("sensor_id", "model").agg(F.avg(res).alias("mean_residual"),
                                                  F.stddev_samp(res).alias("residual_std"),
                                                  F.max(F.abs(res)).alias("max_abs_residual"))
    return metrics.join(spread, ["sensor_id", "model"])


def _score(forecasts: DataFrame, keys) -> DataFrame:
    """MAPE and the share within ±10% per key and model."""
    m = Ev.mape(forecasts, keys).select(*keys, "model", "mape")
    t = Ev.within_tolerance(forecasts, keys).select(*keys, "model", "pct_within")
    return m.join(t, [*keys, "model"], "full")


def monthly_growth_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: random forest, boosting, walk-forward ARIMA and walk-forward SARIMA, scored by MAPE.

    The tree models learn log passengers from lag, season and trend features and are scored after turning
    predictions back into passengers; the ARIMA models forecast passengers one month ahead, refitting on
    the growing history. All models train on the same first 80% of a route's months and are scored on the same
    later months.
    """
    frame = fj.passenger_frame(spark, data_dir)
    feats = mj.passenger_features(spark, data_dir).withColumn("trend", F.col("trend").cast("double"))
    feats = written(feats.join(frame.select("route_id", "month_start", "pos", "part"), ["route_id", "month_start"]),
                    "passenger-features")
    train, test = feats.where("part = 'train'"), feats.where("part = 'test'")
    forest = mj.predict_log_passengers(Rg.random_forest, train, test)
    rounds, step, depth = PASSENGER_BOOSTING
    boosted = mj.predict_log_passengers(Rg.boosted_trees, train, test, rounds=rounds, step=step, depth=depth)

    def trees(pred: DataFrame, name: str) -> DataFrame:
        return pred.select("route_id", F.lit(name).alias("model"), "pos",
                           F.exp("log_passengers").alias("actual"), F.exp("predicted").alias("predicted"))

    arima = FC.walk_forward(frame, ["route_id"], A.Order(p=1, d=1, q=1), "y", model="walk_forward_arima")
    sarima = FC.walk_forward(frame, ["route_id"], A.Order(p=1, d=1, q=1, sp=1, sd=1, sq=0, period=12), "y",
                             model="walk_forward_sarima")
    cols = ["route_id", "model", "pos", "actual", "predicted"]
    steps = arima.select(*cols).unionByName(sarima.select(*cols)).join(test.select("route_id", "pos"), ["route_id", "pos"], "left_semi")
    allfc = trees(forest, "random_forest").unionByName(trees(boosted, "boosted_trees")).unionByName(steps)
    return _score(written(allfc, "passenger-forecasts"), ["route_id"])


def weather_features(rows: DataFrame) -> DataFrame:
    """Season flags and precipitation lags per station, over months in time order; warm-up rows dropped."""
    feats = lookback_features(
        rows, ["station_id"], "month_start", lambda w: lag_exprs({"precipitation": WEATHER_LAGS}, w),
        max(WEATHER_LAGS), keep=["row", "part", "precipitation", "temperature", "month"], block=F.year("month_start"))
    out = feats.select("*", *season_columns(F.col("month"))).drop("season")
    return out.na.drop(subset=[f"precipitation_lag_{k}" for k in WEATHER_LAGS])


WEATHER_FEATURES = ("temperature", "is_winter", "is_spring", "is_summer", "is_fall", "is_monsoon",
                    *[f"precipitation_lag_{k}" for k in WEATHER_LAGS])


def monthly_weather_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: ARIMA(1,1,1), SARIMA (1,1,1)(1,1,1,12) and boosting on season flags and lags, by MAE and RMSE.

    All models are scored on the same months: the last 20% of a station's months that have all lags.
    """
    frame = fj.weather_frame(spark, data_dir)
    specs = _specs(spark, data_dir, "all", "arima", "sarima").where((F.col("model") == "arima") | (F.col("sq") == 1))
    fc = FC.fit_forecast(frame, specs, ["station_id"], "y", join_on=["segment"])
    rows = frame.select("station_id", F.col("pos").alias("row"), "part", "precipitation", "temperature", "month",
                        F.make_date("year", "month", F.lit(1)).alias("month_start"))
    feats = written(weather_features(rows).withColumnRenamed("row", "pos"), "weather-features")
    train, test = feats.where("part = 'train'"), feats.where("part = 'test'")
    fc = fc.join(test.select("station_id", "pos"), ["station_id", "pos"], "left_semi")
    rounds, step, depth = WEATHER_BOOSTING
    _, boosted = Rg.boosted_trees(train, test, WEATHER_FEATURES, "precipitation", rounds, step, depth)
    cols = ["station_id", "model", "pos", "actual", "predicted"]
    allfc = fc.select(*cols).unionByName(boosted.select(
        "station_id", F.lit("boosted_trees").alias("model"), "pos", F.col("precipitation").alias("actual"),
        "predicted"))
    return Ev.error_metrics(allfc, ["station_id"]).select("station_id", "model", "n", "mae", "rmse", "r2")


def daytime_forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor's daytime series: ADF, and ARIMA, SARIMA and SARIMAX (temperature) fits compared.

    Daytime rows are readings with GHI above 0 and a temperature. GHI and temperature are min-max scaled with
    statistics of each sensor's train rows; the models and their scores use the scaled values. Orders come
    from the daytime rows of the spec table. One row per sensor and model with the test errors, the fit
    statistics, the ADF result of the whole daytime series and whether the model wins on RMSE.
    """
    cur = current_readings(spark, data_dir)
    rows = cur.select("sensor_id", "ts", nan_to_null("ghi").alias("ghi"), nan_to_null("temperature").alias("temperature")) \
        .where((F.col("ghi") > 0) & F.col("temperature").isNotNull())
    framed = fj.with_part(with_positions(rows, ["sensor_id"], ["ts"], month_block("ts")).drop("_blk"), ["sensor_id"])
    scaled = Sc.scale_train_test(framed, ["ghi", "temperature"], method="minmax") \
        .select("sensor_id", "pos", "part", "ts", F.col("ghi_scaled").alias("y"),
                F.col("temperature_scaled").alias("temperature")).withColumn("segment", F.lit("daytime"))
    plain = FC.fit_forecast(scaled, _specs(spark, data_dir, "daytime", "arima", "sarima"), ["sensor_id"], "y",
                            join_on=["segment"])
    withx = FC.fit_forecast(scaled, _specs(spark, data_dir, "daytime", "sarimax"), ["sensor_id"], "y",
                            exog=["temperature"], join_on=["segment"])
    fc = plain.unionByName(withx)
    metrics = Ev.error_metrics(fc, ["sensor_id"]).select("sensor_id", "model", "rmse", "mae", "corr")
    stats = FC.fit_statistics(fc, ["sensor_id"]).select("sensor_id", "model", "aic", "bic", "train_rmse", "status")
    adf = D.adf_test(framed, ["sensor_id"], "ghi").select(
        "sensor_id", F.col("statistic").alias("adf_statistic"), F.col("p_value").alias("adf_p_value"), "stationary")
    best = Ev.best_model(metrics, ["sensor_id"], ["arima", "sarima", "sarimax"]).select("sensor_id", "best_rmse")
    out = stats.join(metrics, ["sensor_id", "model"], "left").join(adf, "sensor_id", "left").join(best, "sensor_id", "left")
    return out.select("sensor_id", "model", "status", "train_rmse", "rmse", "mae", "corr", "aic", "bic",
                      "adf_statistic", "adf_p_value", "stationary",
                      F.coalesce(F.col("best_rmse") == F.col("model"), F.lit(False)).alias("best_by_rmse"))


def seasonal_segment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily series and season: ADF, 7-day rolling spread, ACF and PACF at lags 1 and 7, and the test
    RMSE, MAE and R² of that season's ARIMA and SARIMA, gathered into one row."""
    keys = ["series", "season"]
    days = load_season_files(spark, data_dir).where(F.col("ghi").isNotNull() & ~F.isnan("ghi"))
    framed = with_positions(days, keys, ["day"], F.date_trunc("month", "day")).drop("_blk")
    adf = D.adf_test(framed, keys, "ghi").select(*keys, F.col("statistic").alias("adf_statistic"),
                                                 F.col("p_value").alias("adf_p_value"), "stationary")
    a = D.acf(framed.select(*keys, "pos", "ghi"), keys, "ghi", nlags=30)
    counts = framed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    p = D.pacf(a, keys, counts)
    acf_w = a.groupBy(*keys).agg(*[F.max(F.when(F.col("lag") == k, F.col("acf"))).alias(f"acf_{k}") for k in (1, 7)])
    pacf_w = p.groupBy(*keys).agg(*[F.max(F.when(F.col("lag") == k, F.col("pacf"))).alias(f"pacf_{k}") for k in (1, 7)])
    rolling = lookback_features(framed.select(*keys, "pos", "ghi"), keys, "pos",
                                lambda w: [F.when(F.count("ghi").over(w.rowsBetween(-6, 0)) == 7,
                                                  F.stddev_samp("ghi").over(w.rowsBetween(-6, 0))).alias("_rs")],
                                6, block=F.floor(F.col("pos") / 512))
    roll = rolling.groupBy(*keys).agg(F.avg("_rs").alias("mean_rolling_std_7"))
    fc = fj.forecast_by_segment(spark, data_dir)
    grid = Ev.metrics_pivot(FC.metrics_from_forecasts(fc, [*keys, "model"]), keys, ["arima", "sarima"])
    out = counts.join(adf, keys, "left").join(roll, keys, "left").join(acf_w, keys, "left") \
        .join(pacf_w, keys, "left").join(grid, keys, "left")
    return out
