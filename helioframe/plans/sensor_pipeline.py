"""End-to-end readings pipelines: one-pass sensor features, and raw readings to a prepared, scaled table.

``sensor_features`` adds clear-sky ratios, calendar and cyclical columns, lags, trailing rolling statistics
and differences to every current reading. All look-back columns share one window ordering per sensor over
month blocks with a halo of earlier rows, so a sensor holding a large share of the feed is spread over many
tasks and the window runs once.

``sensor_preparation`` chains the cleaning and encoding operators in the order a data team runs them:
drop sparse columns, keep good-quality rows, drop low-variance columns, one-hot encode the cloud type, add the
sensor features and site location, drop incomplete rows, then add min-max and z-score versions of the
measurement columns per sensor, and write the result as Parquet partitioned by site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.calendar import cyclical
from helioframe.operators import features as X
from helioframe.operators import profiling as P
from helioframe.operators import scaling as Sc
from helioframe.plans.readings_features import ROWS_BY_TIME, rolling_sql
from helioframe.plans.readings_sql import nn, with_current
from helioframe.session import scratch_path, written
from helioframe.sources.readings import CURRENT_COLUMNS, NUMERIC_COLUMNS, current_readings
from helioframe.sources.tables import read_table

# Lagged columns and their lags in rows.
FEATURE_LAGS = {c: (1, 3, 6, 24) for c in ("ghi", "dni", "dhi", "temperature", "relative_humidity")}
# Trailing rolling windows in rows, current row included.
FEATURE_ROLLING = {c: (3, 6, 24) for c in ("ghi", "dni", "temperature")}
# Row differences.
FEATURE_DIFFERENCES = {c: (1, 24) for c in ("ghi", "dni", "temperature", "wind_speed")}
# Null share above which a column is dropped, and the variance below which a non-constant column is dropped.
SPARSE_THRESHOLD = 0.8
LOW_VARIANCE = 0.01


def _calendar(ts: str = "ts") -> list:
    t = F.col(ts)
    hs, hc = cyclical(F.hour(t), 24)
    ms, mc = cyclical(F.month(t), 12)
    return [F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"), F.month(t).alias("month"),
            F.dayofyear(t).alias("day_of_year"), F.quarter(t).alias("quarter"),
            (F.weekday(t) >= 5).cast("int").alias("is_weekend"),
            hs.alias("hour_sin"), hc.alias("hour_cos"), ms.alias("month_sin"), mc.alias("month_cos")]


def feature_columns(columns) -> list[str]:
    """Names of the columns ``add_sensor_features`` adds, for the measurement columns present."""
    have = set(columns)
    ratios = [f"{c}_ratio" for c in X.RATIO_CAPS if c in have and f"clearsky_{c}" in have]
    cal = ["hour", "day", "month", "day_of_year", "quarter", "is_weekend", "hour_sin", "hour_cos", "month_sin",
           "month_cos"]
    lags = [f"{c}_lag_{k}" for c, ks in FEATURE_LAGS.items() if c in have for k in ks]
    rolls = [f"{c}_roll_{s}_{n}" for c, ns in FEATURE_ROLLING.items() if c in have for n in ns for s in ("mean", "std")]
    diffs = [f"{c}_diff_{k}" for c, ks in FEATURE_DIFFERENCES.items() if c in have for k in ks]
    return [*ratios, *cal, *lags, *rolls, *diffs]


def add_sensor_features(readings: DataFrame, keys=("sensor_id",), ts: str = "ts") -> DataFrame:
    """All feature columns added to ``readings`` (one row per key and time) in one window pass.

    Feature groups whose source columns were dropped upstream are skipped.
    """
    have = set(readings.columns)
    keep = [c for c in readings.columns if c not in (*keys, ts)]
    caps = {c: cap for c, cap in X.RATIO_CAPS.items() if c in have and f"clearsky_{c}" in have}
    lags = {c: ks for c, ks in FEATURE_LAGS.items() if c in have}
    rolls = {c: ns for c, ns in FEATURE_ROLLING.items() if c in have}
    diffs = {c: ks for c, ks in FEATURE_DIFFERENCES.items() if c in have}
    lookback = max([1, *[k for ks in lags.values() for k in ks], *[n for ns in rolls.values() for n in ns],
                    *[k for ks in diffs.values() for k in ks]])

    def build(w):
        return [*X.clearness_columns(caps), *_calendar(ts), *X.lag_exprs(lags, w), *X.rolling_exprs(rolls, w),
                *X.diff_exprs(diffs, w)]

    return X.lookback_features(readings, keys, ts, build, lookback, keep=keep)


def sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current reading with its 59 ratio, calendar, cyclical, lag, rolling and difference features."""
    return add_sensor_features(current_readings(spark, data_dir))


SENSOR_FEATURES_SQL = with_current("SELECT " + ", ".join([
    *[c for c in CURRENT_COLUMNS],
    *[f"(SELECT CASE WHEN r IS NULL THEN NULL WHEN r < 0 THEN 0.0 WHEN r > {cap} THEN {cap} ELSE r END "
      f"FROM (SELECT {nn(c)} / ({nn('clearsky_' + c)} + 1e-6) AS r)) AS {c}_ratio" for c, cap in X.RATIO_CAPS.items()],
    "hour(ts) AS hour", "day(ts) AS day", "month(ts) AS month", "dayofyear(ts) AS day_of_year", "quarter(ts) AS quarter",
    "CAST(isodow(ts) >= 6 AS INTEGER) AS is_weekend",
    "sin(2 * pi() * hour(ts) / 24) AS hour_sin", "cos(2 * pi() * hour(ts) / 24) AS hour_cos",
    "sin(2 * pi() * month(ts) / 12) AS month_sin", "cos(2 * pi() * month(ts) / 12) AS month_cos",
    *[f"lag({c}, {k}) {ROWS_BY_TIME}) AS {c}_lag_{k}" for c, ks in FEATURE_LAGS.items() for k in ks],
    *[rolling_sql(c, n, n - 1, "CURRENT ROW", "roll") for c, ns in FEATURE_ROLLING.items() for n in ns],
    *[f"{nn(c)} - lag({nn(c)}, {k}) {ROWS_BY_TIME}) AS {c}_diff_{k}" for c, ks in FEATURE_DIFFERENCES.items() for k in ks],
]) + " FROM current_readings")


def prepare_readings(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Cleaned, encoded, featurized and scaled readings (see the module notes for the order of steps).

    The current readings and the complete rows are written once, as several steps read each of them.
    """
    dense = P.drop_sparse_columns(written(current, "preparation-readings"), SPARSE_THRESHOLD)
    good = dense.where(F.col("fill_flag") == 0).drop("fill_flag") if "fill_flag" in dense.columns else dense
    measured = [c for c in NUMERIC_COLUMNS if c in good.columns and c != "cloud_type"]
    varied = P.drop_low_variance(good, measured, LOW_VARIANCE)
    encoded = X.one_hot(varied, "cloud_type") if "cloud_type" in varied.columns else varied
    featured = add_sensor_features(encoded.drop("ingested_at"))
    located = featured.join(sites.select("site_id", "site_name", "latitude", "longitude", "elevation_m"), "site_id", "left")
    complete = written(located.na.drop("any"), "preparation-features")
    scaled_cols = [c for c in NUMERIC_COLUMNS if c in complete.columns and c != "cloud_type"]
    with_mm = Sc.minmax_scale(complete, scaled_cols, suffix="_mm")
    return Sc.zscore_scale(with_mm, scaled_cols, suffix="_z")


def sensor_preparation(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Raw readings to the prepared table, written as Parquet by site and read back.

    Without ``output_path`` the table goes to a new folder below the shared checkpoint folder.
    """
    prepared = prepare_readings(current_readings(spark, data_dir), read_table(spark, data_dir, "sites"))
    path = output_path or scratch_path(spark, "sensor-preparation")
    # Rows lie by sensor and month, so a site holding a large share of the readings is written by many tasks.
    prepared.write.mode("overwrite").partitionBy("site_id").parquet(path)
    return spark.read.schema(prepared.schema).parquet(path).select(*prepared.columns)
