"""Feature, split and scaling jobs over each sensor's current readings.

Look-back features order each sensor's rows by time and count rows, not elapsed time, so gaps are not
filled. Scaled tables are written as Parquet, in a given folder or below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.calendar import weekday_monday0
from helioframe.functions.stats import nan_to_null
from helioframe.operators import features as X
from helioframe.operators import scaling as Sc
from helioframe.operators import splits as Sp
from helioframe.plans.readings_sql import nn, season_sql, with_current
from helioframe.session import written
from helioframe.sources.readings import current_readings

# Lag columns and lags (in rows) of the lag job.
LAGS = {c: (1, 3, 6, 24) for c in ("ghi", "dni", "dhi", "temperature", "relative_humidity")}
# Trailing rolling windows (rows, current row included).
ROLLING = {c: (3, 6, 24) for c in ("ghi", "temperature", "relative_humidity")}
# Rolling windows over the rows before the current one.
ROLLING_PRIOR = {"ghi": (3, 6, 12)}
# Row differences.
DIFFERENCES = {"ghi": (1, 24), "temperature": (1,), "wind_speed": (1,)}
# Columns scaled by the scaling jobs.
SCALED = ("ghi", "temperature", "relative_humidity", "wind_speed")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """GHI, DNI, DHI, temperature and humidity 1, 3, 6 and 24 rows earlier, per sensor."""
    return X.lag_features(current_readings(spark, data_dir), LAGS)


ROWS_BY_TIME = "OVER (PARTITION BY sensor_id ORDER BY ts"

LAG_FEATURES_SQL = with_current("SELECT sensor_id, ts, " + ", ".join(
    f"lag({c}, {k}) {ROWS_BY_TIME}) AS {c}_lag_{k}" for c, ks in LAGS.items() for k in ks) + " FROM current_readings")


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean and sample std over 3, 6 and 24 rows including the current one."""
    return X.rolling_stats(current_readings(spark, data_dir), ROLLING)


def rolling_sql(c, n, lo, hi, tag):
    frame = f"{ROWS_BY_TIME} ROWS BETWEEN {lo} PRECEDING AND {hi})"
    return (f"CASE WHEN count({nn(c)}) {frame} = {n} THEN avg({nn(c)}) {frame} END AS {c}_{tag}_mean_{n}, "
            f"CASE WHEN count({nn(c)}) {frame} = {n} THEN stddev_samp({nn(c)}) {frame} END AS {c}_{tag}_std_{n}")


ROLLING_STATS_SQL = with_current("SELECT sensor_id, ts, " + ", ".join(
    rolling_sql(c, n, n - 1, "CURRENT ROW", "roll") for c, ns in ROLLING.items() for n in ns) + " FROM current_readings")


def rolling_stats_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of GHI over the 3, 6 and 12 rows before the current one."""
    return X.rolling_stats(current_readings(spark, data_dir), ROLLING_PRIOR, prior=True)


ROLLING_STATS_PRIOR_SQL = with_current("SELECT sensor_id, ts, " + ", ".join(
    rolling_sql(c, n, n, "1 PRECEDING", "prior") for c, ns in ROLLING_PRIOR.items() for n in ns) + " FROM current_readings")


def differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row differences of GHI (1 and 24 rows), temperature and wind speed (1 row)."""
    return X.differences(current_readings(spark, data_dir), DIFFERENCES)


DIFFERENCES_SQL = with_current("SELECT sensor_id, ts, " + ", ".join(
    f"{nn(c)} - lag({nn(c)}, {k}) {ROWS_BY_TIME}) AS {c}_diff_{k}" for c, ks in DIFFERENCES.items() for k in ks) + " FROM current_readings")


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """GHI a week (168 rows) earlier, diffuse fraction DHI/GHI and day of week (Monday 0)."""
    cur = current_readings(spark, data_dir)
    ghi = nan_to_null("ghi")
    frac = F.when(ghi.isNull() | (ghi == 0), None).otherwise(nan_to_null("dhi") / ghi)
    return X.lookback_features(
        cur, ["sensor_id"], "ts",
        lambda w: [F.lag("ghi", 168).over(w).alias("ghi_lag_168"), frac.alias("diffuse_fraction"),
                   weekday_monday0(F.col("ts")).alias("day_of_week")], 168)


EXTENDED_FEATURES_SQL = with_current(f"""
SELECT sensor_id, ts, lag(ghi, 168) {ROWS_BY_TIME}) AS ghi_lag_168,
  CASE WHEN {nn('ghi')} IS NULL OR {nn('ghi')} = 0 THEN NULL ELSE {nn('dhi')} / {nn('ghi')} END AS diffuse_fraction,
  CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week
FROM current_readings
""")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, cyclical and season features of each current reading."""
    cur = current_readings(spark, data_dir)
    return cur.select("sensor_id", "ts", *X.calendar_columns("ts"), *X.season_columns(F.month("ts")))


CALENDAR_FEATURES_SQL = with_current(f"""
SELECT sensor_id, ts, hour(ts) AS hour, day(ts) AS day, month(ts) AS month, dayofyear(ts) AS day_of_year,
  quarter(ts) AS quarter, CAST(isodow(ts) >= 6 AS INTEGER) AS is_weekend,
  sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
  sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
  sin(2 * pi() * dayofyear(ts) / 365) AS doy_sin, cos(2 * pi() * dayofyear(ts) / 365) AS doy_cos,
  {season_sql('month(ts)')} AS season, CAST(month(ts) IN (12, 1, 2) AS INTEGER) AS is_winter,
  CAST(month(ts) IN (3, 4, 5) AS INTEGER) AS is_spring, CAST(month(ts) IN (6, 7, 8) AS INTEGER) AS is_summer,
  CAST(month(ts) IN (9, 10, 11) AS INTEGER) AS is_fall, CAST(month(ts) IN (6, 7, 8, 9) AS INTEGER) AS is_monsoon
FROM current_readings
""")


def clearness_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured over clear-sky GHI, DNI and DHI, clipped to [0, 1.2], [0, 1.2] and [0, 3]."""
    return current_readings(spark, data_dir).select("sensor_id", "ts", *X.clearness_columns())


CLEARNESS_INDEX_SQL = with_current("SELECT sensor_id, ts, " + ", ".join(
    f"(SELECT CASE WHEN r IS NULL THEN NULL WHEN r < 0 THEN 0.0 WHEN r > {cap} THEN {cap} ELSE r END "
    f"FROM (SELECT {nn(c)} / ({nn('clearsky_' + c)} + 1e-6) AS r)) AS {c}_ratio"
    for c, cap in X.RATIO_CAPS.items()) + " FROM current_readings")


def one_hot_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud type as one 0/1 column per observed code."""
    cur = current_readings(spark, data_dir).select("sensor_id", "ts", "cloud_type")
    return X.one_hot(cur, "cloud_type")


def series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's readings with time, temperature and GHI all present, numbered from 0 by time."""
    return X.series_frame(current_readings(spark, data_dir))


_FRAME = f"""
, frame AS (SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY ts) - 1 AS pos, ts,
              {nn('temperature')} AS temperature, {nn('ghi')} AS ghi
            FROM current_readings WHERE {nn('temperature')} IS NOT NULL AND {nn('ghi')} IS NOT NULL)
"""
SERIES_FRAME_SQL = with_current(_FRAME + "SELECT * FROM frame")


def chronological_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Earlier 80% of each sensor's series frame as train, the rest as test."""
    frame = series_frame(spark, data_dir)
    return Sp.chronological_split(frame, test_size=test_size).select("sensor_id", "pos", "ts", "part")


CHRONOLOGICAL_SPLIT_SQL = with_current(_FRAME + """
SELECT sensor_id, pos, ts, CASE WHEN pos < floor(count(*) OVER (PARTITION BY sensor_id) * (1 - 0.2)) THEN 'train' ELSE 'test' END AS part
FROM frame
""")


def random_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of each sensor's series frame with exactly ceil(0.2·n) test rows."""
    frame = series_frame(spark, data_dir)
    return Sp.random_split(frame, test_size=test_size, seed=seed).select("sensor_id", "pos", "part")


def minmax_scale(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Min-max scaled GHI, temperature, humidity and wind speed per sensor, written as ``minmax_readings``."""
    out = Sc.minmax_scale(current_readings(spark, data_dir), SCALED).select(
        "sensor_id", "ts", *[f"{c}_mm" for c in SCALED])
    return written(out, "minmax_readings", folder)


MINMAX_SCALE_SQL = with_current("SELECT sensor_id, ts, " + ", ".join(
    f"CASE WHEN {nn(c)} IS NULL THEN NULL WHEN max({nn(c)}) OVER s = min({nn(c)}) OVER s THEN 0.0 "
    f"ELSE ({nn(c)} - min({nn(c)}) OVER s) / (max({nn(c)}) OVER s - min({nn(c)}) OVER s) END AS {c}_mm" for c in SCALED)
    + " FROM current_readings WINDOW s AS (PARTITION BY sensor_id)")


def zscore_scale(spark: SparkSession, data_dir: str, ddof: int = 0, folder: str | None = None) -> DataFrame:
    """Z-scored GHI, temperature, humidity and wind speed per sensor (population std by default), written as
    ``zscore_readings``."""
    out = Sc.zscore_scale(current_readings(spark, data_dir), SCALED, ddof=ddof).select(
        "sensor_id", "ts", *[f"{c}_z" for c in SCALED])
    return written(out, "zscore_readings", folder)


ZSCORE_SCALE_SQL = with_current("SELECT sensor_id, ts, " + ", ".join(
    f"CASE WHEN {nn(c)} IS NULL OR stddev_pop({nn(c)}) OVER s = 0 THEN NULL "
    f"ELSE ({nn(c)} - avg({nn(c)}) OVER s) / stddev_pop({nn(c)}) OVER s END AS {c}_z" for c in SCALED)
    + " FROM current_readings WINDOW s AS (PARTITION BY sensor_id)")


def scale_train_test(spark: SparkSession, data_dir: str, method: str = "minmax") -> DataFrame:
    """GHI and temperature scaled with statistics learned on each sensor's train rows only."""
    frame = Sp.chronological_split(series_frame(spark, data_dir))
    out = Sc.scale_train_test(frame, ["ghi", "temperature"], method=method)
    return out.select("sensor_id", "pos", "part", "ghi_scaled", "temperature_scaled")


SCALE_TRAIN_TEST_SQL = with_current(_FRAME + """
, split AS (SELECT *, CASE WHEN pos < floor(count(*) OVER (PARTITION BY sensor_id) * (1 - 0.2)) THEN 'train' ELSE 'test' END AS part FROM frame)
, st AS (SELECT sensor_id, min(ghi) AS g0, max(ghi) AS g1, min(temperature) AS t0, max(temperature) AS t1 FROM split WHERE part = 'train' GROUP BY sensor_id)
SELECT sensor_id, pos, part,
  CASE WHEN g1 = g0 OR g1 IS NULL THEN 0.0 ELSE (ghi - g0) / (g1 - g0) END AS ghi_scaled,
  CASE WHEN t1 = t0 OR t1 IS NULL THEN 0.0 ELSE (temperature - t0) / (t1 - t0) END AS temperature_scaled
FROM split LEFT JOIN st USING (sensor_id)
""")


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of raw, min-max and z-score versions of GHI, temperature, humidity and wind speed per sensor.

    All three versions are summarised by one aggregation over one scaled frame.
    """
    cur = current_readings(spark, data_dir)
    scaled = Sc.zscore_scale(Sc.minmax_scale(cur, SCALED), SCALED, ddof=0)
    versions = {"raw": "", "minmax": "_mm", "zscore": "_z"}
    wide = scaled.select("sensor_id", *[F.col(f"{c}{sfx}").alias(f"{m}:{c}") for m, sfx in versions.items() for c in SCALED])
    report = Sc.moments_report(wide, [f"{m}:{c}" for m in versions for c in SCALED], ["sensor_id"], "")
    parts = F.split(F.col("column_name"), ":")
    return report.select("sensor_id", parts[1].alias("column_name"), parts[0].alias("method"), "mean", "std", "min", "max",
                         "range", "skewness", "kurtosis")
