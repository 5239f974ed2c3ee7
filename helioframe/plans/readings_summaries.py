"""Jobs that summarise the current readings by hour of day, season, tier and band.

Each job takes a session and the folder holding the stored tables, builds the current readings (one row per
sensor and interval) and runs one operator over every sensor or site at once. The ``*_SQL`` constants state
the same results in DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.calendar import astronomical_season
from helioframe.operators import summaries as S
from helioframe.plans.readings_sql import nn, season_sql, with_current
from helioframe.sources.readings import current_readings, invalid_time_rows
from helioframe.sources.tables import read_table


def reading_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading rows whose time parts form no valid calendar time, each reading once (the quarantine)."""
    return invalid_time_rows(read_table(spark, data_dir, "readings"))


READING_TIMESTAMPS_SQL = with_current("""
SELECT DISTINCT reading_id, year, month, day, hour, minute FROM readings
WHERE NOT (hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59) OR try(make_timestamp(year, month, day, hour, minute, 0)) IS NULL
""")


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sensor's GHI varies over the day, from readings of at least 5 W/m²."""
    return S.hourly_profile(current_readings(spark, data_dir), "ghi", ["sensor_id"], "ts", threshold=5.0)


HOURLY_PROFILE_SQL = with_current("""
SELECT sensor_id, hour(ts) AS hour, count(*) AS n, avg(ghi) AS mean, quantile_cont(ghi, 0.5) AS median,
       stddev_samp(ghi) AS std, min(ghi) AS min, max(ghi) AS max,
       CASE WHEN count(*) >= 2 THEN greatest(0, avg(ghi) - 1.96 * stddev_samp(ghi) / sqrt(count(*))) END AS ci_low,
       avg(ghi) + 1.96 * stddev_samp(ghi) / sqrt(count(*)) AS ci_high,
       avg(ghi) - stddev_samp(ghi) AS band_low, avg(ghi) + stddev_samp(ghi) AS band_high
FROM current_readings WHERE ghi >= 5 AND NOT isnan(ghi) GROUP BY ALL
""")


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.peak_hours(current_readings(spark, data_dir))


PEAK_HOURS_SQL = with_current(f"""
, h AS (SELECT sensor_id, hour(ts) AS hour, avg({nn('ghi')}) AS mean FROM current_readings GROUP BY ALL)
SELECT sensor_id, arg_min(hour, (-mean, hour)) AS peak_hour, max(mean) AS peak_mean,
       arg_min(hour, (mean, hour)) AS low_hour, min(mean) AS low_mean
FROM h WHERE mean IS NOT NULL GROUP BY sensor_id
""")


def hourly_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_classes(current_readings(spark, data_dir))


HOURLY_CLASSES_SQL = with_current(f"""
, h AS (SELECT sensor_id, hour(ts) AS hour, avg({nn('ghi')}) AS mean, stddev_samp({nn('ghi')}) AS std
        FROM current_readings GROUP BY ALL)
SELECT sensor_id, hour, mean, std,
  CASE WHEN mean IS NULL THEN NULL WHEN mean = 0 THEN 'night' WHEN mean <= 250 THEN 'low'
       WHEN mean <= 700 THEN 'medium' ELSE 'high' END AS tier,
  CASE WHEN std > 100 THEN 'high' WHEN std > 50 THEN 'moderate' ELSE 'low' END AS variability,
  CASE WHEN hour < 6 OR hour > 18 THEN 'night' WHEN hour BETWEEN 9 AND 15 THEN 'peak' ELSE 'shoulder' END AS day_part
FROM h
""")


def daylight_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daylight_window(current_readings(spark, data_dir), threshold=10.0, inclusive=False)


DAYLIGHT_WINDOW_SQL = with_current(f"""
, h AS (SELECT sensor_id, hour(ts) AS hour, avg({nn('ghi')}) AS mean FROM current_readings GROUP BY ALL)
SELECT sensor_id, min(hour) AS first_hour, max(hour) AS last_hour, CAST(max(hour) - min(hour) AS INTEGER) AS hours
FROM h WHERE mean > 10 GROUP BY sensor_id
""")


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.season_summary(current_readings(spark, data_dir))


_SUMMARY_COLS = """count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std,
  min(v) AS min, max(v) AS max, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
  quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr"""

SEASON_SUMMARY_SQL = with_current(f"""
, v AS (SELECT sensor_id, {season_sql('month(ts)')} AS season, {nn('ghi')} AS v FROM current_readings WHERE {nn('ghi')} IS NOT NULL)
SELECT sensor_id, season, {_SUMMARY_COLS} FROM v GROUP BY sensor_id, season
UNION ALL
SELECT sensor_id, 'All' AS season, {_SUMMARY_COLS} FROM v GROUP BY sensor_id
""")


def rank_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rank_seasons(current_readings(spark, data_dir))


_SEASON_MEANS = f"""
, m AS (SELECT sensor_id, {season_sql('month(ts)')} AS season, avg({nn('ghi')}) AS mean FROM current_readings GROUP BY ALL)
"""
_SEASON_POS = "(CASE season WHEN 'Winter' THEN 0 WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 ELSE 3 END)"

RANK_SEASONS_SQL = with_current(_SEASON_MEANS + f"""
SELECT sensor_id, season, mean,
  CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY mean DESC NULLS LAST, {_SEASON_POS}) AS INTEGER) AS rank
FROM m
""")


def season_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.season_contrast(current_readings(spark, data_dir))


SEASON_CONTRAST_SQL = with_current(_SEASON_MEANS + f"""
, g AS (SELECT sensor_id, arg_min(season, (-mean, {_SEASON_POS})) AS best_season,
          arg_min(season, (mean, {_SEASON_POS})) AS worst_season, max(mean) AS best_mean, min(mean) AS worst_mean,
          avg(mean) AS mean_of_means, max(mean) FILTER (WHERE season = 'Summer') AS s,
          max(mean) FILTER (WHERE season = 'Winter') AS w
        FROM m WHERE mean IS NOT NULL GROUP BY sensor_id)
SELECT sensor_id, best_season, worst_season, best_mean, worst_mean, best_mean - worst_mean AS diff,
  CASE WHEN worst_mean <> 0 THEN 100 * (best_mean - worst_mean) / worst_mean END AS diff_pct, mean_of_means,
  CASE WHEN w <> 0 THEN s / w END AS summer_winter_ratio
FROM g
""")


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.season_coverage(current_readings(spark, data_dir))


SEASON_COVERAGE_SQL = with_current(f"""
, g AS (SELECT sensor_id, {season_sql('month(ts)')} AS season, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows
        FROM current_readings GROUP BY ALL)
SELECT sensor_id, season, first_ts, last_ts,
  CAST(floor(epoch_us(last_ts - first_ts) / 86400000000) AS INTEGER) AS span_days, rows,
  rows / sum(rows) OVER (PARTITION BY sensor_id) AS share
FROM g
""")


def zero_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.zero_split(current_readings(spark, data_dir))


ZERO_SPLIT_SQL = with_current(f"""
, v AS (SELECT sensor_id, {nn('ghi')} AS v FROM current_readings WHERE {nn('ghi')} IS NOT NULL)
SELECT sensor_id, count(*) FILTER (WHERE v = 0) AS zero_rows, 100.0 * count(*) FILTER (WHERE v = 0) / count(*) AS zero_pct,
  count(*) FILTER (WHERE v > 0) AS positive_rows, 100.0 * count(*) FILTER (WHERE v > 0) / count(*) AS positive_pct,
  avg(v) FILTER (WHERE v > 0) AS mean, quantile_cont(v, 0.5) FILTER (WHERE v > 0) AS median,
  stddev_samp(v) FILTER (WHERE v > 0) AS std, min(v) FILTER (WHERE v > 0) AS min, max(v) FILTER (WHERE v > 0) AS max
FROM v GROUP BY sensor_id
""")


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tier_counts(current_readings(spark, data_dir))


TIER_COUNTS_SQL = with_current(f"""
, g AS (SELECT sensor_id, count(*) AS n,
          count(*) FILTER (WHERE {nn('ghi')} > 0 AND {nn('ghi')} <= 250) AS low,
          count(*) FILTER (WHERE {nn('ghi')} > 250 AND {nn('ghi')} <= 700) AS medium,
          count(*) FILTER (WHERE {nn('ghi')} > 700) AS high FROM current_readings GROUP BY sensor_id)
SELECT sensor_id, 'low' AS tier, low AS rows, 100.0 * low / n AS pct FROM g
UNION ALL SELECT sensor_id, 'medium', medium, 100.0 * medium / n FROM g
UNION ALL SELECT sensor_id, 'high', high, 100.0 * high / n FROM g
""")


def peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.peak_share(current_readings(spark, data_dir))


PEAK_SHARE_SQL = with_current(f"""
, v AS (SELECT sensor_id, {season_sql('month(ts)')} AS season, {nn('ghi')} AS v FROM current_readings WHERE {nn('ghi')} IS NOT NULL)
, q AS (SELECT sensor_id, season, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT sensor_id, season, any_value(q3) AS q3, count(*) FILTER (WHERE v > q3) AS peak_rows, count(*) AS n,
  100.0 * count(*) FILTER (WHERE v > q3) / count(*) AS pct
FROM v JOIN q USING (sensor_id, season) GROUP BY sensor_id, season
""")


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.resample_daily(current_readings(spark, data_dir))


RESAMPLE_DAILY_SQL = with_current(f"""
SELECT sensor_id, CAST(ts AS DATE) AS day, avg({nn('ghi')}) AS mean_ghi, count({nn('ghi')}) AS n,
  month(CAST(ts AS DATE)) AS month, {season_sql('month(ts)')} AS season
FROM current_readings GROUP BY sensor_id, CAST(ts AS DATE), month(ts), season
""")


def season_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Astronomical season of every day on which a sensor has a current reading.

    The distinct (sensor, day) pairs are found with a partial aggregation before the shuffle, so the
    exchange carries at most one row per sensor, day and map task.
    """
    days = current_readings(spark, data_dir).select("sensor_id", F.to_date("ts").alias("day")).distinct()
    return days.select("sensor_id", "day", astronomical_season(F.month("day"), F.dayofmonth("day")).alias("season"))


SEASON_BY_DATE_SQL = with_current("""
, d AS (SELECT DISTINCT sensor_id, CAST(ts AS DATE) AS day FROM current_readings)
SELECT sensor_id, day, CASE WHEN month(day) * 100 + day(day) < 321 THEN 'Winter'
  WHEN month(day) * 100 + day(day) < 621 THEN 'Spring' WHEN month(day) * 100 + day(day) < 923 THEN 'Summer'
  WHEN month(day) * 100 + day(day) < 1221 THEN 'Fall' ELSE 'Winter' END AS season
FROM d
""")


def cloud_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cloud_type_counts(current_readings(spark, data_dir), ["site_id"], "cloud_type")


CLOUD_TYPE_COUNTS_SQL = with_current("""
SELECT site_id, cloud_type, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share
FROM current_readings GROUP BY site_id, cloud_type
""")


def binned_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.binned_response(current_readings(spark, data_dir))


BINNED_RESPONSE_SQL = with_current(f"""
, v AS (SELECT sensor_id, {nn('temperature')} AS x, {nn('ghi')} AS y FROM current_readings)
SELECT sensor_id, CASE WHEN x < 0 THEN '<0' WHEN x < 10 THEN '[0,10)' WHEN x < 20 THEN '[10,20)'
                       WHEN x < 30 THEN '[20,30)' ELSE '>=30' END AS band,
  count(*) AS n, avg(y) AS mean_ghi, max(y) AS max_ghi
FROM v WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
""")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = S.with_season(current_readings(spark, data_dir))
    return S.box_stats(cur, "ghi", ["sensor_id", "season"], positive_only=True)


BOX_STATS_SQL = with_current(f"""
, v AS (SELECT sensor_id, {season_sql('month(ts)')} AS season, {nn('ghi')} AS v FROM current_readings WHERE {nn('ghi')} > 0)
, q AS (SELECT sensor_id, season, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
          quantile_cont(v, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT sensor_id, season, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  any_value(q3 - q1) AS iqr,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (sensor_id, season) GROUP BY sensor_id, season
""")


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate GHI percentiles per site and hour of day over current readings of at least 5 W/m²."""
    cur = current_readings(spark, data_dir).where(F.col("ghi") >= 5).withColumn("hour", F.hour("ts"))
    return S.approx_quantiles(cur, "ghi", ["site_id", "hour"])
