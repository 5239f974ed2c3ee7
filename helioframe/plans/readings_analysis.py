"""Correlation and distribution jobs over the current readings, per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helioframe.operators import correlation as C
from helioframe.operators import distributions as D
from helioframe.plans.readings_sql import nn, season_sql, with_current
from helioframe.sources.readings import NUMERIC_COLUMNS, current_readings


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r and pair count of every ordered pair of numeric reading columns, per sensor."""
    return C.corr_matrix(current_readings(spark, data_dir), NUMERIC_COLUMNS)


# Long (sensor, column, value) cells without nulls, NaN turned to null first.
_CELLS = f"""
, u AS (SELECT sensor_id, ts, column_name, v FROM (
    UNPIVOT (SELECT sensor_id, ts, {', '.join(f"CAST({nn(c)} AS DOUBLE) AS {c}" for c in NUMERIC_COLUMNS)} FROM current_readings)
    ON {', '.join(NUMERIC_COLUMNS)} INTO NAME column_name VALUE v))
, cols AS (SELECT c, i FROM (SELECT unnest([{', '.join(repr(c) for c in NUMERIC_COLUMNS)}]) AS c, unnest(range({len(NUMERIC_COLUMNS)})) AS i))
, allpairs AS (SELECT s.sensor_id, a.c AS col_a, b.c AS col_b, a.i AS ia, b.i AS ib
    FROM (SELECT DISTINCT sensor_id FROM current_readings) s CROSS JOIN cols a CROSS JOIN cols b WHERE a.c <> b.c)
, pr AS (SELECT a.sensor_id, a.column_name AS col_a, b.column_name AS col_b,
           count(*) AS n, corr(a.v, b.v) AS r0, min(a.v) = max(a.v) OR min(b.v) = max(b.v) AS const
         FROM u a JOIN u b ON a.sensor_id = b.sensor_id AND a.ts = b.ts AND a.column_name <> b.column_name GROUP BY ALL)
, m AS (SELECT p.sensor_id, p.col_a, p.col_b, p.ia, p.ib,
           CASE WHEN coalesce(pr.n, 0) >= 2 AND NOT pr.const THEN greatest(-1, least(1, pr.r0)) END AS r,
           coalesce(pr.n, 0) AS n
         FROM allpairs p LEFT JOIN pr USING (sensor_id, col_a, col_b))
"""

CORR_MATRIX_SQL = with_current(_CELLS + "SELECT sensor_id, col_a, col_b, r, n FROM m")


def corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.corr_pairs(current_readings(spark, data_dir), NUMERIC_COLUMNS)


CORR_PAIRS_SQL = with_current(_CELLS + """
SELECT * FROM (SELECT sensor_id, col_a, col_b, r,
  CASE WHEN abs(r) > 0.95 THEN 'redundant' WHEN r > 0.8 THEN 'strong_positive' WHEN r < -0.7 THEN 'strong_negative' END AS kind
  FROM m WHERE ia < ib) WHERE kind IS NOT NULL
""")


def corr_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.corr_with_target(current_readings(spark, data_dir), NUMERIC_COLUMNS, "ghi")


CORR_WITH_TARGET_SQL = with_current(_CELLS + """
SELECT sensor_id, col_a AS column_name, r, coalesce(abs(r) > 0.7 AND abs(r) < 1, false) AS strong FROM m WHERE col_b = 'ghi'
""")


def corr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = C.pair_correlations(current_readings(spark, data_dir), NUMERIC_COLUMNS)
    return C.corr_summary(pairs)


CORR_SUMMARY_SQL = with_current(_CELLS + """
, a AS (SELECT sensor_id, abs(r) AS x FROM m WHERE ia < ib AND r IS NOT NULL)
SELECT sensor_id, count(*) AS pairs, avg(x) AS mean_abs, quantile_cont(x, 0.5) AS median_abs, max(x) AS max_abs, min(x) AS min_abs,
  count(*) FILTER (WHERE x <= 0.4) AS n_weak, count(*) FILTER (WHERE x > 0.4 AND x <= 0.6) AS n_moderate,
  count(*) FILTER (WHERE x > 0.6 AND x <= 0.8) AS n_strong, count(*) FILTER (WHERE x > 0.8) AS n_very_strong,
  100.0 * count(*) FILTER (WHERE x <= 0.4) / count(*) AS pct_weak,
  100.0 * count(*) FILTER (WHERE x > 0.4 AND x <= 0.6) / count(*) AS pct_moderate,
  100.0 * count(*) FILTER (WHERE x > 0.6 AND x <= 0.8) / count(*) AS pct_strong,
  100.0 * count(*) FILTER (WHERE x > 0.8) / count(*) AS pct_very_strong
FROM a GROUP BY sensor_id
""")


def top_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_correlates(C.corr_matrix(current_readings(spark, data_dir), NUMERIC_COLUMNS))


TOP_CORRELATES_SQL = with_current(_CELLS + """
SELECT * FROM (SELECT sensor_id, col_a AS column_name,
   CAST(row_number() OVER (PARTITION BY sensor_id, col_a ORDER BY abs(r) DESC, col_b) AS INTEGER) AS rank, col_b AS partner, r
 FROM m WHERE r IS NOT NULL) WHERE rank <= 5
""")


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.pearson_test(current_readings(spark, data_dir))


def spearman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.spearman_test(current_readings(spark, data_dir))


def corr_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.corr_by_season(current_readings(spark, data_dir))


_TG = f"""
, tg AS (SELECT sensor_id, {season_sql('month(ts)')} AS season, {nn('temperature')} AS x, {nn('ghi')} AS y
         FROM current_readings)
"""
_CORR_LABEL = """CASE WHEN r IS NULL THEN NULL WHEN r > 0.7 THEN 'very strong positive' WHEN r > 0.4 THEN 'strong positive'
  WHEN r > 0.2 THEN 'moderate positive' WHEN r < -0.7 THEN 'very strong negative' WHEN r < -0.4 THEN 'strong negative'
  WHEN r < -0.2 THEN 'moderate negative' ELSE 'weak' END"""
_PAIR_R = """CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
   AND min(x) FILTER (WHERE y IS NOT NULL) <> max(x) FILTER (WHERE y IS NOT NULL)
   AND min(y) FILTER (WHERE x IS NOT NULL) <> max(y) FILTER (WHERE x IS NOT NULL)
  THEN greatest(-1, least(1, corr(x, y))) END"""

CORR_BY_SEASON_SQL = with_current(_TG + f"""
, g AS (SELECT sensor_id, season, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n, {_PAIR_R} AS r FROM tg GROUP BY ALL
        UNION ALL
        SELECT sensor_id, 'All', count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL), {_PAIR_R} FROM tg GROUP BY sensor_id)
SELECT sensor_id, season, n, r, {_CORR_LABEL} AS label FROM g
""")


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.linear_fit(current_readings(spark, data_dir))


LINEAR_FIT_SQL = with_current(_TG + """
SELECT sensor_id, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
  CASE WHEN min(x) FILTER (WHERE y IS NOT NULL) <> max(x) FILTER (WHERE y IS NOT NULL) THEN regr_slope(y, x) END AS slope,
  CASE WHEN min(x) FILTER (WHERE y IS NOT NULL) <> max(x) FILTER (WHERE y IS NOT NULL) THEN regr_intercept(y, x) END AS intercept
FROM tg GROUP BY sensor_id
""")


def histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of daytime (positive) GHI per sensor."""
    return D.histogram(current_readings(spark, data_dir), "ghi", ["sensor_id"], bins=bins)


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of daytime GHI per sensor on a 1,000-point grid."""
    return D.kde(current_readings(spark, data_dir), "ghi", ["sensor_id"])


def hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature–GHI pairs counted in hexagonal cells per sensor."""
    return D.hexbin(current_readings(spark, data_dir), "temperature", "ghi", ["sensor_id"])


HEXBIN_SQL = with_current(f"""
, v AS (SELECT sensor_id, {nn('temperature')} AS x, {nn('ghi')} AS y FROM current_readings
        WHERE {nn('temperature')} IS NOT NULL AND {nn('ghi')} IS NOT NULL)
, r AS (SELECT sensor_id, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM v GROUP BY sensor_id)
, s AS (SELECT sensor_id, x0, x1, y0, y1,
          coalesce((x - x0) * 20 / nullif(x1 - x0, 0), 0) AS sx, coalesce((y - y0) * 11 / nullif(y1 - y0, 0), 0) AS sy
        FROM v JOIN r USING (sensor_id))
, c AS (SELECT *, round_even(sx, 0) AS ax, round_even(sy, 0) AS ay, floor(sx) + 0.5 AS fx, floor(sy) + 0.5 AS fy FROM s)
, p AS (SELECT sensor_id, x0, x1, y0, y1,
          CASE WHEN (sx - ax) ^ 2 + 3 * (sy - ay) ^ 2 <= (sx - fx) ^ 2 + 3 * (sy - fy) ^ 2 THEN ax ELSE fx END AS cxs,
          CASE WHEN (sx - ax) ^ 2 + 3 * (sy - ay) ^ 2 <= (sx - fx) ^ 2 + 3 * (sy - fy) ^ 2 THEN ay ELSE fy END AS cys
        FROM c)
SELECT sensor_id, x0 + cxs / 20 * (x1 - x0) AS cx, y0 + cys / 11 * (y1 - y0) AS cy, count(*) AS count FROM p GROUP BY ALL
""")


def ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.ecdf(current_readings(spark, data_dir))


ECDF_SQL = with_current(f"""
SELECT sensor_id, row_number() OVER w AS rank, v AS value, row_number() OVER w / count(*) OVER (PARTITION BY sensor_id) AS height
FROM (SELECT sensor_id, ts, {nn('ghi')} AS v FROM current_readings WHERE {nn('ghi')} IS NOT NULL)
WINDOW w AS (PARTITION BY sensor_id ORDER BY v, ts)
""")


def qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.qq_normal(current_readings(spark, data_dir))


def shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.shape_stats(current_readings(spark, data_dir))


SHAPE_STATS_SQL = with_current(f"""
, v AS (SELECT sensor_id, {nn('ghi')} AS x FROM current_readings)
, m AS (SELECT sensor_id, count(x) AS n, avg(x) AS mu FROM v GROUP BY sensor_id)
, k AS (SELECT sensor_id, any_value(n) AS n, avg((x - mu) ^ 2) AS m2, avg((x - mu) ^ 3) AS m3, avg((x - mu) ^ 4) AS m4
        FROM v JOIN m USING (sensor_id) WHERE x IS NOT NULL GROUP BY sensor_id)
, g AS (SELECT sensor_id, n, CASE WHEN m2 > 0 THEN m3 / m2 ^ 1.5 END AS g1, CASE WHEN m2 > 0 THEN m4 / m2 ^ 2 - 3 END AS g2 FROM k)
SELECT sensor_id, n, g1 AS skew_biased, g2 AS kurt_biased,
  CASE WHEN n > 2 THEN g1 * sqrt(n * (n - 1)) / (n - 2) END AS skew_corrected,
  CASE WHEN n > 3 THEN ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurt_corrected,
  CASE WHEN g1 IS NULL THEN NULL WHEN abs(g1) < 0.5 THEN 'symmetric' WHEN g1 > 0 THEN 'right-skewed' ELSE 'left-skewed' END AS label
FROM g
""")
