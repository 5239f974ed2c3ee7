"""Jobs over the daily irradiance series assembled from the per-season files: baselines, forecast
evaluation, autocorrelation, stationarity and seasonality.

A daily series is every loaded day of one series code with a GHI value, all seasons together, ordered by
day; positions count rows. The first floor(0.8·n) rows are the train part, the rest the test part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.calendar import season_rank
from helioframe.operators import diagnostics as D
from helioframe.operators import evaluation as E
from helioframe.operators.ordered import with_positions
from helioframe.sources.season_files import load_season_files

KEYS = ["series"]
TEST_SIZE = 0.2
SEASON_LENGTH = 7
NAIVE_MODELS = ("last_value", "last_season")
# File seasons in tie-breaking order.
FILE_SEASONS = ("winter", "spring", "summer", "autumn")


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(series, pos, day, ghi, season, n, n_train) for every day with a GHI value."""
    days = load_season_files(spark, data_dir).where(F.col("ghi").isNotNull() & ~F.isnan("ghi"))
    framed = with_positions(days, KEYS, ["day"], F.date_trunc("year", "day"))
    n = framed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    return framed.join(n, KEYS).withColumn("n_train", F.floor(F.col("n") * (1.0 - TEST_SIZE)).cast("bigint")) \
        .select(*KEYS, "pos", "day", "ghi", "season", "n", "n_train")


def naive_forecast_rows(series: DataFrame, season_length: int = SEASON_LENGTH) -> DataFrame:
    """Last-value and last-season predictions for each test row, by equi-joins on source positions."""
    test = series.where(F.col("pos") >= F.col("n_train")).withColumn("step", (F.col("pos") - F.col("n_train") + 1).cast("int"))
    train = series.where(F.col("pos") < F.col("n_train")).select(*KEYS, F.col("pos").alias("_src"), F.col("ghi").alias("predicted"))
    last_value = test.withColumn("model", F.lit("last_value")).withColumn(
        "_src", F.when(F.col("n_train") >= 1, F.col("n_train") - 1))
    last_season = test.withColumn("model", F.lit("last_season")).withColumn(
        "_src", F.when(F.col("n_train") >= season_length,
                       F.col("n_train") - season_length + F.pmod(F.col("step") - 1, F.lit(season_length))))
    rows = last_value.unionByName(last_season)
    out = rows.join(train, [*KEYS, "_src"], "left")
    return out.select(*KEYS, "model", "pos", "day", "step", F.col("ghi").alias("actual"), "predicted")


def naive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-value and last-season (7-day) baseline forecasts of each daily series' test part."""
    return naive_forecast_rows(daily_series(spark, data_dir))


_DAILY_SQL = r"""
WITH raw AS (SELECT DISTINCT * FROM daily_ghi),
lab AS (SELECT regexp_extract(file_name, '^[^_]*_([^_]*)_', 1) AS series, regexp_extract(file_name, '_([A-Za-z]+)\.csv$', 1) AS season,
          coalesce(CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date), '%Y-%m-%d') END,
                   CASE WHEN regexp_full_match(trim(date), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(date), '%d/%m/%Y') END)::DATE AS day,
          ghi FROM raw),
ok AS (SELECT * FROM lab WHERE day IS NOT NULL AND (
          (season = 'winter' AND month(day) IN (12, 1, 2)) OR (season = 'spring' AND month(day) IN (3, 4, 5)) OR
          (season = 'summer' AND month(day) IN (6, 7, 8)) OR (season = 'autumn' AND month(day) IN (9, 10, 11)))),
conf AS (SELECT series, day FROM ok GROUP BY ALL HAVING count(DISTINCT coalesce(CAST(ghi AS VARCHAR), 'null')) > 1),
loaded AS (SELECT DISTINCT ON (series, day) series, day, ghi, season FROM ok ANTI JOIN conf USING (series, day)),
s0 AS (SELECT series, day, ghi, season, row_number() OVER (PARTITION BY series ORDER BY day) - 1 AS pos
       FROM loaded WHERE ghi IS NOT NULL AND NOT isnan(ghi)),
s AS (SELECT *, count(*) OVER (PARTITION BY series) AS n, CAST(floor(count(*) OVER (PARTITION BY series) * (1 - 0.2)) AS BIGINT) AS n_train FROM s0),
test AS (SELECT *, CAST(pos - n_train + 1 AS INTEGER) AS step FROM s WHERE pos >= n_train),
fc AS (
  SELECT t.series, 'last_value' AS model, t.pos, t.day, t.step, t.ghi AS actual, tr.ghi AS predicted
  FROM test t LEFT JOIN s tr ON tr.series = t.series AND tr.pos = t.n_train - 1
  UNION ALL
  SELECT t.series, 'last_season', t.pos, t.day, t.step, t.ghi, tr.ghi
  FROM test t LEFT JOIN s tr ON tr.series = t.series AND t.n_train >= 7 AND tr.pos = t.n_train - 7 + (t.step - 1) % 7)
"""

NAIVE_FORECASTS_SQL = _DAILY_SQL + "SELECT * FROM fc"


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.error_metrics(naive_forecasts(spark, data_dir), KEYS)


_METRICS_SQL = """
, m AS (SELECT series, model, count(*) AS n, avg(abs(actual - predicted)) AS mae, avg((actual - predicted) ^ 2) AS mse,
          sqrt(avg((actual - predicted) ^ 2)) AS rmse,
          CASE WHEN var_pop(actual) * count(*) > 0 THEN 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2,
          CASE WHEN count(*) >= 2 AND min(actual) <> max(actual) AND min(predicted) <> max(predicted) THEN corr(actual, predicted) END AS corr
        FROM fc WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY series, model)
"""
ERROR_METRICS_SQL = _DAILY_SQL + _METRICS_SQL + "SELECT * FROM m"


def mape(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.mape(naive_forecasts(spark, data_dir), KEYS)


MAPE_SQL = _DAILY_SQL + """
SELECT series, model, count(*) FILTER (WHERE actual <> 0) AS n, count(*) FILTER (WHERE actual = 0) AS zero_actuals,
  CASE WHEN count(*) FILTER (WHERE actual <> 0) > 0 THEN 100 * avg(abs((actual - predicted) / actual)) FILTER (WHERE actual <> 0) END AS mape
FROM fc WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY series, model
"""


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.residuals(naive_forecasts(spark, data_dir), KEYS)


RESIDUALS_SQL = _DAILY_SQL + """
SELECT series, model, pos, actual - predicted AS residual,
  CASE WHEN actual <> 0 THEN 100 * (actual - predicted) / actual END AS pct_residual,
  avg(actual - predicted) OVER (PARTITION BY series, model) AS mean_residual
FROM fc
"""


def within_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.within_tolerance(naive_forecasts(spark, data_dir), KEYS)


WITHIN_TOLERANCE_SQL = _DAILY_SQL + """
SELECT series, model, count(*) AS rows,
  count(*) FILTER (WHERE coalesce(actual <> 0 AND abs(actual - predicted) / abs(actual) <= 0.10, false)) AS hits,
  100.0 * count(*) FILTER (WHERE coalesce(actual <> 0 AND abs(actual - predicted) / abs(actual) <= 0.10, false)) / count(*) AS pct_within
FROM fc GROUP BY series, model
"""


def naive_train_rmse(series: DataFrame, season_length: int = SEASON_LENGTH) -> DataFrame:
    """RMSE of each naive rule applied one step ahead over the train rows where it is defined."""
    train = series.where(F.col("pos") < F.col("n_train")).select(*KEYS, "pos", "ghi")
    prev = train.select(*KEYS, (F.col("pos") + 1).alias("pos"), F.col("ghi").alias("_p1"))
    season = train.select(*KEYS, (F.col("pos") + season_length).alias("pos"), F.col("ghi").alias("_ps"))
    j = train.join(prev, [*KEYS, "pos"], "left").join(season, [*KEYS, "pos"], "left")
    g = j.groupBy(*KEYS).agg(F.sqrt(F.avg(F.pow(F.col("ghi") - F.col("_p1"), 2))).alias("last_value"),
                             F.sqrt(F.avg(F.pow(F.col("ghi") - F.col("_ps"), 2))).alias("last_season"))
    return g.select(*KEYS, F.expr("stack(2, 'last_value', last_value, 'last_season', last_season) AS (model, train_rmse)"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors and in-sample fit statistics per series and baseline model (naive models have no likelihood)."""
    series = daily_series(spark, data_dir)
    fc = naive_forecast_rows(series)
    m = E.error_metrics(fc, KEYS).join(E.mape(fc, KEYS).select(*KEYS, "model", "mape"), [*KEYS, "model"], "full")
    tr = naive_train_rmse(series)
    out = tr.join(m, [*KEYS, "model"], "full")
    return out.select(*KEYS, "model", "train_rmse", "rmse", "mae", "corr", "mape",
                      F.lit(None).cast("double").alias("aic"), F.lit(None).cast("double").alias("bic"))


COMPARE_MODELS_SQL = _DAILY_SQL + _METRICS_SQL + """
, mp AS (SELECT series, model, CASE WHEN count(*) FILTER (WHERE actual <> 0) > 0 THEN 100 * avg(abs((actual - predicted) / actual)) FILTER (WHERE actual <> 0) END AS mape
         FROM fc WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY series, model)
, tr AS (SELECT * FROM s WHERE pos < n_train)
, trm AS (SELECT a.series, sqrt(avg((a.ghi - b.ghi) ^ 2)) AS lv, sqrt(avg((a.ghi - c.ghi) ^ 2)) AS ls
          FROM tr a LEFT JOIN tr b ON b.series = a.series AND b.pos = a.pos - 1 LEFT JOIN tr c ON c.series = a.series AND c.pos = a.pos - 7
          GROUP BY a.series)
, trl AS (SELECT series, 'last_value' AS model, lv AS train_rmse FROM trm UNION ALL SELECT series, 'last_season', ls FROM trm)
SELECT series, model, trl.train_rmse, m.rmse, m.mae, m.corr, mp.mape, CAST(NULL AS DOUBLE) AS aic, CAST(NULL AS DOUBLE) AS bic
FROM trl FULL JOIN m USING (series, model) FULL JOIN mp USING (series, model)
"""


def metrics_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE, MAE and R² of each baseline model side by side, one row per series."""
    return E.metrics_pivot(error_metrics(spark, data_dir), KEYS, NAIVE_MODELS)


METRICS_PIVOT_SQL = _DAILY_SQL + _METRICS_SQL + """
SELECT series,
  max(rmse) FILTER (WHERE model = 'last_value') AS last_value_rmse, max(mae) FILTER (WHERE model = 'last_value') AS last_value_mae,
  max(r2) FILTER (WHERE model = 'last_value') AS last_value_r2, max(rmse) FILTER (WHERE model = 'last_season') AS last_season_rmse,
  max(mae) FILTER (WHERE model = 'last_season') AS last_season_mae, max(r2) FILTER (WHERE model = 'last_season') AS last_season_r2
FROM m GROUP BY series
"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning baseline per series by RMSE, MAE and correlation."""
    return E.best_model(error_metrics(spark, data_dir), KEYS, NAIVE_MODELS)


BEST_MODEL_SQL = _DAILY_SQL + _METRICS_SQL + """
, o AS (SELECT *, CASE model WHEN 'last_value' THEN 1 ELSE 2 END AS o FROM m)
SELECT series, arg_min(model, (rmse, o)) FILTER (WHERE rmse IS NOT NULL) AS best_rmse,
  arg_min(model, (mae, o)) FILTER (WHERE mae IS NOT NULL) AS best_mae,
  arg_min(model, (-corr, o)) FILTER (WHERE corr IS NOT NULL) AS best_corr
FROM o GROUP BY series
"""


def seasonality_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean and the population variance and range of season means, with peak and low seasons."""
    days = load_season_files(spark, data_dir).where(F.col("ghi").isNotNull() & ~F.isnan("ghi"))
    overall = days.groupBy(*KEYS).agg(F.avg("ghi").alias("overall_mean"))
    order = F.array_position(F.array(*[F.lit(s) for s in FILE_SEASONS]), F.col("season"))
    means = days.groupBy(*KEYS, "season").agg(F.avg("ghi").alias("_m")).withColumn("_o", order)
    g = means.groupBy(*KEYS).agg(
        F.var_pop("_m").alias("var_of_means"), (F.max("_m") - F.min("_m")).alias("range_of_means"),
        F.min_by("season", F.struct(-F.col("_m"), F.col("_o"))).alias("peak_season"),
        F.min_by("season", F.struct(F.col("_m"), F.col("_o"))).alias("low_season"))
    return overall.join(g, KEYS).select(*KEYS, "overall_mean", "var_of_means", "range_of_means", "peak_season", "low_season")


SEASONALITY_STRENGTH_SQL = _DAILY_SQL + """
, sm AS (SELECT series, season, avg(ghi) AS m, CASE season WHEN 'winter' THEN 1 WHEN 'spring' THEN 2 WHEN 'summer' THEN 3 ELSE 4 END AS o
         FROM s0 GROUP BY ALL)
, ov AS (SELECT series, avg(ghi) AS overall_mean FROM s0 GROUP BY series)
SELECT series, overall_mean, var_pop(m) AS var_of_means, max(m) - min(m) AS range_of_means,
  arg_min(season, (-m, o)) AS peak_season, arg_min(season, (m, o)) AS low_season
FROM sm JOIN ov USING (series) GROUP BY series, overall_mean
"""


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of each daily series at lags 0–30 with a 95% Bartlett band."""
    return D.acf(daily_series(spark, data_dir).select(*KEYS, "pos", "ghi"), KEYS, "ghi")


ACF_SQL = _DAILY_SQL + """
, st AS (SELECT series, count(*) AS n, avg(ghi) AS mu FROM s0 GROUP BY series HAVING count(*) >= 31)
, c AS (SELECT s0.series, s0.pos, s0.ghi - st.mu AS d, st.n FROM s0 JOIN st USING (series))
, lags AS (SELECT unnest(range(31)) AS lag)
, num AS (SELECT a.series, lags.lag, sum(a.d * b.d) AS s FROM c a CROSS JOIN lags JOIN c b ON b.series = a.series AND b.pos = a.pos - lags.lag GROUP BY ALL)
, den AS (SELECT series, sum(d * d) AS s0, any_value(n) AS n FROM c GROUP BY series)
, r AS (SELECT num.series, CAST(num.lag AS INTEGER) AS lag, num.s / den.s0 AS acf, den.n FROM num JOIN den USING (series))
SELECT series, lag, acf,
  CASE WHEN lag >= 1 THEN 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf ELSE 0 END) OVER (PARTITION BY series ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM r
"""


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation of each daily series at lags 0–30 (series of at least 62 days)."""
    series = daily_series(spark, data_dir)
    a = D.acf(series.select(*KEYS, "pos", "ghi"), KEYS, "ghi")
    counts = series.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    return D.pacf(a, KEYS, counts)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey–Fuller test of each daily series."""
    return D.adf_test(daily_series(spark, data_dir), KEYS, "ghi")
