"""Correlation and distribution jobs against DuckDB statements, known answers and invariants."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.operators import correlation as C
from helioframe.operators import distributions as D
from helioframe.plans import readings_analysis as R
from tests.oracle import check_against_sql

CASES = [
    ("corr_matrix", ["sensor_id", "col_a", "col_b"]),
    ("corr_pairs", ["sensor_id", "col_a", "col_b"]),
    ("corr_with_target", ["sensor_id", "column_name"]),
    ("corr_summary", ["sensor_id"]),
    ("top_correlates", ["sensor_id", "column_name", "rank"]),
    ("corr_by_season", ["sensor_id", "season"]),
    ("linear_fit", ["sensor_id"]),
    ("hexbin", ["sensor_id", "cx", "cy"]),
    ("ecdf", ["sensor_id", "rank"]),
    ("shape_stats", ["sensor_id"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_matches_sql(spark, sf001, name, key):
    job = getattr(R, name)
    sql = getattr(R, name.upper() + "_SQL")
    check_against_sql(job(spark, sf001), sf001, sql, key, rel=1e-6, abs_=1e-7)


def _series(spark, values, key=1):
    rows = [(key, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sensor_id long, pos long, ghi double").withColumn(
        "ts", F.timestamp_seconds(F.col("pos") * 3600).cast("timestamp_ntz"))


def test_shape_known_answer(spark):
    r = D.shape_stats(_series(spark, [1, 2, 3, 4, 10])).collect()[0]
    assert math.isclose(r.skew_biased, 1.138420, rel_tol=1e-5)
    assert math.isclose(r.kurt_biased, -0.212, abs_tol=1e-3)
    assert math.isclose(r.skew_corrected, 1.697056, rel_tol=1e-5)
    assert math.isclose(r.kurt_corrected, 3.152, abs_tol=1e-3)


def test_histogram_known_answer(spark):
    out = D.histogram(_series(spark, [1, 2, 3, 4, 10]), bins=3).orderBy("bin").collect()
    assert [(r.lo, r.hi, r["count"]) for r in out] == [(1.0, 4.0, 3), (4.0, 7.0, 1), (7.0, 10.0, 1)]


def test_histogram_matches_numpy(spark, sf001):
    df = R.histogram(spark, sf001).toPandas()
    assert (df.groupby("sensor_id")["bin"].count() == 50).all()
    from helioframe.sources.readings import current_readings
    cur = current_readings(spark, sf001).select("sensor_id", "ghi").toPandas()
    for sid, g in cur[cur.ghi > 0].groupby("sensor_id"):
        counts, edges = np.histogram(g.ghi.to_numpy(), bins=50)
        mine = df[df.sensor_id == sid].sort_values("bin")
        assert mine["count"].tolist() == counts.tolist()
        assert np.allclose(mine.lo.to_numpy(), edges[:-1])


def test_kde_integrates_to_one_and_matches_direct_sum(spark, sf001):
    df = R.kde(spark, sf001).toPandas()
    from helioframe.sources.readings import current_readings
    cur = current_readings(spark, sf001).select("sensor_id", "ghi").toPandas()
    for sid, g in df.groupby("sensor_id"):
        g = g.sort_values("idx")
        assert len(g) == 1000
        assert abs(np.trapezoid(g.density, g.x) - 1) < 0.01
        x = cur[(cur.sensor_id == sid) & (cur.ghi > 0)].ghi.to_numpy()
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = g.x.to_numpy()[::97]
        direct = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        assert np.allclose(g.density.to_numpy()[::97], direct, rtol=1e-9, atol=1e-15)


def test_pearson_and_spearman_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=40)
    y = 0.5 * x + rng.normal(size=40)
    y[5] = y[9]  # ties
    rows = [(1, float(a), float(b)) for a, b in zip(x, y)] + [(2, 1.0, 2.0), (2, 1.0, 3.0), (2, 1.0, 4.0)]
    df = spark.createDataFrame(rows, "sensor_id long, temperature double, ghi double")
    p = {r.sensor_id: r for r in C.pearson_test(df).collect()}
    r = np.corrcoef(x, y)[0, 1]
    assert math.isclose(p[1].r, r, rel_tol=1e-9)
    assert p[2].r is None and p[2].p is None
    # Known two-sided p for this r and n via the t distribution: check by numeric integration of the density.
    t = r * math.sqrt(38 / (1 - r * r))
    grid = np.linspace(abs(t), 60, 400001)
    dens = math.gamma(19.5) / (math.sqrt(38 * math.pi) * math.gamma(19)) * (1 + grid ** 2 / 38) ** -19.5
    assert math.isclose(p[1].p, 2 * np.trapezoid(dens, grid), rel_tol=1e-4)
    s = {r.sensor_id: r for r in C.spearman_test(df).collect()}
    import pandas as pd
    rho = pd.Series(x).rank().corr(pd.Series(y).rank())
    assert math.isclose(s[1].rho, rho, rel_tol=1e-9)


def test_qq_positions_and_quantiles(spark):
    from statistics import NormalDist
    out = D.qq_normal(_series(spark, [5, 1, 4, 2, 3])).orderBy("rank").collect()
    n = 5
    last = 0.5 ** (1 / n)
    pos = [1 - last] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [last]
    for r, p in zip(out, pos):
        assert math.isclose(r.theoretical, NormalDist().inv_cdf(p), abs_tol=1e-8)
    assert [r.value for r in out] == [1, 2, 3, 4, 5]
