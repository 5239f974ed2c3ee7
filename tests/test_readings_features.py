"""Feature, split and scaling jobs against DuckDB window statements, known answers and laws."""

import math

import pytest
from pyspark.sql import functions as F

from helioframe.operators import features as X
from helioframe.operators.ordered import with_positions
from helioframe.plans import readings_features as R
from tests.oracle import check_against_sql

CASES = [
    ("lag_features", ["sensor_id", "ts"]),
    ("rolling_stats", ["sensor_id", "ts"]),
    ("rolling_stats_prior", ["sensor_id", "ts"]),
    ("differences", ["sensor_id", "ts"]),
    ("extended_features", ["sensor_id", "ts"]),
    ("calendar_features", ["sensor_id", "ts"]),
    ("clearness_index", ["sensor_id", "ts"]),
    ("series_frame", ["sensor_id", "pos"]),
    ("chronological_split", ["sensor_id", "pos"]),
    ("minmax_scale", ["sensor_id", "ts"]),
    ("zscore_scale", ["sensor_id", "ts"]),
    ("scale_train_test", ["sensor_id", "pos"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_matches_sql(spark, sf001, name, key):
    job = getattr(R, name)
    sql = getattr(R, name.upper() + "_SQL")
    check_against_sql(job(spark, sf001), sf001, sql, key, rel=1e-6, abs_=1e-6)


def _series(spark, values, key=1, step_hours=1):
    rows = [(key, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sensor_id long, pos long, ghi double").withColumn(
        "ts", F.timestamp_seconds(F.col("pos") * 3600 * step_hours).cast("timestamp_ntz"))


def test_rolling_known_answer(spark):
    df = _series(spark, [1, 2, 3, 4, 10])
    cur = X.rolling_stats(df, {"ghi": (3,)}).orderBy("ts").collect()
    assert [r.ghi_roll_mean_3 for r in cur][:2] == [None, None]
    assert [round(r.ghi_roll_mean_3, 6) for r in cur[2:]] == [2.0, 3.0, 5.666667]
    prior = X.rolling_stats(df, {"ghi": (3,)}, prior=True).orderBy("ts").collect()
    assert [r.ghi_prior_mean_3 for r in prior] == [None, None, None, 2.0, 3.0]


def test_blocked_lags_cross_sparse_blocks(spark):
    # Readings every 9 days: each month block holds three or four rows, so a lag of 10 draws on several
    # earlier blocks; the result must equal a plain lag over the whole series.
    import pandas as pd
    vals = [float(i * i % 17) for i in range(80)]
    df = _series(spark, vals, step_hours=24 * 9)
    got = X.lag_features(df, {"ghi": (1, 10)}).orderBy("ts").toPandas()
    exp = pd.Series(vals)
    assert got.ghi_lag_1.tolist()[1:] == exp.shift(1).tolist()[1:]
    assert got.ghi_lag_10.isna().sum() == 10
    assert got.ghi_lag_10.tolist()[10:] == exp.shift(10).tolist()[10:]


def test_positions_are_dense(spark):
    df = _series(spark, list(range(200)), step_hours=13)
    out = with_positions(df.drop("pos"), ["sensor_id"], ["ts"], F.date_trunc("month", "ts")).orderBy("ts").toPandas()
    assert out.pos.tolist() == list(range(200))


def test_random_split_exact_and_stable(spark, sf001):
    a = R.random_split(spark, sf001).toPandas()
    b = R.random_split(spark.newSession(), sf001).toPandas()
    n = a.groupby("sensor_id").size()
    t = a[a.part == "test"].groupby("sensor_id").size()
    assert (t == (n * 0.2).apply(math.ceil)).all()
    assert a.sort_values(["sensor_id", "pos"]).part.tolist() == b.sort_values(["sensor_id", "pos"]).part.tolist()


def test_one_hot_law(spark, sf001):
    df = R.one_hot_cloud(spark, sf001).toPandas()
    flags = [c for c in df.columns if c.startswith("cloud_type_")]
    assert flags == [f"cloud_type_{i}" for i in range(11)]
    assert set(df[flags].sum(axis=1)) <= {0, 1}


def test_scaling_report_laws(spark, sf001):
    df = R.scaling_report(spark, sf001).toPandas()
    mm = df[df.method == "minmax"].dropna(subset=["min"])
    assert (mm["min"].abs() < 1e-12).all() and ((mm["max"] - 1).abs() < 1e-12).all()
    piv = df.pivot_table(index=["sensor_id", "column_name"], columns="method", values="skewness")
    assert ((piv["raw"] - piv["zscore"]).abs() < 1e-6).all()
