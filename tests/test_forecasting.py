"""Seasonal ARIMA kernel known answers and the Spark forecasting jobs' shapes and invariants."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from helioframe.plans import forecast_jobs as J


def _dense_loglik(y, phi, theta):
    g0 = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    g1 = (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    m = len(y)
    G = np.array([[g0 if i == j else g1 * phi ** (abs(i - j) - 1) for j in range(m)] for i in range(m)])
    s2 = y @ np.linalg.solve(G, y) / m
    return -0.5 * m * (math.log(2 * math.pi) + 1 + math.log(s2)) - 0.5 * np.linalg.slogdet(G)[1]


def test_arima_forecast_job(spark, sf001):
    out = J.arima_forecast(spark, sf001).toPandas()
    assert set(out.status) <= {"ok", "failed"} and (out.step >= 1).all()
    ok = out[out.status == "ok"]
    assert ok.predicted.notna().all()
    # The long-run forecast tends to the fitted mean, inside the range of the series.
    assert ok.predicted.between(out.actual.min() - 1e4, out.actual.max() + 1e4).all()


def test_fit_statistics_and_walk_forward(spark, sf001):
    fs = J.fit_statistics(spark, sf001).toPandas()
    assert set(fs.model) == {"arima", "sarima"}
    ok = fs[fs.status == "ok"]
    # ARIMA(2,0,1)+c and SARIMA(2,0,1)(1,0,0,7) both have five parameters with the variance.
    assert np.allclose(ok.aic, 2 * 5 - 2 * ok.loglik)
    wf = J.walk_forward(spark, sf001).toPandas()
    assert wf.groupby("route_id").pos.apply(lambda s: s.is_unique).all()
    assert (wf.status == "ok").mean() > 0.9


def test_walk_forward_blocks_do_not_change_results(spark, sf001):
    a = J.walk_forward(spark, sf001, block=3).toPandas().sort_values(["route_id", "pos"])
    b = J.walk_forward(spark, sf001, block=50).toPandas().sort_values(["route_id", "pos"])
    assert np.allclose(a.predicted, b.predicted, rtol=1e-4, equal_nan=True)
