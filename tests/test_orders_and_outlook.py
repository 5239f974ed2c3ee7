"""Choosing ARIMA orders from the data, and passenger forecasts beyond the last month with intervals."""

import datetime
import itertools
import math

import numpy as np
from helioframe.plans import forecast_jobs as J


def _moments(w: np.ndarray, ar: float, ma: float, sar: float, variance: float, steps: int):
    """Log-likelihood of ``w``, and mean and covariance of its next values, from the joint normal density."""
    n, deep = len(w), 6000
    psi = np.zeros(deep)
    for t in range(deep):
        psi[t] = (t == 0) + ma * (t == 1) + sum(c * psi[t - k] for k, c in ((1, ar), (12, sar), (13, -ar * sar)) if t >= k)
    auto = variance * np.array([psi[: deep - k] @ psi[k:] for k in range(n + steps)])
    cov = auto[np.abs(np.subtract.outer(np.arange(n + steps), np.arange(n + steps)))]
    gain = np.linalg.solve(cov[:n, :n], cov[:n, n:]).T
    loglik = -0.5 * (n * math.log(2 * math.pi) + np.linalg.slogdet(cov[:n, :n])[1] + w @ np.linalg.solve(cov[:n, :n], w))
    return loglik, gain @ w, cov[n:, n:] - gain @ cov[:n, n:]


def test_outlook_follows_from_its_parameters(spark, sf001):
    months = J.passenger_months(spark, sf001)
    out = J.passenger_outlook(spark, sf001).toPandas().sort_values(["route_id", "step"])
    history = months.where("passengers > 0").toPandas().sort_values("month_start")
    assert set(out.route_id) == set(history.route_id)
    for route, rows in itertools.islice(out.groupby("route_id"), 3):
        log = np.log(history[history.route_id == route].passengers.to_numpy(float))
        first = rows.iloc[0]
        assert first.status == "ok" and len(rows) == 12
        change = np.diff(log)
        loglik, mean, cov = _moments(change[12:] - change[:-12], first.ar, first.ma, first.seasonal_ar, first.variance, 12)
        assert math.isclose(loglik, first.loglik, rel_tol=1e-6)
        level, sums = list(log), np.zeros((12, 12))
        for h in range(12):  # undo the differencing: x_t = w_t + x_(t-1) + x_(t-12) - x_(t-13)
            level.append(mean[h] + level[-1] + level[-12] - level[-13])
            sums[h, : h + 1] = 1
        error = np.sqrt(np.diag(sums @ cov @ sums.T))
        assert np.allclose(np.log(rows.predicted), level[-12:], rtol=1e-6)
        assert np.allclose(np.log(rows.upper), level[-12:] + 1.96 * error, rtol=1e-5)
        assert np.allclose(np.log(rows.lower), level[-12:] - 1.96 * error, rtol=1e-5)
        last = history[history.route_id == route].month_start.max()
        assert [(m.year - last.year) * 12 + m.month - last.month for m in rows.month_start] == list(range(1, 13))


def test_outlook_of_odd_routes(spark):
    month = lambda k: datetime.date(2015 + k // 12, k % 12 + 1, 1)
    rows = [(1, month(k), 100) for k in range(35)] + [(2, month(k), 100) for k in range(60)] + [(3, month(0), None), (4, month(0), 0)]
    rows += [(1, month(40), None)]
    out = J.outlook_from(spark.createDataFrame(rows, "route_id long, month_start date, passengers long")).toPandas()
    assert out.groupby(["route_id", "status"]).size().to_dict() == {(1, "too_short"): 12, (2, "failed"): 12}
    assert out[["predicted", "lower", "upper", "ar", "ma", "seasonal_ar", "variance", "loglik"]].isna().all(axis=None)
    assert out[out.route_id == 1].month_start.min() == month(35)
