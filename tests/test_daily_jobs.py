"""Daily-series jobs against DuckDB statements and known answers."""

import math

import numpy as np
import pandas as pd
import pytest
from helioframe.plans import daily_jobs as J
from tests.oracle import check_against_sql

CASES = [
    ("naive_forecasts", ["series", "model", "pos"]),
    ("error_metrics", ["series", "model"]),
    ("mape", ["series", "model"]),
    ("residuals", ["series", "model", "pos"]),
    ("within_tolerance", ["series", "model"]),
    ("compare_models", ["series", "model"]),
    ("metrics_pivot", ["series"]),
    ("best_model", ["series"]),
    ("seasonality_strength", ["series"]),
    ("acf", ["series", "lag"]),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_matches_sql(spark, name, key, scale):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    check_against_sql(getattr(J, name)(spark, d), d, getattr(J, name.upper() + "_SQL"), key)


def test_pacf_matches_yule_walker(spark, sf001):
    got = J.pacf(spark, sf001).toPandas()
    acf = J.acf(spark, sf001).toPandas()
    for s, g in got.groupby("series"):
        r = acf[acf.series == s].sort_values("lag").acf.to_numpy()
        g = g.sort_values("lag")
        for k in (1, 2, 5, 17):
            R = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(R, r[1:k + 1])
            assert math.isclose(g.pacf.iloc[k], phi[-1], abs_tol=1e-9)


def test_adf_job_runs(spark, sf001):
    out = J.adf_test(spark, sf001).toPandas()
    assert len(out) >= 1 and out.statistic.notna().all()
