"""Correlations of small made-up groups: missing values, constant columns, a group without a key and single rows."""

from __future__ import annotations

import numpy as np
import pytest

from helioframe.operators.correlation import corr_matrix


def test_correlations_over_rows_that_have_both_values(spark):
    draw = np.random.default_rng(1)
    a = draw.normal(size=60) + 1e6
    b = a + draw.normal(size=60)
    rows = [(1, float(x), None if k % 3 == 0 else float(y), 5.0) for k, (x, y) in enumerate(zip(a, b, strict=True))]
    rows += [(None, 1.0, 2.0, 1.0), (None, 2.0, float("nan"), 2.0), (None, 3.0, 1.0, 3.0), (2, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "sensor_id long, a double, b double, c double")
    found = {(r["sensor_id"], r["col_a"], r["col_b"]): (r["r"], r["n"]) for r in corr_matrix(df, ["a", "b", "c"]).collect()}
    both = np.arange(60) % 3 != 0
    assert len(found) == 3 * 6
    assert found[1, "a", "b"] == found[1, "b", "a"] == (pytest.approx(np.corrcoef(a[both], b[both])[0, 1], rel=1e-9), 40)
    assert found[1, "a", "c"] == (None, 60)
    assert found[None, "a", "c"] == (pytest.approx(1), 3)
    assert found[None, "a", "b"] == (pytest.approx(-1), 2)
    assert found[2, "a", "b"] == (None, 1)
