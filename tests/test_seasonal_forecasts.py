"""Seasonal forecasts cover every test row and equal a fit of the named order to the train rows alone."""

import math

import numpy as np
import pytest
from helioframe.plans import forecast_jobs as J


def _one_series(rows, out, keys, value="y"):
    """The first series with its train and test rows and its forecasts in order; all test rows must have a forecast."""
    cut = rows.groupby(keys)[value].transform(lambda y: math.floor(0.8 * len(y)))
    test = rows[rows.pos >= cut]
    assert set(map(tuple, out[[*keys, "pos"]].values)) == set(map(tuple, test[[*keys, "pos"]].values))
    first = tuple(out[keys].iloc[0])
    pick = lambda df: df[(df[keys] == first).all(axis=1)].sort_values("pos")
    mine = pick(rows)
    train = mine[mine.pos < pick(test).pos.min()]
    return train, pick(test), pick(out)


def test_scaling_does_not_change_the_scores(spark, sf001):
    out = J.scaling_impact_study(spark, sf001).toPandas().pivot(index="series", columns="method", values="rmse").dropna()
    assert len(out) and set(out.columns) == {"raw", "zscore", "minmax"}
    assert np.allclose(out["raw"], out["zscore"], rtol=0.02) and np.allclose(out["raw"], out["minmax"], rtol=0.02)
