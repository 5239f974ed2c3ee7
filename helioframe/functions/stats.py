"""Statistical column expressions and the few per-group numeric helpers that need Python.

Aggregates here are built-in Spark expressions, so they run inside whole-stage code generation with
map-side partial aggregation. Only distribution functions without a Spark built-in (Student t and normal
tail probabilities) run as vectorized pandas UDFs, and only on one row per group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so that aggregates skip it as pandas does."""
    c = col_(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def safe_corr(x, y) -> Column:
    """Pearson r over pairwise-complete rows; null with fewer than two pairs or a constant side.

    ``x`` and ``y`` must already have NaN turned into null. Constancy is tested exactly with min = max on the
    pairwise-complete rows, not through a variance that may carry rounding error.
    """
    x, y = col_(x), col_(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    constant = (F.min(xs) == F.max(xs)) | (F.min(ys) == F.max(ys))
    return F.when((F.count(xs) >= 2) & ~constant, F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys)))


def pair_count(x, y) -> Column:
    x, y = col_(x), col_(y)
    return F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))


def biased_skew_kurt(x) -> tuple[Column, Column]:
    """Biased sample skewness g1 and excess kurtosis g2 (Spark's own), null when undefined."""
    x = col_(x)
    return nan_to_null(F.skewness(x)), nan_to_null(F.kurtosis(x))


def corrected_skew(g1: Column, n: Column) -> Column:
    """Bias-corrected skewness G1 = g1·√(n(n−1))/(n−2) (Joanes and Gill)."""
    return F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def corrected_kurt(g2: Column, n: Column) -> Column:
    """Bias-corrected excess kurtosis G2 = ((n+1)·g2 + 6)(n−1)/((n−2)(n−3))."""
    return F.when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


# Coefficients of the rational approximation to the standard normal quantile (Acklam), relative error below 1.2e-9.
_NQ_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02,
         -3.066479806614716e01, 2.506628277459239e00)
_NQ_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01,
         -1.328068155288572e01)
_NQ_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00,
         4.374664141464968e00, 2.938163982698783e00)
_NQ_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)


def _horner(coeffs, x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p) -> Column:
    """Standard normal quantile of probability ``p`` in (0, 1) as a native expression."""
    p = col_(p)
    lo = 0.02425
    q_tail = F.sqrt(-2 * F.log(p))
    lower = _horner(_NQ_C, q_tail) / (_horner(_NQ_D, q_tail) * q_tail + 1)
    q_up = F.sqrt(-2 * F.log(1 - p))
    upper = -_horner(_NQ_C, q_up) / (_horner(_NQ_D, q_up) * q_up + 1)
    q = p - 0.5
    r = q * q
    central = _horner(_NQ_A, r) * q / (_horner(_NQ_B, r) * r + 1)
    return F.when(p < lo, lower).when(p > 1 - lo, upper).otherwise(central)


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """1 / (1 + d₁/(1 + d₂/(1 + …))), the continued fraction of the incomplete beta function, from its far end inwards.

    For x on the side where it converges, terms up to a few times the square root of the parameters matter.
    """
    pairs = 40 + int(6 * math.sqrt(float(np.max(np.maximum(a, b)))))
    value = np.ones_like(x)
    for m in range(pairs, -1, -1):
        if m < pairs:
            value = 1 + (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)) / value
        value = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / value
    return 1 / value


def regularized_incomplete_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """I_x(a, b) for arrays, by the continued fraction on the side where it converges fast."""
    x, a, b = (np.asarray(v, dtype=float) for v in (x, a, b))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(x) & np.isfinite(a) & np.isfinite(b) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        xm, am, bm = x[mid], a[mid], b[mid]
        lg = np.vectorize(math.lgamma)
        lbt = lg(am + bm) - lg(am) - lg(bm) + am * np.log(xm) + bm * np.log1p(-xm)
        bt = np.exp(lbt)
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = bt[direct] * _beta_fraction(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - bt[flip] * _beta_fraction(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = res
    return out


def t_two_sided_p_values(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Two-sided Student t tail probability, I(dof/(dof+t²); dof/2, 1/2); 0 for infinite t."""
    t, dof = np.asarray(t, dtype=float), np.asarray(dof, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        x = dof / (dof + t * t)
    x = np.where(np.isinf(t), 0.0, x)
    return regularized_incomplete_beta(x, dof / 2.0, np.full_like(dof, 0.5))


@pandas_udf(DoubleType())
def t_test_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic; used on one row per group, never per data row."""
    tv = t.to_numpy(dtype=float, na_value=np.nan)
    dv = dof.to_numpy(dtype=float, na_value=np.nan)
    p = t_two_sided_p_values(tv, dv)
    p[~(np.isfinite(dv) & ~np.isnan(tv))] = np.nan
    return pd.Series(p).where(lambda s: s.notna(), None)


def normal_cdf_values(z: np.ndarray) -> np.ndarray:
    z = np.asarray(z, dtype=float)
    return 0.5 * (1.0 + np.vectorize(math.erf)(z / math.sqrt(2.0)))
