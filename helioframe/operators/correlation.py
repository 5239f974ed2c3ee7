"""Pearson and Spearman correlation per group, correlation-matrix views and least-squares lines.

The matrix needs moments of every pair of columns over the rows that have both. Each group of rows is cut into parts.
One matrix product per part gives the moments of all pairs at once, and the few parts of a group are then merged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.functions.calendar import season_of_month
from helioframe.functions.stats import nan_to_null, t_test_p_value

PARTS = 8  # parts of a group's rows, so that a group with a large share of all rows takes several tasks


def _pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """(r, n) over pairwise-complete rows; r null with fewer than two pairs or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    n = F.count_if(both)
    xs, ys = F.when(both, x), F.when(both, y)
    constant = (F.min(xs) == F.max(xs)) | (F.min(ys) == F.max(ys))
    # Spark's corr raises on a constant side under ANSI mode, so r is built from its stable moment aggregates.
    r0 = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    r = F.when((n >= 2) & ~constant, r0)
    # Rounding can push |r| a hair past 1; clamp to the valid range.
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    return r, n


def pair_moments(x: np.ndarray) -> np.ndarray:
    """Six matrices over the columns of ``x``; entry (a, b) covers the rows that have both a and b.

    They hold the number of rows, then mean, squared deviations, minimum and maximum of a, then the co-moment of a and b.
    """
    held = ~np.isnan(x)
    weight = held.astype(float)
    n = weight.T @ weight
    centre = np.where(held, x, 0).sum(axis=0) / np.maximum(weight.sum(axis=0), 1)
    near = np.where(held, x - centre, 0)
    total = near.T @ weight
    mean = total / np.maximum(n, 1)
    low, high = np.full(n.shape, np.inf), np.full(n.shape, -np.inf)
    for b in range(x.shape[1]):
        rows, there = x[held[:, b]], held[held[:, b]]
        low[:, b] = np.where(there, rows, np.inf).min(axis=0, initial=np.inf)
        high[:, b] = np.where(there, rows, -np.inf).max(axis=0, initial=-np.inf)
    return np.stack([n, centre[:, None] + mean, (near**2).T @ weight - total * mean, low, high, near.T @ near - total * mean.T])


def merged_correlations(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """r (NaN where undefined) and the number of rows for each pair of columns, from the moments of all parts."""
    n, mean, square, low, high, product = parts.swapaxes(0, 1)
    rows = n.sum(axis=0)
    away = mean - (n * mean).sum(axis=0) / np.maximum(rows, 1)
    square = (square + n * away**2).sum(axis=0)
    product = (product + n * away * away.swapaxes(1, 2)).sum(axis=0)
    varies = low.min(axis=0) < high.max(axis=0)
    spread = np.sqrt(np.maximum(square, 0)) * np.sqrt(np.maximum(square.T, 0))
    defined = (rows >= 2) & varies & varies.T & (spread > 0)
    return np.where(defined, np.clip(product / np.where(defined, spread, 1), -1, 1), np.nan), rows


def _correlations(df: DataFrame, columns: Sequence[str], keys: Sequence[str], both_orders: bool) -> DataFrame:
    """One row per key and pair of columns with r and n."""
    keys, columns = list(keys), list(columns)
    width = len(columns)
    left, right = np.triu_indices(width, 1)
    if both_orders:
        left, right = np.r_[left, right], np.r_[right, left]
    names = np.array(columns, dtype=object)

    def measured(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = pair_moments(rows[columns].to_numpy(float)).reshape(-1)
        return pd.DataFrame([[*key[:-1], found]], columns=[*keys, "_moments"])

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        r, n = merged_correlations(np.stack(rows["_moments"].to_list()).reshape(-1, 6, width, width))
        r = np.where(left < right, r[left, right], r[right, left])
        out = pd.DataFrame({"col_a": names[left], "col_b": names[right], "r": r, "n": n[left, right].astype(np.int64)})
        for place, name in enumerate(keys):
            out.insert(place, name, [key[place]] * len(out))
        return out

    values = df.select(*keys, *[nan_to_null(c).cast("double").alias(c) for c in columns])
    kinds = ", ".join(f"`{k}` {values.schema[k].dataType.simpleString()}" for k in keys)
    part = F.pmod(F.xxhash64(*columns), F.lit(PARTS)).alias("_part")
    moments = values.groupBy(*keys, part).applyInPandas(measured, f"{kinds}, _moments array<double>")
    return moments.groupBy(*keys).applyInPandas(merged, f"{kinds}, col_a string, col_b string, r double, n long")


def pair_correlations(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Unordered pairs (col_a before col_b in ``columns`` order) with r and n, one row per key and pair."""
    return _correlations(df, columns, keys, both_orders=False)


def corr_matrix(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Every ordered pair a ≠ b with r and n; r(a, b) and r(b, a) are the same number."""
    return _correlations(df, columns, keys, both_orders=True)


def corr_pairs(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("sensor_id",), redundant: float = 0.95,
               strong_positive: float = 0.8, strong_negative: float = -0.7) -> DataFrame:
    """Unordered pairs past the thresholds: redundant (|r| above), else strong positive, else strong negative."""
    keys = list(keys)
    r = F.col("r")
    kind = (F.when(F.abs(r) > redundant, "redundant").when(r > strong_positive, "strong_positive")
            .when(r < strong_negative, "strong_negative"))
    return pair_correlations(df, columns, keys).select(*keys, "col_a", "col_b", "r", kind.alias("kind")) \
        .where(F.col("kind").isNotNull())


def corr_with_target(df: DataFrame, columns: Sequence[str], target: str = "ghi", keys: Sequence[str] = ("sensor_id",),
                     strong: float = 0.7) -> DataFrame:
    """r of each other column with ``target``; strong when strong < |r| < 1."""
    keys = list(keys)
    others = [c for c in columns if c != target]
    t = nan_to_null(target)
    aggs = [_pearson(nan_to_null(c), t)[0].alias(f"_{i}_r") for i, c in enumerate(others)]
    g = df.groupBy(*keys).agg(*aggs)
    parts = ", ".join(f"'{c}', `_{i}_r`" for i, c in enumerate(others))
    long = g.select(*keys, F.expr(f"stack({len(others)}, {parts}) AS (column_name, r)"))
    flag = F.coalesce((F.abs("r") > strong) & (F.abs("r") < 1), F.lit(False))
    return long.select(*keys, "column_name", "r", flag.alias("strong"))


BANDS = (("weak", 0.4), ("moderate", 0.6), ("strong", 0.8), ("very_strong", 1.0))


def corr_summary(pairs: DataFrame, keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Spread of |r| over defined unordered pairs and counts in right-closed bands cut at 0.4, 0.6 and 0.8."""
    keys = list(keys)
    a = F.abs("r")
    defined = pairs.where(F.col("r").isNotNull()).withColumn("_a", a)
    aggs = [F.count(F.lit(1)).alias("pairs"), F.avg("_a").alias("mean_abs"), F.percentile("_a", 0.5).alias("median_abs"),
            F.max("_a").alias("max_abs"), F.min("_a").alias("min_abs")]
    lo = 0.0
    for name, hi in BANDS:
        cond = (F.col("_a") <= hi) if lo == 0.0 else (F.col("_a") > lo) & (F.col("_a") <= hi)
        aggs.append(F.count_if(cond).alias(f"n_{name}"))
        lo = hi
    g = defined.groupBy(*keys).agg(*aggs)
    return g.select(*keys, "pairs", "mean_abs", "median_abs", "max_abs", "min_abs",
                    *[f"n_{name}" for name, _ in BANDS],
                    *[(100.0 * F.col(f"n_{name}") / F.col("pairs")).alias(f"pct_{name}") for name, _ in BANDS])


def top_correlates(matrix: DataFrame, keys: Sequence[str] = ("sensor_id",), k: int = 5) -> DataFrame:
    """The ``k`` partners of each column with the largest |r| (ties by partner name), signed r kept."""
    keys = list(keys)
    m = matrix.where(F.col("r").isNotNull() & (F.col("col_a") != F.col("col_b")))
    w = Window.partitionBy(*keys, "col_a").orderBy(F.abs("r").desc(), F.col("col_b"))
    ranked = m.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*keys, F.col("col_a").alias("column_name"), "rank", F.col("col_b").alias("partner"), "r")


def _strength(r: Column) -> Column:
    a = F.abs(r)
    return F.when(r.isNull(), None).when(a < 0.3, "weak").when(a < 0.7, "moderate").otherwise("strong")


def pearson_test(df: DataFrame, x: str = "temperature", y: str = "ghi", keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """r with a two-sided p-value and a weak/moderate/strong label; null when n < 3 or a side is constant.

    The p-value needs the incomplete beta function, so it is evaluated by a vectorized UDF on the one
    aggregated row per group.
    """
    keys = list(keys)
    xv, yv = nan_to_null(x), nan_to_null(y)
    r, n = _pearson(xv, yv)
    g = df.groupBy(*keys).agg(r.alias("_r"), n.alias("n"))
    g = g.withColumn("r", F.when(F.col("n") >= 3, F.col("_r")))
    return _with_t_test(g, keys, "r").select(*keys, "n", "r", "t", "p", _strength(F.col("r")).alias("label"))


def _with_t_test(g: DataFrame, keys, rcol: str) -> DataFrame:
    r, n = F.col(rcol), F.col("n")
    t = F.when(r.isNull(), None).when(F.abs(r) >= 1, F.signum(r) * F.lit(float("inf"))) \
        .otherwise(r * F.sqrt((n - 2) / (1 - r * r)))
    g = g.withColumn("t", t)
    p = F.when(r.isNull(), None).when(F.abs(r) >= 1, F.lit(0.0)).otherwise(t_test_p_value(F.col("t"), (n - 2).cast("double")))
    return g.withColumn("p", p)


def average_rank(value: Column, keys: Sequence[str], name: str) -> list[Column]:
    """Average rank of ``value`` within ``keys``: tied values share the mean of their positions."""
    w = Window.partitionBy(*keys).orderBy(value)
    ties = Window.partitionBy(*keys, value)
    return [(F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0).alias(name)]


def spearman_test(df: DataFrame, x: str = "temperature", y: str = "ghi", keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Spearman's rho (Pearson r of average ranks) with a two-sided p-value."""
    keys = list(keys)
    rows = df.select(*keys, nan_to_null(x).alias("_x"), nan_to_null(y).alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    ranked = rows.select(*keys, *average_rank(F.col("_x"), keys, "_rx"), F.col("_y")) \
        .select(*keys, "_rx", *average_rank(F.col("_y"), keys, "_ry"))
    r, n = _pearson(F.col("_rx"), F.col("_ry"))
    g = ranked.groupBy(*keys).agg(r.alias("_r"), n.alias("n")).withColumn("rho", F.when(F.col("n") >= 3, F.col("_r")))
    return _with_t_test(g, keys, "rho").select(*keys, "n", "rho", "p")


def corr_label(r: Column) -> Column:
    """Seven signed strength labels cut by strict comparisons at ±0.2, ±0.4 and ±0.7."""
    return (F.when(r.isNull(), None).when(r > 0.7, "very strong positive").when(r > 0.4, "strong positive")
            .when(r > 0.2, "moderate positive").when(r < -0.7, "very strong negative").when(r < -0.4, "strong negative")
            .when(r < -0.2, "moderate negative").otherwise("weak"))


def corr_by_season(df: DataFrame, x: str = "temperature", y: str = "ghi", keys: Sequence[str] = ("sensor_id",),
                   ts: str = "ts", overall_label: str = "All") -> DataFrame:
    """r per key and season and over all seasons (one rollup), with the seven-level label."""
    keys = list(keys)
    rows = df.select(*keys, season_of_month(F.month(ts)).alias("season"), nan_to_null(x).alias("_x"),
                     nan_to_null(y).alias("_y"))
    r, n = _pearson(F.col("_x"), F.col("_y"))
    g = rows.rollup(*keys, "season").agg(n.alias("n"), r.alias("r"), F.grouping("season").alias("_all"),
                                        F.grouping_id().alias("_gid")).where(F.col("_gid") <= 1)
    season = F.when(F.col("_all") == 1, F.lit(overall_label)).otherwise(F.col("season"))
    return g.select(*keys, season.alias("season"), "n", "r", corr_label(F.col("r")).alias("label"))


def linear_fit(df: DataFrame, x: str = "temperature", y: str = "ghi", keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Least-squares slope and intercept of y on x over rows with both; null when x is constant."""
    keys = list(keys)
    xv, yv = nan_to_null(x), nan_to_null(y)
    both = xv.isNotNull() & yv.isNotNull()
    xs = F.when(both, xv)
    g = df.groupBy(*keys).agg(F.count_if(both).alias("n"), F.regr_slope(yv, xv).alias("_s"),
                              F.regr_intercept(yv, xv).alias("_i"), (F.min(xs) == F.max(xs)).alias("_const"))
    ok = ~F.coalesce(F.col("_const"), F.lit(True))
    return g.select(*keys, "n", F.when(ok, F.col("_s")).alias("slope"), F.when(ok, F.col("_i")).alias("intercept"))
