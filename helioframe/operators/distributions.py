"""Distribution views of one measurement per group: histogram, kernel density, hexagonal bins, ECDF, Q-Q points
and shape statistics.

Histogram, hexbin and density need each group's range, which one aggregation provides and a join on the
group key brings back. The density is evaluated on distinct values with their counts, so its cost grows with
the number of distinct readings (bounded by the sensor's resolution), not with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.functions.stats import (biased_skew_kurt, corrected_kurt, corrected_skew, nan_to_null,
                                        normal_quantile)


def _values(df: DataFrame, value: str, keys: Sequence[str], positive_only: bool) -> DataFrame:
    rows = df.select(*keys, nan_to_null(value).alias("_v")).where(F.col("_v").isNotNull())
    return rows.where(F.col("_v") > 0) if positive_only else rows


def histogram(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), bins: int = 50,
              positive_only: bool = True) -> DataFrame:
    """Equal-width bins over each group's [min, max]; bin i holds lo ≤ v < hi and the last bin also max.

    Empty bins are included. Bin edges are ``min + i·(max − min)/bins`` and a value's bin is corrected
    against those exact edges, so boundary values land where the edges say.
    """
    keys = list(keys)
    vals = _values(df, value, keys, positive_only)
    rng = vals.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("_hi")).otherwise(F.col("_lo") + i * width)

    j = vals.join(rng, keys)
    raw = F.floor((F.col("_v") - F.col("_lo")) * F.try_divide(F.lit(float(bins)), F.col("_hi") - F.col("_lo")))
    idx = F.least(F.greatest(F.coalesce(raw, F.lit(0)), F.lit(0)), F.lit(bins - 1)).cast("int")
    j = j.withColumn("_i", idx)
    j = j.withColumn("_i", F.when(F.col("_v") < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i")))
    j = j.withColumn("_i", F.when((F.col("_v") >= edge(F.col("_i") + 1)) & (F.col("_i") != bins - 1),
                                  F.col("_i") + 1).otherwise(F.col("_i")))
    j = j.withColumn("_i", F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(F.col("_i")))
    counts = j.groupBy(*keys, (F.col("_i") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(*keys, "bin", edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys, F.col("bin").cast("int").alias("bin"), "lo", "hi", F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))


SQRT_2PI = math.sqrt(2.0 * math.pi)


def kde(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), points: int = 1000,
        positive_only: bool = True) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth s·n^(−1/5) on ``points`` grid points.

    The grid spans min − range/2 to max + range/2; groups need n ≥ 2 and a nonzero std. Values are first
    reduced to (distinct value, count). Each task adds up the kernels of its values over the whole grid, and the
    sums of all tasks are added per grid point.
    """
    keys = list(keys)
    vals = _values(df, value, keys, positive_only)
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"),
                                    F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("_g0", F.col("_lo") - (F.col("_hi") - F.col("_lo")) / 2) \
                 .withColumn("_step", 2 * (F.col("_hi") - F.col("_lo")) / (points - 1)) \
                 .select(*keys, "_n", "_h", "_g0", "_step")
    distinct = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).join(stats, keys)

    def kernel_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(keys, sort=False, dropna=False):
                one = part.iloc[0]
                grid = one["_g0"] + np.arange(points) * one["_step"]
                total = np.zeros(points)
                for at in range(0, len(part), 256):
                    v, c = (part[x].to_numpy(dtype=float)[at:at + 256, None] for x in ("_v", "_c"))
                    total += (c * np.exp(-0.5 * ((grid - v) / one["_h"]) ** 2)).sum(axis=0)
                yield pd.DataFrame({**{k: [one[k]] * points for k in keys}, "idx": np.arange(points), "_sum": total})

    schema = ", ".join([f"{k} {t}" for k, t in stats.select(*keys).dtypes] + ["idx int", "_sum double"])
    near = distinct.select(*keys, "_v", "_c", "_h", "_g0", "_step").mapInPandas(kernel_sums, schema)
    sums = near.groupBy(*keys, "idx").agg(F.sum("_sum").alias("_sum"))
    grid = stats.select(*keys, "_n", "_h", "_g0", "_step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("idx"))
    out = grid.join(sums, [*keys, "idx"], "left")
    return out.select(*keys, F.col("idx").cast("int").alias("idx"), (F.col("_g0") + F.col("idx") * F.col("_step")).alias("x"),
                      (F.coalesce(F.col("_sum"), F.lit(0.0)) / (F.col("_n") * F.col("_h") * SQRT_2PI)).alias("density"))


def hexbin(df: DataFrame, x: str = "temperature", y: str = "ghi", keys: Sequence[str] = ("sensor_id",),
           gridsize: int = 20) -> DataFrame:
    """Counts in non-empty hexagonal cells, each group scaled by its own ranges (nx = gridsize, ny = ⌊nx/√3⌋)."""
    keys = list(keys)
    nx = gridsize
    ny = int(math.floor(gridsize / math.sqrt(3)))
    rows = df.select(*keys, nan_to_null(x).alias("_x"), nan_to_null(y).alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    rng = rows.groupBy(*keys).agg(F.min("_x").alias("_x0"), F.max("_x").alias("_x1"), F.min("_y").alias("_y0"),
                                  F.max("_y").alias("_y1"))
    j = rows.join(rng, keys)
    sx = F.coalesce(F.try_divide((F.col("_x") - F.col("_x0")) * nx, F.col("_x1") - F.col("_x0")), F.lit(0.0))
    sy = F.coalesce(F.try_divide((F.col("_y") - F.col("_y0")) * ny, F.col("_y1") - F.col("_y0")), F.lit(0.0))
    j = j.withColumn("_sx", sx).withColumn("_sy", sy)
    ax, ay = F.rint("_sx"), F.rint("_sy")
    bx, by = F.floor("_sx") + 0.5, F.floor("_sy") + 0.5
    da = F.pow(F.col("_sx") - ax, 2) + 3 * F.pow(F.col("_sy") - ay, 2)
    db = F.pow(F.col("_sx") - bx, 2) + 3 * F.pow(F.col("_sy") - by, 2)
    use_a = da <= db
    cxs = F.when(use_a, ax).otherwise(bx)
    cys = F.when(use_a, ay).otherwise(by)
    cx = F.col("_x0") + cxs / nx * (F.col("_x1") - F.col("_x0"))
    cy = F.col("_y0") + cys / ny * (F.col("_y1") - F.col("_y0"))
    return j.groupBy(*keys, cx.alias("cx"), cy.alias("cy")).agg(F.count(F.lit(1)).alias("count"))


def ecdf(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts") -> DataFrame:
    """Sorted values against i/n; tied values get distinct heights, ordered by time."""
    keys = list(keys)
    rows = df.select(*keys, ts, nan_to_null(value).alias("value")).where(F.col("value").isNotNull())
    w = Window.partitionBy(*keys).orderBy("value", ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    r = rows.select(*keys, "value", F.row_number().over(w).alias("rank"), n.alias("_n"))
    return r.select(*keys, F.col("rank").cast("bigint").alias("rank"), "value", (F.col("rank") / F.col("_n")).alias("height"))


def qq_normal(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts") -> DataFrame:
    """Sorted values against standard normal quantiles at Filliben's positions, with the least-squares line."""
    keys = list(keys)
    rows = df.select(*keys, ts, nan_to_null(value).alias("value")).where(F.col("value").isNotNull())
    w = Window.partitionBy(*keys).orderBy("value", ts)
    whole = Window.partitionBy(*keys)
    r = rows.select(*keys, "value", F.row_number().over(w).alias("rank"), F.count(F.lit(1)).over(whole).alias("_n"))
    n = F.col("_n").cast("double")
    last = F.pow(F.lit(0.5), 1.0 / n)
    pos = F.when(F.col("rank") == F.col("_n"), last).when(F.col("rank") == 1, 1 - last) \
        .otherwise((F.col("rank") - 0.3175) / (n + 0.365))
    r = r.withColumn("theoretical", normal_quantile(pos))
    fit = r.groupBy(*keys).agg(F.regr_slope("value", "theoretical").alias("slope"),
                               F.regr_intercept("value", "theoretical").alias("intercept"))
    return r.join(fit, keys).select(*keys, F.col("rank").cast("bigint").alias("rank"), "theoretical", "value",
                                     "slope", "intercept")


def shape_stats(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Biased and bias-corrected skewness and excess kurtosis with a symmetric / right / left label."""
    keys = list(keys)
    v = nan_to_null(value)
    g1, g2 = biased_skew_kurt(v)
    g = df.groupBy(*keys).agg(F.count(v).alias("n"), g1.alias("skew_biased"), g2.alias("kurt_biased"))
    n = F.col("n").cast("double")
    label = (F.when(F.col("skew_biased").isNull(), None).when(F.abs("skew_biased") < 0.5, "symmetric")
             .when(F.col("skew_biased") > 0, "right-skewed").otherwise("left-skewed"))
    return g.select(*keys, "n", "skew_biased", "kurt_biased",
                    corrected_skew(F.col("skew_biased"), n).alias("skew_corrected"),
                    corrected_kurt(F.col("kurt_biased"), n).alias("kurt_corrected"), label.alias("label"))
