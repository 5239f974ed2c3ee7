"""Grouped summaries of one measurement: hour-of-day profiles, seasons, tiers and contrasts.

All of these are single ``groupBy`` aggregations (map-side partial aggregation, one shuffle on the group
keys) or a second small aggregation over their output. Exact quantiles use Spark's ``percentile``, whose
buffer holds one count per distinct value; measurements are recorded at a fixed resolution, so that buffer
is bounded by the value range, not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.functions.calendar import SEASON_ORDER, season_of_month, season_rank
from helioframe.functions.stats import nan_to_null

Z95 = 1.96


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def value_stats(v: Column, quartiles: bool = True) -> list[Column]:
    """n, mean, median, sample std, min, max (and q1, q3) of a column with NaN already nulled."""
    out = [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.percentile(v, 0.5).alias("median"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    if quartiles:
        out += [F.percentile(v, 0.25).alias("q1"), F.percentile(v, 0.75).alias("q3")]
    return out


def hourly_profile(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts",
                   threshold: float | None = 5.0) -> DataFrame:
    """Per key and hour of day: n, mean, median, std, min, max, a 95% interval and a ±1 std band.

    Rows below ``threshold`` (and null values) are left out first. The interval's lower end is clipped at 0.
    """
    keys = _keys(keys)
    v = nan_to_null(value)
    rows = df.select(*keys, F.hour(ts).alias("hour"), v.alias("_v")).where(F.col("_v").isNotNull())
    if threshold is not None:
        rows = rows.where(F.col("_v") >= threshold)
    g = rows.groupBy(*keys, "hour").agg(*value_stats(F.col("_v"), quartiles=False))
    half = F.lit(Z95) * F.col("std") / F.sqrt(F.col("n"))
    return g.select(
        *keys, "hour", "n", "mean", "median", "std", "min", "max",
        F.when(F.col("n") >= 2, F.greatest(F.lit(0.0), F.col("mean") - half)).alias("ci_low"),
        (F.col("mean") + half).alias("ci_high"),
        (F.col("mean") - F.col("std")).alias("band_low"),
        (F.col("mean") + F.col("std")).alias("band_high"),
    )


def hourly_means(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts",
                 with_std: bool = False) -> DataFrame:
    """Mean (and sample std) of non-null values per key and hour of day, over all rows."""
    keys = _keys(keys)
    v = nan_to_null(value)
    aggs = [F.avg(v).alias("mean")] + ([F.stddev_samp(v).alias("std")] if with_std else [])
    return df.groupBy(*keys, F.hour(ts).alias("hour")).agg(*aggs)


def peak_hours(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts") -> DataFrame:
    """Hour of the highest and of the lowest hourly mean per key; ties go to the lowest hour."""
    keys = _keys(keys)
    h = hourly_means(df, value, keys, ts).where(F.col("mean").isNotNull())
    return h.groupBy(*keys).agg(
        F.min_by("hour", F.struct(-F.col("mean"), F.col("hour"))).alias("peak_hour"),
        F.max("mean").alias("peak_mean"),
        F.min_by("hour", F.struct(F.col("mean"), F.col("hour"))).alias("low_hour"),
        F.min("mean").alias("low_mean"),
    )


def hourly_classes(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts",
                   tiers=(250.0, 700.0), variability=(50.0, 100.0), peak=(9, 15), night=(6, 18)) -> DataFrame:
    """Each key's hours labelled by mean tier, variability of the values and part of the day."""
    keys = _keys(keys)
    h = hourly_means(df, value, keys, ts, with_std=True)
    m, s, hr = F.col("mean"), F.col("std"), F.col("hour")
    tier = (F.when(m.isNull(), None).when(m == 0, "night").when(m <= tiers[0], "low")
            .when(m <= tiers[1], "medium").otherwise("high"))
    var = F.when(s > variability[1], "high").when(s > variability[0], "moderate").otherwise("low")
    part = (F.when((hr < night[0]) | (hr > night[1]), "night")
            .when((hr >= peak[0]) & (hr <= peak[1]), "peak").otherwise("shoulder"))
    return h.select(*keys, "hour", "mean", "std", tier.alias("tier"), var.alias("variability"),
                    part.alias("day_part"))


def daylight_window(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts",
                    threshold: float = 10.0, inclusive: bool = False) -> DataFrame:
    """First and last hour whose mean exceeds ``threshold`` and the daylight length in hours."""
    keys = _keys(keys)
    h = hourly_means(df, value, keys, ts).where(F.col("mean") > threshold)
    g = h.groupBy(*keys).agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
    length = F.col("last_hour") - F.col("first_hour") + (1 if inclusive else 0)
    return g.select(*keys, "first_hour", "last_hour", length.cast("int").alias("hours"))


def with_season(df: DataFrame, ts: str = "ts", name: str = "season") -> DataFrame:
    return df.withColumn(name, season_of_month(F.month(ts)))


def season_summary(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts",
                   overall_label: str = "All") -> DataFrame:
    """Summary statistics per key and season plus one overall row per key, from one rollup aggregation."""
    keys = _keys(keys)
    rows = with_season(df.select(*keys, ts, nan_to_null(value).alias("_v")), ts).where(F.col("_v").isNotNull())
    g = rows.rollup(*keys, "season").agg(*value_stats(F.col("_v")), F.grouping("season").alias("_all"),
                                         F.grouping_id().alias("_gid"))
    # rollup also emits groupings without some keys; keep the full keys, with or without season.
    g = g.where(F.col("_gid") <= 1)
    season = F.when(F.col("_all") == 1, F.lit(overall_label)).otherwise(F.col("season"))
    return g.select(*keys, season.alias("season"), "n", "mean", "median", "std", "min", "max", "q1", "q3",
                    (F.col("q3") - F.col("q1")).alias("iqr"))


def season_means(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts") -> DataFrame:
    keys = _keys(keys)
    rows = with_season(df.select(*keys, ts, nan_to_null(value).alias("_v")), ts)
    return rows.groupBy(*keys, "season").agg(F.avg("_v").alias("mean"))


def rank_seasons(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts") -> DataFrame:
    """Seasons numbered from 1 by descending mean; ties keep Winter, Spring, Summer, Fall order."""
    from pyspark.sql import Window

    keys = _keys(keys)
    m = season_means(df, value, keys, ts)
    w = Window.partitionBy(*keys).orderBy(F.col("mean").desc_nulls_last(), season_rank("season"))
    return m.select(*keys, "season", "mean", F.row_number().over(w).cast("int").alias("rank"))


def season_contrast(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts") -> DataFrame:
    """Best and worst season by mean, their gap, the unweighted mean of means and the summer/winter ratio."""
    keys = _keys(keys)
    m = season_means(df, value, keys, ts).where(F.col("mean").isNotNull()).withColumn("_r", season_rank("season"))
    g = m.groupBy(*keys).agg(
        F.min_by("season", F.struct(-F.col("mean"), F.col("_r"))).alias("best_season"),
        F.min_by("season", F.struct(F.col("mean"), F.col("_r"))).alias("worst_season"),
        F.max("mean").alias("best_mean"),
        F.min("mean").alias("worst_mean"),
        F.avg("mean").alias("mean_of_means"),
        F.max(F.when(F.col("season") == "Summer", F.col("mean"))).alias("_summer"),
        F.max(F.when(F.col("season") == "Winter", F.col("mean"))).alias("_winter"),
    )
    diff = F.col("best_mean") - F.col("worst_mean")
    return g.select(
        *keys, "best_season", "worst_season", "best_mean", "worst_mean", diff.alias("diff"),
        F.try_divide(100.0 * diff, F.when(F.col("worst_mean") != 0, F.col("worst_mean"))).alias("diff_pct"),
        "mean_of_means",
        F.try_divide(F.col("_summer"), F.when(F.col("_winter") != 0, F.col("_winter"))).alias("summer_winter_ratio"),
    )


def season_coverage(df: DataFrame, keys: Sequence[str] = ("sensor_id",), ts: str = "ts") -> DataFrame:
    """Per key and season: first and last time, whole days between them, rows and share of the key's rows."""
    from pyspark.sql import Window

    keys = _keys(keys)
    g = with_season(df.select(*keys, ts), ts).groupBy(*keys, "season").agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*keys))
    span = F.extract(F.lit("DAY"), F.col("last_ts") - F.col("first_ts")).cast("int")
    return g.select(*keys, "season", "first_ts", "last_ts", span.alias("span_days"), "rows",
                    (F.col("rows") / total).alias("share"))


def zero_split(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Zero and positive counts and shares of non-null values; statistics of the positive part."""
    keys = _keys(keys)
    v = F.col("_v")
    rows = df.select(*keys, nan_to_null(value).alias("_v")).where(v.isNotNull())
    pos = F.when(v > 0, v)
    g = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(v == 0).alias("zero_rows"),
        F.count_if(v > 0).alias("positive_rows"),
        F.avg(pos).alias("mean"), F.percentile(pos, 0.5).alias("median"), F.stddev_samp(pos).alias("std"),
        F.min(pos).alias("min"), F.max(pos).alias("max"),
    )
    return g.select(*keys, "zero_rows", (100.0 * F.col("zero_rows") / F.col("_n")).alias("zero_pct"),
                    "positive_rows", (100.0 * F.col("positive_rows") / F.col("_n")).alias("positive_pct"),
                    "mean", "median", "std", "min", "max")


TIERS = (("low", 0.0, 250.0), ("medium", 250.0, 700.0), ("high", 700.0, None))


def tier_counts(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), tiers=TIERS) -> DataFrame:
    """Rows per intensity tier (left-open, right-closed bounds) and their share of all the key's rows."""
    keys = _keys(keys)
    v = nan_to_null(value)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name, lo, hi in tiers:
        cond = v > lo if hi is None else (v > lo) & (v <= hi)
        aggs.append(F.count_if(cond).alias(f"_t_{name}"))
    g = df.groupBy(*keys).agg(*aggs)
    stack = ", ".join(f"'{name}', _t_{name}" for name, _, _ in tiers)
    long = g.select(*keys, "_n", F.expr(f"stack({len(tiers)}, {stack}) AS (tier, rows)"))
    return long.select(*keys, "tier", "rows", (100.0 * F.col("rows") / F.col("_n")).alias("pct"))


def peak_share(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts") -> DataFrame:
    """Share of values strictly above their own key-and-season upper quartile.

    The quartile comes from one aggregation and is joined back on the group key; the join input is the
    aggregate (one row per group), which adaptive execution broadcasts when it is small.
    """
    keys = _keys(keys)
    rows = with_season(df.select(*keys, ts, nan_to_null(value).alias("_v")), ts).where(F.col("_v").isNotNull())
    q = rows.groupBy(*keys, "season").agg(F.percentile("_v", 0.75).alias("q3"))
    j = rows.join(q, [*keys, "season"])
    g = j.groupBy(*keys, "season").agg(F.first("q3").alias("q3"), F.count_if(F.col("_v") > F.col("q3")).alias("peak_rows"),
                                       F.count(F.lit(1)).alias("n"))
    return g.select(*keys, "season", "q3", "peak_rows", "n", (100.0 * F.col("peak_rows") / F.col("n")).alias("pct"))


def resample_daily(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id",), ts: str = "ts") -> DataFrame:
    """Daily mean of non-null values per key, with n, month and season; days without rows do not appear."""
    keys = _keys(keys)
    v = nan_to_null(value)
    g = df.groupBy(*keys, F.to_date(ts).alias("day")).agg(F.avg(v).alias("mean_ghi"), F.count(v).alias("n"))
    return g.select(*keys, "day", "mean_ghi", "n", F.month("day").alias("month"),
                    season_of_month(F.month("day")).alias("season"))


def cloud_type_counts(df: DataFrame, keys: Sequence[str] = ("site_id",), code: str = "cloud_type") -> DataFrame:
    """Rows per code (null its own group) and share of the key's rows."""
    from pyspark.sql import Window

    keys = _keys(keys)
    g = df.groupBy(*keys, code).agg(F.count(F.lit(1)).alias("rows"))
    return g.select(*keys, code, "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy(*keys))).alias("share"))


TEMPERATURE_BANDS = ((None, 0.0), (0.0, 10.0), (10.0, 20.0), (20.0, 30.0), (30.0, None))


def band_label(lo, hi) -> str:
    if lo is None:
        return f"<{hi:g}"
    if hi is None:
        return f">={lo:g}"
    return f"[{lo:g},{hi:g})"


def binned_response(df: DataFrame, x: str = "temperature", y: str = "ghi", keys: Sequence[str] = ("sensor_id",),
                    bands=TEMPERATURE_BANDS) -> DataFrame:
    """n, mean and max of ``y`` per left-closed band of ``x``; outer bands are open-ended; empty bands omitted."""
    keys = _keys(keys)
    xv, yv = nan_to_null(x), nan_to_null(y)
    label = None
    for lo, hi in bands:
        cond = (xv < hi) if lo is None else (xv >= lo) if hi is None else (xv >= lo) & (xv < hi)
        label = F.when(cond, band_label(lo, hi)) if label is None else label.when(cond, band_label(lo, hi))
    rows = df.select(*keys, label.alias("band"), yv.alias("_y"), xv.alias("_x")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    return rows.groupBy(*keys, "band").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean_ghi"),
                                            F.max("_y").alias("max_ghi"))


def box_stats(df: DataFrame, value: str = "ghi", keys: Sequence[str] = ("sensor_id", "season"),
              positive_only: bool = True) -> DataFrame:
    """Quartiles, IQR, whiskers at the most extreme values inside the 1.5·IQR fences and the outlier count."""
    keys = _keys(keys)
    rows = df.select(*keys, nan_to_null(value).alias("_v")).where(F.col("_v").isNotNull())
    if positive_only:
        rows = rows.where(F.col("_v") > 0)
    q = rows.groupBy(*keys).agg(F.percentile("_v", 0.25).alias("q1"), F.percentile("_v", 0.5).alias("median"),
                                F.percentile("_v", 0.75).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")) \
         .withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    j = rows.join(q, keys)
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    g = j.groupBy(*keys).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"), F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    return g


def approx_quantiles(df: DataFrame, value: str, keys: Sequence[str], probs=(0.05, 0.25, 0.5, 0.75, 0.95),
                     accuracy: int = 10_000) -> DataFrame:
    """Exact n and approximate quantiles per group with a bounded-memory sketch.

    ``percentile_approx`` keeps a fixed-size summary per group (relative rank error about 1/accuracy), so a
    group holding a third of all rows costs no more memory than a small one, and partial summaries merge
    map-side before the shuffle.
    """
    keys = _keys(keys)
    v = nan_to_null(value)
    g = df.groupBy(*keys).agg(F.count(v).alias("n"), F.percentile_approx(v, list(probs), accuracy).alias("_q"))
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    return g.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


__all__ = [name for name in dir() if not name.startswith("_")] + ["SEASON_ORDER"]
