"""Row features: lags, trailing and prior rolling statistics, differences, calendar and cyclical encodings,
clear-sky ratios, one-hot codes and the ordered series frame.

All look-back features of one call share one window specification over the blocked frame of
``helioframe.operators.ordered``, so Spark evaluates them in a single window pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.functions.calendar import cyclical, season_of_month
from helioframe.functions.stats import nan_to_null
from helioframe.operators.ordered import lookback_window, own_rows, with_lookback, with_positions, month_block


def lag_exprs(spec: Mapping[str, Sequence[int]], w) -> list[Column]:
    """``c_lag_k``: the value k rows earlier (null before the k-th row or where that value is null)."""
    return [F.lag(F.col(c), k).over(w).alias(f"{c}_lag_{k}") for c, ks in spec.items() for k in ks]


def _guarded(stat, c: Column, frame, n: int) -> Column:
    return F.when(F.count(c).over(frame) == n, stat(c).over(frame))


def rolling_exprs(spec: Mapping[str, Sequence[int]], w, prior: bool = False) -> list[Column]:
    """Trailing mean and sample std over n rows; with ``prior`` the n rows before the current one.

    Null unless all n values in the frame are present.
    """
    out = []
    for c, ns in spec.items():
        v = nan_to_null(c)
        for n in ns:
            frame = w.rowsBetween(-n, -1) if prior else w.rowsBetween(1 - n, 0)
            tag = "prior" if prior else "roll"
            out.append(_guarded(F.avg, v, frame, n).alias(f"{c}_{tag}_mean_{n}"))
            out.append(_guarded(F.stddev_samp, v, frame, n).alias(f"{c}_{tag}_std_{n}"))
    return out


def diff_exprs(spec: Mapping[str, Sequence[int]], w) -> list[Column]:
    """``c_diff_k`` = value − value k rows earlier; null if either is null or NaN."""
    return [(nan_to_null(c) - F.lag(nan_to_null(c), k).over(w)).alias(f"{c}_diff_{k}") for c, ks in spec.items() for k in ks]


def lookback_features(df: DataFrame, keys: Sequence[str], ts: str, build, lookback: int, keep: Sequence[str] = (),
                      block: Column | None = None) -> DataFrame:
    """Evaluates ``build(window)`` (a list of window expressions) over blocked frames with ``lookback`` halo rows."""
    keys = list(keys)
    frame = with_lookback(df, keys, [ts], lookback, block if block is not None else month_block(ts), ts)
    w = lookback_window(keys)
    out = frame.select(*keys, ts, *keep, "_blk", "_halo", *build(w))
    return own_rows(out)


def lag_features(df: DataFrame, spec: Mapping[str, Sequence[int]], keys=("sensor_id",), ts="ts") -> DataFrame:
    lookback = max(k for ks in spec.values() for k in ks)
    return lookback_features(df, keys, ts, lambda w: lag_exprs(spec, w), lookback)


def rolling_stats(df: DataFrame, spec: Mapping[str, Sequence[int]], keys=("sensor_id",), ts="ts",
                  prior: bool = False) -> DataFrame:
    lookback = max(n for ns in spec.values() for n in ns)
    return lookback_features(df, keys, ts, lambda w: rolling_exprs(spec, w, prior), lookback)


def differences(df: DataFrame, spec: Mapping[str, Sequence[int]], keys=("sensor_id",), ts="ts") -> DataFrame:
    lookback = max(k for ks in spec.values() for k in ks)
    return lookback_features(df, keys, ts, lambda w: diff_exprs(spec, w), lookback)


def calendar_columns(ts: str = "ts") -> list[Column]:
    """Hour, day, month, day of year, quarter, weekend flag and sine/cosine of hour, month and day of year."""
    t = F.col(ts)
    hour, month, doy = F.hour(t), F.month(t), F.dayofyear(t)
    hs, hc = cyclical(hour, 24)
    ms, mc = cyclical(month, 12)
    ds, dc = cyclical(doy, 365)
    return [
        hour.alias("hour"), F.dayofmonth(t).alias("day"), month.alias("month"), doy.alias("day_of_year"),
        F.quarter(t).alias("quarter"), (F.weekday(t) >= 5).cast("int").alias("is_weekend"),
        hs.alias("hour_sin"), hc.alias("hour_cos"), ms.alias("month_sin"), mc.alias("month_cos"),
        ds.alias("doy_sin"), dc.alias("doy_cos"),
    ]


def season_columns(month: Column, fall_name: str = "is_fall") -> list[Column]:
    """Season name, four 0/1 season flags and the overlapping June–September monsoon flag."""
    from helioframe.functions.calendar import MONSOON_MONTHS, SEASON_MONTHS

    flags = [month.isin(*SEASON_MONTHS[s]).cast("int").alias(n) for s, n in
             (("Winter", "is_winter"), ("Spring", "is_spring"), ("Summer", "is_summer"), ("Fall", fall_name))]
    return [season_of_month(month).alias("season"), *flags, month.isin(*MONSOON_MONTHS).cast("int").alias("is_monsoon")]


# Caps of the measured-to-clear-sky ratios.
RATIO_CAPS = {"ghi": 1.2, "dni": 1.2, "dhi": 3.0}


def clearness_columns(caps: Mapping[str, float] = RATIO_CAPS, eps: float = 1e-6) -> list[Column]:
    """``c_ratio`` = c / (clearsky_c + eps) clipped to [0, cap]; null if either input is null or NaN."""
    out = []
    for c, cap in caps.items():
        r = F.try_divide(nan_to_null(c), nan_to_null(f"clearsky_{c}") + eps)
        out.append(F.when(r.isNull(), None).when(r < 0, 0.0).when(r > cap, cap).otherwise(r).alias(f"{c}_ratio"))
    return out


def one_hot(df: DataFrame, column: str, levels: Sequence | None = None, prefix: str | None = None) -> DataFrame:
    """One 0/1 column per level (ascending); null gives all zeros; the source column is dropped.

    Without ``levels``, the distinct non-null values are collected; the code space of a category column is
    small, so only that short list reaches the driver.
    """
    if levels is None:
        levels = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()]
    prefix = prefix or column
    flags = [F.coalesce(F.col(column) == F.lit(v), F.lit(False)).cast("int").alias(f"{prefix}_{v}") for v in levels]
    rest = [c for c in df.columns if c != column]
    return df.select(*rest, *flags)


def series_frame(df: DataFrame, keys=("sensor_id",), ts="ts", regressor="temperature", target="ghi") -> DataFrame:
    """Rows with time, regressor and target all present (NaN counts as missing), numbered 0.. by time per key."""
    keys = list(keys)
    rows = df.select(*keys, ts, nan_to_null(regressor).alias(regressor), nan_to_null(target).alias(target)).where(
        F.col(ts).isNotNull() & F.col(regressor).isNotNull() & F.col(target).isNotNull())
    pos = with_positions(rows, keys, [ts], month_block(ts))
    return pos.select(*keys, "pos", ts, regressor, target)
