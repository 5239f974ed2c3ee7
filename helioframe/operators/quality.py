"""Domain rules, rule-based quarantine, IQR and z-score outlier screens, and the irradiance closure check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from helioframe.functions.stats import nan_to_null
from helioframe.operators.profiling import wide_to_long


def solar_rules(temperature_range=(-50.0, 60.0)) -> dict[str, Column]:
    """The solar domain rules, in reporting order. A comparison with null or NaN never violates."""
    v = nan_to_null
    lo, hi = temperature_range
    return {
        "ghi_above_clearsky": F.coalesce(v("ghi") > v("clearsky_ghi"), F.lit(False)),
        "dni_above_clearsky": F.coalesce(v("dni") > v("clearsky_dni"), F.lit(False)),
        "dhi_above_clearsky": F.coalesce(v("dhi") > v("clearsky_dhi"), F.lit(False)),
        "negative_irradiance": F.coalesce(v("ghi") < 0, F.lit(False)) | F.coalesce(v("dni") < 0, F.lit(False))
        | F.coalesce(v("dhi") < 0, F.lit(False)),
        "temperature_range": F.coalesce((v("temperature") < lo) | (v("temperature") > hi), F.lit(False)),
    }


def any_rule(rules: Mapping[str, Column]) -> Column:
    out = None
    for c in rules.values():
        out = c if out is None else out | c
    return out


def validate_rules(df: DataFrame, rules: Mapping[str, Column] | None = None, keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Per key and rule: rows, violations and their percentage, plus ``any_rule`` counting each row once."""
    rules = dict(rules or solar_rules())
    keys = list(keys)
    names = [*rules, "any_rule"]
    conds = [*rules.values(), any_rule(rules)]
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                              *[F.count_if(c).alias(f"_{i}_violations") for i, c in enumerate(conds)])
    long = wide_to_long(g, [*keys, "rows"], names, ["violations"], label="rule")
    return long.select(*keys, "rule", "rows", "violations", (100.0 * F.col("violations") / F.col("rows")).alias("pct"))


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Comma-separated names of the rules a row breaks, in rule order; empty string when none."""
    return F.concat_ws(",", *[F.when(c, F.lit(name)) for name, c in rules.items()])


def split_by_rules(df: DataFrame, rules: Mapping[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """(violating rows with a ``broken`` column, clean rows). One scan classifies each row once."""
    rules = dict(rules or solar_rules())
    flagged = df.withColumn("broken", broken_rules(rules))
    return flagged.where(F.col("broken") != ""), flagged.where(F.col("broken") == "").drop("broken")


def iqr_fences(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Wide table of q1, q3, n, min and max per key and column (columns ``_{i}_stat``)."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"_{i}_n"), F.percentile(v, 0.25).alias(f"_{i}_q1"),
                 F.percentile(v, 0.75).alias(f"_{i}_q3"), F.min(v).alias(f"_{i}_min"), F.max(v).alias(f"_{i}_max")]
    g = df.groupBy(*keys).agg(*aggs)
    for i, _ in enumerate(columns):
        iqr = F.col(f"_{i}_q3") - F.col(f"_{i}_q1")
        g = g.withColumn(f"_{i}_lower", F.col(f"_{i}_q1") - 1.5 * iqr).withColumn(f"_{i}_upper", F.col(f"_{i}_q3") + 1.5 * iqr)
    return g


def iqr_outlier_summary(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Per key and column: n, quartiles, 1.5·IQR fences, outliers strictly outside them, their share, min, max.

    The fences (one row per key) are joined back to the rows for a second counting aggregation.
    """
    keys = list(keys)
    fences = iqr_fences(df, columns, keys)
    fence_cols = [f"_{i}_{s}" for i in range(len(columns)) for s in ("lower", "upper")]
    j = df.select(*keys, *[nan_to_null(c).alias(f"_v{i}") for i, c in enumerate(columns)]).join(
        fences.select(*keys, *fence_cols), keys)
    counts = j.groupBy(*keys).agg(*[
        F.count_if((F.col(f"_v{i}") < F.col(f"_{i}_lower")) | (F.col(f"_v{i}") > F.col(f"_{i}_upper"))).alias(f"_{i}_outliers")
        for i in range(len(columns))])
    g = fences.join(counts, keys, "left")
    stats = ["n", "q1", "q3", "lower", "upper", "outliers", "min", "max"]
    long = wide_to_long(g, keys, list(columns), stats)
    return long.select(*keys, "column_name", "n", "q1", "q3", "lower", "upper",
                       F.coalesce("outliers", F.lit(0)).alias("outliers"),
                       F.try_divide(100.0 * F.col("outliers"), F.col("n").cast("double")).alias("pct"), "min", "max")


def iqr_outlier_rows(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("sensor_id",), ts: str = "ts",
                     n_show: int = 10) -> DataFrame:
    """The ``n_show`` earliest outliers per key and column with their value and side.

    Only outlying cells are exploded; the per-group limit is a ranking window that Spark evaluates with a
    group limit before the shuffle, so no group is collected whole.
    """
    keys = list(keys)
    fences = iqr_fences(df, columns, keys)
    fence_cols = [f"_{i}_{s}" for i in range(len(columns)) for s in ("lower", "upper")]
    j = df.select(*keys, ts, *[nan_to_null(c).alias(f"_v{i}") for i, c in enumerate(columns)]).join(
        fences.select(*keys, *fence_cols), keys)
    cells = []
    for i, c in enumerate(columns):
        v, lo, hi = F.col(f"_v{i}"), F.col(f"_{i}_lower"), F.col(f"_{i}_upper")
        side = F.when(v < lo, "low").when(v > hi, "high")
        cells.append(F.when(side.isNotNull(), F.struct(F.lit(c).alias("column_name"), v.alias("value"), side.alias("side"))))
    out = j.select(*keys, ts, F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("_c"))
    out = out.select(*keys, ts, "_c.column_name", "_c.value", "_c.side")
    w = Window.partitionBy(*keys, "column_name").orderBy(ts)
    return out.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n_show) \
        .select(*keys, "column_name", "rank", ts, "value", "side")


def closure_check(df: DataFrame, keys: Sequence[str] = ("sensor_id",), tol: float = 50.0) -> DataFrame:
    """Checks GHI = DNI·cos(zenith) + DHI within ``tol`` on daytime rows (zenith below 90°)."""
    keys = list(keys)
    ghi, dni, dhi, z = (nan_to_null(c) for c in ("ghi", "dni", "dhi", "solar_zenith_angle"))
    ok = ghi.isNotNull() & dni.isNotNull() & dhi.isNotNull() & z.isNotNull() & (z < 90)
    gap = F.abs(ghi - (dni * F.cos(F.radians(z)) + dhi))
    rows = df.where(ok).select(*keys, gap.alias("_gap"))
    g = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("checked"), F.count_if(F.col("_gap") > tol).alias("failed"),
                                F.avg("_gap").alias("mean_abs_gap"))
    all_keys = df.select(*keys).distinct()
    g = all_keys.join(g, keys, "left")
    checked = F.coalesce("checked", F.lit(0).cast("bigint"))
    return g.select(*keys, checked.alias("checked"), F.coalesce("failed", F.lit(0).cast("bigint")).alias("failed"),
                    F.when(checked > 0, 100.0 * F.col("failed") / checked).alias("pct_failed"), "mean_abs_gap")


def zscore_outliers(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("sensor_id",), ts: str = "ts",
                    limit: float = 3.0) -> DataFrame:
    """Cells more than ``limit`` population standard deviations from their key's mean, one row per cell."""
    keys = list(keys)
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(c)
        aggs += [F.avg(v).alias(f"_m{i}"), F.stddev_pop(v).alias(f"_s{i}")]
    stats = df.groupBy(*keys).agg(*aggs)
    j = df.select(*keys, ts, *[nan_to_null(c).alias(f"_v{i}") for i, c in enumerate(columns)]).join(stats, keys)
    cells = []
    for i, c in enumerate(columns):
        v, m, s = F.col(f"_v{i}"), F.col(f"_m{i}"), F.col(f"_s{i}")
        out = (s > 0) & (F.abs(v - m) > limit * s)
        cells.append(F.when(out, F.struct(F.lit(c).alias("column_name"), v.alias("value"), ((v - m) / s).alias("z"))))
    e = j.select(*keys, ts, F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("_c"))
    return e.select(*keys, ts, "_c.column_name", "_c.value", "_c.z")
