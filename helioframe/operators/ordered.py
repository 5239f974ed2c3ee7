"""Row positions and look-back windows over ordered series, computed in time blocks.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts a key's whole history into one task. Here a series is
cut into blocks (by default calendar months of the order column), so the work spreads over many tasks
even when one key holds a large share of all rows:

1. rows are numbered within their block, and per-block counts with running offsets (a small table of one
   row per key and block) turn that into the 0-based position within the whole key;
2. for windows that look back ``k`` rows, each block also receives the ``k`` rows that precede it (its
   halo, drawn from as many earlier blocks as needed), so lags and trailing frames are exact at block edges.

Positions count rows, not elapsed time: gaps are not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
POS = "pos"
HALO = "_halo"


def month_block(ts: str = "ts") -> Column:
    return F.date_trunc("month", F.col(ts))


def _block_table(blocked: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = blocked.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_start", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("bigint"))


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
                   name: str = POS) -> DataFrame:
    """Adds the 0-based row position within ``keys`` by ``order`` (and the block column).

    ``block`` must not decrease along ``order``: every row of an earlier block sorts before every row of a
    later one. Ties in ``order`` are broken by the remaining columns of the order list only, so give a
    unique order.
    """
    keys, order = list(keys), list(order)
    blocked = df.withColumn(BLOCK, block)
    local = blocked.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, BLOCK).orderBy(*order)) - 1)
    offsets = _block_table(blocked, keys).select(*keys, BLOCK, "_start")
    return local.join(offsets, [*keys, BLOCK]).withColumn(name, (F.col("_start") + F.col("_local")).cast("bigint")) \
        .drop("_start", "_local")


def with_lookback(df: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int,
                  block: Column | None = None, ts: str = "ts") -> DataFrame:
    """Positions plus halo rows: each block also holds the ``lookback`` rows before its first row.

    Evaluate windows over ``lookback_window(keys)`` and then keep ``own_rows(frame)``. The halo source blocks
    are found on the small block table, and the halo rows reach their block by an equi-join on the source
    block, so a key's rows are never gathered into one task.
    """
    keys, order = list(keys), list(order)
    block = month_block(ts) if block is None else block
    blocked = df.withColumn(BLOCK, block)
    table = _block_table(blocked, keys)
    local = blocked.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, BLOCK).orderBy(*order)) - 1)
    own = local.join(table.select(*keys, BLOCK, "_start"), [*keys, BLOCK]) \
        .withColumn(POS, (F.col("_start") + F.col("_local")).cast("bigint")).drop("_start", "_local")
    if lookback <= 0:
        return own.withColumn(HALO, F.lit(False))
    src = table.select(*keys, F.col(BLOCK).alias("_src"), F.col("_start").alias("_s_start"), F.col("_cnt").alias("_s_cnt"))
    tgt = table.select(*keys, F.col(BLOCK).alias("_tgt"), F.col("_start").alias("_t_start"))
    # Source blocks overlapping the lookback rows right before each target block's first row.
    feeds = src.join(tgt, keys).where(
        (F.col("_s_start") < F.col("_t_start")) & (F.col("_s_start") + F.col("_s_cnt") > F.col("_t_start") - lookback)
    ).select(*keys, "_src", "_tgt", "_t_start")
    halo = own.join(feeds, [own[k] == feeds[k] for k in keys] + [own[BLOCK] == feeds["_src"]]) \
        .where((own[POS] >= feeds["_t_start"] - lookback) & (own[POS] < feeds["_t_start"]))
    halo = halo.select(*[own[c] for c in own.columns if c != BLOCK], feeds["_tgt"].alias(BLOCK)).select(*own.columns)
    return own.withColumn(HALO, F.lit(False)).unionByName(halo.withColumn(HALO, F.lit(True)))


def lookback_window(keys: Sequence[str]):
    return Window.partitionBy(*keys, BLOCK).orderBy(POS)


def own_rows(frame: DataFrame) -> DataFrame:
    return frame.where(~F.col(HALO)).drop(HALO, BLOCK)
