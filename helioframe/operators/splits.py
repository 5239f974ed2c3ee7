"""Train/test splits per series: chronological by position, and seeded random with an exact test size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chronological_split(frame: DataFrame, keys: Sequence[str] = ("sensor_id",), pos: str = "pos",
                        test_size: float = 0.2) -> DataFrame:
    """Adds ``part``: rows with pos < floor(n·(1 − test_size)) are train, the rest test (n per key)."""
    keys = list(keys)
    n = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n") * (1.0 - test_size))
    return frame.join(n, keys).withColumn("part", F.when(F.col(pos) < cut, "train").otherwise("test")).drop("_n")


def random_split(frame: DataFrame, keys: Sequence[str] = ("sensor_id",), ts: str = "ts", test_size: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """Adds ``part`` with exactly ceil(test_size·n) test rows per key.

    Rows are ordered by a 64-bit hash of (seed, key, ts), so membership depends only on those values and not
    on partitioning or row order; the smallest hashes are test.
    """
    keys = list(keys)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col(ts))
    w = Window.partitionBy(*keys).orderBy(h, F.col(ts))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    ranked = frame.withColumn("_r", F.row_number().over(w)).withColumn("_n", n)
    return ranked.withColumn("part", F.when(F.col("_r") <= F.ceil(F.col("_n") * test_size), "test").otherwise("train")) \
        .drop("_r", "_n")
