"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.llm.tables import stored


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """One round: neighbours move to the smallest node near them, first the larger ones, then the smaller ones."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    moved = larger.join(least, "a")
    lower = moved.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node that it reaches, for every node of `links(a, b)` but the smallest ones.

    Each round hangs nodes on smaller ones until every component is a star around its smallest node. Rounds grow with
    the logarithm of the longest path, and every round is written to the shared folder.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == mark or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark, links = now, stored(_hang_on_smallest(links))
