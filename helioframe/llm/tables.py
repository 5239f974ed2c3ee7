"""Helpers shared by the corpus operators: reading tables, shared folders, size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new folder below `spark.checkpoint.dir`, which every executor can read."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",  # rows that a Python task holds at once
}


def stored(df: DataFrame, settings: dict[str, str] | None = None) -> DataFrame:
    """The rows written to the shared folder and read back: computed once, and safe when an executor is lost.

    Once the rows are written, nothing needs the shuffle files behind them, so Spark is told to delete those.
    Other `settings` of the session hold while the rows are written.
    """
    spark = df.sparkSession
    path = shared_folder(spark)
    wanted = _SETTINGS | (settings or {})
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most `rows` rows; otherwise the join shuffles."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def text_key(text: Column) -> Column:
    """A 64-bit key of a text, so that rows that share an id but not a text stay apart. Null has a key of its own."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())
