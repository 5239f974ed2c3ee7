"""Session helpers: building a local session for tools and tests, and finding the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "helioframe") -> SparkSession:
    """A local session for command-line runs and tests; clusters supply their own session."""
    shared = SparkConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="helioframe-")
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.checkpoint.dir", shared)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    It is read from ``spark.checkpoint.dir``. ``local_session`` sets a temporary folder there; a cluster must name one
    that the driver and all executors share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the shared checkpoint root for one job's intermediate table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str, folder: str | None = None, file_format: str = "parquet") -> DataFrame:
    """Write a job's table as ``folder/name`` and return it read back, so that its plan runs once.

    Without a folder the table gets a new one below the shared checkpoint root. A table that is already there is never
    replaced: Spark stops with an error. ``file_format`` is ``parquet`` or ``csv`` (with a header line).
    """
    path = scratch_path(df.sparkSession, name) if folder is None else os.path.join(folder, name)
    options = {"header": "true"} if file_format == "csv" else {}
    df.write.format(file_format).options(**options).save(path)
    return df.sparkSession.read.schema(df.schema).format(file_format).options(**options).load(path)
