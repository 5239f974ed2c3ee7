"""Reading the stored tables by name from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sites",
    "model_specs",
    "sensors",
    "readings",
    "export_lines",
    "daily_ghi",
    "passenger_traffic",
    "weather_monthly",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table; Catalyst prunes columns and pushes filters into this scan."""
    return spark.read.parquet(table_path(data_dir, name))
