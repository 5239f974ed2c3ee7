"""The readings feed: valid reading times, the current-readings table and its upserts.

The feed arrives in ingestion order and carries exact repeats (same ``reading_id``) and corrections (a new
``reading_id`` for a sensor and interval already seen, with a later ``ingested_at``). The current table holds
one row per sensor and reading time: the latest correction, ties to the highest ``reading_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.functions.calendar import timestamp_from_parts
from helioframe.operators.ordered import month_block
from helioframe.session import scratch_path
from helioframe.sources.tables import read_table
from helioframe.sources.versioned import VersionedTable

KEY = ("sensor_id", "ts")

# Measurement columns of a reading, in stored order.
MEASUREMENTS = (
    "ghi", "dni", "dhi", "clearsky_ghi", "clearsky_dni", "clearsky_dhi", "temperature", "relative_humidity",
    "wind_speed", "pressure", "solar_zenith_angle", "surface_albedo", "ozone", "snow_depth", "cloud_type",
    "fill_flag",
)
# Numeric measurement columns used by the profiling and correlation jobs (ids, time parts and the flag excluded).
NUMERIC_COLUMNS = (
    "ghi", "dni", "dhi", "clearsky_ghi", "clearsky_dni", "clearsky_dhi", "temperature", "relative_humidity",
    "wind_speed", "pressure", "solar_zenith_angle", "surface_albedo", "ozone", "snow_depth", "cloud_type",
)
CURRENT_COLUMNS = ("sensor_id", "ts", "reading_id", "site_id", *MEASUREMENTS, "ingested_at")


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Adds ``ts`` built from the time parts; null when the parts form no valid time."""
    return readings.withColumn("ts", timestamp_from_parts())


def invalid_time_rows(readings: DataFrame) -> DataFrame:
    """Distinct reading rows whose time parts form no valid calendar time (month 13, 30 February, hour 24)."""
    return (
        with_reading_time(readings)
        .where(F.col("ts").isNull())
        .select("reading_id", "year", "month", "day", "hour", "minute")
        .dropDuplicates(["reading_id"])
    )


def latest_per_key(rows: DataFrame, keys=KEY, order=("ingested_at", "reading_id")) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Rows are shuffled as they are and columns that a job does not use are never read.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return rows.withColumn("_nth", F.row_number().over(newest_first)).where("_nth = 1").drop("_nth")


def current_readings_from(readings: DataFrame) -> DataFrame:
    """Current readings of a feed DataFrame: valid time, one row per sensor and time, latest correction wins.

    Rows are dealt by sensor and month, so features that look back within these blocks need no further shuffle.
    """
    valid = with_reading_time(readings).where(F.col("ts").isNotNull()).select(*CURRENT_COLUMNS)
    month = month_block("ts")
    return latest_per_key(valid.repartition("sensor_id", month), ("sensor_id", month, "ts"))


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings of the stored feed."""
    return current_readings_from(read_table(spark, data_dir, "readings"))


def feed_audit(readings: DataFrame, current: DataFrame) -> DataFrame:
    """Counts of one feed: rows, rows with invalid time parts, distinct readings and current rows."""
    timed = with_reading_time(readings)
    totals = timed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ts").isNull()).alias("invalid_time_rows"),
        F.count_distinct("reading_id").alias("distinct_readings"),
    )
    return totals.withColumn("current_rows", F.lit(current.count()))


def current_table(spark: SparkSession, path: str, readings: DataFrame) -> VersionedTable:
    """The table of current readings at ``path``, partitioned by day; the feed ``readings`` gives the column types."""
    columns = with_reading_time(readings).select(*CURRENT_COLUMNS, F.to_date("ts").alias("day"))
    return VersionedTable(spark, path, columns.schema, "day")


def upsert_current_readings(table: VersionedTable, arrivals: DataFrame) -> list[str]:
    """Merge arriving feed rows into the table of current readings; return the days that they touch.

    Only these days are read and written anew. The merge keeps the latest row per sensor and time, so rerunning it with
    the same arrivals, also after a stop part-way, gives the same table.
    """
    valid = with_reading_time(arrivals).where(F.col("ts").isNotNull()).select(*CURRENT_COLUMNS)
    if table.partitions():
        days = [str(r.day) for r in valid.select(F.to_date("ts").alias("day")).distinct().collect()]
        valid = valid.unionByName(table.read(days).select(*CURRENT_COLUMNS))
    else:
        days = None
    return table.replace(latest_per_key(valid).withColumn("day", F.to_date("ts")), days)


def import_readings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the stored feed into the table ``current_readings`` and return it; ``feed_audit`` holds the feed's counts.

    Both lie in ``folder`` or below the shared checkpoint folder. Later corrections go into the same table, by this job
    or by ``upsert_current_readings``. Each import leaves an audit of its own, in a file that is added to the others.
    """
    feed = read_table(spark, data_dir, "readings")
    folder = folder or scratch_path(spark, "readings-import")
    table = current_table(spark, os.path.join(folder, "current_readings"), feed)
    upsert_current_readings(table, feed)
    current = table.read().select(*CURRENT_COLUMNS)
    feed_audit(feed, current).write.mode("append").parquet(os.path.join(folder, "feed_audit"))
    return current
