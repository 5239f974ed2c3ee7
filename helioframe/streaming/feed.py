"""Streaming jobs over the readings feed: daily irradiation and rule alerts kept current as rows arrive.

The feed is read with Structured Streaming. Each micro-batch is merged into a current-readings table
partitioned by day (the job's state: latest correction per sensor and interval), and every view is then
recomputed for the days the batch touched only and replaces those day partitions of its own table.

Why this shape:

* No row is dropped for lateness: the state is a table, not a watermarked in-memory aggregate, so a
  reading that arrives months late still updates its day.
* A correction replaces the row it revises: the merge keeps the latest ``ingested_at`` (then the highest
  ``reading_id``) per sensor and time, and the views are recomputed from the merged rows.
* Restarts neither lose nor double rows: the stream's checkpoint records which input was committed, and a
  batch replayed after a failure merges to the same table (the merge is idempotent) and gives the same
  views. All tables are versioned: a day's rows stay readable until its new files are complete and listed.
  Quarantined rows form one partition per batch, which a replay replaces.
* Work per batch grows with the days it touches, not with the table: only those day partitions are read
  and rewritten.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helioframe.functions.stats import nan_to_null
from helioframe.operators.outages import outages, slot_days
from helioframe.operators.quality import solar_rules, split_by_rules
from helioframe.plans.readings_quality import RULES_SQL
from helioframe.plans.readings_sql import nn, with_current
from helioframe.session import scratch_path
from helioframe.sources.readings import (CURRENT_COLUMNS, current_readings, current_table, upsert_current_readings,
                                         with_reading_time)
from helioframe.sources.tables import read_table, table_path
from helioframe.sources.versioned import VersionedTable

# A view maps current readings of some days to rows carrying a ``day`` column.
View = Callable[[DataFrame], DataFrame]


def readings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The readings feed at ``path`` (a Parquet file or a landing folder of them) as a stream.

    The schema is taken from the files present now; on a landing folder each trigger picks up the files
    that arrived since the last one, oldest first. The path is given to the file source as a one-element
    glob, which lets a single file stand for the whole feed as well as a folder.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.parquet(f"{parent}/{{{name}}}")


def daily_energy(current: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor and calendar day: current rows, irradiation in kWh/m² and peak GHI.

    Irradiation sums ``max(ghi, 0)`` over readings with a GHI value, times the sensor's interval in hours,
    in kWh. The sum is taken per sensor and day first and multiplied by the interval after, so the join with
    the sensor table sees one row per sensor and day, not one per reading.
    """
    ghi = nan_to_null("ghi")
    per_day = (current.withColumn("day", F.to_date("ts"))
               .groupBy("sensor_id", "day")
               .agg(F.count(F.lit(1)).alias("readings"),
                    F.sum(F.when(ghi.isNotNull(), F.greatest(ghi, F.lit(0.0)))).alias("_wh_per_minute"),
                    F.max(ghi).alias("peak_ghi")))
    intervals = sensors.select("sensor_id", F.col("interval_minutes").cast("double").alias("_minutes"))
    return (per_day.join(intervals, "sensor_id", "left")
            .select("sensor_id", "day", "readings",
                    (F.col("_wh_per_minute") * F.col("_minutes") / 60.0 / 1000.0).alias("energy_kwh_m2"),
                    "peak_ghi"))


def daily_rule_counts(current: DataFrame) -> DataFrame:
    """Per sensor, day and solar rule: the number of current readings breaking it (zeros included)."""
    rules = solar_rules()
    counted = (current.withColumn("day", F.to_date("ts"))
               .groupBy("sensor_id", "day")
               .agg(*[F.count_if(c).alias(name) for name, c in rules.items()]))
    pairs = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counted.select("sensor_id", "day", F.expr(f"stack({len(rules)}, {pairs}) AS (rule, violations)"))


def rule_alerts(counts: DataFrame) -> DataFrame:
    """Only the sensor-day-rule cells with at least one violation."""
    return counts.where(F.col("violations") > 0).select("sensor_id", "day", "rule", "violations")


def start_feed_stream(feed: DataFrame, current_path: str, checkpoint_path: str, views: Mapping[str, tuple[View, str]],
                      quarantine_path: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start a stream that keeps ``current_path`` and every view table current as the feed arrives.

    ``views`` maps a name to (function of current readings, table path). With ``quarantine_path`` the
    arriving rows of each batch that break a solar rule are written to a table with one partition per batch.
    ``available_now`` processes what has arrived and stops; otherwise the stream runs until stopped.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = current_table(spark, current_path, batch)
        days = upsert_current_readings(table, batch)
        if not days:
            return
        touched = table.read(days).select(*CURRENT_COLUMNS)
        for view, path in views.values():
            rows = view(touched)
            VersionedTable(spark, path, rows.schema, "day").replace(rows, days)
        if quarantine_path is not None:
            bad, _ = split_by_rules(with_reading_time(batch).where(F.col("ts").isNotNull()))
            bad = bad.withColumn("arrival", F.lit(batch_id))
            VersionedTable(spark, quarantine_path, bad.schema, "arrival").replace(bad, [str(batch_id)])

    writer = feed.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an available-now stream to finish and raise its failure, if any."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def _stream_view(spark: SparkSession, feed_path: str, work_dir: str, name: str, view: View,
                 max_files_per_trigger: int | None, quarantine: bool = False) -> DataFrame:
    """Stream the feed into one view table below ``work_dir`` and return that table."""
    feed = readings_stream(spark, feed_path, max_files_per_trigger)
    path = os.path.join(work_dir, name)
    query = start_feed_stream(feed, os.path.join(work_dir, "current"), os.path.join(work_dir, "checkpoint"),
                              {name: (view, path)}, os.path.join(work_dir, "quarantine") if quarantine else None)
    run_to_end(query)
    no_readings = spark.createDataFrame([], spark.read.parquet(feed_path).schema)
    columns = view(with_reading_time(no_readings).select(*CURRENT_COLUMNS)).schema
    return VersionedTable(spark, path, columns, "day").read()


def stream_daily_energy(spark: SparkSession, feed_path: str, sensors: DataFrame, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed at ``feed_path`` into a daily irradiation table below ``work_dir``; return that table.

    Rerunning with the same ``work_dir`` resumes from the last committed batch.
    """
    return _stream_view(spark, feed_path, work_dir, "daily_energy", lambda current: daily_energy(current, sensors),
                        max_files_per_trigger)


def stream_rule_alerts(spark: SparkSession, feed_path: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed at ``feed_path`` into alert and quarantine tables below ``work_dir``; return the alerts.

    Rerunning with the same ``work_dir`` resumes from the last committed batch.
    """
    return _stream_view(spark, feed_path, work_dir, "rule_alerts", lambda current: rule_alerts(daily_rule_counts(current)),
                        max_files_per_trigger, quarantine=True)


def stream_sensor_outages(spark: SparkSession, feed_path: str, sensors: DataFrame, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed at ``feed_path`` into a table of each sensor-day's gaps below ``work_dir``; return the outages.

    Rerunning with the same ``work_dir`` resumes from the last committed batch.
    """
    return outages(_stream_view(spark, feed_path, work_dir, "slot_days", lambda current: slot_days(current, sensors),
                                max_files_per_trigger))


def streaming_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily irradiation per sensor, kept by streaming the stored readings into a fresh work folder."""
    return stream_daily_energy(spark, table_path(data_dir, "readings"), read_table(spark, data_dir, "sensors"),
                               scratch_path(spark, "daily-energy-stream"))


def streaming_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per sensor, day and rule, kept by streaming the stored readings into a fresh work folder."""
    return stream_rule_alerts(spark, table_path(data_dir, "readings"), scratch_path(spark, "rule-alert-stream"))


def streaming_sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals in a row without a GHI value per sensor, kept by streaming the stored readings into a fresh work folder."""
    return stream_sensor_outages(spark, table_path(data_dir, "readings"), read_table(spark, data_dir, "sensors"),
                                 scratch_path(spark, "outage-stream"))


def daily_energy_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same daily irradiation computed in one batch over the current readings."""
    return daily_energy(current_readings(spark, data_dir), read_table(spark, data_dir, "sensors"))


def rule_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rule alerts computed in one batch over the current readings."""
    return rule_alerts(daily_rule_counts(current_readings(spark, data_dir)))


DAILY_ENERGY_SQL = with_current(f"""
SELECT c.sensor_id, CAST(c.ts AS DATE) AS day, count(*) AS readings,
  sum(CASE WHEN {nn('ghi')} IS NOT NULL THEN greatest({nn('ghi')}, 0) END)
    * any_value(s.interval_minutes) / 60.0 / 1000.0 AS energy_kwh_m2,
  max({nn('ghi')}) AS peak_ghi
FROM current_readings c LEFT JOIN sensors s USING (sensor_id)
GROUP BY c.sensor_id, CAST(c.ts AS DATE)
""")

RULE_ALERTS_SQL = with_current(" UNION ALL ".join(
    f"SELECT sensor_id, CAST(ts AS DATE) AS day, '{name}' AS rule, count(*) AS violations FROM current_readings "
    f"WHERE {cond} GROUP BY sensor_id, CAST(ts AS DATE)"
    for name, cond in RULES_SQL.items()))

SENSOR_OUTAGES_SQL = with_current(f""", slots AS (
  SELECT sensor_id, interval_minutes AS step, time_bucket(to_minutes(interval_minutes), ts, TIMESTAMP '1970-01-01') AS slot,
    bool_or({nn('ghi')} IS NOT NULL) AS valued
  FROM current_readings JOIN sensors USING (sensor_id) GROUP BY ALL),
span AS (SELECT sensor_id, step, unnest(generate_series(min(slot), max(slot), to_minutes(step))) AS slot FROM slots GROUP BY sensor_id, step),
missing AS (
  SELECT sensor_id, step, slot, slot - to_minutes(CAST(step * row_number() OVER (PARTITION BY sensor_id ORDER BY slot) AS INT)) AS run
  FROM span LEFT JOIN slots USING (sensor_id, step, slot) WHERE valued IS NOT TRUE)
SELECT sensor_id, min(slot) AS start_ts, max(slot) AS last_ts, count(*) AS slots FROM missing GROUP BY sensor_id, run
""")
