"""Outages of sensors: runs of intervals without a GHI value, kept per day and joined across midnight.

A day is cut into slots of the sensor's interval. Per sensor and day one small row tells where readings and values start
and end and which runs in between have no value. A late row changes its own day's row only; the runs that cross midnight
follow from the rows of successive days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.functions.stats import nan_to_null

MINUTES_PER_DAY = 24 * 60


def slot_days(current: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor and ``day``: first and last slot with a reading and with a value, and the ``gaps`` between values.

    Slots are numbered through from 1970, so that slots on both sides of midnight are neighbours. Sensors without an
    interval have no slots and are left out.
    """
    intervals = sensors.select("sensor_id", F.col("interval_minutes").cast("int").alias("minutes")).where("minutes > 0").distinct()
    minute = F.hour("ts") * 60 + F.minute("ts")
    rows = current.select("sensor_id", F.to_date("ts").alias("day"), minute.alias("minute"), nan_to_null("ghi").isNotNull().alias("valued"))
    slot = F.floor(F.col("minute") / F.col("minutes"))
    absolute = F.unix_date("day").cast("long") * F.ceil(F.lit(MINUTES_PER_DAY) / F.col("minutes")) + slot
    rows = rows.join(intervals, "sensor_id").select("sensor_id", "day", "minutes", "valued", absolute.alias("slot"))
    days = rows.groupBy("sensor_id", "day", "minutes").agg(
        F.min("slot").alias("first_reading"), F.max("slot").alias("last_reading"),
        F.array_sort(F.collect_set(F.when(F.col("valued"), F.col("slot")))).alias("values"))

    def gap(before: Column, k: Column) -> Column:
        return F.struct((before + 1).alias("start"), (F.get("values", k + 1) - 1).alias("last"))

    gaps = F.filter(F.transform("values", gap), lambda found: found["start"] <= found["last"])
    return days.select("sensor_id", "day", "minutes", "first_reading", "last_reading", F.get("values", F.lit(0)).alias("first_value"),
                       F.element_at(F.when(F.size("values") > 0, F.col("values")), -1).alias("last_value"), gaps.alias("gaps"))


def outages(days: DataFrame) -> DataFrame:
    """Maximal runs of slots without a value from the rows of ``slot_days``, one row per sensor and run."""
    key = ["sensor_id", "minutes"]
    inside = days.select(*key, F.explode("gaps").alias("gap")).select(*key, "gap.start", "gap.last")
    # The slots before a sensor's first reading and after its last one close its first and last run.
    span = days.groupBy(*key).agg((F.min("first_reading") - 1).alias("before"), (F.max("last_reading") + 1).alias("after"))
    edges = span.select(*key, F.explode(F.array("before", "after")).alias("first_value")).withColumn("last_value", F.col("first_value"))
    known = days.where(F.col("first_value").isNotNull()).select(*key, "first_value", "last_value").unionByName(edges)
    before = F.lag("last_value").over(Window.partitionBy("sensor_id").orderBy("first_value"))
    between = known.select(*key, (before + 1).alias("start"), (F.col("first_value") - 1).alias("last"))
    slots_a_day = F.ceil(F.lit(MINUTES_PER_DAY) / F.col("minutes"))

    def time(slot: str) -> Column:
        day = F.date_from_unix_date(F.floor(F.col(slot) / slots_a_day).cast("int")).cast("timestamp_ntz")
        return day + F.make_dt_interval(mins=(F.pmod(F.col(slot), slots_a_day) * F.col("minutes")).cast("int"))

    return between.where("start <= last").unionByName(inside).select(
        "sensor_id", time("start").alias("start_ts"), time("last").alias("last_ts"), (F.col("last") - F.col("start") + 1).alias("slots"))
