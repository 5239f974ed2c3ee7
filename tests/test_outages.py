"""Sensor outages: equal to the batch statement in any arrival order, across restarts and midnight."""

import datetime
import os

import pandas as pd
import pytest

from helioframe.operators.outages import outages, slot_days
from helioframe.sources.readings import current_readings
from helioframe.streaming import feed as S
from tests.oracle import assert_frames_match, check_against_sql, duckdb_result

KEY = ["sensor_id", "start_ts"]


def test_outages_match_sql(spark, sf001):
    sensors = spark.read.parquet(os.path.join(sf001, "sensors.parquet"))
    check_against_sql(outages(slot_days(current_readings(spark, sf001), sensors)), sf001, S.SENSOR_OUTAGES_SQL, KEY)


@pytest.mark.parametrize("descending", [False, True])
def test_any_arrival_order_and_a_restart_give_the_batch_result(spark, sf0001, tmp_path, descending):
    rows = pd.read_parquet(os.path.join(sf0001, "readings.parquet")).sort_values("ingested_at", ascending=not descending)
    sensors = spark.read.parquet(os.path.join(sf0001, "sensors.parquet"))
    (tmp_path / "in").mkdir()
    half = len(rows) // 2
    for k, part in enumerate([rows[:half], rows[half:]]):
        part.to_parquet(tmp_path / "in" / f"{k}.parquet", index=False)
        found = S.stream_sensor_outages(spark, str(tmp_path / "in"), sensors, str(tmp_path / "work")).toPandas()
    assert_frames_match(found, duckdb_result(sf0001, S.SENSOR_OUTAGES_SQL), KEY)


def test_late_rows_split_and_close_runs_across_midnight(spark):
    at = lambda day, hour, minute=0: datetime.datetime(2022, 1, day, hour, minute)
    sensors = spark.createDataFrame([(1, 60), (2, 30), (3, 60)], "sensor_id long, interval_minutes int")

    def found(*rows):
        table = spark.createDataFrame(list(rows), "sensor_id long, ts timestamp_ntz, ghi double")
        return sorted(map(tuple, outages(slot_days(table, sensors)).collect()))

    rows = [(1, at(1, 20), 5.0), (1, at(4, 2), 0.0), (2, at(1, 23, 10), None), (2, at(2, 0, 40), float("nan")), (9, at(1, 1), 1.0), (3, at(1, 1), 1.0)]
    half_hours = (2, at(1, 23), at(2, 0, 30), 4)
    assert found(*rows) == [(1, at(1, 21), at(4, 1), 53), half_hours]
    late = (1, at(3, 0), 1.0)
    assert found(*rows, late) == [(1, at(1, 21), at(2, 23), 27), (1, at(3, 1), at(4, 1), 25), half_hours]
    assert found(*rows, late, *[(1, at(3, h), 1.0) for h in range(1, 24)], (1, at(4, 0), 1.0), (1, at(4, 1), 1.0)) == [
        (1, at(1, 21), at(2, 23), 27), half_hours]
