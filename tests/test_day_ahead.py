"""Day-ahead GHI: better than yesterday's values, and blind to what the forecast day itself brings."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helioframe.plans.day_ahead import day_ahead_forecast, day_ahead_from
from helioframe.sources.readings import current_readings

KEY = ["sensor_id", "ts"]


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_yesterday(spark, table_set):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    out = day_ahead_forecast(spark, data_dir).toPandas().sort_values(KEY).reset_index(drop=True)
    rows = current_readings(spark, data_dir).select(*KEY, "ghi").toPandas().dropna().sort_values(KEY)
    rows["day"] = rows.ts.dt.date
    rows["baseline"] = rows.groupby(["sensor_id", rows.ts.dt.hour, rows.ts.dt.minute]).ghi.shift()
    number = rows.groupby("sensor_id").day.rank("dense")
    test = rows[number > np.floor(0.8 * number.groupby(rows.sensor_id).transform("max"))].reset_index(drop=True)
    pd.testing.assert_frame_equal(out[[*KEY, "actual", "baseline"]], test[[*KEY, "ghi", "baseline"]].rename(columns={"ghi": "actual"}), check_dtype=False)
    assert out.predicted.notna().all()
    known = out.dropna(subset="baseline")
    error = {c: np.sqrt(((known.actual - known[c]) ** 2).mean()) for c in ("predicted", "baseline")}
    assert error["predicted"] < 0.8 * error["baseline"]


def test_a_day_does_not_change_its_own_forecast(spark, sf0001):
    current = current_readings(spark, sf0001)
    before = day_ahead_from(current).toPandas().set_index(KEY).predicted
    day = sorted(set(before.index.get_level_values("ts").date))[-4]
    later = [(int(sensor), ts.to_pydatetime(), True) for sensor, ts in before.index if ts.date() >= day]
    hit = spark.createDataFrame(later, "sensor_id long, ts timestamp_ntz, hit boolean")
    ghi = F.when(F.col("hit"), F.col("ghi") * 0.1 + 7).otherwise(F.col("ghi"))
    changed = current.join(hit, KEY, "left").withColumn("ghi", ghi).withColumn("temperature", F.lit(1.0))
    after = day_ahead_from(changed).toPandas().set_index(KEY).predicted.reindex(before.index)
    upto = before.index.get_level_values("ts").date <= day
    assert np.allclose(before[upto], after[upto], rtol=1e-12) and not np.allclose(before, after)


def test_sensors_without_train_days_or_clear_sky(spark):
    columns = "sensor_id long, ts timestamp_ntz, ghi double, clearsky_ghi double, solar_zenith_angle double"
    at = lambda hour: pd.Timestamp(2022, 5, 1, hour).to_pydatetime()
    rows = [(1, at(12), 500.0, 800.0, 30.0), (1, at(13), None, 800.0, 30.0), (2, at(12), 1.0, None, 60.0), (2, at(0), 0.0, float("nan"), None)]
    found = {(r.sensor_id, r.ts): (r.baseline, round(r.predicted)) for r in day_ahead_from(spark.createDataFrame(rows, columns)).collect()}
    assert found == {(1, at(12)): (None, 800), (2, at(12)): (None, 510), (2, at(0)): (None, 0)}
    assert day_ahead_from(spark.createDataFrame([], columns)).count() == 0
