"""The two-regime forecast: every test row once, zeros at night, daytime ARIMA by day."""

import os

from pyspark.sql import functions as F

from helioframe.plans import studies as St
from helioframe.sources.readings import current_readings


def test_two_regime_covers_test_rows(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = St.two_regime_forecast(spark, data_dir).toPandas()
    cur = current_readings(spark, data_dir).where(F.col("ghi").isNotNull() & ~F.isnan("ghi")).toPandas()
    # Brute force: the last rows of each sensor after the first floor(0.8·n) by time are the test rows.
    expected = set()
    for sensor, g in cur.sort_values("ts").groupby("sensor_id"):
        cut = int(len(g) * 0.8)
        expected |= {(sensor, t) for t in g["ts"].iloc[cut:]}
    got = list(zip(out["sensor_id"], out["ts"]))
    assert len(got) == len(set(got)) == len(expected)
    assert set(got) == expected
    night = out[out.regime == "night"]
    assert (night.predicted == 0.0).all()
    day = out[(out.regime == "day") & (out.status == "ok")]
    assert len(day) > 0 and day.predicted.notna().all()
