"""Edge cases with the expected values written out. All rows are made up for the tests."""

from __future__ import annotations

import contextlib
import io
import math
from datetime import datetime

import numpy as np
from helioframe.operators.summaries import hourly_profile, season_coverage
from helioframe.plans import readings_summaries

READINGS = "sensor_id long, ts timestamp_ntz, ghi double"


def test_one_reading_gives_no_interval(spark):
    rows = [(1, datetime(2023, 5, 1, 9), 100.0), (1, datetime(2023, 5, 1, 10), 50.0), (1, datetime(2023, 5, 2, 10), 70.0)]
    found = {r["hour"]: r for r in hourly_profile(spark.createDataFrame(rows, READINGS)).collect()}
    assert (found[9]["mean"], found[9]["ci_low"], found[9]["ci_high"]) == (100.0, None, None)
    assert math.isclose(found[10]["ci_low"], 60 - 1.96 * math.sqrt(200) / math.sqrt(2))


def test_coverage_does_not_depend_on_the_session_zone(spark):
    rows = spark.createDataFrame([(1, datetime(2023, 3, 1), 1.0), (1, datetime(2023, 3, 31), 1.0)], READINGS)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r["span_days"] for r in season_coverage(rows).collect()] == [30]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_job_reads_only_the_measurements_it_uses(spark, sf0001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        readings_summaries.hourly_profile(spark, sf0001).explain("formatted")
    scans = [line for line in out.getvalue().splitlines() if "ReadSchema" in line]
    assert scans
    assert all("ghi" in line and not any(c in line for c in ("dni", "temperature", "wind_speed", "snow_depth")) for line in scans)
