"""Streaming daily irradiation and rule alerts: equal to the batch results, across restarts and late corrections."""

import os

import pandas as pd
import pytest

from helioframe.operators.quality import split_by_rules
from helioframe.sources.readings import with_reading_time
from helioframe.streaming import feed as S
from tests.oracle import check_against_sql


def _sorted(df, key):
    return df.toPandas().sort_values(key).reset_index(drop=True)


def _arrival_chunks(data_dir: str, parts: int) -> list[pd.DataFrame]:
    """The stored feed cut into ``parts`` consecutive chunks by ingestion time."""
    rows = pd.read_parquet(os.path.join(data_dir, "readings.parquet")).sort_values(["ingested_at", "reading_id"])
    step = -(-len(rows) // parts)
    return [rows.iloc[i * step:(i + 1) * step] for i in range(parts)]


def _land(chunks: list[pd.DataFrame], landing, first: int) -> None:
    for i, chunk in enumerate(chunks):
        chunk.to_parquet(landing / f"part-{first + i:03d}.parquet", index=False)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_stream_equals_batch(spark, table_set):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    key = ["sensor_id", "day"]
    pd.testing.assert_frame_equal(_sorted(S.streaming_daily_energy(spark, data_dir), key),
                                  _sorted(S.daily_energy_batch(spark, data_dir), key), check_dtype=False)
    key = ["sensor_id", "day", "rule"]
    pd.testing.assert_frame_equal(_sorted(S.streaming_rule_alerts(spark, data_dir), key),
                                  _sorted(S.rule_alerts_batch(spark, data_dir), key), check_dtype=False)


def test_resume_after_stop(spark, tmp_path):
    """Half the feed, a stop, then the rest: the resumed stream ends where one batch run over all rows ends."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    landing = tmp_path / "landing"
    landing.mkdir()
    chunks = _arrival_chunks(data_dir, parts=6)
    _land(chunks[:3], landing, 0)
    sensors = spark.read.parquet(os.path.join(data_dir, "sensors.parquet"))
    work = str(tmp_path / "work")
    S.stream_daily_energy(spark, str(landing), sensors, work, max_files_per_trigger=1)
    alerts_work = str(tmp_path / "alerts")
    S.stream_rule_alerts(spark, str(landing), alerts_work, max_files_per_trigger=2)
    _land(chunks[3:], landing, 3)
    energy = S.stream_daily_energy(spark, str(landing), sensors, work, max_files_per_trigger=1)
    alerts = S.stream_rule_alerts(spark, str(landing), alerts_work, max_files_per_trigger=2)
    pd.testing.assert_frame_equal(_sorted(energy, ["sensor_id", "day"]),
                                  _sorted(S.daily_energy_batch(spark, data_dir), ["sensor_id", "day"]),
                                  check_dtype=False)
    pd.testing.assert_frame_equal(_sorted(alerts, ["sensor_id", "day", "rule"]),
                                  _sorted(S.rule_alerts_batch(spark, data_dir), ["sensor_id", "day", "rule"]),
                                  check_dtype=False)
    # Each run took its files two at a time (2 + 1, then 2 + 1), and every batch quarantined its own
    # rule-breaking arrivals once, in a partition of its own.
    quarantined = spark.read.parquet(os.path.join(alerts_work, "quarantine"))
    assert quarantined.select("arrival").distinct().count() == 4
    feed = with_reading_time(spark.read.parquet(os.path.join(data_dir, "readings.parquet"))).where("ts IS NOT NULL")
    assert quarantined.count() == split_by_rules(feed)[0].count()


def test_late_correction_clears_alert(spark, tmp_path):
    """A later correction of a rule-breaking reading removes its alert and leaves every other day as it was."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = pd.read_parquet(os.path.join(data_dir, "readings.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()
    rows.to_parquet(landing / "part-000.parquet", index=False)
    work = str(tmp_path / "alerts")
    before = _sorted(S.stream_rule_alerts(spark, str(landing), work), ["sensor_id", "day", "rule"])
    hit = before[before.rule == "ghi_above_clearsky"].iloc[0]
    # Made-up correction for the test: every reading of that sensor and day re-sent with GHI at clear sky.
    day = pd.to_datetime(rows[["year", "month", "day"]], errors="coerce").dt.date
    fix = rows[(rows.sensor_id == hit.sensor_id) & (day == hit.day)].copy()
    fix["ghi"] = fix["clearsky_ghi"]
    fix["reading_id"] = fix["reading_id"] + 10 ** 12
    fix["ingested_at"] = rows["ingested_at"].max() + pd.Timedelta(days=1)
    fix = fix.astype(rows.dtypes.to_dict())
    fix.to_parquet(landing / "part-001.parquet", index=False)
    after = _sorted(S.stream_rule_alerts(spark, str(landing), work), ["sensor_id", "day", "rule"])
    cell = after[(after.sensor_id == hit.sensor_id) & (after.day == hit.day) & (after.rule == "ghi_above_clearsky")]
    assert cell.empty
    others = before[(before.sensor_id != hit.sensor_id) | (before.day != hit.day)].reset_index(drop=True)
    kept = after[(after.sensor_id != hit.sensor_id) | (after.day != hit.day)].reset_index(drop=True)
    pd.testing.assert_frame_equal(kept, others)


def test_matches_sql(spark, sf001):
    check_against_sql(S.daily_energy_batch(spark, sf001), sf001, S.DAILY_ENERGY_SQL, ["sensor_id", "day"])
    check_against_sql(S.rule_alerts_batch(spark, sf001), sf001, S.RULE_ALERTS_SQL, ["sensor_id", "day", "rule"])
