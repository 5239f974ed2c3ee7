"""Tables that change by partition: a stop part-way changes nothing, and later corrections go into the same table."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helioframe.sources import readings
from helioframe.sources.versioned import VersionedTable
from helioframe.streaming import feed as S


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_partitions_are_replaced_and_old_files_stay(spark, tmp_path, file_format):
    table = VersionedTable(spark, str(tmp_path / "t"), "k long, v double, part string", "part", file_format)
    rows = lambda *r: spark.createDataFrame(list(r), table.schema)
    found = lambda *only: sorted(map(tuple, table.read(*only).collect()))
    assert found() == []
    assert sorted(table.replace(rows((1, 0.1, "a"), (2, 1e-300, "b"), (3, None, "c x/y")))) == ["a", "b", "c x/y"]
    before = table.read()
    assert table.replace(rows((4, 0.2, "a")), ["a", "b"]) == ["a"]
    assert found() == [(3, None, "c x/y"), (4, 0.2, "a")] and found(["a"]) == [(4, 0.2, "a")]
    assert before.count() == 3 and table.unused_batches() == []
    table.replace(rows((5, 0.3, "d")))
    assert found() == [(5, 0.3, "d")] and len(table.unused_batches()) == 2


def _fail_at(monkeypatch, call: int):
    """Let the given call that puts a manifest in place fail, as if the job had been stopped just before it."""
    commit, calls = VersionedTable._commit, []

    def stopped(self, partitions):
        calls.append(1)
        if len(calls) == call:
            raise RuntimeError("stopped")
        commit(self, partitions)

    monkeypatch.setattr(VersionedTable, "_commit", stopped)


def test_later_corrections_go_into_the_imported_table(spark, sf0001, tmp_path, monkeypatch):
    feed = spark.read.parquet(os.path.join(sf0001, "readings.parquet"))
    first = readings.import_readings(spark, sf0001, str(tmp_path))
    # Made-up corrections for the test: some readings sent again later with another GHI, and one of a new day.
    fix = feed.where("reading_id % 7 = 0").withColumn("ghi", F.lit(-5.0)).withColumn("reading_id", F.col("reading_id") + 10**12)
    fix = fix.withColumn("ingested_at", F.expr("ingested_at + INTERVAL 900 DAYS"))
    fix = fix.unionByName(fix.limit(1).withColumn("year", F.lit(2031)))
    table = readings.current_table(spark, str(tmp_path / "current_readings"), feed)
    before = sorted(map(str, first.collect()))
    _fail_at(monkeypatch, 1)
    with pytest.raises(RuntimeError, match="stopped"):
        readings.upsert_current_readings(table, fix)
    assert sorted(map(str, table.read().select(*first.columns).collect())) == before
    for _ in range(2):
        readings.upsert_current_readings(table, fix)
        merged = table.read().select(*first.columns)
        assert sorted(map(str, merged.collect())) == sorted(map(str, readings.current_readings_from(feed.unionByName(fix)).collect()))


@pytest.mark.parametrize("call", [3, 4])
def test_stream_stopped_within_a_batch_ends_at_the_batch_result(spark, sf0001, tmp_path, monkeypatch, call):
    """The second micro-batch stops before its current readings (3) or its view (4) count."""
    rows = pd.read_parquet(os.path.join(sf0001, "readings.parquet")).sort_values("ingested_at")
    (tmp_path / "in").mkdir()
    for k in range(3):
        rows.iloc[k::3].to_parquet(tmp_path / "in" / f"{k}.parquet", index=False)
    sensors = spark.read.parquet(os.path.join(sf0001, "sensors.parquet"))
    run = lambda: S.stream_daily_energy(spark, str(tmp_path / "in"), sensors, str(tmp_path / "work"), max_files_per_trigger=1)
    with monkeypatch.context() as patch:
        _fail_at(patch, call)
        with pytest.raises(Exception, match="stopped"):
            run()
    sort = lambda df: df.toPandas().sort_values(["sensor_id", "day"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(sort(run())[["sensor_id", "day", "readings", "energy_kwh_m2", "peak_ghi"]], sort(S.daily_energy_batch(spark, sf0001)))
