"""Jobs that leave tables behind: every table can be read back, and accepted and rejected rows add up."""

import pytest

from helioframe.plans import readings_features
from helioframe.session import written
from helioframe.sources import export_files, readings, season_files
from helioframe.sources.tables import read_table


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_feed_is_written_with_its_counts(spark, sf001, tmp_path, table):
    current = readings.import_readings(spark, sf001, str(tmp_path))
    audit = table("feed_audit").first()
    assert current.count() == table("current_readings").count() == audit["current_rows"]
    assert audit["rows"] == read_table(spark, sf001, "readings").count()
    assert current.select("sensor_id", "ts").distinct().count() == audit["current_rows"]


def test_scaled_readings_are_written(spark, sf001, tmp_path, table):
    for job, name in ((readings_features.minmax_scale, "minmax_readings"), (readings_features.zscore_scale, "zscore_readings")):
        assert job(spark, sf001, folder=str(tmp_path)).count() == table(name).count() > 0


def test_rejected_file_rows_are_kept(spark, sf001, tmp_path, table):
    days = season_files.import_season_files(spark, sf001, str(tmp_path))
    assert days.select("series", "day").distinct().count() == days.count() > 0
    assert {r["reason"] for r in table("rejected_days").collect()} <= {"unparseable_date", "outside_file_season", "conflicting_value"}
    rows = export_files.parse_export_files(spark, sf001, str(tmp_path))
    report = table("export_file_report").groupBy().sum("accepted", "rejected").first()
    assert list(report) == [rows.count(), table("rejected_lines").count()]


def test_a_table_is_never_replaced(spark, tmp_path):
    rows = spark.range(3)
    assert written(rows, "numbers", str(tmp_path), "csv").count() == 3
    with pytest.raises(Exception, match="(?i)already.exists"):
        written(rows, "numbers", str(tmp_path), "csv")
