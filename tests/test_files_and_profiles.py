"""Folders of raw export files, season files written and read back, and the profile of numeric columns."""

import datetime
import os

import duckdb
import pytest
from helioframe.sources import season_files
from helioframe.sources.export_files import intake_export_folder, read_lines
from tests.oracle import check_against_sql

HEAD = "Source,Location ID,City\r\nGrid,{place},Somewhere\r\nYear,Month,Day,Hour,Minute,GHI,Dew Point\r\n"


@pytest.fixture
def exports(tmp_path):
    """Made-up export files: odd names, rejected lines, times that do not exist, and files without data or lines."""
    rows = "".join(f"2022,1,{1 + k // 24},{k % 24},0,{k}.5,\r\n" for k in range(48) if k % 24 != 5)
    files = {
        "a/b c+d%20é.csv": HEAD.format(place=7) + rows + "2022,1,3\r\n\r\n2022,1,3,x,0,1,2\r\n2022,2,30,1,0,NaN,\r\n2022,1,3,4",
        "deep/er/x.csv": HEAD.format(place=99).replace("\r", "") + "2022,5,1,10,30,1,1\n2022,5,1,10,0,1,1\n",
        "head only.csv": HEAD.format(place="n/a"),
        "empty.csv": "",
    }
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return tmp_path / "in", files


@pytest.mark.parametrize("block", ["128m", "64b"])
def test_lines_keep_their_path_and_number(spark, exports, block):
    folder, files = exports
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        found = sorted(map(tuple, read_lines(spark, str(folder)).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = []
    for name, text in files.items():
        lines = text.split("\n")
        expected += [(name, k, line) for k, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1)]
    assert found == sorted(expected)


def test_intake_reports_every_file(spark, exports, tmp_path):
    sites = spark.createDataFrame([(7, "  Seven  Hills "), (8, "x")], "site_id long, site_name string")
    found = {r[0]: tuple(r)[1:] for r in intake_export_folder(spark, str(exports[0]), sites, str(tmp_path)).collect()}
    at = datetime.datetime
    assert found == {
        "a/b c+d%20é.csv": (7, "  Seven  Hills ", 47, 3, at(2022, 1, 1), at(2022, 1, 2, 23), 2),
        "deep/er/x.csv": (99, None, 2, 0, at(2022, 5, 1, 10), at(2022, 5, 1, 10, 30), 0),
        "head only.csv": (None, None, 0, 0, None, None, None),
    }
    rejected = spark.read.parquet(str(tmp_path / "rejected_lines"))
    assert sorted((r.line_no, r.reason) for r in rejected.collect()) == [(50, "field_count"), (52, "not_numeric"), (54, "field_count")]
    accepted = spark.read.parquet(str(tmp_path / "export_readings"))
    assert accepted.count() == 49 and accepted.where("ts IS NULL").select("line_no").first()[0] == 53


def test_season_files_are_read_back_once(spark, sf0001, tmp_path):
    for _ in range(2):
        out = season_files.export_season_files(spark, sf0001, str(tmp_path))
        check_against_sql(out, sf0001, season_files.DAYTIME_SEASONS_SQL, ["sensor_id", "day"], rel=1e-14)
    names = [name for name in out.inputFiles()]
    assert names and all(name.endswith(".csv") and "/season=" in name for name in names)
    header = spark.read.text(names[0]).first()[0]
    assert header == "sensor_id,Date,GHI"


def _expected(data_dir: str, table: str, column: str) -> str:
    value = f"CASE WHEN isnan(CAST({column} AS DOUBLE)) THEN NULL ELSE CAST({column} AS DOUBLE) END"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(v) AS n, count(*) - count(v) AS missing, avg(v) AS mean,
      CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min, any_value(q1) AS q1, any_value(m) AS median,
      any_value(q3) AS q3, max(v) AS max, count(*) FILTER (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
    FROM (SELECT {value} AS v FROM '{data_dir}/{table}.parquet'),
      (SELECT quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS m, quantile_cont({value}, 0.75) AS q3
       FROM '{data_dir}/{table}.parquet')"""
