"""One-pass sensor features against DuckDB, and the preparation pipeline's written table."""

import os
import re

import pandas as pd

from helioframe.operators.ordered import month_block, with_positions
from helioframe.plans import sensor_pipeline as L
from helioframe.sources.readings import current_readings
from helioframe.sources.tables import read_table
from tests.oracle import check_against_sql


def test_features_match_sql(spark, sf001):
    out = L.sensor_features(spark, sf001)
    assert len(L.feature_columns(out.columns)) == 59
    check_against_sql(out, sf001, L.SENSOR_FEATURES_SQL, ["sensor_id", "ts"])


def test_look_back_blocks_need_no_second_shuffle(spark, sf001):
    numbered = with_positions(current_readings(spark, sf001), ["sensor_id"], ["ts"], month_block("ts"))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan
    assert not re.search(r"Exchange hashpartitioning\(sensor_id#\d+L?, _blk", plan)


def test_scaling_reads_written_features(spark, sf001):
    prepared = L.prepare_readings(current_readings(spark, sf001), read_table(spark, sf001, "sites"))
    assert "lag(" not in prepared._jdf.queryExecution().optimizedPlan().toString()


def test_preparation_round_trip(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    path = str(tmp_path / "prepared")
    written = L.sensor_preparation(spark, data_dir, path).toPandas()
    expected = L.prepare_readings(current_readings(spark, data_dir), read_table(spark, data_dir, "sites")).toPandas()
    key = ["sensor_id", "ts"]
    pd.testing.assert_frame_equal(written.sort_values(key).reset_index(drop=True),
                                  expected.sort_values(key).reset_index(drop=True))
    assert "fill_flag" not in written.columns and "cloud_type" not in written.columns
    # Incomplete rows are gone; a z-score is missing only where the sensor's column is constant.
    assert not written[[c for c in written.columns if not c.endswith("_z")]].isna().any().any()
    for z in [c for c in written.columns if c.endswith("_z")]:
        spread = written.groupby("sensor_id")[z[:-2]].transform(lambda v: v.max() - v.min())
        assert (written[z].isna() == (spread == 0)).all(), z
    mm = [c for c in written.columns if c.endswith("_mm")]
    assert mm and ((written[mm] >= -1e-12) & (written[mm] <= 1 + 1e-12)).all().all()
    # Each sensor's z-scored GHI has mean 0.
    assert written.groupby("sensor_id")["ghi_z"].mean().abs().max() < 1e-9
