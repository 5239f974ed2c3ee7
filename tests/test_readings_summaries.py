"""Readings summary jobs against their DuckDB statements at sf0.01."""

import pytest

from helioframe.plans import readings_summaries as R
from tests.oracle import check_against_sql

CASES = [
    ("reading_timestamps", ["reading_id"]),
    ("hourly_profile", ["sensor_id", "hour"]),
    ("peak_hours", ["sensor_id"]),
    ("hourly_classes", ["sensor_id", "hour"]),
    ("daylight_window", ["sensor_id"]),
    ("season_summary", ["sensor_id", "season"]),
    ("rank_seasons", ["sensor_id", "season"]),
    ("season_contrast", ["sensor_id"]),
    ("season_coverage", ["sensor_id", "season"]),
    ("zero_split", ["sensor_id"]),
    ("tier_counts", ["sensor_id", "tier"]),
    ("peak_share", ["sensor_id", "season"]),
    ("resample_daily", ["sensor_id", "day"]),
    ("season_by_date", ["sensor_id", "day"]),
    ("cloud_type_counts", ["site_id", "cloud_type"]),
    ("binned_response", ["sensor_id", "band"]),
    ("box_stats", ["sensor_id", "season"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_matches_sql(spark, sf001, name, key):
    job = getattr(R, name)
    sql = getattr(R, name.upper() + "_SQL")
    check_against_sql(job(spark, sf001), sf001, sql, key)
