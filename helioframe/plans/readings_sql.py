"""DuckDB statements that state what the readings jobs return, used by the tests as an independent oracle.

Tables are DuckDB views named after the stored tables. ``CURRENT_READINGS_CTE`` builds the current readings
the same way the Spark job does; each job's statement starts from it.
"""

# Valid reading time from its parts (DuckDB rolls hour 24 over, so hour and minute are checked first).
READING_TS_SQL = (
    "CASE WHEN hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 "
    "THEN try(make_timestamp(year, month, day, hour, minute, 0)) END"
)

CURRENT_READINGS_CTE = f"""
current_readings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT sensor_id, ts, reading_id, site_id, ghi, dni, dhi, clearsky_ghi, clearsky_dni, clearsky_dhi,
           temperature, relative_humidity, wind_speed, pressure, solar_zenith_angle, surface_albedo, ozone,
           snow_depth, cloud_type, fill_flag, ingested_at,
           row_number() OVER (PARTITION BY sensor_id, ts ORDER BY ingested_at DESC, reading_id DESC) AS rn
    FROM (SELECT *, {READING_TS_SQL} AS ts FROM readings)
    WHERE ts IS NOT NULL)
  WHERE rn = 1)
"""


def nn(c: str) -> str:
    """NaN to null in DuckDB."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def season_sql(month_expr: str) -> str:
    return (f"(CASE WHEN {month_expr} IN (12, 1, 2) THEN 'Winter' WHEN {month_expr} IN (3, 4, 5) THEN 'Spring' "
            f"WHEN {month_expr} IN (6, 7, 8) THEN 'Summer' WHEN {month_expr} IN (9, 10, 11) THEN 'Fall' END)")


def with_current(body: str) -> str:
    return f"WITH {CURRENT_READINGS_CTE} {body}"
