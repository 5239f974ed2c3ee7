"""Per-season daily irradiance files loaded into one labelled daily series table.

File names look like ``series_000123_winter.csv``: the series code sits between the first and second
underscore and the season is the word before ``.csv``. Dates are ``YYYY-MM-DD`` or ``DD/MM/YYYY``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.functions.stats import nan_to_null
from helioframe.plans.readings_sql import nn, with_current
from helioframe.session import scratch_path, written
from helioframe.sources.readings import current_readings
from helioframe.sources.tables import read_table
from helioframe.sources.versioned import VersionedTable

# Months each file season may hold.
FILE_SEASON_MONTHS = {"winter": (12, 1, 2), "spring": (3, 4, 5), "summer": (6, 7, 8), "autumn": (9, 10, 11)}


def parse_day(text) -> F.Column:
    """A real calendar day from ``YYYY-MM-DD`` or ``DD/MM/YYYY``; null for anything else."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    dmy = F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def labelled_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with series, season and parsed day; exact repeats removed."""
    rows = raw.dropDuplicates()
    return rows.select(
        F.regexp_extract("file_name", r"^[^_]*_([^_]*)_", 1).alias("series"),
        F.regexp_extract("file_name", r"_([A-Za-z]+)\.csv$", 1).alias("season"),
        "date", parse_day("date").alias("day"), "ghi", "file_name")


def _in_file_season(day: F.Column, season: F.Column) -> F.Column:
    cond = None
    for s, months in FILE_SEASON_MONTHS.items():
        c = (season == s) & F.month(day).isin(*months)
        cond = c if cond is None else cond | c
    return cond


def split_season_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted daily rows, rejected rows with a reason).

    Rejected: dates that parse to no real day, days outside the file's season, and days for which one series
    has two different GHI values (both rows go).
    """
    rows = labelled_rows(raw)
    reason = (F.when(F.col("day").isNull(), "unparseable_date")
              .when(~_in_file_season(F.col("day"), F.col("season")), "outside_file_season"))
    checked = rows.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull())
    per_day = good.groupBy("series", "day").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct(F.coalesce(F.col("ghi").cast("string"), F.lit("null"))).alias("_values"))
    conflicts = per_day.where(F.col("_values") > 1).select("series", "day")
    accepted = good.join(conflicts, ["series", "day"], "left_anti").dropDuplicates(["series", "day"])
    conflicted = good.join(conflicts, ["series", "day"], "left_semi").withColumn("reason", F.lit("conflicting_value"))
    rejected = checked.where(F.col("reason").isNotNull()).unionByName(conflicted)
    return accepted.select("series", "day", "season", "ghi"), rejected


def load_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series and day with GHI (null kept) and the file's season."""
    accepted, _ = split_season_rows(read_table(spark, data_dir, "daily_ghi"))
    return accepted.select("series", "day", "ghi", "season")


def import_season_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the season files; rejected rows are written as ``rejected_days``, with the reason, next to ``daily_series``."""
    accepted, rejected = split_season_rows(read_table(spark, data_dir, "daily_ghi"))
    written(rejected, "rejected_days", folder)
    return written(accepted, "daily_series", folder)


# Columns of the exported files; the season stands in a file's path.
EXPORT_SCHEMA = "sensor_id bigint, Date date, GHI double, season string"
DAYTIME_GHI = 5.0


def export_season_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write each sensor's mean daytime GHI per day as CSV files apart by season, and return what the files hold.

    Daytime readings have a GHI of at least 5 W/m²; days without any are absent. The files lie in ``season_files`` in
    ``folder`` or below the shared checkpoint folder. Running the job again leaves every row once: the new files take the
    place of the old ones as soon as all of them are complete.
    """
    folder = folder or scratch_path(spark, "season-export")
    ghi = nan_to_null("ghi")
    daytime = current_readings(spark, data_dir).where(ghi >= DAYTIME_GHI)
    days = daytime.groupBy("sensor_id", F.to_date("ts").alias("Date")).agg(F.avg("ghi").alias("GHI"))
    month = F.month("Date")
    season = F.coalesce(*[F.when(month.isin(*months), name) for name, months in FILE_SEASON_MONTHS.items()])
    files = VersionedTable(spark, f"{folder}/season_files", EXPORT_SCHEMA, "season", "csv")
    files.replace(days.withColumn("season", season))
    return files.read().select("sensor_id", F.col("Date").alias("day"), "season", F.col("GHI").alias("ghi"))


DAYTIME_SEASONS_SQL = with_current(f"""
SELECT sensor_id, CAST(ts AS DATE) AS day,
  CASE WHEN month(ts) IN (12, 1, 2) THEN 'winter' WHEN month(ts) <= 5 THEN 'spring' WHEN month(ts) <= 8 THEN 'summer'
       ELSE 'autumn' END AS season, avg(ghi) AS ghi
FROM current_readings WHERE {nn('ghi')} >= 5 GROUP BY ALL
""")
