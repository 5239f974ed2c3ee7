"""Parsing raw CSV export files, from a folder of files or from a table with one line per row.

Each file starts with a metadata key line and a metadata value line (its ``Location ID`` names the site),
then a header line, then one hourly data row per line. Header names are matched, so extra columns are
ignored. The file's three leading lines (a small table: three rows per file) are joined to its data lines
on the file name; a file with very many lines is handled by adaptive skew-join splitting of the data side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators.ordered import with_positions
from helioframe.session import written
from helioframe.sources.tables import read_table

# Header name in the export file → output column and type.
EXPORT_FIELDS = (
    ("GHI", "ghi", "double"), ("DNI", "dni", "double"), ("DHI", "dhi", "double"),
    ("Clearsky GHI", "clearsky_ghi", "double"), ("Clearsky DNI", "clearsky_dni", "double"),
    ("Clearsky DHI", "clearsky_dhi", "double"), ("Temperature", "temperature", "double"),
    ("Relative Humidity", "relative_humidity", "double"), ("Wind Speed", "wind_speed", "double"),
    ("Cloud Type", "cloud_type", "int"), ("Fill Flag", "fill_flag", "int"),
    ("Solar Zenith Angle", "solar_zenith_angle", "double"), ("Pressure", "pressure", "double"),
)
TIME_FIELDS = ("Year", "Month", "Day", "Hour", "Minute")
OUTPUT_COLUMNS = ("file_name", "line_no", "location_id", "ts", *[c for _, c, _ in EXPORT_FIELDS])


def _fields(line: F.Column) -> F.Column:
    return F.split(F.regexp_replace(line, r"\r$", ""), ",", -1)


def _field(fields: F.Column, header: F.Column, name: str) -> F.Column:
    """The text of the field under header ``name`` (null when the header lacks it), empty and NaN as null."""
    idx = F.array_position(header, F.lit(name))
    raw = F.when(idx > 0, F.element_at(fields, idx.cast("int")))
    v = F.trim(raw)
    return F.when((v == "") | (v == "NaN"), None).otherwise(v)


def file_heads(lines: DataFrame) -> DataFrame:
    """Per file: the ``header`` fields of line 3 and the ``location_id`` of line 2."""
    head = lines.where(F.col("line_no") <= 3).groupBy("file_name").agg(
        *[F.max(F.when(F.col("line_no") == k, _fields(F.col("line")))).alias(name)
          for k, name in ((1, "keys"), (2, "values"), (3, "header"))])
    place = F.array_position("keys", F.lit("Location ID")).cast("int")
    return head.select("file_name", "header", F.trim(F.get("values", place - 1)).try_cast("bigint").alias("location_id"))


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected lines with file, line number and reason).

    A line is rejected if it has another number of fields than the header or a field that is no number. Accepted lines
    whose parts form no valid time have a null ``ts``.
    """
    data = lines.where((F.col("line_no") > 3) & (F.trim(F.regexp_replace("line", r"\r$", "")) != ""))
    j = data.join(file_heads(lines), "file_name", "left").withColumn("_f", _fields(F.col("line")))
    header = F.col("header")
    all_numeric = F.forall("_f", lambda x: (F.trim(x) == "") | (F.trim(x) == "NaN") | F.trim(x).try_cast("double").isNotNull())
    parts = [_field(F.col("_f"), header, name).try_cast("int") for name in TIME_FIELDS]
    reason = (F.when(header.isNull(), "missing_header")
              .when(F.size("_f") != F.size(header), "field_count")
              .when(~all_numeric, "not_numeric"))
    j = j.withColumn("reason", reason)
    rejected = j.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    cols = [F.col("file_name"), F.col("line_no"), F.col("location_id"), F.try_make_timestamp_ntz(*parts, F.lit(0)).alias("ts")]
    for name, out, typ in EXPORT_FIELDS:
        v = _field(F.col("_f"), header, name).try_cast("double")
        cols.append((v.cast("int") if typ == "int" else v).alias(out))
    return j.where(F.col("reason").isNull()).select(*cols), rejected


def export_file_report(lines: DataFrame, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Accepted and rejected data lines per file, files without data lines included."""
    a = accepted.groupBy("file_name").agg(F.count(F.lit(1)).alias("accepted"))
    r = rejected.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    files = lines.select("file_name").distinct()
    return files.join(a, "file_name", "left").join(r, "file_name", "left").select(
        "file_name", F.coalesce("accepted", F.lit(0)).alias("accepted"), F.coalesce("rejected", F.lit(0)).alias("rejected"))


def parse_export_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed hourly readings with their location from the stored export lines.

    The readings are written as ``export_readings``, rejected lines as ``rejected_lines`` and the counts per file as
    ``export_file_report``, in ``folder`` or below the shared checkpoint folder.
    """
    lines = read_table(spark, data_dir, "export_lines").dropDuplicates(["file_name", "line_no"])
    accepted, rejected = parse_export_lines(lines)
    rejected = written(rejected, "rejected_lines", folder)
    accepted = written(accepted, "export_readings", folder)
    written(export_file_report(lines, accepted, rejected), "export_file_report", folder)
    return accepted


def _path_below(spark: SparkSession, folder: str) -> F.Column:
    """The path of a row's source file below ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    # Spark writes special characters of the path as %XX; a plus sign stands for itself.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(F.substr(decoded, F.instr(decoded, root) + len(root)), "^/+", "")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the text files below ``folder``: ``file_name`` (path below it), ``line_no`` from 1, and ``line``.

    Large files are read in blocks by many tasks. A line's number is its place in its block plus the lines of the blocks
    before, so no task needs a whole file.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    rows = text.select(_path_below(spark, folder).alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
                       F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    numbered = with_positions(rows, ["file_name"], ["place"], F.col("start"))
    return numbered.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def intake_export_folder(spark: SparkSession, source: str, sites: DataFrame, folder: str | None = None) -> DataFrame:
    """Take in the export files below ``source``: one report row per file that has a line.

    The report has the file's location and site, its accepted and rejected lines, its first and last time, and the clock
    hours between these without an accepted line. All accepted readings are written as ``export_readings``, rejected lines
    as ``rejected_lines`` with file and line number, in ``folder`` or below the shared checkpoint folder.
    """
    lines = written(read_lines(spark, source), "export_lines", folder)
    accepted, rejected = parse_export_lines(lines)
    accepted, rejected = written(accepted, "export_readings", folder), written(rejected, "rejected_lines", folder)
    hour = F.date_trunc("hour", "ts")
    span = F.timestamp_diff("HOUR", F.date_trunc("hour", F.min("ts")), F.date_trunc("hour", F.max("ts"))) + 1
    arrived = accepted.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("accepted"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.when(F.max("ts").isNotNull(), span - F.count_distinct(hour)).alias("missing_hours"))
    refused = rejected.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    report = file_heads(lines).join(arrived, "file_name", "left").join(refused, "file_name", "left")
    named = report.join(sites.select(F.col("site_id").alias("location_id"), "site_name"), "location_id", "left")
    return named.select("file_name", "location_id", "site_name", F.coalesce("accepted", F.lit(0)).alias("accepted"),
                        F.coalesce("rejected", F.lit(0)).alias("rejected"), "first_ts", "last_ts", "missing_hours")
