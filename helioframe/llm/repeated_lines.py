"""Drop lines that many documents share, and keep each in its newest document only.

Lines are compared by a 128-bit hash. Documents are taken in batches, newest first. The lines already placed lie in runs:
tables sorted by hash and cut into the same buckets. A new batch is merge-joined with every run, what no run holds is
placed in the batch, and these lines become a run of their own. Runs of one level are merged into one of the next level,
so a batch meets few runs however many came before it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.tables import ascii_lower, read_table, shared_folder, stored, text_key

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
RUNS_PER_LEVEL = 2
FREQUENT_SHARE = 1000  # a line in over 1/1000 of the rows is joined by broadcast; there are at most 1000 such lines
KEY = ["high", "low"]
_BLANK = " \t\n\x0b\x0c\r"
_NO_ID = -(1 << 63)


class LineRuns:
    """Sorted runs of placed lines (`high`, `low`, `id`), merged level by level."""

    def __init__(self, spark: SparkSession, runs_per_level: int = RUNS_PER_LEVEL) -> None:
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs_per_level = runs_per_level
        self.levels: list[list[str]] = [[]]

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = lines.write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
        writer.option("path", shared_folder(self.spark)).saveAsTable(name)
        return name

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The lines that no run holds."""
        return reduce(lambda left, run: left.join(run.hint("merge"), KEY, "left_anti"), self.tables(), lines)

    def add(self, lines: DataFrame) -> None:
        """Make the lines a run of the first level."""
        self._place(lines, 0)

    def _place(self, lines: DataFrame, depth: int) -> None:
        """Write a run to a level; a full level is first merged into one run of the next."""
        if depth == len(self.levels):
            self.levels.append([])
        level = self.levels[depth]
        if len(level) == self.runs_per_level:
            merged = reduce(DataFrame.unionByName, [self.spark.table(name) for name in level])
            self._place(merged.repartition(self.buckets, *KEY), depth + 1)
            self._forget(level)
        level.append(self._write(lines))

    def _forget(self, level: list[str]) -> None:
        for name in level:
            self.spark.sql(f"DROP TABLE {name}")
        level.clear()

    def close(self) -> DataFrame:
        """All placed lines as one table; the names of the runs leave the catalog."""
        placed = stored(reduce(DataFrame.unionByName, self.tables()))
        for level in self.levels:
            self._forget(level)
        return placed


def _order(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(_NO_ID))


def _text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def line_keys(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line of at least `min_chars` characters: document `id` and `row`, `place` from 0, and hash."""
    lines = documents.select(
        _order(F.col("doc_id")).alias("id"),
        text_key(F.col("text")).alias("row"),
        F.posexplode(F.split(ascii_lower(_text(F.col("text"))), "\n")).alias("place", "line"),
    )
    line = F.btrim("line", F.lit(_BLANK))
    return lines.where(F.char_length(line) >= min_chars).select(
        "id", "row", "place", F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low")
    )


def shared_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The rows of stored line keys whose line at least `min_documents` documents hold."""
    held = lines.groupBy(*KEY).agg(F.count_distinct("id").alias("documents"), F.count("*").alias("rows"))
    held = stored(held.where(F.col("documents") >= min_documents))
    frequent = F.broadcast(held.where(F.col("rows") > lines.count() / FREQUENT_SHARE).select(*KEY))
    others = lines.join(frequent, KEY, "left_anti").join(held.select(*KEY), KEY, "left_semi")
    return lines.join(frequent, KEY, "left_semi").unionByName(others)


def dropped_places(documents: DataFrame, min_chars: int, min_documents: int, batches: int) -> DataFrame:
    """Per document `id` and `row`: the places of the lines that go, in order."""
    shared = stored(shared_lines(stored(line_keys(documents, min_chars)), min_documents))
    bounds = sorted(set(shared.approxQuantile("id", [k / batches for k in range(1, batches)], 0.01)), reverse=True)
    runs = LineRuns(documents.sparkSession)
    above = F.lit(True)
    for bound in [*bounds, None]:
        inside = F.lit(True) if bound is None else F.col("id") > F.lit(int(bound))
        newest = shared.where(above & inside).groupBy(*KEY).agg(F.max("id").alias("id"))
        runs.add(runs.unseen(stored(newest)))  # stored, or Spark joins before it groups and a frequent line fills one task
        above = ~inside
    gone = shared.join(runs.close(), [*KEY, "id"], "left_anti")
    return gone.groupBy("id", "row").agg(F.array_sort(F.collect_set("place")).alias("places"))


def _without(lines: Column, places: Column) -> Column:
    """The lines but those at the sorted places: the stretches between them, so that time grows with the lines alone."""
    edges = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))

    def stretches(held: Column) -> Column:
        def stretch(k: Column) -> Column:
            before, after = F.get(held["edges"], k - 1), F.get(held["edges"], k)
            return F.slice(held["lines"], before + 2, after - before - 1)

        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(held["edges"]) - 1), stretch))

    return F.get(F.transform(F.array(F.struct(lines.alias("lines"), edges.alias("edges"))), stretches), F.lit(0))


def strip_shared_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES
) -> DataFrame:
    """Per document row: `doc_id`, `n_lines` before, `n_dropped`, and the text that is `kept`.

    A line counts without the white space around it and without regard to the case of A-Z. If at least `min_documents`
    documents hold it, it stays in the one with the largest id only, there as often as it occurs. Shorter and rarer lines
    stay. Null and empty texts are one empty line. Rows that share an id count as one document. Rows without an id
    together count as one that is older than all others.
    """
    places = stored(dropped_places(documents, min_chars, min_documents, batches))
    rows = documents.select("doc_id", _text(F.col("text")).alias("text"), _order(F.col("doc_id")).alias("id"), text_key(F.col("text")).alias("row"))
    lines = F.split("text", "\n")
    kept = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(_without(lines, F.col("places")), "\n"))
    return rows.join(places, ["id", "row"], "left").select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        kept.alias("kept"),
    )


def stripped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with its line counts and a digest of the text that stays."""
    cut = strip_shared_lines(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


STRIPPED_DOCUMENTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), held AS (
    SELECT key, max(doc_id) AS newest FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
    SELECT doc_id, place, line, newest IS NOT NULL AND newest <> doc_id AS gone FROM keyed LEFT JOIN held USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
