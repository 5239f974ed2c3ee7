"""Find benchmark passages in documents with a prefix-filtered join.

A benchmark item is cut into windows of `window` consecutive words. A document can hold a window only if it holds the
window's rarest word, so that one word is the join key. Where it meets, the window must also fit between the start and
the end of the document at that place, and then all its words are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.tables import UPPER, read_table, small_side, stored, text_key

WINDOW = 10
PROBES_PER_PASS = 100_000
_SEPARATORS = "".join(chr(c) for c in range(0x80) if not chr(c).isalnum())


def letter_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all characters beyond ASCII; A-Z in lower case. Null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), UPPER + _SEPARATORS, UPPER.lower() + " " * len(_SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct window with the items that hold it. An item of fewer words, but not none, is one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), letter_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = items.select("item", "words", F.explode(starts).alias("start"))
    cut = cut.select("item", F.slice("words", F.col("start"), F.lit(window)).alias("passage"))
    return cut.groupBy("passage").agg(F.collect_set("item").alias("items"))


def _passes(probes: DataFrame, key: str) -> list[DataFrame]:
    """The probes in blocks of bounded size, each small enough to send to every executor."""
    blocks = math.ceil(max(probes.count(), 1) / PROBES_PER_PASS)
    return [F.broadcast(probes.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == k)) for k in range(blocks)]


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def rarest_word_probes(words: DataFrame, windows: DataFrame) -> DataFrame:
    """Key each window by the word that the documents hold least often; `offset` is its place in the window."""
    places = windows.select("passage", "items", F.posexplode("passage").alias("offset", "word"))
    vocabulary = stored(places.select("word").distinct())
    seen = _union([words.select(F.explode("words").alias("word")).join(part, "word") for part in _passes(vocabulary, "word")])
    counts = seen.groupBy("word").count()
    # A window with a word that no document holds cannot occur, so the inner join and the full length drop it.
    ranked = places.join(counts, "word").groupBy("passage").agg(
        F.min(F.struct("count", "word", "offset")).alias("rarest"), F.first("items").alias("items"), F.count("*").alias("found")
    )
    return ranked.where(F.col("found") == F.size("passage")).select("rarest.word", "rarest.offset", "passage", "items")


def passage_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document text that holds a window: `id`, `key`, `n_hit` words inside windows, and the `items`."""
    words = documents.select(
        F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"), letter_words(F.col("text")).alias("words")
    )
    probes = stored(rarest_word_probes(words, benchmark_windows(benchmark, window)))
    placed = words.select("id", "key", "words", F.posexplode("words").alias("place", "word"))
    start, length = F.col("place") - F.col("offset"), F.size("passage")
    fits = (start >= 0) & (start + length <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("passage")
    found = _union([
        placed.join(part.withColumnRenamed("word", "probe"), (F.col("word") == F.col("probe")) & fits & same).select(
            "id", "key", start.alias("start"), (start + length).alias("end"), "items"
        )
        for part in _passes(probes, "word")
    ])
    spans = found.groupBy("id", "key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            (seen["n"] + F.greatest(span["end"] - F.greatest(seen["end"], span["start"]), F.lit(0))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    return spans.select("id", "key", covered.alias("n_hit"), "items")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row: its words, how many lie inside an occurrence of a benchmark window, and which items occur.

    Null and empty texts have no words and no hits. Repeated rows each get their result. Items without an id hit
    words but are not listed. An empty benchmark leaves every document clean.
    """
    hits = passage_hits(documents, benchmark, window)
    rows = documents.select(
        "doc_id", text_key(F.col("text")).alias("row_key"), F.size(letter_words(F.col("text"))).cast("long").alias("n_words")
    )
    joined = rows.join(hits, rows["doc_id"].eqNullSafe(hits["id"]) & (rows["row_key"] == hits["key"]), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    hits = small_side(stored(passage_hits(documents, benchmark, window).select("id", "key")))
    same = documents["doc_id"].eqNullSafe(hits["id"]) & (text_key(documents["text"]) == hits["key"])
    return documents.join(hits, same, "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words found in every stored document."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
