"""Audit how quality filters act together: what each removes at every place in every order of five filters.

A document's failures are five bits. Documents are counted by source and bits, so at most 32 counts a source remain. A
recursive query then extends each sequence of filters by every filter that it lacks, carries the bits applied so far, and
tells for every combination of failures what that step does to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.llm.tables import read_table, stored

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
_CAPITALS = bytes(range(0x41, 0x5B))
_SYMBOLS = b"#$%&*|"
COPY_BIT = 16

# Every sequence of different filters, for each combination of failures (`mask`): what its last step does to documents that
# fail so. `applied` holds the bits of the sequence, and `orders` the number of full orders that start with it.
STEPS_SQL = """
WITH RECURSIVE filters(letter, bit) AS (
    VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)
), steps(sequence, step, applied, bit, mask, passed, orders) AS (
    SELECT '', 0, 0, 0, CAST(id AS INT), true, 120 FROM range(32)
    UNION ALL
    SELECT concat(sequence, letter), step + 1, applied | f.bit, f.bit, mask, mask & applied = 0, CAST(orders DIV (5 - step) AS INT)
    FROM steps JOIN filters f ON applied & f.bit = 0
    WHERE step < 5
)
SELECT sequence, step, right(sequence, 1) AS filter, mask, orders,
       mask & applied = 0 AS kept,
       passed AND mask & bit <> 0 AS removed,
       NOT passed AND mask & bit <> 0 AS redundant,
       mask = bit AS only_this
FROM steps WHERE step > 0
"""


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The failures that a text shows by itself, and its digest to find copies."""
    for rows in batches:
        masks, digests = [], []
        for value in rows.column("text"):
            text = value.as_py() or ""
            data = text.encode()
            words = data.split()
            few = len(words) < MIN_WORDS
            repetitive = 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)
            loud = 100 * (len(data) - len(data.translate(None, _CAPITALS))) > MAX_CAPITALS_PERCENT * len(text)
            symbols = len(data.translate(None, _SYMBOLS)) < len(data)
            masks.append(few | repetitive << 1 | loud << 2 | symbols << 3)
            digests.append(hashlib.blake2b(data, digest_size=16).digest())
        kept = [rows.column("doc_id"), rows.column("part")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(masks, pa.int32()), pa.array(digests, pa.binary())], ["doc_id", "part", "mask", "digest"])


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by `part` (their source) and failures `mask`: number `n`, and how many are labelled `good` and `toxic`."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
    judged = stored(texts.mapInArrow(_judge, "doc_id long, part string, mask int, digest binary"))
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "of")
    # The id is part of the key, so the copies of one text do not all meet in one task.
    marked = judged.join(first, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    mask = F.col("mask") + F.when(F.col("of").isNull(), COPY_BIT).otherwise(0)
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return marked.select("doc_id", "part", mask.alias("mask")).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source (`part`), order of the filters and step, with what the step's filter does there.

    The filters drop texts with fewer than 50 words (A), with under 65 % distinct words (B), with over 5 % capitals A-Z (C),
    with any of `#$%&*|` (D), and texts that a document with a smaller id also has (E). Null texts are empty, and a null
    source is the empty string. Documents without an id come after all others; rows that share an id and a text are no copies of each other.
    An empty table gives no rows.
    """
    steps = stored(documents.sparkSession.sql(STEPS_SQL))
    counts = stored(failure_counts(documents, labels))

    def total(condition: str, number: str = "n") -> Column:
        return F.sum(F.when(F.col(condition), F.col(number)).otherwise(0))

    done = counts.join(F.broadcast(steps), "mask").groupBy("part", "sequence", "step", "filter", "orders").agg(
        *[total(name).alias(name) for name in ("kept", "removed", "redundant")],
        total("only_this").alias("unique_fails"),
        total("removed", "good").alias("good_lost"),
        total("removed", "toxic").alias("toxic_lost"),
    )
    over_orders = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    full = steps.where(F.col("step") == 5).select(F.col("sequence").alias("filter_order")).distinct()
    places = full.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("step"))
    places = places.select("filter_order", F.expr("left(filter_order, step)").alias("sequence"))
    return done.withColumn("shapley", over_orders).join(F.broadcast(places), "sequence").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the five filters over every stored document."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
