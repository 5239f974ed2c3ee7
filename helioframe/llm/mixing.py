"""Choose documents so that domains, languages and sources reach target shares of the tokens.

The token budget goes down a tree, level by level, in proportion to the weights. A node that has fewer tokens than its
share takes what it has, and its siblings divide the rest; only what a whole family cannot use goes to the next family.
Each leaf then reads its documents in seeded random order, epoch after epoch, until its budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.llm.tables import read_table, small_side, stored

LEVELS = ["domain", "language", "origin"]
WEIGHTS = {
    "domain": {"long": 0.6, "short": 0.4},
    "language": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2},
    "origin": {},
}
LONG_TEXT = 4000
MAX_EPOCHS = 3
SEED = 42
_SLOT_BITS = 12


def token_count(text: Column) -> Column:
    """Words between ASCII white space."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def _levels(documents: DataFrame) -> list[Column]:
    """Length domain, language and source of a document; a null is a name of its own."""
    named = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for c in ("lang", "source")]
    domain = F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short")
    return [column.alias(name) for column, name in zip([domain, *named], LEVELS, strict=True)]


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    """The weight of a node's name; names that are not listed weigh 1, or the least listed weight."""
    listed = weights.get(level, {})
    out = F.lit(float(min(listed.values(), default=1.0)))
    for name, weight in listed.items():
        out = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, weights: dict[str, dict[str, float]], total_tokens: int | None, max_epochs: int) -> DataFrame:
    """Add `budget` to `leaves(domain, language, origin, tokens)`. Without a total, it is what one epoch holds."""
    tree = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    whole = F.sum("tokens").cast("double") if total_tokens is None else F.lit(float(total_tokens))
    budgets = tree.agg(F.coalesce(whole, F.lit(0.0)).alias("given"))
    for depth, level in enumerate(LEVELS):
        path = LEVELS[: depth + 1]
        nodes = tree.groupBy(path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(level, weights))
        nodes = nodes.join(budgets, LEVELS[:depth]) if depth else nodes.crossJoin(F.broadcast(budgets))
        family = Window.partitionBy(LEVELS[:depth] or [F.lit(0)])
        before = family.orderBy(F.col("capacity") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("given") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
        open_weight = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        nodes = nodes.withColumn("rate", left / open_weight)
        # Short nodes come first; the first node that can fill its share sets the rate for all that follow.
        rate = F.max(F.when(F.col("capacity") > F.col("rate") * F.col("weight"), F.col("rate"))).over(family)
        given = F.least("capacity", F.coalesce(rate * F.col("weight"), "capacity"))
        budgets = nodes.withColumn("given", given).select(*path, "given")
    return leaves.join(budgets.withColumnRenamed("given", "budget"), LEVELS)


def _order(epoch: Column, seed: int) -> Column:
    """Where a document comes in an epoch: a random number from the seed, the epoch and the id."""
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def mix_sources(
    documents: DataFrame,
    weights: dict[str, dict[str, float]] = WEIGHTS,
    total_tokens: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The chosen documents with all their columns, and `epoch` from 0: a row for each time a document is read.

    In its last epoch a leaf takes the longest run of whole documents that its budget holds. Documents without tokens
    cost nothing. A null language or source is a leaf of its own; rows that repeat an id come and go together.
    """
    sizes = stored(documents.select(*_levels(documents), "doc_id", token_count(F.col("text")).alias("tokens")))
    leaves = stored(sizes.groupBy(LEVELS).agg(F.sum("tokens").alias("tokens")))
    budgets = leaf_budgets(leaves, weights, total_tokens, max_epochs)
    full = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    plans = budgets.withColumn("full", full)
    plans = stored(plans.select(*LEVELS, "full", F.greatest(F.col("budget") - F.col("full") * F.col("tokens"), F.lit(0.0)).alias("rest")))
    ordered = sizes.join(small_side(plans), LEVELS).withColumn("place", _order(F.col("full"), seed))
    ordered = ordered.withColumn("slot", F.shiftright("place", 64 - _SLOT_BITS))
    slots = ordered.groupBy(*LEVELS, "slot", "rest").agg(F.sum("tokens").alias("held"))
    so_far = Window.partitionBy(LEVELS).orderBy("slot")
    slots = slots.withColumn("end", F.sum("held").over(so_far)).withColumn("start", F.col("end") - F.col("held"))
    # The budget ends inside one slot of the order, so only that slot's documents are sorted.
    last = stored(slots.where("start <= rest and end > rest").select(*LEVELS, "slot", "start"))
    inside = ordered.join(small_side(last), [*LEVELS, "slot"])
    used = F.col("start") + F.sum("tokens").over(Window.partitionBy(LEVELS).orderBy("place"))
    inside = inside.withColumn("used", used).where("used <= rest").groupBy(LEVELS).agg(F.max("place").alias("inner"))
    cuts = last.join(inside, LEVELS, "left").select(*LEVELS, F.col("slot").alias("cut_slot"), F.col("inner").alias("cut"))
    plans = stored(plans.join(cuts, LEVELS, "left"))
    named = [F.col(c).alias(f"leaf_{c}") for c in LEVELS]
    plans = small_side(plans.select(*named, F.col("full").alias("leaf_full"), F.col("cut_slot").alias("leaf_slot"), F.col("cut").alias("leaf_cut")))
    leaf = [column.eqNullSafe(F.col(f"leaf_{name}")) for column, name in zip(_levels(documents), LEVELS, strict=True)]
    place = F.xxhash64(F.lit(seed), F.col("leaf_full"), documents["doc_id"])
    partial = F.coalesce(F.shiftright(place, 64 - _SLOT_BITS) < F.col("leaf_slot"), F.lit(False)) | F.coalesce(place <= F.col("leaf_cut"), F.lit(False))
    times = F.col("leaf_full") + partial.cast("int")
    epochs = F.when(times > 0, F.sequence(F.lit(0), times - 1))
    kept = [documents[c] for c in documents.columns if c != "epoch"]
    return documents.join(plans, leaf).select(*kept, F.explode(epochs).alias("epoch"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents mixed to the target weights: a row for each time that a document is read."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "lang", "source", "n_chars", "epoch")
