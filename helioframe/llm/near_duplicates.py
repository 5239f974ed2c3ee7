"""Group near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation.

Documents with the same set of shingles count as one node, so copies never pair up. Nodes that share a band of their
MinHash signature become candidates. The first comparison takes one bit of each hash, inside the join that finds the
candidates. Then their signatures are compared batch by batch. A candidate is dropped as soon as the posterior chance
that the similarity reaches the threshold falls below `miss`. Survivors are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.llm.components import components
from helioframe.llm.tables import read_table, small_side, stored, text_key
from helioframe.llm.texts import Powers, mix, slices, words

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
HASHES = 128
BANDS, ROWS = 80, 8  # bands overlap; a pair right at the threshold shares none with a chance of about 1e-4, at 85 % of 1e-6
BATCH = 16
HEAD_ROUNDS = 3
TRIES = 4  # heads with which a node is compared in a round at most
PAIRS_PER_BATCH = 256  # pairs of full shingle sets that a task holds at once
MISS = 1e-6
_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PICKS = np.concatenate([np.random.default_rng(k).permutation(HASHES) for k in range(BANDS * ROWS // HASHES)]).reshape(BANDS, ROWS)
_STEPS = np.random.default_rng(8).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, n: int, power: Powers) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; a text of fewer words has its whole sequence as one shingle."""
    for _, data, offsets in slices(column):
        hashes, _, _, bounds = words(data, offsets, power)
        joined = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
        for k in range(n):
            joined += hashes[k : len(hashes) - n + 1 + k] * _STEPS[k]
        joined = mix(joined)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            if last - first >= n:
                yield np.unique(joined[first : last - n + 1])
            else:
                short = hashes[first:last]
                yield mix(np.array([(short * _STEPS[: len(short)]).sum() + np.uint64(len(short))], np.uint64)) if len(short) else short


def signature(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(least, (short[k : k + 2048, None] * _FACTORS).min(axis=0), out=least)
    return least


def sketch(least: np.ndarray) -> np.ndarray:
    """One bit of each hash of a signature, packed into two numbers."""
    return np.packbits((least * np.uint32(0x9E3779B1) >> np.uint32(31)).astype(np.uint8)).view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    power = Powers()
    for batch in batches:
        sizes, one, two, signatures, bits = [], [], [], [], []
        for found in shingle_sets(batch.column("text"), n, power):
            sizes.append(len(found))
            one.append(found.sum(dtype=np.uint64))
            two.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            least = signature(found)
            signatures.append(least.tobytes() if len(found) else None)
            bits.append(sketch(least))
        bits = np.array(bits, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
             pa.array(np.array(two, np.uint64).view(np.int64)), pa.array(signatures, pa.binary()),
             pa.array(bits[:, 0]), pa.array(bits[:, 1])],
            ["doc_id", "n_shingles", "set_1", "set_2", "signature", "bits_1", "bits_2"],
        )


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(len(nodes), HASHES)
        keys = np.empty((len(nodes), BANDS), np.uint64)
        for k, picked in enumerate(_PICKS):
            keys[:, k] = mix((rows[:, picked].astype(np.uint64) * _STEPS[:ROWS]).sum(axis=1, dtype=np.uint64) + np.uint64(k) * _STEPS[9])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(nodes, BANDS)), pa.array(keys.reshape(-1).view(np.int64))], ["node", "band"])


def fewest_equal(n: int, rate: float, miss: float) -> int:
    """The fewest equal ones among `n` that keep a chance above `miss` that the true rate of equal ones is at least `rate`.

    With a uniform prior, the posterior after m matches in n is Beta(m + 1, n - m + 1). Its upper tail at the rate equals
    the chance of at most m successes in n + 1 trials with that success rate.
    """
    tail, m = 0.0, 0
    while (tail := tail + comb(n + 1, m) * rate**m * (1 - rate) ** (n + 1 - m)) < miss:
        m += 1
    return m


@cache
def fewest_matches(similarity: int = SIMILARITY, miss: float = MISS) -> tuple[int, ...]:
    """After each batch: the fewest equal hashes that keep a chance above `miss` of reaching the similarity."""
    return tuple(fewest_equal(n, similarity / 100, miss) for n in range(BATCH, HASHES + 1, BATCH))


def _differing(other_1: str, other_2: str) -> Column:
    return F.bit_count(F.col("bits_1").bitwiseXOR(F.col(other_1))) + F.bit_count(F.col("bits_2").bitwiseXOR(F.col(other_2)))


def _alike(other_1: str, other_2: str, similarity: int) -> Column:
    """Whether enough bits of two sketches agree. Bits of different hashes agree half of the time."""
    return _differing(other_1, other_2) <= HASHES - fewest_equal(HASHES, (1 + similarity / 100) / 2, MISS)


def _likely(batches: Iterator[pa.RecordBatch], bounds: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("sign_a", "sign_b"))
        alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
        for k, least in enumerate(bounds):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        yield batch.select(["a", "b"]).take(pa.array(alive))


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    power = Powers()
    for batch in batches:
        found = [x.tobytes() for x in shingle_sets(batch.column("text"), n, power)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["node", "shingles"])


def _listed(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    power = Powers()
    for batch in batches:
        found = [x.view(np.int64) for x in shingle_sets(batch.column("text"), n, power)]
        ends = np.cumsum([0, *map(len, found)])
        lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate(found) if found else np.empty(0, np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists.cast(pa.list_(pa.int64()))], ["node", "shingles"])


def rare_pairs(nodes: DataFrame, texts: DataFrame, n: int, similarity: int) -> DataFrame:
    """Pairs of `nodes(node, group, bits_1, bits_2)` in different groups that can reach the similarity.

    Two sets that do so have most shingles in common: `similarity` per cent of the larger set, and of the smaller one even
    2s / (1 + s). With shingles in order of rarity, they therefore share one among the first of each, so only these are
    joined. Texts of one template differ in their rarest shingles and do not meet there.
    """
    own = texts.join(small_side(nodes.select("node")), texts["doc_id"] == F.col("node"), "left_semi")
    lists = own.mapInArrow(lambda rows: _listed(rows, n), "node long, shingles array<long>").dropDuplicates(["node"])
    items = stored(lists.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")))
    seen = items.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = items.join(seen, "shingle", "left").withColumn("holders", F.coalesce("holders", F.lit(1)))
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle"))

    def among_first(share: float) -> Column:
        return F.col("place") <= F.col("size") - F.ceil(F.col("size") * share - 1e-9) + 1

    first = ranked.withColumn("place", place).where(among_first(similarity / 100)).where("holders > 1")
    smaller = among_first(2 * similarity / (100 + similarity)).alias("smaller")
    first = stored(first.select("node", "size", "place", "shingle", smaller).join(nodes, "node"))
    other = first.select("shingle", *[F.col(name).alias(f"other_{name}") for name in ("node", "size", "place", "group", "bits_1", "bits_2")])
    fits = (F.col("size") <= F.col("other_size")) & (100 * F.col("size") >= similarity * F.col("other_size"))
    # No more can be in common than what follows the first common shingle in either set.
    common = 1 + F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    enough = common >= similarity * (F.col("size") + F.col("other_size")) / (100 + similarity) - 1e-9
    met = first.where("smaller").join(other, "shingle").where(F.col("group") != F.col("other_group")).where(fits & enough)
    pairs = met.where(_alike("other_bits_1", "other_bits_2", similarity))
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def _confirmed(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for k, (a, b) in enumerate(zip(batch.column("set_a"), batch.column("set_b"), strict=True)):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            if 100 * min(len(a), len(b)) < similarity * max(len(a), len(b)):
                continue
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= similarity * (len(a) + len(b) - common):
                keep.append(k)
        yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))


def _confirm(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, n: int, similarity: int) -> DataFrame:
    """Those of `pairs(a, b)` that reach the similarity."""
    signs = nodes.select("node", "signature")
    pairs = pairs.join(signs.toDF("a", "sign_a"), "a").join(signs.toDF("b", "sign_b"), "b")
    bounds = fewest_matches(similarity)
    likely = stored(pairs.mapInArrow(lambda rows: _likely(rows, bounds), "a long, b long"))
    needed = stored(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    sets = texts.join(small_side(needed), texts["doc_id"] == needed["node"], "left_semi")
    sets = stored(sets.mapInArrow(lambda rows: _sets(rows, n), "node long, shingles binary"))
    full = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    checked = full.mapInArrow(lambda rows: _confirmed(rows, similarity), "a long, b long")
    return stored(checked, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(PAIRS_PER_BATCH)})


def _nearest_heads(placed: DataFrame, similarity: int) -> DataFrame:
    """Pairs of nodes and heads to compare: at most `TRIES` for a node and, whatever their size, for any two groups.

    The bands are dealt into as many lots. In each, a node takes the group with which it shares most bands, and of its heads
    the one with the nearest sketch. Of these pairs the nearest stands for its two groups.
    """
    met = placed.where("group != head.group").where(_alike("head.bits_1", "head.bits_2", similarity))
    near = F.struct(_differing("head.bits_1", "head.bits_2").alias("differing"), F.col("node").alias("a"), F.col("head.node").alias("b"))
    lot = F.pmod("band", F.lit(TRIES)).alias("lot")
    met = met.groupBy("node", "group", lot, F.col("head.group").alias("other")).agg(F.count("*").alias("bands"), F.min(near).alias("near"))
    closest = met.groupBy("node", "group", "lot").agg(F.max_by(F.struct("other", "near"), F.struct("bands", -F.col("near.differing"), "other")).alias("of"))
    pairs = closest.groupBy("lot", F.least("group", "of.other"), F.greatest("group", "of.other")).agg(F.min("of.near").alias("near"))
    return pairs.select("near.a", "near.b")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Per document row: the size of its shingle set, its group and whether it is the one that stays.

    `component_id` is the smallest doc_id that the document reaches over links; `kept` marks that document. Texts that
    are null or have no words have an empty set and link with nothing. A row without a doc_id joins the group of an
    equal text but starts no group. Repeated rows each get a result.

    In each of `HEAD_ROUNDS` rounds, every band has a head, and nodes are compared with a few heads of their bands. The
    first heads are the nodes that share bands with most others: they lie in the middle of a large group and soon join
    nearly all of it. Later heads are drawn anew for each band. What then still shares a band across groups is compared
    where it shares a rare shingle, so that no link between different texts is lost.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(
        lambda rows: _signed(rows, shingle_words), "doc_id long, n_shingles long, set_1 long, set_2 long, signature binary, bits_1 long, bits_2 long"
    ))
    full = signed.where("n_shingles > 0")
    members = full.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("node"))
    nodes = stored(
        full.where("doc_id is not null").join(members.hint("shuffle_hash"), ["set_1", "set_2"]).where("doc_id = node")
        .dropDuplicates(["node"]).select("node", "signature", "bits_1", "bits_2")
    )
    bands = nodes.mapInArrow(_banded, "node long, band long")
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    bands = stored(bands.join(shared, "band"))
    central = bands.groupBy("node").agg(F.sum("n").alias("weight"))
    near = stored(nodes.join(central, "node").select("node", "bits_1", "bits_2", "weight"))
    groups = nodes.select("node", F.col("node").alias("component")).limit(0)
    for salt in range(HEAD_ROUNDS + 1):
        named = near.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
        placed = bands.select("node", "band").join(named, "node")
        draw = F.xxhash64(F.lit(salt), "band", "node") if salt else F.col("weight")
        mixed = placed.groupBy("band").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct(draw.alias("draw"), "node", "group", "bits_1", "bits_2")).alias("head")
        ).where("low != high")
        placed = stored(placed.drop("weight").join(mixed.select("band", "head"), "band"))
        if not placed.limit(1).count():
            break
        if salt < HEAD_ROUNDS:
            pairs = _nearest_heads(placed, similarity)
        else:
            left = stored(placed.select("node", "group", "bits_1", "bits_2").distinct())
            pairs = rare_pairs(left, texts, shingle_words, similarity)
        more = _confirm(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), nodes, texts, shingle_words, similarity)
        groups = components(groups.toDF("a", "b").unionByName(more))
    named = members.join(groups, "node", "left").select("set_1", "set_2", F.coalesce("component", "node").alias("group"))
    out = signed.join(named, ["set_1", "set_2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """One row of each group of near copies, with all its columns: the one with the smallest doc_id.

    Rows are told apart by a number of their own, so ids may repeat or be missing. Rows without an id come after all
    others. Texts without words are no copies of each other and stay.
    """
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", text_key(F.col("text")), "_row")
    placed = stored(rows.select("_row", place.alias("place")).join(groups, "_row"))
    first = placed.groupBy("component_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = stored(placed.join(first, "component_id").where("place != first").select("_row"))
    return rows.join(small_side(dropped), "_row", "left_anti").select(*documents.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stored documents that share at least 80 % of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4)
