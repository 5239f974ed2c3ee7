"""Approximate nearest neighbours over learned partitions.

A bounded sample of the vectors is linked into a neighbour graph, and the graph is cut into parts of equal size that
keep neighbours together. A small classifier learns to tell the part of a vector. Every vector is stored in its
likeliest part; a query looks into several likely parts and ranks what it finds there by exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.llm.tables import read_table, stored

SAMPLE = 6_000
NEIGHBOURS = 10
MAX_PARTS = 64
VECTORS_PER_PART = 1_000
FOUND_SHARE = 0.97  # of the sample's neighbours that must lie in the parts that a query looks into
BLOCK = 4_096
SWEEPS, EPOCHS = 12, 60


def neighbour_graph(vectors: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
    """The `k` nearest other vectors of each vector."""
    norms = (vectors**2).sum(axis=1)
    near = []
    for at in range(0, len(vectors), 512):
        part = norms[None] - 2 * vectors[at : at + 512] @ vectors.T
        part[np.arange(len(part)), at + np.arange(len(part))] = np.inf
        near.append(np.argpartition(part, min(k, part.shape[1] - 1), axis=1)[:, :k])
    return np.concatenate(near)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut the graph into parts of nearly equal size: nodes move to where most neighbours are, as far as room allows."""
    draw = np.random.default_rng(11)
    centres = vectors[draw.choice(len(vectors), parts, replace=False)]
    near = ((vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centres.T + (centres**2).sum(axis=1)).argsort(axis=1)
    room = math.ceil(1.1 * len(vectors) / parts)
    part, size = np.full(len(vectors), -1), np.zeros(parts, np.int64)
    for node in draw.permutation(len(vectors)):
        part[node] = next(p for p in near[node] if size[p] < room)
        size[part[node]] += 1
    for _ in range(SWEEPS):
        moved = 0
        for node in draw.permutation(len(vectors)):
            votes = np.bincount(part[graph[node]], minlength=parts)
            best = int(np.where(size < room, votes, -1).argmax())
            if votes[best] > votes[part[node]]:
                size[part[node]] -= 1
                size[best] += 1
                part[node] = best
                moved += 1
        if not moved:
            break
    return part


class Router:
    """Softmax classifier from vectors to parts."""

    def __init__(self, vectors: np.ndarray, part: np.ndarray, parts: int) -> None:
        self.mean, self.scale = vectors.mean(axis=0), vectors.std() + 1e-12
        x = self._seen(vectors)
        self.weights = np.zeros((x.shape[1], parts))
        wanted = np.eye(parts)[part]
        step = np.zeros_like(self.weights)
        for _ in range(EPOCHS):
            slope = x.T @ (self._chances(x) - wanted) / len(x)
            step = 0.9 * step - slope
            self.weights += step

    def _seen(self, vectors: np.ndarray) -> np.ndarray:
        return np.c_[(vectors - self.mean) / self.scale, np.ones(len(vectors))]

    def _chances(self, x: np.ndarray) -> np.ndarray:
        raw = x @ self.weights
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def likely(self, vectors: np.ndarray, n: int) -> np.ndarray:
        return np.argsort(-(self._seen(vectors) @ self.weights), axis=1, kind="stable")[:, :n]


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _routed(batches: Iterator[pa.RecordBatch], router: object, n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            parts = router.value.likely(_matrix(batch.column("vector")), n)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), parts.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(rows), batch.column("vector").take(rows), pa.array(parts.reshape(-1).astype(np.int32))], ["vec_id", "vector", "part"]
            )


def _ranked(queries: pa.Table, stored_vectors: pa.Table, k: int) -> pa.Table:
    """The `k` nearest of one block of vectors for each query of one block."""
    out = [[], [], []]
    if queries.num_rows and stored_vectors.num_rows:
        order = np.argsort(stored_vectors["vec_id"].to_numpy(), kind="stable")
        ids, vectors = stored_vectors["vec_id"].to_numpy()[order], _matrix(stored_vectors["vector"])[order]
        norms = (vectors**2).sum(axis=1)
        for query, vector in zip(queries["vec_id"].to_numpy(), _matrix(queries["vector"]), strict=True):
            rough = norms - 2 * vectors @ vector
            rough[ids == query] = np.inf
            if len(rough) > k:  # everything that rounding could bring among the nearest is measured exactly
                cut = np.partition(rough, k - 1)[k - 1]
                near = np.flatnonzero(rough <= cut + 1e-9 * (1 + abs(cut) + norms.max()))
            else:
                near = np.arange(len(rough))
            near = near[ids[near] != query]
            exact = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
            best = np.argsort(exact, kind="stable")[:k]
            out[0].append(np.full(len(best), query))
            out[1].append(ids[near[best]])
            out[2].append(exact[best])
    found = [np.concatenate(x) if x else np.empty(0) for x in out]
    return pa.table({"query_id": found[0].astype(np.int64), "vec_id": found[1].astype(np.int64), "score": found[2].astype(np.float64)})


def parts_to_probe(router: Router, points: np.ndarray, graph: np.ndarray, parts: int) -> int:
    """How many of its likeliest parts a vector must look into to meet `FOUND_SHARE` of its neighbours in the sample."""
    ranked = router.likely(points, parts)
    place = np.argsort(ranked, axis=1)
    needed = np.sort(place[np.arange(len(points))[:, None], ranked[:, 0][graph]].reshape(-1))
    return int(needed[math.ceil(FOUND_SHARE * len(needed)) - 1]) + 1


def fit_router(vectors: DataFrame, count: int) -> tuple[Router, int]:
    """A router over the parts of the neighbour graph of at most `SAMPLE` vectors, and how many parts to probe."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()
    points = np.stack(sample["vector"].to_numpy()).astype(np.float64)
    parts = max(1, min(MAX_PARTS, count // VECTORS_PER_PART, len(points) // 20))
    if parts == 1:
        return Router(points, np.zeros(len(points), np.int64), 1), 1
    graph = neighbour_graph(points)
    router = Router(points, balanced_parts(points, graph, parts), parts)
    return router, parts_to_probe(router, points, graph, parts)


def nearest_vectors(embeddings: DataFrame, is_query: object, k: int = 10) -> DataFrame:
    """The `k` nearest other vectors found for each row that fits `is_query`, by Euclidean distance, ties to smaller ids.

    Vectors that are null, zero, of another length than most, or that hold a null, NaN or infinity take no part. Rows
    that repeat an id and its vector count once.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = stored(rows.where(F.col("vec_id").isNotNull() & sound).dropDuplicates(["vec_id"]))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return embeddings.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("vector") == sizes["size"])
    router, probes = fit_router(rows, sizes["count"])
    shared = embeddings.sparkSession.sparkContext.broadcast(router)
    kind = "vec_id long, vector array<double>, part int"
    placed = stored(rows.select("vec_id", "vector").mapInArrow(lambda batches: _routed(batches, shared, 1), kind))
    asked = stored(rows.where("asks").select("vec_id", "vector").mapInArrow(lambda batches: _routed(batches, shared, probes), kind))
    # Parts and their queries are cut into blocks of bounded size, and every block of queries meets every block of its part.
    blocks = {side: {r["part"]: math.ceil(r["count"] / BLOCK) for r in df.groupBy("part").count().collect()} for side, df in (("v", placed), ("q", asked))}
    table = [(p, n, blocks["q"].get(p, 0)) for p, n in blocks["v"].items() if p in blocks["q"]]
    plan = F.broadcast(embeddings.sparkSession.createDataFrame(table, "part int, v_blocks int, q_blocks int"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    placed = placed.join(plan, "part").select("part", own("v_blocks").alias("v"), every("q_blocks").alias("q"), "vec_id", "vector")
    asked = asked.join(plan, "part").select("part", every("v_blocks").alias("v"), own("q_blocks").alias("q"), "vec_id", "vector")
    keys = ["part", "v", "q"]
    found = asked.groupBy(keys).cogroup(placed.groupBy(keys)).applyInArrow(lambda a, b: _ranked(a, b, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors for every hundredth stored vector."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
