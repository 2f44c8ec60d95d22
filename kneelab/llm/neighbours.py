"""Nearest neighbours through learned partitions.

A bounded sample of the vectors is joined to a neighbour graph, and the graph
is cut into balanced parts with few neighbours across them. A softmax
classifier learns, for a vector, how its neighbours spread over the parts.
Every vector is stored in its most probable part; crowded parts are made less
probable until none holds much more than the others. A query visits its most
probable parts, and all vectors there are ranked by exact Euclidean distance. How
many it visits is set on sample vectors kept from the classifier, so that ``recall`` of
their true neighbours lie there. Clustered vectors need few visits; vectors without
structure need many.

Vectors that are null, zero, of an uncommon length, or hold a null or
non-finite number take no part. Repeated ids count once, with the smallest
vector. Equal distances are ordered by id. A query gets fewer than ``k`` rows
only if there are fewer other vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kneelab.session import materialize

SAMPLE, PART_SAMPLE, PARTS = 8192, 256, 32
TILE_ROWS, TILE_QUERIES = 16_384, 8192


def neighbour_graph(x: np.ndarray, k: int, block: int = 128) -> np.ndarray:
    """Indices of the ``k`` nearest other rows of each row; memory holds the distances of ``block`` rows at a time."""
    out, norms = [], (x * x).sum(axis=1)
    for at in range(0, len(x), block):
        d = x[at:at + block] @ x.T
        d *= -2
        d += norms
        d[np.arange(len(d)), np.arange(at, at + len(d))] = np.inf
        out.append(np.argpartition(d, k, axis=1)[:, :k].copy())  # a view would keep the order of all rows
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, near: np.ndarray, parts: int, rounds: int = 40) -> np.ndarray:
    """Part of each row: halves along main axes, then moves towards the neighbours, where crowded parts grow dearer."""
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        big = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = x[big] - x[big].mean(axis=0)
        order = big[np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    part = np.empty(len(x), np.int64)
    for i, g in enumerate(groups):
        part[g] = i
    rng, price = np.random.default_rng(7), np.zeros(parts)
    for _ in range(rounds):
        price += 0.05 * (np.bincount(part, minlength=parts) * parts / len(x) - 1)
        best = (spread(near, part, parts) - price).argmax(axis=1)
        part = np.where(rng.random(len(x)) < 0.2, best, part)
    return part


def spread(near: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Share of each row's neighbours in each part."""
    return np.stack([(part[near] == p).mean(axis=1) for p in range(parts)], axis=1)


def softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


class Router:
    """Two softmax classifiers: the part a vector is stored in, and how its neighbours spread over the parts."""

    def __init__(self, sample: np.ndarray, k: int = 10, recall: float = 0.93):
        parts = int(np.clip(len(sample) // PART_SAMPLE, 1, PARTS))
        self.mean = sample.mean(axis=0) if len(sample) else np.zeros(1)
        self.scale = max(float(sample.std()), 1e-30) if len(sample) else 1.0
        self.home = self.route = np.zeros((len(self.mean) + 1, parts))
        self.promise = 1.0
        if parts == 1:
            return
        near = neighbour_graph(sample, k)
        part = balanced_parts(sample, near, parts)
        own = np.eye(parts)[part]
        self.home = self.fit(sample, (own + k * spread(near, part, parts)) / (k + 1))
        self.level(sample)
        held, aside = spread(near, self.stored(sample), parts), np.arange(len(sample)) % 4 == 0
        self.route = self.fit(sample[~aside], held[~aside])
        p = self.visits(sample[aside])
        order = np.argsort(-p, axis=1, kind="stable")
        p, held = (np.take_along_axis(x, order, axis=1) for x in (p, held[aside]))
        before = p.cumsum(axis=1) - p
        self.promise = next(x for x in np.linspace(0, 1, 101)[1:] if (held * (before < x)).sum(axis=1).mean() >= recall or x == 1)

    def level(self, sample: np.ndarray, most: float = 1.2, steps: int = 500) -> None:
        """Take crowded parts' appeal away until none holds over ``most`` times the mean of ``sample``."""
        scores = self.inputs(sample) @ self.home
        step = 0.02 * scores.std()
        for _ in range(steps):
            size = np.bincount(scores.argmax(axis=1), minlength=scores.shape[1]) * scores.shape[1] / len(sample)
            if size.max() <= most:
                return
            self.home[-1] -= step * (size - 1)
            scores -= step * (size - 1)

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.c_[(x - self.mean) / self.scale, np.ones(len(x))]

    def stored(self, x: np.ndarray) -> np.ndarray:
        """The part that holds each row."""
        return (self.inputs(x) @ self.home).argmax(axis=1)

    def visits(self, x: np.ndarray) -> np.ndarray:
        """Expected share of each row's neighbours in each part."""
        return softmax(self.inputs(x) @ self.route)

    def fit(self, x: np.ndarray, target: np.ndarray, steps: int = 300, rate: float = 0.05) -> np.ndarray:
        a, first, second = self.inputs(x), 0.0, 0.0
        weights = np.zeros((a.shape[1], target.shape[1]))
        for i in range(1, steps + 1):
            slope = a.T @ (softmax(a @ weights) - target) / len(x) + 1e-4 * weights
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            weights -= rate * first / (1 - 0.9**i) / (np.sqrt(second / (1 - 0.99**i)) + 1e-9)
        return weights


def nearest(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of ``x`` for each query but itself, by exact distance, then id."""
    out, norms = [], (x * x).sum(axis=1)
    for at in range(0, len(queries), 256):
        q = queries[at:at + 256]
        rough = norms + (q * q).sum(axis=1)[:, None] - 2 * q @ x.T
        rough[query_ids[at:at + 256, None] == ids] = np.inf
        edge = np.partition(rough, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
        for i, limit in enumerate(edge):
            slack = 1e-9 * (norms.max() + q[i] @ q[i])  # rounding of the rough distances
            hit = np.flatnonzero((rough[i] <= limit + slack) & np.isfinite(rough[i]))
            exact = np.sqrt(((x[hit] - q[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[hit], exact))[:k]
            out.append(pd.DataFrame({"query_id": query_ids[at + i], "vec_id": ids[hit][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vectors: DataFrame) -> DataFrame:
    """One finite, non-zero vector per id."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & sound).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def search(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.93) -> DataFrame:
    """(query_id, rank, vec_id, score) of the nearest rows of ``vectors`` (vec_id, embedding) for those in ``is_query``."""
    d = materialize(spark, usable(vectors), "neighbour_vectors")
    lengths = d.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length, total = lengths or (0, 1)
    d = d.where(F.size("embedding") == length)
    chosen = d.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < SAMPLE / total * (1 << 30)).orderBy("vec_id")
    router = Router(np.array([r.embedding for r in chosen.select("embedding").collect()], float), k, recall)

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(part=router.stored(np.stack(b["embedding"]).astype(float)))

    index = materialize(spark, d.mapInPandas(store, "vec_id long, embedding array<float>, part int"), "neighbour_index")
    sizes = np.zeros(router.home.shape[1], int)
    for part, n in index.groupBy("part").count().collect():  # at most PARTS rows
        sizes[part] = n

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                p = router.visits(np.stack(b["embedding"]).astype(float))
                order = np.argsort(-p, axis=1, kind="stable")
                before = np.cumsum(np.take_along_axis(p, order, axis=1), axis=1) - np.take_along_axis(p, order, axis=1)
                rows = np.cumsum(sizes[order], axis=1) - sizes[order]
                yield b.assign(part=[o[x] for o, x in zip(order, (before < router.promise) | (rows <= k), strict=True)])

    tiles = F.element_at(F.array(*[F.lit(int(-(-n // TILE_ROWS)) or 1) for n in sizes]), F.col("part") + 1)
    queries = index.where(is_query).select("vec_id", "embedding")
    shares = -(-queries.count() // TILE_QUERIES) or 1
    queries = queries.mapInPandas(visit, "vec_id long, embedding array<float>, part array<int>").withColumn(
        "part", F.explode("part")).withColumns({"share": F.pmod(F.xxhash64("vec_id"), F.lit(shares)), "tile": F.explode(
            F.sequence(F.lit(0), tiles - 1))})
    rows = index.withColumns({"share": F.explode(F.sequence(F.lit(0), F.lit(shares - 1))),
                              "tile": F.pmod(F.xxhash64("vec_id"), tiles)})

    def rank(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(x):
            return nearest(np.zeros((0, 1)), np.zeros(0), np.zeros((0, 1)), np.zeros(0), k)
        return nearest(np.stack(q["embedding"]).astype(float), q["vec_id"].to_numpy(),
                       np.stack(x["embedding"]).astype(float), x["vec_id"].to_numpy(), k)

    key = [F.col(c).cast("long") for c in ("part", "share", "tile")]
    found = queries.groupBy(*key).cogroup(rows.groupBy(*key)).applyInPandas(
        rank, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return search(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
