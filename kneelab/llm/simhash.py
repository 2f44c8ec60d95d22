"""SimHash near-duplicates by bit-sliced comparison.

Equal fingerprints are merged first. A pair within ``RADIUS`` bits agrees on
at least two of six bit ranges, so distinct fingerprints meet in buckets keyed
by two ranges. A bucket above ``TILE`` fingerprints is dealt into tiles that
together hold every pair. In a tile, 64 bit planes hold 64 fingerprints per
word; carry-save counters add up the differing bits of all of them at once,
and words whose every distance exceeds the radius are abandoned.

Null and empty texts have fingerprint zero and are linked like any other.
Repeated rows each get a result; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.session import materialize

RADIUS, TILE = 4, 4096
RANGES = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]


def fingerprint(text: str | None, words: int = 4) -> int:
    """Majority bits over the hashes of all word shingles, as a signed 64-bit number."""
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    grams = [b" ".join(w[i:i + words]) for i in range(max(1, len(w) - words + 1))]
    h = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), np.uint64, len(grams))
    counts = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(h), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"].astype("Int64"), "fp": [fingerprint(t) for t in b["text"]]})

    return docs.select("doc_id", "text").mapInPandas(rows, "doc_id long, fp long")


def near(planes: np.ndarray, query: np.uint64) -> np.ndarray:
    """Bit mask of the fingerprints within four bits of ``query``; ``planes`` is (64, words)."""
    n = planes.shape[1]
    out, at = np.zeros(n, np.uint64), np.arange(n)
    one, two, four, over = np.zeros((4, n), np.uint64)
    for bit in range(64):
        d = planes[bit, at]
        if query >> np.uint64(bit) & np.uint64(1):
            d = ~d
        carry = one & d
        one ^= d
        carry, two = two & carry, two ^ carry
        over |= four & carry
        four ^= carry
        if bit % 16 == 15:
            far = over | four & (one | two)
            live = far != np.uint64(0xFFFFFFFFFFFFFFFF)
            at, one, two, four, over = at[live], one[live], two[live], four[live], over[live]
            if not len(at):
                return out
    out[at] = ~(over | four & (one | two))
    return out


def tile_links(fps: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect everything connected in one tile, at most one per fingerprint."""
    left, links, queue = np.unique(fps), [], []
    while len(left) or queue:
        if not queue:
            queue, left = [left[0]], left[1:]
        q = queue.pop()
        if not len(left):
            break
        if len(left) <= 64:  # one word: the same count, without planes
            hit = np.bitwise_count((left ^ q).view(np.uint64)) <= RADIUS  # signed numbers count their absolute value
        else:
            padded = np.append(left, np.full(-len(left) % 64, ~q, np.int64)).view(np.uint64)
            bits = (padded >> np.arange(64, dtype=np.uint64)[:, None]).astype(np.uint8) & 1
            planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
            hit = np.unpackbits(near(planes, q.view(np.uint64)).view(np.uint8), bitorder="little")[:len(left)] > 0
        found, left = left[hit], left[~hit]
        links += [(int(q), int(x)) for x in found]
        queue += list(found)
    return links


def links(unique: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints that keep every connected group connected."""
    keys = []
    for i, ((a, n), (b, m)) in enumerate(combinations(RANGES, 2)):
        part = [F.shiftrightunsigned("fp", s).bitwiseAND(F.lit((1 << k) - 1)) for s, k in ((a, n), (b, m))]
        keys.append(F.lit(i << 22) + part[0] * F.lit(1 << m) + part[1])
    d = unique.select("fp", F.explode(F.array(*keys)).alias("key"))
    sizes = d.groupBy("key").agg(F.ceil(F.count("*") / F.lit(TILE)).cast("int").alias("parts")).where(
        F.count("*") > 1)
    d = d.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("fp"), "parts").cast("int"))
    d = d.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    d = d.select("fp", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    tiles = d.groupBy("key", "i", "j").agg(F.collect_list("fp").alias("fps")).select("fps")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([x for f in b["fps"] for x in tile_links(np.asarray(f, np.int64))],
                               columns=["a", "b"], dtype="int64")

    return tiles.mapInPandas(rows, "a long, b long").distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(fp, root) of every linked fingerprint: edges are rewired to their smallest neighbour until all are stars."""
    seen = None
    while True:
        edges = materialize(spark, edges, "simhash_links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.greatest("a", "b").alias("fp"), F.least("a", "b").alias("root"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = small.where("a <> b").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text)."""
    own = materialize(spark, fingerprints(docs), "simhash_fingerprints")
    unique = own.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = unique.join(components(spark, links(unique)), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    roots = materialize(spark, roots, "simhash_roots")
    first = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    return own.join(roots.join(first, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
