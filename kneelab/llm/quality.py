"""Document quality by gradient-boosted trees over text statistics.

Statistics such as repeated words and lines, symbols and capitals describe a
text. Each is cut into at most ``BINS`` bins at quantiles of the training rows,
and trees grow level by level on histograms of gradients, each leaf taking a
Newton step of the logistic loss. The trees lie in flat arrays, so a batch of
documents walks down all of them at once.

At most about ``TRAIN_ROWS`` labelled texts, chosen by a hash of the id, train
the model; every text is scored. Scores are shares of the good label: with one
label only they are 0 or 1, without any 0.5. Null texts count as empty, and
empty texts get a score too. Labels of null or unknown ids teach nothing, and of
repeated labels the larger counts. Repeated rows each get a result, an empty
table an empty one. Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAIN_ROWS, BINS, TREES, DEPTH, RATE = 20_000, 64, 60, 4, 0.2
LEAST_WEIGHT, SHRINK = 1.0, 1.0  # of a leaf: summed second derivatives, and what is added to them
FEATURES = 17
SCHEMA = "doc_id long, held_out boolean, score double, predicted int"


class Trees(NamedTuple):
    """Perfect binary trees in level order: the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves
    start: float


def statistics(text: str | None) -> list[float]:
    """``FEATURES`` numbers that describe one whole text."""
    text = text or ""
    raw = text.encode()
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), [x for x in text.split("\n") if x.strip()]
    size, n, rows = max(len(text), 1), max(len(words), 1), max(len(lines), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    pairs = len(set(zip(words, words[1:], strict=False)))
    used = kinds[kinds > 0] / max(len(raw), 1)

    def count(chars: bytes) -> int:
        return int(kinds[np.frombuffer(chars, np.uint8)].sum())

    return [np.log1p(len(text)), np.log1p(len(words)), len(set(words)) / n, pairs / max(n - 1, 1), len(set(words)) / n ** 0.8,
            lengths.mean() if words else 0, lengths.std() if words else 0, len(set(lines)) / rows, len(lines) / n,
            count(b"#$%&*|<>{}[]\\^~=_@") / size, count(b".,;:!?") / n, count(b"0123456789") / size,
            int(kinds[65:91].sum()) / size, int(kinds[128:].sum()) / size, count(b" \t\n\v\f\r") / size,
            float(-(used * np.log2(used)).sum()), max(lengths, default=0)]


def grow(binned: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree on histograms: (feature, last bin to the left) of its inner nodes, and the leaf values."""
    rows, columns = binned.shape
    feature, last = np.zeros((2, 2 ** depth - 1), np.int64)
    at = np.zeros(rows, np.int64)
    for level in range(depth):
        nodes = 2 ** level
        cell = (at[:, None] * columns + np.arange(columns)) * BINS + binned
        g, h = (np.bincount(cell.ravel(), np.repeat(x, columns), nodes * columns * BINS).reshape(nodes, columns, BINS).cumsum(axis=2)
                for x in (slope, bend))
        gain = sum(a ** 2 / (b + SHRINK) for a, b in ((g, h), (g[..., -1:] - g, h[..., -1:] - h)))
        gain[(h < LEAST_WEIGHT) | (h[..., -1:] - h < LEAST_WEIGHT)] = -np.inf
        best = gain.reshape(nodes, -1).argmax(axis=1)
        split = gain.reshape(nodes, -1).max(axis=1) > (g[:, 0, -1] ** 2 / (h[:, 0, -1] + SHRINK)) + 1e-9
        f, b = np.where(split, best // BINS, 0), np.where(split, best % BINS, BINS)  # unsplit nodes send all rows left
        feature[nodes - 1:2 * nodes - 1], last[nodes - 1:2 * nodes - 1] = f, b
        at = 2 * at + (binned[np.arange(rows), f[at]] > b[at])
    g, h = (np.bincount(at, x, 2 ** depth) for x in (slope, bend))
    return feature, last, -RATE * g / (h + SHRINK)


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for rows ``x`` with labels ``y`` of 0 or 1."""
    inner, leaves = 2 ** DEPTH - 1, 2 ** DEPTH
    if len(set(y)) < 2:
        start = 0.0 if not len(y) else np.inf if y[0] else -np.inf
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], axis=1)
    tops = np.full((len(edges), BINS + 1), np.inf)
    for row, e in zip(tops, edges, strict=True):
        row[:len(e)] = e
    start = float(np.log(y.mean() / (1 - y.mean())))
    total, grown = np.full(len(y), start), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        feature, last, leaf = grow(binned, p - y, p * (1 - p))
        grown.append((feature, tops[feature, last], leaf))
        total += leaf[walk(x, *(a[None] for a in grown[-1][:2]))[:, 0]]
    return Trees(*map(np.stack, zip(*grown, strict=True)), start)


def walk(x: np.ndarray, feature: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Leaf number that each row of ``x`` reaches in each tree."""
    node, trees = np.zeros((len(x), len(feature)), np.int64), np.arange(len(feature))
    for _ in range(feature.shape[1].bit_length()):
        right = x[np.arange(len(x))[:, None], feature[trees, node]] > limit[trees, node]
        node = 2 * node + 1 + right
    return node - feature.shape[1]


def chance(x: np.ndarray, model: Trees) -> np.ndarray:
    """Probability of the good label for each row of ``x``."""
    total = np.full(len(x), model.start)
    if len(x) and len(model.feature):
        total += model.leaf[np.arange(len(model.leaf)), walk(x, model.feature, model.limit)].sum(axis=1)
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-total))


def described(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAIN_ROWS) -> Trees:
    """Fit on the texts of ``docs`` that ``labels`` marks, about ``most`` of them at random."""
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = most / max(marks.count(), 1)
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"x": list(described(b["text"])), "y": b["quality"] == 1})

    found = docs.select("doc_id", "text").join(marks, "doc_id").select("text", "quality").mapInPandas(
        rows, "x array<double>, y boolean").toPandas()
    found = found.iloc[sorted(range(len(found)), key=lambda i: (*found["x"][i], found["y"][i]))]  # the same sums in any order of tasks
    return fit(np.array(found["x"].tolist(), float).reshape(-1, FEATURES), found["y"].to_numpy(float))


def classify(docs: DataFrame, model: Trees, good_from: float = 0.3) -> DataFrame:
    """Score of every row of ``docs`` (doc_id, text); ``predicted`` is 1 from ``good_from`` on."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            score = chance(described(b["text"]), model)
            yield b[["doc_id", "held_out"]].astype({"doc_id": "Int64"}).assign(
                score=score, predicted=(score >= good_from).astype("int32"))

    return docs.select("doc_id", "text", held_out().alias("held_out")).mapInPandas(rows, SCHEMA)


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return classify(docs, train(docs, labels.where(~held_out())))
