"""Language identification by nearest centroid over TF-IDF letter trigrams.

Every labelled text counts in the document frequencies. At most about
``TRAIN_ROWS`` of them, split evenly over the languages by a hash of the id,
are turned into normalised vectors and clustered into a few centroids per
language. A text gets the language of the centroid with the largest cosine.
Labelled texts kept out of the clustering, and their beginnings, show which
cosine each centroid usually has with texts of its language and of that size. A
text with less than ``USUAL`` of it, or less than ``reject_below``, is marked
``rejected``. Null texts and texts without a letter
are ``und`` with score 0. Repeated rows each get a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMS, TRAIN_ROWS, CENTROIDS = 4096, 2000, 3
USUAL, BEGINNINGS = 1 / 3, (16, 64, 256, 1024)
Model = tuple[list[str], np.ndarray, np.ndarray, np.ndarray]
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
SCHEMA = "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean"


def trigrams(text: str | None) -> np.ndarray:
    """Damped counts of hashed letter trigrams; all zero without letters."""
    b = np.frombuffer(f" {text or ''} ".lower().encode().translate(LETTERS), np.uint8).astype(np.uint32)
    code = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:])[b[1:-1] != 32]
    return np.log1p(np.bincount(code * np.uint32(2654435761) >> np.uint32(20), minlength=DIMS)).astype(np.float32)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


def document_frequencies(rows: DataFrame) -> np.ndarray:
    """How many texts of ``rows`` hold each hashed trigram; added up per task, then over all tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMS, np.int64)
        for b in batches:
            for text in b["text"]:
                total += trigrams(text.as_py()) > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMS, dtype=np.int32)), pa.array(total)], ["dim", "n"])

    out = np.zeros(DIMS, np.int64)
    for dim, n in rows.select("text").mapInArrow(count, "dim int, n long").groupBy("dim").agg(F.sum("n")).collect():
        out[dim] = n
    return out


def size_class(x: np.ndarray) -> np.ndarray:
    """Number of different trigrams in each vector, as a rounded-down power of two."""
    return np.log2(1 + np.count_nonzero(x, axis=-1)).astype(int)


def least_cosines(rows: DataFrame, names: list[str], centres: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Least cosine of an accepted text, by centroid and size class; zero for centroids that no text of ``rows`` is near.

    Texts are compared where they are; one mean per centroid and size class comes back.
    """
    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for text, lang in zip(b["text"], b["lang"], strict=True):
                own = np.flatnonzero(np.array(names) == lang)
                for n in (None, *(n for n in BEGINNINGS if n < len(text))):
                    if len(own) and (x := trigrams(text[:n])).any():
                        cosine = centres[own] @ unit(x * idf)
                        out.append((int(own[cosine.argmax()]), int(size_class(x)), float(cosine.max())))
            yield pd.DataFrame(out, columns=["centroid", "size", "cosine"])

    out, usual = np.zeros((len(names), DIMS.bit_length())), {}
    found = rows.select("text", "lang").mapInPandas(nearest, "centroid int, size int, cosine double")
    for centroid, size, mean in sorted(found.groupBy("centroid", "size").agg(F.avg("cosine")).collect()):
        usual.setdefault(centroid, []).append((size, mean))
    for centroid, seen in usual.items():
        out[centroid] = USUAL * np.interp(np.arange(out.shape[1]), *zip(*seen, strict=True))
    return out


def train(docs: DataFrame) -> Model:
    """Language of each centroid, the centroids, the IDF weights and the least cosines, from rows with a non-null ``lang``."""
    rows = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    sizes = dict(rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(TRAIN_ROWS).collect())
    if not sizes:
        return [], np.zeros((0, DIMS), np.float32), np.ones(DIMS, np.float32), np.zeros((0, 0))
    total, holding = rows.count(), document_frequencies(rows)
    idf = np.log((1 + total) / (1 + holding)).astype(np.float32) + 1
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, TRAIN_ROWS / len(sizes) / n * 4 / 3)])
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30))
    aside = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    clustered = rows.where(~aside & F.col("text").rlike(r"[A-Za-z\x{80}-\x{10FFFF}]")).select("lang").distinct()
    aside = aside & F.col("lang").isin([r.lang for r in clustered.collect()])

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Trigrams that a text holds and their damped counts; texts without letters teach nothing."""
        for b in batches:
            found = [(i, lang, trigrams(t)) for i, lang, t in zip(b["doc_id"], b["lang"], b["text"], strict=True)]
            yield pd.DataFrame([(i, lang, (at := np.flatnonzero(x).astype("<u2")).tobytes(), x[at].tobytes()) for i, lang, x in found
                                if x.any()], columns=["doc_id", "lang", "dims", "counts"])

    found = sorted(rows.where(~aside).mapInPandas(vectors, "doc_id long, lang string, dims binary, counts binary").collect())
    x, lang = np.zeros((len(found), DIMS), np.float32), np.array([r.lang for r in found])
    for row, r in zip(x, found, strict=True):
        row[np.frombuffer(r.dims, "<u2")] = np.frombuffer(r.counts, np.float32)
    x *= idf
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    names, centres = [], []
    for name in sorted(set(lang)):
        own = x[lang == name]
        c = own[np.linspace(0, len(own) - 1, min(CENTROIDS, len(own))).astype(int)]
        for _ in range(10):
            near = (own @ c.T).argmax(axis=1)
            c = unit(np.array([own[near == k].mean(axis=0) if (near == k).any() else c[k] for k in range(len(c))]))
        names += [name] * len(c)
        centres.append(c)
    centres = np.concatenate(centres or [x])
    return names, centres, idf, least_cosines(rows.where(aside), names, centres, idf)


def judge(text: str | None, model: Model, reject_below: float) -> tuple[str, float, bool]:
    """Language of one text, its cosine to the nearest centroid and whether it is rejected."""
    names, centres, idf, least = model
    if not names or not text or not any(map(str.isalpha, text)):
        return "und", 0.0, True
    x = trigrams(text)
    cosine = centres @ unit(x * idf)
    best = int(cosine.argmax())
    return names[best], float(np.clip(cosine[best], 0, 1)), bool(
        cosine[best] < max(reject_below, least[best, size_class(x)]))


def classify(docs: DataFrame, model: Model, reject_below: float = 0.02) -> DataFrame:
    """Predicted language of every row of ``docs`` (doc_id, text)."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            d = pd.DataFrame([judge(t, model, reject_below) for t in b["text"]], columns=["lang_pred", "score", "rejected"])
            yield pd.concat([b[["doc_id", "held_out"]].astype({"doc_id": "Int64"}), d], axis=1)

    return docs.select("doc_id", "text", held_out().alias("held_out")).mapInPandas(rows, SCHEMA)


def accepted(docs: DataFrame, model: Model, reject_below: float = 0.02) -> DataFrame:
    """The rows of ``docs`` whose language is not rejected, with all their columns."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([not judge(t.as_py(), model, reject_below)[2] for t in b["text"]], pa.bool_()))

    return docs.mapInArrow(rows, docs.schema)


def held_out():
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return classify(docs, train(docs.where(~held_out())))
