"""Repetition rules for text quality, from a suffix array over each text's words.

Adjacent suffixes share a longest common prefix; every prefix of three or more
words is a repeated passage. Their union counts the repeated words of the base
rules. Passages of ``LONG`` or more words hardly occur twice in ordinary prose,
so a much smaller share of them fails a text, and so does one very long repeat.
Null and empty texts have no words and fail the base rules. Repeated rows each
get a result, an empty table an empty one. Other columns are not looked at. Memory grows with the words of
one text times the logarithm of its longest repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

LONG = 10
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, longest_repeat long, n_long_repeat_words long")


def longest_repeats(words: list) -> np.ndarray:
    """For each position, the length in words of the longest passage starting there that occurs elsewhere."""
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    index: dict = {}
    rank = np.fromiter((index.setdefault(w, len(index) + 1) for w in words), np.int64, n)
    levels, step = [rank], 1
    while rank.max() < n and step < n:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:]
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1] + 1
        levels.append(rank)
        step *= 2
    order = np.argsort(rank, kind="stable")
    a, b, common = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        padded = np.append(levels[k], 0)
        x, y = padded[np.minimum(a + common, n)], padded[np.minimum(b + common, n)]
        common += np.where((x == y) & (x > 0), 1 << k, 0)
    out = np.zeros(n, np.int64)
    np.maximum.at(out, a, common)
    np.maximum.at(out, b, common)
    return out


def covered(lengths: np.ndarray, least: int) -> int:
    """Words inside the union of the repeated passages of at least ``least`` words."""
    at = np.flatnonzero(lengths >= least)
    edges = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + lengths[at], -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def quality(docs: DataFrame, max_covered: float = 0.2, max_repeat: int = 200) -> DataFrame:
    """Word counts, repetition and the keep verdict of every text in ``docs`` (doc_id, text).

    A text is kept if it passes the base rules, long repeats cover at most
    ``max_covered`` of its words, and none is longer than ``max_repeat``.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                text = text or ""
                words = text.encode().split()  # bytes split at the six ASCII white-space characters only
                lengths = longest_repeats(words)
                lines = [x for x in text.split("\n") if x.strip(" \t\n\r\v\f")]
                n, repeated, at_length = len(words), covered(lengths, 3), covered(lengths, LONG)
                longest = int(lengths.max(initial=0))
                failed = n < 50 or 100 * repeated > 50 * n
                out.append((doc_id, n, len(text) - sum(map(text.count, " \t\n\r\v\f")),
                            sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), repeated, failed,
                            not failed and at_length <= max_covered * n and longest <= max_repeat, longest, at_length))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(rows, SCHEMA)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition quality of every document."""
    return quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
