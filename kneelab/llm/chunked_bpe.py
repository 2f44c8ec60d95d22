"""Byte-level BPE encoding and decoding that encodes shared passages once.

A rolling hash over the last 16 bytes cuts texts where their content says so,
so texts that share a passage share its chunks. Each task keeps the encoded
chunks. A cut can fall inside a word; the text from the last word start of one
chunk to the first word start of the next is therefore encoded again. A single
space between two visible characters always starts a new piece of the
tokenizer's split, so the joined ids equal those of the whole text. Null texts
count as empty; repeated rows each get a result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_START = re.compile(r"(?<=\S) (?=\S)")
SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
CACHED_BYTES = 32_000_000


def cuts(raw: bytes, bits: int = 10) -> list[int]:
    """Byte offsets where the rolling hash ends a chunk, never inside a character."""
    data = np.frombuffer(raw, np.uint8)
    h, factor = data.astype(np.uint32), 0x01000193
    for width in (1, 2, 4, 8):
        shifted = np.zeros_like(h)
        shifted[width:] = h[:-width]
        h = h + shifted * np.uint32(factor)
        factor = factor * factor & 0xFFFFFFFF
    at = np.flatnonzero((h >> np.uint32(32 - bits)) == 0) + 1
    at = at[at < len(data)]
    out, last = [0], 0
    for x in at[(data[at] & 0xC0) != 0x80].tolist():
        if x - last >= 128:
            out.append(last := x)
    return [*out, len(data)]


class Bpe:
    """Encoder and decoder of one byte-level tokenizer file (its JSON text)."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        hidden = [b for b in range(256) if b not in set(shown)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.bytes = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.core = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.chunks: dict[str, tuple[str, array, str] | None] = {}
        self.held = 0

    def plain(self, text: str) -> list[int]:
        return self.core.encode(text, allowed_special="all") if "<|" in text else self.core.encode_ordinary(text)

    def chunk(self, text: str) -> tuple[str, array, str] | None:
        """Text before the first word start, ids up to the last word start, text after; None without a word start."""
        if text not in self.chunks:
            if self.held >= CACHED_BYTES:
                self.chunks.clear()
                self.held = 0
            at = [m.start() for m in WORD_START.finditer(text)]
            found = (text[:at[0]], array("I", self.plain(text[at[0]:at[-1]])), text[at[-1]:]) if at else None
            self.held += 500 + 3 * len(text)  # text, ids and the objects around them
            self.chunks[text] = found
        return self.chunks[text]

    def encode(self, text: str) -> array:
        """Ids of the text, four bytes each."""
        raw = text.encode()
        at, ids, open_text = cuts(raw), array("I"), ""
        for a, b in zip(at, at[1:], strict=False):
            piece = raw[a:b].decode()
            if (known := self.chunk(piece)) is None:
                open_text += piece
                continue
            ids.extend(self.plain(open_text + known[0]))
            ids += known[1]
            open_text = known[2]
        ids.extend(self.plain(open_text))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def loaded(spec: str) -> Bpe:
    """One tokenizer per worker process, kept between tasks."""
    return Bpe(spec)


def digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text for every row of ``docs`` (doc_id, text)."""
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file: fixed size

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = loaded(spec.value)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = bpe.encode(text or "")
                out.append((doc_id, len(ids), hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest(),
                            hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(rows, SCHEMA)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the byte-level tokenizer in the folder ``TOKENIZER_DIR``."""
    return digests(spark.read.parquet(f"{data_dir}/documents.parquet"),
                   os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
