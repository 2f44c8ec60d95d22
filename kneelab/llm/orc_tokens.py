"""Token ids of a corpus as ORC files in ascending document order, and their reader.

ORC stores the ids with integer run-length encoding, row indexes, and a Bloom
filter on ``doc_id``, so readers take stripes in parallel and skip those that
cannot hold a document. Null texts count as empty and hold the end id only;
rows with a null id come first. Repeated rows are each written. An empty table
gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kneelab.session import materialize, work_dir

END_ID, CACHED_BYTES, SLICE_BYTES = 1, 96_000_000, 12_000_000
OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "compression": "zstd"}
TOKENS = "doc_id long, ids array<int>"
#: Letters beyond ASCII that normalisation leaves alone unless a combining mark follows.
ACCENTED = "".join(map(chr, range(0xC0, 0x100))).replace("×", "").replace("÷", "")
PLAIN = re.compile(f"[\\x00-\\x7f{ACCENTED}]*")
#: The tokenizer's own split of plain lower-case text; its pieces are encoded apart from each other.
PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{ACCENTED}]+|[0-9]|[^\sa-z0-9{ACCENTED}]+", re.ASCII)


class WordEncoder:
    """Encodes each distinct piece once; this tokenizer never joins text across a space, so the ids add up."""

    def __init__(self, spec: str):
        self.core = Tokenizer.from_str(spec)
        self.model = self.core.model
        bytes_shown = ByteLevel(add_prefix_space=False, use_regex=False)
        self.shown = {ord(c): bytes_shown.pre_tokenize_str(c)[0][0] for c in ACCENTED}
        self.pieces: dict[str, bytes] = {}
        self.held = 0

    def piece_ids(self, piece: str) -> bytes:
        if piece not in self.pieces:
            if piece.isalnum() and PLAIN.fullmatch(piece):  # nothing left to normalise or split
                ids = [t.id for t in self.model.tokenize(piece.lower().translate(self.shown))]
            else:
                ids = self.core.encode(piece, add_special_tokens=False).ids
            self.pieces[piece] = array("i", ids).tobytes()
            self.held += 200 + 5 * len(piece)  # piece, ids and the objects around them
        return self.pieces[piece]

    def word_ids(self, word: str) -> bytes:
        """Ids of a word, four bytes each."""
        if word in self.pieces:
            return self.pieces[word]
        if PLAIN.fullmatch(word) and "<|" not in word:
            return b"".join(map(self.piece_ids, PIECE.findall(word.lower())))
        return self.piece_ids(word)  # other scripts and special tokens can reach across the split

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text with the end id; every distinct word of ``texts`` is looked up once."""
        if self.held > CACHED_BYTES:
            self.pieces.clear()
            self.held = 0
        words = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), " ")
        ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        found = [self.word_ids(w) for w in coded.dictionary.to_pylist()]
        sizes = np.fromiter((len(x) // 4 for x in found), np.int64, len(found))
        table = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), pa.array(np.frombuffer(b"".join(found), "<i4")))
        ids = table.take(coded.indices).flatten().to_numpy()
        at = np.append(0, np.cumsum(sizes[coded.indices.to_numpy()]))[ends]
        offsets = np.append(0, at + np.arange(1, len(at) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.insert(ids, at, END_ID).astype(np.int32))


@lru_cache(maxsize=2)
def loaded(spec: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    return WordEncoder(spec)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs of about ``SLICE_BYTES`` of text, so that memory does not grow with the batch."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)], strict=True):
        yield batch.slice(a, b - a)


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write (doc_id, ids) of every row of ``docs`` (doc_id, text) below ``path``."""
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file: fixed size

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b):
                yield pa.RecordBatch.from_arrays([part["doc_id"], loaded(spec.value).encode(part["text"])], ["doc_id", "ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(rows, TOKENS).write.options(**OPTIONS).orc(path)


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Start, length and checksum of each document's ids, from the files.

    Offsets add up in row order within each block of a file that one task
    reads, then across the blocks, of which there are few.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, total = None, 0
        for b in batches:
            ids = b["ids"]
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy()
            starts, sums = [], []
            for at, end, *here in zip(ends, ends[1:], b["file"].to_pylist(), b["block"].to_pylist(), strict=False):
                if here != place:
                    place, total = here, 0
                starts.append(total)
                sums.append(zlib.crc32(values[at:end]))
                total += int(end - at)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["file"], b["block"], pa.array(starts, pa.int64()), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(sums, pa.int64())], ["doc_id", "file", "block", "at", "n_tokens", "ids_crc32"])

    d = spark.read.schema(TOKENS).orc(path).select(
        "doc_id", "ids", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    d = materialize(spark, d.mapInArrow(
        rows, "doc_id long, file string, block long, at long, n_tokens long, ids_crc32 long"), "orc_digests")
    before = Window.orderBy(F.length("file"), "file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = d.groupBy("file", "block").agg(F.sum("n_tokens").alias("n")).select(  # one row per block of a file
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return d.join(blocks, ["file", "block"]).select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens",
                                                    "ids_crc32")


def orc_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and return what they hold."""
    path = f"{work_dir(spark, 'orc_tokens')}/ids"
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_digests(spark, path)
