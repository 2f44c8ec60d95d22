import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kneelab.llm import orc_tokens


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_every_document_in_order(spark):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    whole = Tokenizer.from_file(tokenizer_file())
    got = sorted(orc_tokens.orc_token_files(spark, data).collect())
    start = 0
    for r, d in zip(got, sorted(spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()),
                    strict=True):
        ids = [*whole.encode(d.text or "", add_special_tokens=False).ids, 1]
        assert tuple(r) == (d.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_odd_rows(spark, tmp_path):
    d = spark.createDataFrame([(2, "b c", 0), (None, "", 0), (1, None, 0), (2, "b c", 0)], "doc_id long, text string, ids int")
    orc_tokens.write_tokens(d, tokenizer_file(), str(tmp_path / "ids"))
    got = sorted((r.start, r.doc_id, r.n_tokens) for r in orc_tokens.read_digests(spark, str(tmp_path / "ids")).collect())
    assert got == [(0, None, 1), (1, 1, 1), (2, 2, 3), (5, 2, 3)]
    orc_tokens.write_tokens(d.limit(0), tokenizer_file(), str(tmp_path / "none"))
    assert orc_tokens.read_digests(spark, str(tmp_path / "none")).count() == 0


def test_words_encoded_apart_equal_the_whole_text():
    with open(tokenizer_file(), encoding="utf-8") as f:
        spec = f.read()
    whole, words, rng = Tokenizer.from_str(spec), orc_tokens.WordEncoder(spec), random.Random(8)
    parts = [" ", " ", "  ", "\n", "\x1c", "\u0085", " ", "e", "́", "̸", "İ", "ΑΣ", "it's", "'S", "'",
             "<|endoftext|>", "<|end", "12", "!?", "日本", "Word", "\x00", "_", "'Re", "K"]
    texts = ["".join(rng.choices(parts, k=k)) for k in [0, 1, 2, 5, 50] * 400]
    for text, ids in zip(texts, words.encode(pa.array([None, *texts])[1:]).to_pylist(), strict=True):
        assert ids == [*whole.encode(text, add_special_tokens=False).ids, 1], text
