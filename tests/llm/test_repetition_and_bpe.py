import os
import random
import re

from tokenizers import Tokenizer

from kneelab.llm import chunked_bpe, repetition

ROWS = "doc_id long, text string, n_words int"


def test_longest_repeats_equal_brute_force():
    rng = random.Random(1)
    for n in (0, 1, 2, 9, 60):
        for letters in ("a", "ab", "abcdef"):
            w = [rng.choice(letters) for _ in range(n)]
            want = [max([0, *(next((k for k in range(n) if max(i, j) + k >= n or w[i + k] != w[j + k]), 0)
                              for j in range(n) if j != i)]) for i in range(n)]
            assert repetition.longest_repeats(w).tolist() == want


def test_quality_of_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(60))
    d = spark.createDataFrame([(1, None, 0), (None, "", 0), (2, words, 0), (2, words, 0), (3, "la " * 90, 0)], ROWS)
    got = sorted((r.doc_id or 0, r.n_words, r.kept) for r in repetition.quality(d).collect())
    assert got == [(0, 0, False), (1, 0, False), (2, 60, True), (2, 60, True), (3, 90, False)]
    assert repetition.quality(d.limit(0)).count() == 0


def test_long_repeats_fail_a_text_that_passes_the_base_rules(spark):
    passage, rest = " ".join(f"p{i}" for i in range(190)), " ".join(f"r{i}" for i in range(620))
    short = " ".join(f"r{i} r{i + 1} r{i + 2} ." for i in range(0, 120, 4))  # repeats of three words only
    rows = [(1, f"{passage} {rest} {passage}"), (2, f"{passage} {rest}"), (3, f"{rest} {short}"), (4, f"{passage * 9} {rest * 9}")]
    got = {r.doc_id: r for r in repetition.quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not got[1].base_failed and not got[1].kept and got[1].longest_repeat == 190 and got[1].n_long_repeat_words == 380
    assert got[2].kept and got[3].kept and got[3].n_repeat_words > got[3].n_long_repeat_words == 0
    assert got[4].base_failed


def test_counts_equal_plain_ones(spark):
    rng = random.Random(3)
    parts = ["word", "#", "<|", "é", " ", "  ", "\t", "\n", "\r\n", "\u00a0", "\x1c", "a\nb\n", "same line\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    for r in repetition.quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = texts[r.doc_id]
        lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
        words = re.findall(r"[^ \t-\r]+", text)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == want


def test_joined_chunks_equal_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        bpe = chunked_bpe.Bpe(f.read())
    whole, rng = Tokenizer.from_file(path), random.Random(2)
    parts = ["the ", "word's ", "  ", "\n\n", "\x1c", " ", "\u0085", "é", "日本語 ", "12 ", "!!", "<|endoftext|>", " x", "\t"]
    texts = ["", "a" * 5000, *("".join(rng.choices(parts, k=k)) for k in [5, 50, 900, 4000] * 10)]
    for t in texts:
        ids = whole.encode(t, add_special_tokens=False).ids
        assert list(bpe.encode(t)) == ids and bpe.decode(ids) == whole.decode(ids, skip_special_tokens=False)


def test_digests_of_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    d = spark.createDataFrame([(1, None, 0), (None, "", 0), (2, "a b", 0), (2, "a b", 0)], ROWS)
    assert sorted(r.n_tokens for r in chunked_bpe.digests(d, path).collect()) == [0, 0, 2, 2]
