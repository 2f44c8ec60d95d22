import random
import re

from kneelab.llm import personal_data as pii
from kneelab.llm import words

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text):
    """The certain identifiers by the patterns as they are stated."""
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and pii.luhn(digits)
                    or kind == 3 and 10 <= len(digits) <= 15):
                yield m.start(), kind, m.end()


def test_certain_identifiers_equal_the_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "@", "b.c", ".", "1", "22", "255", "300", "-", " ", "+", "(", ")", "_", "4111 1111 1111 1111", "é", "\n",
             "+1 (499) 555-6503", "4000-0000-0000-06", "0012", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert sorted(x[:3] for x in pii.identifiers(text) if x[3]) == sorted(plain(text)), text


def test_patterns_discover_unseen_identifiers(spark):
    # made-up phone numbers for the test
    rows = [(i, f"é call +1 499 555 {i:04d} now and then", 0) for i in range(10)]
    rows += [(90, "please call 499-555-7777 now", 0), (91, "about 499-555-8888 stars", 0), (92, None, 0), (None, "", 0)]
    d = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, spans int")
    got = [(r.doc_id, r.n_phone, r.spans) for r in pii.personal_data(spark, d).collect()]
    assert got.count((0, 1, "phone:7:22")) == 2 and len(got) == 15
    assert {(90, 0, "phone:12:24"), (91, 0, ""), (92, 0, ""), (None, 0, "")} <= set(got)
    assert pii.personal_data(spark, d.limit(0)).count() == 0


def test_neighbouring_words_are_whole_and_never_identifiers():
    long = "w" * 300
    text = f"{long} a@b.c d@e.f   {long}x +1 499 555 1234"  # made-up identifiers for the test
    spans = [(m.start(), m.end()) for m in re.finditer(r"\w@\w\.\w|\+[0-9 ]+", text)]
    assert list(pii.neighbours(text, spans)) == [(long, ""), ("", f"{long}x"), (f"{long}x", "")]
    assert list(pii.neighbours("see 12 34 56 now", [(4, 9), (7, 12)])) == [("see", ""), ("", "now")]


def test_discovery_goes_on_until_nothing_new_is_found(spark):
    # made-up numbers: those of each link stand next to a word that mostly goes with those of the link before
    labels = "call dial ring phone mobile fax desk office home".split()
    rows = [f"{labels[0]} +1 499 555 {i:04d}" for i in range(20)]
    for link in range(8):
        numbers = [f"499-{link}55-{i:04d}" for i in range(4)]
        rows += [f"{labels[link]} {n}" for n in numbers] + [f"{labels[link + 1]} {n}" for n in numbers * 5]
    d = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = pii.personal_data(spark, d).where("spans <> '' and n_phone = 0").count()
    assert got == 8 * 24


def test_word_counts_either_way(spark, monkeypatch):
    docs = spark.createDataFrame([("A b a",), ("b\tc",), (None,), ("",)], "text string")
    wanted = spark.createDataFrame([("a",), ("c",), ("z",)], "word string")
    for most in (10, 1):
        monkeypatch.setattr(words, "BROADCAST_WORDS", most)
        assert sorted(map(tuple, words.word_counts(docs, wanted).collect())) == [("a", 2), ("c", 1)]
