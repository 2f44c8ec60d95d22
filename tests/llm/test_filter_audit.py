import re
from collections import Counter
from itertools import permutations

from kneelab.llm import filter_audit as fa


def plain(docs, labels):
    """Every order applied to the documents one by one."""
    fails = {}
    for n, (i, text, _) in enumerate(docs):
        t = text or ""
        words = [w for w in re.split("[ \t-\r]+", t) if w]
        fails[n] = {k for k, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
            "D": re.search("[#$%&*|]", t), "E": i is not None and any(j is not None and j < i and (u or "") == t for j, u, _ in docs),
        }.items() if bad}
    out, shapley = {}, Counter()
    for part in {s or "" for _, _, s in docs}:
        own = [n for n, d in enumerate(docs) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {n for n in left if f in fails[n]}
                label = lambda k, gone=gone: sum(labels.get(docs[n][0], (0, 0))[k] == 1 for n in gone)
                redundant = sum(f in fails[n] for n in own) - len(gone)
                left -= gone
                out[part, "".join(order), step] = (len(left), len(gone), redundant, sum(fails[n] == {f} for n in own), label(0), label(1))
                shapley[part, f] += len(gone)
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_equals_filtering_one_by_one(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [long, long, "short", None, "", "A B C", "x " * 60, long + " #", long.upper(), "short", "a b\v\fc", long * 50]
    docs = [(i, t, f"s{i % 2}") for i, t in enumerate(texts)]
    docs += [(20, long, None), (20, long, "s0"), (20, long, "s0"), (None, long, "s1"), (None, "short", None), (-3, "short", "s1"),
             (-3, "short", ""), (30, "| " + long, "s0"), (31, "only", "s3"), (32, "only", "s4"), (32, "only", "s3")]
    labels = {i: (i % 3 > 0, i % 2) for i in range(0, 33, 2)} | {-3: (1, None), 1: (None, 1)}
    # columns that clash with the names used inside
    d = spark.createDataFrame([(*r, 1, 2) for r in docs], "doc_id long, text string, source string, failed int, quality int")
    marks = spark.createDataFrame([(k, *map(lambda x: None if x is None else int(x), v)) for k, v in labels.items()] + [(None, 1, 1), (0, 0, 0)],
                                  "doc_id long, quality int, toxic int")
    got = fa.audit(fa.failure_counts(d, marks, fa.text_filters()), "ABCDE").collect()
    assert len(got) == len(set(map(tuple, got))) == 5 * 600
    assert set(map(tuple, got)) == plain(docs, labels)
    assert fa.audit(fa.failure_counts(d.limit(0), marks, fa.text_filters()), "ABCDE").count() == 0


def test_orders_through_an_edge():
    steps = fa.order_steps("abc")
    assert len(steps) == 18 and {w for _, _, s, b, w in steps if (s, b) == (0, 1)} == {2}
    assert {w for _, _, s, b, w in steps if (s, b) == (1, 2)} == {1}
