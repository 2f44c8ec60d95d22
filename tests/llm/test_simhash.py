import random

import numpy as np

from kneelab.llm import simhash


BITS = [*(1 << b for b in range(63)), -(1 << 63)]


def groups(fps):
    """Brute-force components by index."""
    root = list(range(len(fps)))
    for _ in fps:
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= simhash.RADIUS:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_tile_links_connect_what_brute_force_connects():
    rng = random.Random(3)
    fps = [rng.getrandbits(64) - (1 << 63) for _ in range(90)]
    fps += [f ^ sum(rng.sample(BITS, k)) for f in fps[:40] for k in (2, 5)]
    links = simhash.tile_links(np.array(fps))
    root = dict(zip(fps, groups(fps), strict=True))
    joined = {f: f for f in fps}
    for a, b in links:
        assert root[a] == root[b]
        old, new = joined[a], joined[b]
        joined = {k: new if v == old else v for k, v in joined.items()}
    assert len(set(joined.values())) == len(set(root.values()))


def test_small_tiles_link_across_every_pair_of_bits():
    f = 0x1234567890ABCDEF
    for a in BITS:
        for b in BITS:
            assert a == b or len(simhash.tile_links(np.array([f, f ^ a ^ b]))) == 1


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(999)}" for _ in range(200)) for _ in range(12)]
    texts += [t + " end" for t in texts[:6]] + [texts[0], None, "", "one two"]
    d = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark, d).collect()}
    assert [got[i] for i in range(len(texts))] == groups([simhash.fingerprint(t) for t in texts])
    assert simhash.near_duplicates(spark, d.limit(0)).count() == 0
