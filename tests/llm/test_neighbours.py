import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from kneelab.llm import neighbours

ROWS = "vec_id long, embedding array<float>, part int"


def brute_force(x, q, k=10):
    d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
    return [i for i in np.lexsort((np.arange(len(x)), d)) if i != q][:k]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(40, 16))[rng.integers(40, size=6000)] + rng.normal(size=(6000, 16))).astype(np.float32)
    d = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], ROWS)
    got = neighbours.search(spark, d, F.col("vec_id") % 100 == 0).toPandas()
    want = {(q, i) for q in range(0, 6000, 100) for i in brute_force(x, q)}
    assert len(got) == 600 and len(want & set(zip(got.query_id, got.vec_id, strict=True))) >= 0.9 * len(want)


def test_odd_vectors_ties_and_few_candidates(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [0.0, 1.0]), (1, [0.0, 3.0]), (2, [0.0, 2.0]), (3, [1.0, 1.0]), (3, [1.0, 1.0]), (4, None), (5, [0.0, 0.0]),
            (6, [None, 1.0]), (7, [inf, 1.0]), (8, [nan, 1.0]), (9, [1.0]), (None, [1.0, 1.0]), (10, [])]
    d = spark.createDataFrame([(*r, 0) for r in rows], ROWS)
    got = neighbours.search(spark, d, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0)]
    assert neighbours.search(spark, d.limit(0), F.col("vec_id") == 0).count() == 0


def test_the_graph_of_a_full_sample_needs_little_memory():
    x = np.random.default_rng(4).normal(size=(neighbours.SAMPLE, 16))
    tracemalloc.start()
    near = neighbours.neighbour_graph(x, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000
    assert all(set(near[q]) == set(brute_force(x, q)) for q in (0, 127, 128, len(x) - 1))
