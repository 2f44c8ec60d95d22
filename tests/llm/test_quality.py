import os

import numpy as np

from kneelab.llm import quality


def test_flat_trees_equal_a_walk_row_by_row():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5)).round(1)
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x, y)
    expected = []
    for row in x:
        total = model.start
        for feature, limit, leaf in zip(*model[:3], strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        expected.append(1 / (1 + np.exp(-total)))
    got = quality.chance(x, model)
    assert np.allclose(got, expected)
    assert ((got > 0.5) == y).mean() > 0.98


def test_best_split_of_a_level_equals_trying_all():
    rng = np.random.default_rng(4)
    binned, slope, bend = rng.integers(0, 8, (300, 3)), rng.normal(size=300), np.full(300, 0.2)
    feature, last, _ = quality.grow(binned, slope, bend, depth=1)

    def gain(f, b):
        left = binned[:, f] <= b
        return sum(slope[s].sum() ** 2 / (bend[s].sum() + quality.SHRINK) for s in (left, ~left))

    assert (feature[0], last[0]) == max(((f, b) for f in range(3) for b in range(7)), key=lambda p: gain(*p))


def test_held_out_documents_are_told_apart(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.01"  # the smallest tables hold about 20 held-out labels only
    got = quality.document_quality(spark, tables).toPandas()
    assert len(got) == spark.read.parquet(f"{tables}/documents.parquet").count() and got["score"].between(0, 1).all()
    labels = spark.read.parquet(f"{tables}/labels.parquet").toPandas()
    d = got[got["held_out"]].merge(labels, on="doc_id")
    assert (d["predicted"] == d["quality"]).mean() > 0.9


def test_odd_rows(spark):
    texts = [None, "", " ", "some plain words here", "### $$$ ###", "word " * 100_000, "é" * 5000]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate([*texts, "again", "again"])] + [(None, "no id", 1, "y")],
                                 "doc_id long, text string, quality int, held_out string")
    marks = spark.createDataFrame([(1, 0), (1, 1), (3, 1), (4, 0), (None, 1), (2, None), (77, 0)], "doc_id long, quality int")
    got = quality.classify(docs, quality.train(docs, marks)).toPandas()
    assert len(got) == 10 and got["score"].between(0, 1).all() and got["doc_id"].isna().sum() == 1
    one = quality.classify(docs, quality.train(docs, marks.where("quality = 1"))).toPandas()
    assert (one["score"] == 1).all() and (one["predicted"] == 1).all()
    none = quality.classify(docs, quality.train(docs, marks.limit(0))).toPandas()
    assert (none["score"] == 0.5).all()
    assert quality.classify(docs.limit(0), quality.train(docs.limit(0), marks)).count() == 0
