import math
import os

from kneelab.llm import language, mixing

ROWS = "doc_id long, text string, lang string, source string"


def test_held_out_accuracy(spark):
    got = language.document_languages(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01").where("held_out")
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = got.join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) and not any(r.rejected for r in rows)


def test_unlearned_languages_are_rejected_and_short_clean_texts_are_not(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet").where("length(text) > 300")
    model = language.train(docs.where("lang <> 'de' and not doc_id % 4 = 1"))
    new = docs.where("doc_id % 4 = 1 or lang = 'de'")
    for n, least in ((2000, 0.97), (100, 0.9)):
        rows = [(r.lang == "de", language.judge(r.text[:n], model, 0.02)[2]) for r in new.select("lang", "text").collect()]
        for foreign in (True, False):
            right = [rejected == foreign for is_foreign, rejected in rows if is_foreign == foreign]
            assert sum(right) >= least * len(right) > 0, (n, foreign, sum(right), len(right))


def test_language_of_odd_rows(spark):
    d = spark.createDataFrame([(1, "the cat", "en", "a"), (2, None, None, None), (None, "12 !", "en", "a")], ROWS)
    got = {r.doc_id: r.lang_pred for r in language.classify(d, language.train(d)).collect()}
    assert got == {1: "en", 2: "und", None: "und"}
    assert language.classify(d.limit(0), language.train(d.limit(0))).count() == 0


def test_mix_keeps_every_text_and_meets_the_budget(spark):
    rows = [(i, "a b c d", "en", "big" if i < 80 else "small") for i in range(100)] + [(None, None, None, None)]
    d = spark.createDataFrame(rows, ROWS)
    got = mixing.mix(spark, d, max_repeats=1.5, blocks=5).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    assert sum(r.source == "big" for r in got) == 80 and sum(r.source == "small" for r in got) == 30
    assert [sum(r.source == "big" and r.mix_block == b for r in got) for b in range(5)] == [16] * 5
    assert mixing.mix(spark, d.limit(0)).count() == 0


def test_mix_meets_a_target_entropy(spark):
    rows = [(i, "a b c d", "en", "big" if i < 900 else "mid" if i < 990 else "small") for i in range(1000)]
    got = mixing.mix(spark, spark.createDataFrame(rows, ROWS), entropy=1.2).groupBy("source").count().collect()
    n = {r.source: r["count"] for r in got}
    shares = [x / sum(n.values()) for x in n.values()]
    assert n["big"] == 900 and abs(-sum(p * math.log2(p) for p in shares) - 1.2) < 0.01


def test_mix_with_odd_columns_ids_and_sources(spark):
    rows = [(1, f"text {i}", s, "kept", i, -1) for i, s in enumerate(["", None, "", None, "x"] * 4)]
    d = spark.createDataFrame(rows, "doc_id long, text string, source string, _source string, __words int, mix_block int")
    got = mixing.mix(spark, d, max_repeats=1.0, blocks=2)
    assert got.columns == ["doc_id", "text", "source", "_source", "__words", *mixing.ADDED]
    assert sorted(r["__words"] for r in got.collect()) == list(range(20)) and {r["_source"] for r in got.collect()} == {"kept"}
    for s in ("", None, "x"):  # each source is cut into the blocks for itself
        assert {r.mix_block for r in got.collect() if r.source == s} == {0, 1}
    assert len({r.mix_place for r in got.collect()}) == 20
