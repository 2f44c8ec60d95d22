import random

import corpus_pipeline
from kneelab.session import materialize


def test_first_stages_keep_one_row_of_each_text_whatever_its_id(spark):
    rng = random.Random(6)
    texts = [" ".join(f"{rng.choice(['alpha', 'beta', 'gamma', 'delta'])}{rng.randrange(999)}" for _ in range(80)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (7, None), (8, "12")]
    d = spark.createDataFrame([(i, t, "en", None, None) for i, t in rows],
                              "doc_id long, text string, lang string, source string, n_chars long")
    known = corpus_pipeline.known_language(spark, d, "")
    assert known.schema == d.schema and known.count() == 6
    kept = corpus_pipeline.one_of_each_group(spark, known, "")
    assert kept.columns == d.columns and sorted(r.text for r in kept.collect()) == sorted(texts)


def test_all_stages_over_tables_with_other_columns(spark, tmp_path):
    rng = random.Random(7)
    texts = [" ".join(f"{rng.choice(['alpha', 'beta', 'gamma', 'delta'])}{rng.randrange(999)}" for _ in range(60)) for _ in range(30)]
    rows = [(i, t + (f" AKIA{i:016d}" if i % 3 == 0 else ""), "en", f"s{i % 2}", i, -i) for i, t in enumerate(texts)]  # made-up keys for the test
    d = spark.createDataFrame([*rows, (99, None, None, None, 0, 0), rows[1]], "doc_id long, text string, lang string, source string, row int, _row int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        d = materialize(spark, stage(spark, d, ""), name)
        assert d.columns == ["doc_id", "text", "lang", "source", "row", "_row"] and {r.doc_id for r in d.collect()} == set(range(30)), name
        assert all(r.row == r.doc_id == -r._row for r in d.collect())
    assert {r.doc_id for r in d.collect() if "[secret]" in r.text} == set(range(0, 30, 3)) and not any("AKIA" in r.text for r in d.collect())
    out = corpus_pipeline.encode(spark, d, "").collect()
    assert len(out) == d.count() and all(r.n_tokens > 60 for r in out)
