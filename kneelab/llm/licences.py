"""Licence notices found by a trained paragraph classifier and confirmed by templates.

Paragraphs end at an empty line. Their line breaks are taken out, so wrapped
notices stay whole, and the sentences with a licence word become notices. A
sparse logistic regression over the words and word pairs of the templates names the
licence family of each. It learns from templates of every family, put between words of
ordinary sentences of the corpus, and from ordinary sentences as the class
``unknown``. The least probability of a family is calibrated on ordinary sentences
kept from training. All ordinary sentences of the corpus take part: those with the same
known words and pairs are one weighted row. A family stands only if the template that the notice holds best
is one of its own: at least ``LEAST_SHARE`` of its word pairs, and more pairs than
of any other. So the lesser and the affero variants are told from the plain one.

Null and empty texts have no notices, sentences without a licence word give no
row. Repeated rows each get their results. An empty table gives an empty
result. Other columns are not looked at. A very long text without an empty line is one paragraph.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.session import materialize

#: Names, SPDX identifiers and usual sentences of each licence family, in lower case without punctuation.
NAMES = {
    "AGPL": ["gnu affero general public license", "affero general public license", "agpl license", "agpl v3"],
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache 2.0 license", "apache 2.0"],
    "BSD": ["bsd license", "bsd 2 clause license", "bsd 3 clause license", "new bsd license", "simplified bsd license"],
    "CC-BY": ["cc by", "cc by 4.0", "cc by 3.0", "creative commons attribution license", "creative commons attribution 4.0"],
    "CC-BY-NC": ["cc by nc", "cc by nc 4.0", "cc by nc 3.0", "creative commons attribution noncommercial"],
    "CC-BY-NC-SA": ["cc by nc sa", "cc by nc sa 4.0", "creative commons attribution noncommercial sharealike"],
    "CC-BY-ND": ["cc by nd", "cc by nd 4.0", "creative commons attribution noderivatives", "creative commons attribution noderivs"],
    "CC-BY-SA": ["cc by sa", "cc by sa 4.0", "cc by sa 3.0", "creative commons attribution sharealike"],
    "CC0": ["cc0 license", "cc0 1.0", "cc0 1.0 universal", "creative commons zero"],
    "GPL": ["gnu general public license", "gnu gpl", "gpl license", "gpl v2", "gpl v3", "gplv2 license", "gplv3 license"],
    "ISC": ["isc license"],
    "LGPL": ["gnu lesser general public license", "lesser general public license", "gnu library general public license",
             "gnu lgpl", "lgpl license", "lgpl v2.1", "lgpl v3"],
    "MIT": ["mit license", "mit licence", "expat license"],
    "MPL-2.0": ["mozilla public license", "mozilla public license version 2.0", "mozilla public license v. 2.0", "mpl 2.0"],
    "Unlicense": ["the unlicense", "unlicense license"],
}
IDENTIFIERS = {
    "AGPL": ["agpl 3.0", "agpl 3.0 only", "agpl 3.0 or later"], "Apache-2.0": ["apache 2.0"], "BSD": ["bsd 2 clause", "bsd 3 clause"],
    "CC-BY": ["cc by 4.0", "cc by 3.0"], "CC-BY-NC": ["cc by nc 4.0"], "CC-BY-NC-SA": ["cc by nc sa 4.0"], "CC-BY-ND": ["cc by nd 4.0"],
    "CC-BY-SA": ["cc by sa 4.0", "cc by sa 3.0"], "CC0": ["cc0 1.0"], "GPL": ["gpl 2.0", "gpl 3.0", "gpl 2.0 only", "gpl 3.0 only",
    "gpl 2.0 or later", "gpl 3.0 or later"], "ISC": ["isc"], "LGPL": ["lgpl 2.1", "lgpl 3.0", "lgpl 2.1 or later", "lgpl 3.0 or later"],
    "MIT": ["mit"], "MPL-2.0": ["mpl 2.0"], "Unlicense": ["unlicense"],
}
SENTENCES = {
    "BSD": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "ISC": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "MIT": ["permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "Unlicense": ["this is free and unencumbered software released into the public domain"],
}
#: Sentences with a licence word that name no licence.
OTHER = ["copyright all rights reserved", "driving license", "license plate", "permission denied", "with the permission of the author",
         "no license was granted", "the license fee is due", "license agreement", "copyright holder", "in the public domain since",
         "see the license file", "a license is required", "licensed premises", "copyright law"]
TEMPLATES = sorted({(family, text) for family, names in NAMES.items() for text in names}
                   | {(family, f"spdx license identifier {i}") for family, ids in IDENTIFIERS.items() for i in ids}
                   | {(family, text) for family, texts in SENTENCES.items() for text in texts})
FAMILIES = ["unknown", *sorted(NAMES)]
LICENCE_WORD = r"(?i)licen[sc]|copyright|permission|redistribution|public domain|spdx|creative commons|\bcc[ -]by\b|\bcc0\b|\b[al]?gpl"
#: Every licence word holds one of these; they are found much faster than the pattern.
LICENCE_PARTS = ["licen", "copyright", "permission", "redistribution", "public domain", "spdx", "creative commons", "cc by", "cc-by", "cc0", "gpl"]
PARAGRAPH, SENTENCE = r"\n[ \t\r]*\n\s*", r"(?<=[.!?])\s+(?=[^\p{Ll}\p{N}\s])"
LEAST_SHARE = 0.75


def plain(text: Column) -> Column:
    """Lower-case words of a text, one blank apart; dots stay inside numbers and before them."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?:[^a-z0-9\p{L}\p{N}.]++|\.(?! ?[0-9]))+", " "))


def has_licence_word(text: Column) -> Column:
    """Whether ``text`` has a licence word; it is put in lower case once, and the pattern reads only likely texts."""
    likely = F.exists(F.array(F.lower(text)), lambda low: reduce(or_, [F.contains(low, F.lit(part)) for part in LICENCE_PARTS]))
    return likely & text.rlike(LICENCE_WORD)


def sentences(text: Column) -> Column:
    """All sentences of a text with the number of their paragraph, from 0."""
    return F.flatten(F.transform(F.split(text, PARAGRAPH), lambda p, i: F.transform(
        F.split(p, SENTENCE), lambda s: F.struct(i.alias("paragraph"), s.alias("sentence")))))


def notices(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, place, words) of every sentence with a licence word; ``place`` counts those of the text."""
    found = F.filter(sentences(F.col("text")), lambda s: has_licence_word(s["sentence"]))
    return docs.where(has_licence_word(F.col("text"))).select("doc_id", F.posexplode(found).alias("place", "s")).select(
        "doc_id", "s.paragraph", "place", F.split(plain(F.col("s.sentence")), " ").alias("words"))


def vocabulary() -> list[str]:
    """Words and word pairs of all templates and of the sentences that name no licence."""
    texts = [text.split() for text in [*OTHER, *(text for _, text in TEMPLATES)]]
    return sorted({w for t in texts for w in t} | {f"{a} {b}" for t in texts for a, b in zip(t, t[1:], strict=False)})


def described(rows: DataFrame) -> DataFrame:
    """``rows`` (words, ...) with ``pairs`` and the sparse vector of known words and word pairs."""
    d = NGram(n=2, inputCol="words", outputCol="pairs").transform(rows).withColumn("grams", F.concat("words", "pairs"))
    model = CountVectorizerModel.from_vocabulary(vocabulary(), inputCol="grams", outputCol="features")
    return model.setBinary(True).transform(d).drop("grams")


def ordinary_sentences(docs: DataFrame) -> DataFrame:
    """(words, part) of every sentence without a licence word; ``part`` is a hash from 0 to 3."""
    d = docs.where("text is not null").select(F.explode(sentences(F.col("text"))["sentence"]).alias("sentence"))
    return d.where(~has_licence_word(F.col("sentence"))).select(
        F.split(plain(F.col("sentence")), " ").alias("words"), F.pmod(F.xxhash64("sentence"), F.lit(4)).alias("part"))


def training_rows(ordinary: DataFrame) -> DataFrame:
    """(features, label, n): half of the ordinary sentences with a template inside, the others as they are.

    A quarter has no label and is for calibration. ``n`` counts the sentences with these features.
    """
    known = [(FAMILIES.index(family), text) for family, text in TEMPLATES] + [(0, text) for text in OTHER]
    table = ordinary.sparkSession.createDataFrame(
        [(i, float(label), text.split()) for i, (label, text) in enumerate(known)], "place int, label double, template array<string>")
    place = F.when(F.col("part") < 2, F.pmod(F.xxhash64("words"), F.lit(len(known))).cast("int"))
    half = (F.size("words") / 2).cast("int")
    mixed = F.concat(F.slice("words", F.lit(1), half), "template", F.slice("words", half + 1, F.size("words")))
    inside = ordinary.withColumn("place", place).join(F.broadcast(table), "place", "left").select(
        F.coalesce(mixed, "words").alias("words"), F.when(F.col("part") == 2, 0.0).otherwise(F.col("label")).alias("label"))
    alone = table.select(F.col("template").alias("words"), "label")
    return described(alone.union(inside)).groupBy("features", "label").agg(F.count("*").alias("n"))


def best_templates(found: DataFrame) -> DataFrame:
    """(id, template_family, template_share): the template of which each notice holds most word pairs, and their share."""
    rows = [(i, family, len(pairs), pair) for i, (family, text) in enumerate(TEMPLATES)
            if (pairs := {f"{a} {b}" for a, b in zip(text.split(), text.split()[1:], strict=False)}) for pair in sorted(pairs)]
    table = found.sparkSession.createDataFrame(rows, "template int, family string, size int, pair string")
    d = found.select("id", F.explode(F.array_distinct("pairs")).alias("pair")).join(F.broadcast(table), "pair").groupBy("id", "template", "family", "size").agg(
        F.count("*").alias("held")).where(F.col("held") >= LEAST_SHARE * F.col("size"))
    best = F.max(F.struct("held", (F.col("held") / F.col("size")).alias("share"), "family"))
    return d.groupBy("id").agg(best.alias("b")).select("id", F.col("b.family").alias("template_family"), F.col("b.share").alias("template_share"))


def classify(spark: SparkSession, docs: DataFrame, doubt: float = 0.001) -> DataFrame:
    """(doc_id, paragraph, place, family, probability, template_share) of every sentence of ``docs`` with a licence word.

    At most a share ``doubt`` of ordinary sentences reaches the probability that a family needs.
    """
    found = materialize(spark, notices(docs).withColumn("id", F.monotonically_increasing_id()), "licence_notices")
    rows = materialize(spark, training_rows(ordinary_sentences(docs)), "licence_training")
    model = LogisticRegression(maxIter=40, regParam=1e-4, family="multinomial", weightCol="n").fit(rows.where("label is not null"))

    chances = vector_to_array("probability")
    best = F.array_max(F.slice(chances, 2, len(FAMILIES)))
    # rounded up to a millionth, so that few different values are counted
    least = model.transform(rows.where("label is null")).agg(
        F.percentile(F.ceil(best * 1_000_000) / 1_000_000, 1 - doubt, F.col("n"))).first()[0]
    found = described(found)
    scored = model.transform(found).select("id", "doc_id", "paragraph", "place", best.alias("probability"), F.get(
        F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int")).alias("predicted"))
    sure = (F.col("probability") > max(least or 0.0, 1 / len(FAMILIES))) & (F.col("predicted") == F.col("template_family"))
    return scored.join(best_templates(found), "id", "left").select(
        "doc_id", "paragraph", "place", F.when(sure, F.col("predicted")).otherwise(FAMILIES[0]).alias("family"), "probability",
        F.coalesce("template_share", F.lit(0.0)).alias("template_share"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return classify(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
