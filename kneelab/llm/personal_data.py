"""Personal data found by shape, then by the words that stand next to it.

E-mail addresses, IP addresses, card and phone numbers of certain shape are the
seeds. The word before and the word after a seed are its lexical patterns.
Looser shapes (addresses without a domain ending, phone numbers without a plus
sign, card numbers with a wrong check digit) are candidates. Patterns and
identifiers then score each other in turn: a pattern is worth the share of all
its occurrences in the corpus that stand next to a known identifier, and a
candidate is as good as its patterns together. Candidates above ``accept`` are
known identifiers in the next round, and spans of the result in the end.

Null and empty texts have no spans. Repeated rows each get a result. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.llm.words import word_counts
from kneelab.session import materialize

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SEEN = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        "base array<struct<start:long,kind:int,end:long>>, "
        "near array<struct<start:long,kind:int,end:long,seed:boolean,value:string,before:string,after:string>>")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def identifiers(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """(start, kind, end, certain) of every identifier and candidate, by kind."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        last = at + 1
        if start < at and domain:
            certain = "." in domain[0]
            yield start, 0, domain.end(), certain
            last = domain.end() if certain else last
        at = text.find("@", last)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split(".")):
            yield m.start(), 1, m.end(), True
    for m in DIGITS.finditer(text):
        if 7 <= m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19:
                yield m.start(), 2, m.end(), luhn(digits)
            elif 7 <= len(digits) <= 13:
                yield m.start(), 3, m.end(), False
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.start(), 3, m.end(), True


def neighbours(text: str, spans: list[tuple[int, int]]) -> Iterator[tuple[str, str]]:
    """The words before and after each span, as far as they lie between it and the spans next to it."""
    before = 0
    for i, (start, end) in enumerate(spans):
        j = next((j for j in range(i + 1, len(spans)) if spans[j][0] >= end), len(spans))
        goes_on = any(e > end for _, e in spans[i + 1:j])
        left = text[min(before, start):start].rsplit(None, 1)[-1:]
        right = "" if goes_on else text[end:spans[j][0] if j < len(spans) else len(text)].split(None, 1)[:1]
        yield "".join(left).lower(), "".join(right).lower()
        before = max(before, end)


def find(docs: DataFrame) -> DataFrame:
    """Certain identifiers of every text, and all of them with the candidates in their contexts."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                text = text or ""
                found = sorted(identifiers(text))
                base = [x[:3] for x in found if x[3]]
                kept, covered = [], 0
                following = [*(s for s, _, _ in base), len(text)]
                i = 0
                for start, kind, end, certain in found:
                    if certain:
                        i, covered = i + 1, max(covered, end)
                    elif start < covered or end > following[i]:
                        continue
                    kept.append((start, kind, end, certain, hashlib.md5(text[start:end].lower().encode()).hexdigest()))
                near = [(*x, *words) for x, words in zip(kept, neighbours(text, [(x[0], x[2]) for x in kept]), strict=True)]
                named = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in base)
                out.append((doc_id, *(sum(x[1] == k for x in base) for k in range(4)),
                            hashlib.sha256(named.encode()).hexdigest(), base, near))
            yield pd.DataFrame(out, columns=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base",
                                             "near"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(rows, SEEN).withColumn("row", F.monotonically_increasing_id())


def discover(spark: SparkSession, docs: DataFrame, seen: DataFrame, accept: float = 0.6, support: int = 3) -> DataFrame:
    """(kind, value) of the candidates that the patterns confirm.

    A pattern counts once ``support`` different known identifiers stand next to
    it. More known identifiers only make patterns better, so the known ones grow until a
    round finds none.
    """
    near = seen.select(F.explode("near").alias("x")).select("x.*")
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("before").alias("word")),
                              F.struct(F.lit(1).alias("side"), F.col("after").alias("word")))).alias("p")
    links = near.select("kind", "value", "seed", sides).where("p.word <> ''").groupBy(
        "kind", "value", "seed", "p.side", "p.word").agg(F.count("*").alias("n"))
    links = materialize(spark, links, "pii_links")
    if links.where("not seed").isEmpty():
        return links.select("kind", "value").limit(0)
    # words that stand next to too few identifiers and candidates can never become patterns
    pattern = ["kind", "side", "word"]
    links = materialize(spark, links.join(links.groupBy(*pattern).count().where(F.col("count") >= support), pattern, "left_semi"), "pii_links")
    words = materialize(spark, word_counts(docs, links.select("word").distinct()), "pii_words")
    known = links.where("not seed").select("kind", "value").limit(0)
    size = 0
    while True:
        scored = links.join(known.withColumn("found", F.lit(True)), ["kind", "value"], "left").withColumn(
            "good", F.col("seed") | F.col("found").isNotNull())
        patterns = scored.groupBy(*pattern).agg(
            F.sum("n").alias("all"), F.sum(F.when(F.col("good"), F.col("n"))).alias("hits"),
            F.count_if("good").alias("values")).where(F.col("values") >= support)
        patterns = patterns.join(words, "word", "left").select(*pattern, (
            F.col("hits") / F.greatest("all", F.coalesce("total", F.lit(0)))).alias("worth"))
        doubt = F.sum(F.log(F.greatest(1 - F.col("worth"), F.lit(1e-9))))
        known = materialize(spark, links.where("not seed").join(patterns, pattern).groupBy(
            "kind", "value").agg((1 - F.exp(doubt)).alias("score")).where(F.col("score") >= accept).select(
            "kind", "value"), "pii_known")
        before, size = size, known.count()
        if size <= before:
            return known


def personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Counts and digest of the certain identifiers, and ``spans`` with the discovered ones, per row of ``docs``."""
    seen = materialize(spark, find(docs), "pii_seen")
    known = discover(spark, docs, seen)
    more = seen.select("row", F.explode("near").alias("x")).where("not x.seed").select("row", "x.*").join(
        known, ["kind", "value"], "left_semi").groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", F.col("end"))).alias("more"))
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast("array<struct<start:long,kind:int,end:long>>"))))
    names = F.array(*map(F.lit, KINDS))
    text = F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    return seen.join(more, "row", "left").select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
                                                 text.alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
