"""How quality filters overlap, counted over every order in which they could run.

A state is the set of filters that have run; a step adds one filter and removes
the documents that fail it and none before it. All orders together are the
paths through the lattice of states. ``forward`` counts the orders that reach a
state and ``backward`` those that lead on from it, so an edge lies on their
product of orders, and a filter's removals over all orders (its Shapley value
times their number) are the weighted removals on its edges. The steps of a single order
are read from the same edges. Documents are reduced to counts per source and
set of failed filters before any of this.

Null texts count as empty and a null source as the empty string. A text is a
copy if a smaller ``doc_id`` has the same text; rows with the same id are not
copies of each other, and a null id neither is nor makes a copy. Documents
without labels count in no label column; of repeated labels the larger counts.
An empty table gives an empty result. Other columns are not looked at.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SUMS = ("documents", "good", "toxic")


def text_filters() -> dict[str, Column]:
    """Failure conditions on ``text`` and its ``words``, by filter name."""
    words, distinct = F.size("words").cast("long"), F.size(F.array_distinct("words")).cast("long")
    return {"A": words < 50, "B": 100 * distinct < 65 * words,
            "C": 100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 5 * F.length("text").cast("long"),
            "D": F.col("text").rlike("[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Documents, good and toxic ones per source and ``failed``: bit i for filter i, the last bit for copies."""
    d = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("part"))
    d = d.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    failed = sum((c.cast("int") * (1 << i) for i, c in enumerate(filters.values())), F.lit(0))
    d = d.select("doc_id", "part", failed.alias("failed"), F.unhex(F.md5("text")).alias("digest"))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("quality", "toxic")])
    d = d.join(marks, "doc_id", "left")
    sums = [F.sum(c).alias(c) for c in SUMS]
    # one row per document first: copies are then told by their ids, and a text with many copies is already spread
    d = d.groupBy("digest", "part", "failed", "doc_id").agg(
        F.count("*").alias("documents"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    row = F.struct("doc_id", *SUMS)
    d = d.groupBy("digest", "part", "failed").agg(*sums, F.min(F.when(F.col("doc_id").isNotNull(), row)).alias("first"), *[
        F.sum(F.when(F.col("doc_id").isNull(), F.col(c)).otherwise(0)).alias(f"{c}_unnamed") for c in SUMS])
    # one row per text and source is left, so the window is as wide as there are sources
    original = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("digest"))
    kept = [(F.when(original, F.col("first")[c]).otherwise(0) + F.col(f"{c}_unnamed")).alias(c) for c in SUMS]
    d = d.select("part", "failed", F.struct(*SUMS).alias("all"), F.struct(*kept).alias("kept"))
    copies = F.struct((F.col("failed") + (1 << len(filters))).alias("failed"),
                      *[(F.col("all")[c] - F.col("kept")[c]).alias(c) for c in SUMS])
    d = d.select("part", F.inline(F.array(F.struct("failed", *[F.col("kept")[c].alias(c) for c in SUMS]), copies)))
    return d.where("documents > 0").groupBy("part", "failed").agg(*sums)


def order_steps(names: str) -> list[tuple[str, int, int, int, int]]:
    """(order, step, state before it, filter's bit, orders through that edge) for every order of the filters."""
    bits = [1 << i for i in range(len(names))]
    full = sum(bits)
    forward, backward = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        forward[state] = sum(forward[state - b] for b in bits if state & b)
    for state in reversed(range(full)):
        backward[state] = sum(backward[state + b] for b in bits if not state & b)
    out = []
    for order in permutations(range(len(names))):
        state = 0
        for step, i in enumerate(order, 1):
            out.append(("".join(names[k] for k in order), step, state, bits[i], forward[state] * backward[state + bits[i]]))
            state += bits[i]
    return out


def audit(counts: DataFrame, names: str) -> DataFrame:
    """Every step of every filter order per part, from documents per set of failed filters."""
    steps = counts.sparkSession.createDataFrame(
        order_steps(names), "filter_order string, step int, state int, bit int, orders long")
    edges = counts.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1)))).withColumn(
        "bit", F.explode(F.array(*[F.lit(1 << i) for i in range(len(names))]))).where("state & bit = 0")
    fails, before = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("state")) != 0

    def total(where: Column, c: str = "documents") -> Column:
        return F.sum(F.when(where, F.col(c)).otherwise(0))

    edges = edges.groupBy("part", "state", "bit").agg(
        total(~fails & ~before).alias("kept"), total(fails & ~before).alias("removed"), total(fails & before).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"), total(fails & ~before, "good").alias("good_lost"),
        total(fails & ~before, "toxic").alias("toxic_lost"))
    weights = steps.select("state", "bit", "orders").distinct()
    worth = edges.join(F.broadcast(weights), ["state", "bit"]).groupBy("part", "bit").agg(
        F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return edges.join(worth, ["part", "bit"]).join(F.broadcast(steps.drop("orders")), ["state", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short, repetitive, shouting, symbol-laden and copied documents per source: what each filter removes in each order."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    filters = text_filters()
    return audit(failure_counts(docs, labels, filters), "".join(filters) + "E")
