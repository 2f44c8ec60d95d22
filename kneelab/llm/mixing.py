"""Temperature mixing of sources, as budgeted permutations.

A source with token share s gets weight s^a. The exponent a, from 0 (all
sources alike) to 1 (as they are), is bisected to a limit: the smallest at which
no source is read more than ``max_repeats`` times, or the one at which the mix
has a given ``entropy`` (in bits). The largest source is read exactly once, so no
text is lost. Every source is read in passes of shuffled order until its
token budget is used, and its schedule is cut into the same number of blocks,
which gives each block the target mix.

Null sources form one source of their own; texts without words cost nothing and
appear once. Rows may repeat; different texts with one id are told apart by their
text. An empty table gives an empty schedule. Columns of the names added here are replaced, others may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kneelab.session import materialize

SLOT_TOKENS = 1_000_000
ADDED = ("mix_pass", "mix_block", "mix_place")


def least_exponent(enough: Callable[[float], bool], steps: int = 30) -> float:
    """Smallest exponent in 0..1 that is ``enough``, by bisection; 1 if none is."""
    low, high = 0.0, 1.0
    if enough(low):
        return low
    for _ in range(steps):
        mid = (low + high) / 2
        low, high = (low, mid) if enough(mid) else (mid, high)
    return high


def mix_entropy(sizes: DataFrame, a: float) -> float:
    """Entropy in bits of the weights total^a over all sources."""
    weight = F.pow(F.col("total") / F.lit(sizes.agg(F.max("total")).first()[0]), F.lit(a))
    w, wlog = sizes.where("total > 0").agg(F.sum(weight), F.sum(weight * F.log2(weight))).first()
    return math.log2(w) - wlog / w


def mix(spark: SparkSession, docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, blocks: int = 100) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with ``mix_pass``, ``mix_block`` and ``mix_place``, one row per reading.

    With ``entropy``, ``max_repeats`` does not count.
    """
    docs = docs.drop(*ADDED)
    own = "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in docs.columns), default=0))  # no column of the table starts like this
    source, words, total, budget, slot, before, at, held = (own + c for c in ("source", "words", "total", "budget", "slot", "before", "at", "held"))
    d = docs.withColumns({source: F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), words: F.coalesce(
        F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")})
    sizes = materialize(spark, d.groupBy(source).agg(F.sum(words).alias("total")), "mix_sources")
    least, most = sizes.where("total > 0").agg(F.min("total"), F.max("total")).first()
    a = 1.0
    if least and entropy is not None:
        a = least_exponent(lambda a: mix_entropy(sizes, a) <= entropy, steps=20)
    elif least:
        a = least_exponent(lambda a: (most / least) ** (1 - a) <= max_repeats)
    repeats = F.when(F.col("total") > 0, F.pow(F.lit(float(most or 1)) / F.col("total"), F.lit(1 - a))).otherwise(1.0)
    d = d.join(sizes.select(source, F.col("total").alias(total), (repeats * F.col("total")).alias(budget)), source)
    passes = F.when(F.col(words) > 0, F.ceil(F.col(budget) / F.col(total) - 1e-9)).otherwise(1).cast("int")
    d = d.withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.greatest(passes, F.lit(1)))))
    d = d.withColumn("mix_place", F.xxhash64("doc_id", "text", "mix_pass"))
    d = d.withColumn(slot, F.pmod("mix_place", F.ceil(F.col(total) / SLOT_TOKENS) + 1))
    slots = d.groupBy(source, "mix_pass", slot).agg(F.sum(words).alias(held))
    earlier = Window.partitionBy(source).orderBy("mix_pass", slot).rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(source, "mix_pass", slot, F.coalesce(F.sum(held).over(earlier), F.lit(0)).alias(before))
    inside = Window.partitionBy(source, "mix_pass", slot).orderBy("mix_place").rowsBetween(Window.unboundedPreceding, 0)
    d = d.join(slots, [source, "mix_pass", slot]).withColumn(at, F.col(before) + F.sum(words).over(inside) - F.col(words))
    d = d.where((F.col("mix_pass") == 1) | (F.col(at) < F.col(budget)))
    block = F.least(F.floor(F.col(at) * blocks / F.greatest(budget, F.lit(1.0))), F.lit(blocks - 1))
    return d.withColumn("mix_block", block).select(*[F.col(f"`{c}`") for c in docs.columns], *ADDED)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading schedule of all documents, without their texts."""
    return mix(spark, spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "source", "mix_pass", "mix_block", "mix_place")
