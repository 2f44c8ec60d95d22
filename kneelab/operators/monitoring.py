"""Alert outcomes and alert quality of a breach monitor.

An event carries a breach probability, the alert threshold in force and the
measured latency. These helpers label each event (TP / FP / FN / TN and a
severity level) and reduce labelled events to per-group quality figures with
plain aggregates, so any number of events per group is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kneelab.functions import columns as C

WARNING_LEVEL = 0.4

# Fields of the JSON metadata on a session's start marker.
SESSION_META = T.StructType([
    T.StructField("model_id", T.LongType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("noise_level", T.DoubleType()), T.StructField("service_id", T.LongType())])


def outcome(alert: Column, actual: Column) -> Column:
    """TP, FP, FN or TN; NULL when the alert is unknown. Without ground truth there was no breach."""
    actual = F.coalesce(actual, F.lit(False))
    return (F.when(alert.isNull(), F.lit(None).cast("string"))
            .when(alert & actual, "TP").when(alert & ~actual, "FP")
            .when(~alert & actual, "FN").otherwise("TN"))


def level(p: Column, alert: Column, actual: Column) -> Column:
    """CRITICAL for a real breach, else ALERT, else WARNING from ``WARNING_LEVEL``, else INFO."""
    return (F.when(actual, "CRITICAL").when(alert, "ALERT")
            .when(p >= F.lit(WARNING_LEVEL), "WARNING").otherwise("INFO"))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def outcome_counts(outcome_col: str = "outcome") -> list[Column]:
    o = F.col(outcome_col)
    return [count_if(o == k).alias(k.lower()) for k in ("TP", "FP", "FN", "TN")]


def quality(counts: DataFrame) -> DataFrame:
    """precision, recall, fpr, f1 and fatigue from tp/fp/fn/tn; 0 on a zero divisor; health."""
    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(C.div(a, b), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    d = counts.withColumns({
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "fpr": ratio(fp, fp + tn),
        "fatigue": ratio(fp, tp + fp),
        "health": F.when((fp == 0) & (fn == 0), "HEALTHY").otherwise("DEGRADED"),
    })
    return d.withColumn("f1", ratio(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                    F.col("precision") + F.col("recall")))


def equal_bin_histogram(values: DataFrame, keys: Sequence[str], value: str, bins: Column) -> DataFrame:
    """Equal-width histogram per group over the group's own [min, max], every bin present.

    ``bins`` is the number of bins of each group (a column, so it may depend
    on the keys). The top value falls in the last bin; a group with min = max
    puts everything in bin 1. ``density`` = count / (n x width), NULL for a
    zero width. Counts are one aggregate; the bin grid is generated from the
    one-row-per-group range table.
    """
    rng = values.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                                    F.count(value).alias("_n")).withColumn("_nb", bins)
    width = (F.col("_hi") - F.col("_lo")) / F.col("_nb")
    rng = rng.withColumn("_width", width)
    j = values.join(rng.select(*keys, "_lo", "_hi", "_nb", "_width"), list(keys), "inner")
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_width")).cast("int") + F.lit(1),
                F.col("_nb").cast("int")))
    counts = j.withColumn("bin", b).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("_nb").cast("int"))))
    d = grid.join(counts, [*keys, "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    return d.select(*keys, "bin",
                    (F.col("_lo") + (F.col("bin") - F.lit(1)) * F.col("_width")).alias("bin_low"),
                    (F.col("_lo") + F.col("bin") * F.col("_width")).alias("bin_high"),
                    "count",
                    F.try_divide(F.col("count").cast("double"),
                                 F.col("_n") * F.when(F.col("_width") != 0, F.col("_width"))).alias("density"))
