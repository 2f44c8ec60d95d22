"""Exact linear-interpolation quantiles per group without holding a group's values in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
and merges them in one task, so a group that holds a third of all rows must
fit in one executor. Here a mergeable sketch (``percentile_approx``, rank
error at most n/accuracy) first brackets each wanted quantile between two
values. A second pass counts the values below the bracket and counts each
distinct value inside it; the bracket holds about 6n/accuracy values, so a
running count over it (one small window per group and quantile) finds the
exact order statistics. A group whose bracket misses its target ranks (the
sketch guarantee makes this a safety net) is answered by the exact
``percentile`` aggregate instead, so the result is always exact.

The interpolation is NumPy's default: with h = (n - 1) p, the value at rank
floor(h) plus (h - floor(h)) times the step to the value at rank ceil(h).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kneelab.session import materialize


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, ps: Sequence[float], names: Sequence[str],
                    accuracy: int = 10000) -> DataFrame:
    """One row per group with a present ``value``: keys, ``n`` and one column per quantile in ``names``."""
    keys = list(keys)
    v = F.col(value)
    rows = df.select(*keys, value).where(v.isNotNull())
    delta = 3.0 / accuracy
    probes = []
    for p in ps:
        probes += [max(0.0, p - delta), min(1.0, p + delta)]
    sketch = rows.groupBy(*keys).agg(F.count(v).alias("n"), F.percentile_approx(v, probes, accuracy).alias("_b"))
    targets = sketch.select(*keys, "n", "_b", F.posexplode(F.array(*[F.lit(float(p)) for p in ps])).alias("_i", "_p"))
    targets = targets.select(
        *keys, "n", "_i",
        F.element_at("_b", F.col("_i") * 2 + 1).alias("_lo"), F.element_at("_b", F.col("_i") * 2 + 2).alias("_hi"),
        ((F.col("n") - F.lit(1)).cast("double") * F.col("_p")).alias("_h"))

    # written once: a sketch evaluated again may merge in another order and bracket other values
    targets = materialize(df.sparkSession, targets, "quantile_brackets")

    # each row meets one target per wanted quantile: a fixed factor, never pairs within a group
    j = rows.join(targets.select(*keys, "_i", "_lo", "_hi"), keys, "inner")
    below = j.groupBy(*keys, "_i").agg(F.count(F.when(v < F.col("_lo"), 1)).alias("_below"))
    inband = (j.where((v >= F.col("_lo")) & (v <= F.col("_hi")))
              .groupBy(*keys, "_i", value).agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys, "_i").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    inband = inband.withColumn("_cum", F.sum("_c").over(w))

    t = targets.join(below, [*keys, "_i"], "inner").withColumns({
        "_tlo": F.floor("_h").cast("long") - F.col("_below"),
        "_thi": F.ceil("_h").cast("long") - F.col("_below"),
    })
    m = inband.join(t.select(*keys, "_i", "_tlo", "_thi"), [*keys, "_i"], "inner")
    start = F.col("_cum") - F.col("_c")

    def at(rank: str):
        return F.max(F.when((start <= F.col(rank)) & (F.col(rank) < F.col("_cum")), v))

    picked = m.groupBy(*keys, "_i").agg(at("_tlo").alias("_vlo"), at("_thi").alias("_vhi"),
                                        F.max("_cum").alias("_size"))
    q = t.join(picked, [*keys, "_i"], "left").withColumns({
        "_q": F.col("_vlo") + (F.col("_h") - F.floor("_h")) * (F.col("_vhi") - F.col("_vlo")),
        "_ok": F.coalesce((F.col("_tlo") >= 0) & (F.col("_thi") < F.col("_size")), F.lit(False)),
    })
    wide = q.groupBy(*keys, "n").agg(F.min(F.col("_ok").cast("int")).alias("_all_ok"),
                                     *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name)
                                       for i, name in enumerate(names)])
    good = wide.where(F.col("_all_ok") == 1).drop("_all_ok")

    # safety net: groups whose bracket missed fall back to the exact aggregate
    missed = wide.where(F.col("_all_ok") != 1).select(*keys)
    exact = (rows.join(missed, keys, "left_semi").groupBy(*keys)
             .agg(F.count(v).alias("n"), F.percentile(v, [float(p) for p in ps]).alias("_q"))
             .select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]))
    return good.unionByName(exact)
