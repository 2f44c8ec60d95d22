"""Outlier runs and load-regime clusters.

``flag_outliers`` marks runs whose latency is far from the other runs of the
same service and batch size, by z-score and by the IQR fence. The group
statistics are one aggregate (combined map-side), joined back to the runs;
adaptive execution broadcasts them once their measured size is small.

``kmeans_by_group`` fits one k-means model per group (for example per
service) with Lloyd's algorithm. Every iteration is one pass over the points:
each point is joined to its group's centroids (k rows per group, built on
the driver, so Spark knows their exact size and broadcasts them when they
are small) and the new centroids are a ``groupBy`` average.
Only the centroids, k rows per group, come back to the driver between
iterations, so the lineage of the points never grows and a group that holds a
third of all rows is spread over as many tasks as any other data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kneelab.functions import columns as C
from kneelab.functions.quantiles import exact_quantiles


def flag_outliers(runs: DataFrame, keys: Sequence[str], value: str, z_limit: float = 3.0,
                  fence: float = 1.5) -> DataFrame:
    """Add ``z``, ``z_outlier``, ``iqr_outlier`` and ``anomaly`` to every row with a ``value``.

    z uses the group's mean and sample sd (NULL when the sd is 0 or NULL);
    the quartiles are exact linear-interpolated percentiles of the group,
    found without holding the group's values in one task.
    """
    present = runs.where(F.col(value).isNotNull())
    moments = present.groupBy(*keys).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"))
    quartiles = exact_quantiles(present, keys, value, [0.25, 0.75], ["_q1", "_q3"]).drop("n")
    d = present.join(moments.join(quartiles, list(keys), "inner"), list(keys), "inner")
    sd = F.when(F.col("_sd") != 0, F.col("_sd"))
    iqr = F.col("_q3") - F.col("_q1")
    d = d.withColumns({
        "z": (F.col(value) - F.col("_mean")) / sd,
        "iqr_outlier": (F.col(value) < F.col("_q1") - F.lit(fence) * iqr)
        | (F.col(value) > F.col("_q3") + F.lit(fence) * iqr),
    })
    d = d.withColumn("z_outlier", C.flag(F.abs("z") > F.lit(z_limit)))
    return d.withColumn("anomaly", F.col("z_outlier") | F.col("iqr_outlier")).drop("_mean", "_sd", "_q1", "_q3")


def zscore_by_group(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """z-score each column over its group with the population sd; a constant column becomes 0."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}")]
    stats = df.groupBy(*keys).agg(*aggs)
    d = df.join(stats, list(keys), "inner")
    d = d.withColumns({f"{prefix}{c}": F.coalesce((F.col(c) - F.col(f"_m_{c}"))
                                                  / F.when(F.col(f"_s_{c}") != 0, F.col(f"_s_{c}")), F.lit(0.0))
                       for c in cols})
    return d.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def _sq_dist(point: Sequence[str], centre: Column) -> Column:
    total = F.lit(0.0)
    for i, c in enumerate(point):
        total = total + (F.col(c) - centre[i]) * (F.col(c) - centre[i])
    return total


def _initial_centres(spark: SparkSession, points: DataFrame, keys: Sequence[str], dims: Sequence[str], k: int, order: str,
                     tiebreak: str) -> dict[tuple, list]:
    """Farthest-first start per group: the lowest ``order`` point, then k - 1 times the point farthest from all chosen.

    Ties are broken by a hash of ``tiebreak``. The centres chosen so far (at
    most k per group) come to the driver before the next pass over the points.
    """
    place = F.array(*[F.col(c).cast("double") for c in dims])
    first = points.groupBy(*keys).agg(F.min_by(place, F.struct(F.col(order), F.col(tiebreak))).alias("_c"))
    chosen = {tuple(r[c] for c in keys): [r["_c"]] for r in first.collect()}
    schema = T.StructType([*[points.schema[c] for c in keys],
                           T.StructField("_cs", T.ArrayType(T.ArrayType(T.DoubleType())))])
    for n in range(1, k):
        d = points.join(spark.createDataFrame([(*g, cs) for g, cs in chosen.items()], schema), list(keys), "inner")
        nearest = F.array_min(F.array(*[_sq_dist(dims, F.col("_cs")[i]) for i in range(n)]))
        best = F.max_by(place, F.struct(nearest, -F.xxhash64(tiebreak)))
        for r in d.groupBy(*keys).agg(best.alias("_c")).collect():
            chosen[tuple(r[c] for c in keys)].append(r["_c"])
    return chosen


def _assign(points: DataFrame, keys: Sequence[str], dims: Sequence[str], table: DataFrame, k: int) -> DataFrame:
    """Nearest centre index of each point; a tie goes to the lowest index.

    ``table`` has one row per group with ``_cs``, the group's centres as
    (cluster, centre) structs in cluster order.
    """
    d = points.join(table, list(keys), "inner")
    centres = [F.col("_cs")[i] for i in range(k)]
    scored = [F.struct(_sq_dist(dims, s["centre"]).alias("d"), s["cluster"].alias("cluster")) for s in centres]
    return d.withColumn("cluster", F.array_min(F.array(*scored))["cluster"]).drop("_cs")


def _centre_table(spark: SparkSession, rows: list, keys: Sequence[str], key_types: Sequence[T.DataType]
                  ) -> DataFrame:
    """One row per group holding its centres, built on the driver from the (small) centre list."""
    centre = T.StructType([T.StructField("cluster", T.IntegerType()),
                           T.StructField("centre", T.ArrayType(T.DoubleType()))])
    schema = T.StructType([*[T.StructField(k, t) for k, t in zip(keys, key_types)],
                           T.StructField("_cs", T.ArrayType(centre))])
    n = len(keys)
    groups: dict = {}
    for r in rows:
        groups.setdefault(tuple(r[:n]), []).append((r[n], r[n + 1]))
    return spark.createDataFrame([(*g, sorted(cs)) for g, cs in groups.items()], schema)


def _ordered(rows: list, n_keys: int, rank_dim: int = 0) -> list:
    """Renumber each group's centres 0..k-1 by rising ``rank_dim`` coordinate (ties keep the old order)."""
    groups: dict = {}
    for r in rows:
        groups.setdefault(tuple(r[:n_keys]), []).append((r[n_keys], list(r[n_keys + 1])))
    out = []
    for g, cs in groups.items():
        cs.sort(key=lambda kc: (kc[1][rank_dim], kc[0]))
        out += [(*g, i, c) for i, (_, c) in enumerate(cs)]
    return sorted(out, key=lambda r: (r[:n_keys], r[n_keys]))


def _same(a: list, b: list, n_keys: int, tol: float = 1e-12) -> bool:
    """Centres equal up to summation-order rounding (assignments did not change)."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if ra[:n_keys + 1] != rb[:n_keys + 1]:
            return False
        if any(abs(x - y) > tol * (1.0 + abs(x)) for x, y in zip(ra[n_keys + 1], rb[n_keys + 1])):
            return False
    return True


def kmeans_by_group(spark: SparkSession, points: DataFrame, keys: Sequence[str], dims: Sequence[str], k: int = 3,
                    order: str | None = None, tiebreak: str = "run_id", max_iter: int = 300) -> DataFrame:
    """Lloyd's k-means per group until no centre moves; adds ``cluster`` 0..k-1.

    Clusters are numbered by their centre's first coordinate, rising, and a
    point equally near two centres joins the lower number, so at the end every
    point is nearest to its own cluster's mean. Groups with fewer than k
    distinct points are left out. A cluster that loses all its points keeps
    its previous centre.
    """
    order = order or dims[0]
    key_types = [points.schema[c].dataType for c in keys]
    n = len(keys)
    distinct = points.groupBy(*keys).agg(F.count_distinct(*[F.col(c) for c in dims]).alias("_nd"))
    # the groups come to the driver anyway (k centres each); a local table of them joins without a shuffle
    groups = [tuple(r) for r in distinct.where(F.col("_nd") >= k).select(*keys).collect()]
    eligible = spark.createDataFrame(groups, T.StructType([T.StructField(c, t) for c, t in zip(keys, key_types)]))
    pts = points.join(eligible, list(keys), "inner")

    start = _initial_centres(spark, pts, keys, dims, k, order, tiebreak)
    current = _ordered([(*g, i, list(c)) for g, cs in start.items() for i, c in enumerate(cs)], n)

    for _ in range(max_iter):
        assigned = _assign(pts, keys, dims, _centre_table(spark, current, keys, key_types), k)
        means = assigned.groupBy(*keys, "cluster").agg(*[F.avg(c).alias(c) for c in dims])
        moved = {(*[r[c] for c in keys], r["cluster"]): [r[c] for c in dims] for r in means.collect()}
        nxt = [(*r[:n], r[n], moved.get((*r[:n], r[n]), r[n + 1])) for r in current]
        nxt = _ordered(nxt, n)
        if _same(nxt, current, n):
            break
        current = nxt
    else:
        raise RuntimeError(f"cluster centres still move after {max_iter} passes")
    return _assign(pts, keys, dims, _centre_table(spark, current, keys, key_types), k)
