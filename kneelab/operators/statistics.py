"""Statistics over runs: correlation matrix, driver ranking, simple and
multiple regression, variance shares, partial correlations and feature profiles.

Spark reduces each series to a handful of moments (counts, means and
population covariances) in one aggregate with map-side combining. Only the
small solves that follow (a 6 x 6 pseudo-inverse per series, a Student-t
tail per predictor) run in Python, on those already-reduced rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from kneelab.functions import columns as C
from kneelab.functions.quantiles import exact_quantiles

KEYS = ("service_id",)


def correlation_matrix(runs: DataFrame, metrics: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Pearson r and pair count for every ordered pair of metrics (pairwise deletion), long form."""
    aggs: list[Column] = []
    names = list(metrics)
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(C.pair_count(a, b).alias(f"n__{i}__{names.index(b)}"))
            aggs.append(C.guarded_corr(a, b).alias(f"r__{i}__{names.index(b)}"))
    wide = runs.groupBy(*keys).agg(*aggs)
    entries = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            lo, hi = min(i, j), max(i, j)
            r = F.col(f"r__{lo}__{hi}")
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            entries.append(F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"),
                                    F.col(f"n__{lo}__{hi}").alias("n"), r.alias("r")))
    return wide.select(*keys, F.inline(F.array(*entries)))


def rank_drivers(matrix: DataFrame, target: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Metrics ranked by abs(r) with ``target``: strength band and direction."""
    d = matrix.filter((F.col("metric_a") == target) & (F.col("metric_b") != target) & F.col("r").isNotNull())
    d = d.select(*keys, F.col("metric_b").alias("metric"), "r")
    a = F.abs(F.col("r"))
    d = d.withColumns({
        "strength": F.when(a > 0.7, "STRONG").when(a > 0.4, "MODERATE").otherwise("WEAK"),
        "direction": F.when(F.col("r") > 0, "positive").when(F.col("r") < 0, "negative").otherwise("none"),
    })
    w = Window.partitionBy(*keys).orderBy(a.desc(), F.col("metric"))
    return d.withColumn("rank", F.row_number().over(w))


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)


def _t_two_sided(t: float, df: float) -> float:
    """Two-sided Student-t tail probability P(|T| > |t|) with ``df`` degrees of freedom.

    With T = sqrt(df) / tan(angle), the tail is the integral of sin(angle)^(df - 1)
    from 0 to the angle of ``t``. Gauss-Legendre nodes cover its upper part;
    the rest is below e^-42 of the peak.
    """
    if math.isinf(t):
        return 0.0
    t = abs(t)
    top = math.atan2(math.sqrt(df), t)
    width = top
    if df > 1:
        width = min(width, math.sqrt(84 / (df - 1)))
        if t > 0:
            width = min(width, 42 * math.sqrt(df) / ((df - 1) * t))
    angles = top - width * (1 - _NODES) / 2
    if df < 1e6:
        scale = math.lgamma((df + 1) / 2) - math.lgamma(df / 2)
    else:  # the two terms would cancel
        scale = math.log(df / 2) / 2 - 1 / (4 * df)
    area = width * float(_WEIGHTS @ np.exp(scale + (df - 1) * np.log(np.sin(angles))))
    return min(1.0, area / math.sqrt(math.pi))


@pandas_udf(T.DoubleType())
def t_tail(t: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised over aggregated rows: two-sided p-value of a t statistic."""
    out = []
    for tv, dv in zip(t, df):
        if pd.isna(tv) or pd.isna(dv) or dv <= 0:
            out.append(None)
        else:
            out.append(_t_two_sided(float(tv), float(dv)))
    return pd.Series(out, dtype="float64")


def simple_regression(runs: DataFrame, xs: Sequence[str], y: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Least-squares line of ``y`` on each predictor with r, slope standard error and two-sided p."""
    long = runs.select(*keys, F.col(y).alias("_y"), F.inline(F.array(*[
        F.struct(F.lit(x).alias("predictor"), F.col(x).cast("double").alias("_x")) for x in xs])))
    px, py = C.pair_filter("_x", "_y")
    d = long.groupBy(*keys, "predictor").agg(
        F.count(px).alias("n"), F.var_pop(px).alias("_vx"), F.var_pop(py).alias("_vy"),
        F.covar_pop(px, py).alias("_cov"), F.avg(px).alias("_mx"), F.avg(py).alias("_my"))
    ok = (F.col("n") >= 3) & (F.col("_vx") > 0)
    slope = F.try_divide(F.col("_cov"), F.col("_vx"))
    d = d.withColumns({
        "slope": F.when(ok, slope),
        "intercept": F.when(ok, F.col("_my") - slope * F.col("_mx")),
        "r": F.when(ok & (F.col("_vy") > 0), C.clip(F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy"))),
                                                     -1.0, 1.0)),
    })
    sse = F.greatest(F.col("n") * (F.col("_vy") - slope * slope * F.col("_vx")), F.lit(0.0))
    d = d.withColumn("std_err", F.when(ok, F.sqrt(sse / (F.col("n") - 2)) / F.sqrt(F.col("n") * F.col("_vx"))))
    t = F.when(F.abs(F.col("r")) >= 1.0, F.lit(float("inf"))).otherwise(
        F.col("r") * F.sqrt((F.col("n") - 2) / (F.lit(1.0) - F.col("r") * F.col("r"))))
    d = d.withColumn("p_value", F.when(F.col("r").isNotNull(), t_tail(t, (F.col("n") - 2).cast("double"))))
    return d.withColumn("significant", C.flag(F.col("p_value") < 0.05)).drop("_vx", "_vy", "_cov", "_mx", "_my")


def moments(rows: DataFrame, cols: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Count, means and the population covariance matrix of ``cols`` per series, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m__{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(a, cols[j]).alias(f"c__{i}__{j}"))
    return rows.groupBy(*keys).agg(*aggs)


def _cov_matrix(row: pd.Series, k: int) -> np.ndarray:
    m = np.empty((k, k))
    for i in range(k):
        for j in range(i, k):
            m[i, j] = m[j, i] = row[f"c__{i}__{j}"]
    return m


def regression_solves(mom: DataFrame, predictors: Sequence[str], keys: Sequence[str] = KEYS,
                      ols_min_n: int = 7, partial_min_n: int = 8) -> DataFrame:
    """From per-series moments of (y, x1..xk): standardized OLS, single-predictor R² and partial r.

    Column 0 of the moments is y. One output row per series and predictor.
    """
    k = len(predictors)
    key_fields = [f for f in mom.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("predictor", T.StringType()), T.StructField("n", T.LongType()),
        T.StructField("coef", T.DoubleType()), T.StructField("intercept", T.DoubleType()),
        T.StructField("r2", T.DoubleType()), T.StructField("pct", T.DoubleType()),
        T.StructField("partial", T.DoubleType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            n = int(row["n"])
            cov = _cov_matrix(row, k + 1)
            var = np.diag(cov).copy()
            sd = np.sqrt(np.clip(var, 0.0, None))
            vy = var[0]
            coef = [None] * k
            intercept = r2 = None
            if n >= ols_min_n:
                sx = sd[1:]
                scale = np.where(sx > 0, sx, 1.0)
                live = (sx > 0).astype(float)
                g = cov[1:, 1:] / np.outer(scale, scale) * np.outer(live, live)
                c = cov[1:, 0] / scale * live
                beta = np.linalg.pinv(g) @ c
                coef = [float(b) for b in beta]
                intercept = float(row["m__0"])
                if vy > 0:
                    sse = vy - 2.0 * float(beta @ c) + float(beta @ g @ beta)
                    r2 = float(1.0 - sse / vy)
            pct = [None] * k
            if n >= 3 and vy > 0:
                for i in range(k):
                    if var[i + 1] > 0:
                        r = cov[0, i + 1] / math.sqrt(vy * var[i + 1])
                        pct[i] = max(0.0, 100.0 * r * r)
            partial = [None] * k
            if n >= partial_min_n and np.all(var > 0):
                corr = cov / np.outer(sd, sd)
                if np.linalg.cond(corr) < 1e12:
                    p = np.linalg.inv(corr)
                    partial = [float(-p[i + 1, 0] / math.sqrt(p[i + 1, i + 1] * p[0, 0])) for i in range(k)]
            for i, name in enumerate(predictors):
                out.append({**{kk: row[kk] for kk in keys}, "predictor": name, "n": n, "coef": coef[i],
                            "intercept": intercept, "r2": r2, "pct": pct[i], "partial": partial[i]})
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return mom.groupBy(*keys).applyInPandas(solve, schema)


def rank_bottlenecks(solved: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """0.4 |coef| + 0.4 variance share + 0.2 |partial|, each over its series maximum; ranked."""
    wa = Window.partitionBy(*keys)
    parts = {"_a": F.abs("coef"), "_v": F.col("pct"), "_q": F.abs("partial")}
    d = solved.withColumns(parts)
    for c in parts:
        top = F.max(c).over(wa)
        d = d.withColumn(c, F.when(C.flag(top > 0), F.coalesce(F.col(c), F.lit(0.0)) / top).otherwise(F.lit(0.0)))
    score = C.round_half_up(F.lit(0.4) * F.col("_a") + F.lit(0.4) * F.col("_v") + F.lit(0.2) * F.col("_q"), 3)
    d = d.withColumn("score", score)
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("predictor"))
    return d.withColumn("rank", F.row_number().over(w)).drop("_a", "_v", "_q")


def profile_features(features: DataFrame, names: Sequence[str], label: str, keys: Sequence[str] = KEYS,
                     approx: bool = False) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max per feature, with the class balance.

    Quartiles are exact (sketch-bracketed) by default, ``approx=True`` takes the sketch's values.
    """
    balance = features.groupBy(*keys).agg(F.avg(F.col(label).cast("double")).alias("positive_share"))
    long = features.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("v")) for n in names])))
    d = long.groupBy(*keys, "feature").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    names_q = ["q25", "median", "q75"]
    if approx:
        qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        q = long.groupBy(*keys, "feature").agg(F.percentile_approx("v", qs, 10000).alias("_q")).select(
            *keys, "feature", *[F.col("_q")[i].alias(n) for i, n in enumerate(names_q)])
    else:
        q = exact_quantiles(long, [*keys, "feature"], "v", [0.25, 0.5, 0.75], names_q).drop("n")
    d = d.join(q, [*keys, "feature"], "left").select(*keys, "feature", "count", "mean", "sd", "min", *names_q, "max")
    d = d.join(balance, list(keys), "left")
    return d.withColumn("imbalanced", C.flag((F.col("positive_share") < 0.15) | (F.col("positive_share") > 0.85)))
