"""Regression statistics against a brute-force NumPy reading of the same run rows."""

import math
from pathlib import Path

import numpy as np
import pytest

from kneelab.plans import stats_jobs

from compare import duck

SQL_DIR = Path(stats_jobs.__file__).with_name("sql")
PREDICTORS = ["batch_size", "cpu_usage", "throughput", "memory_usage", "cv_latency"]

ROWS = """
, f AS (
  SELECT *, last_value(cpu IGNORE NULLS) OVER (PARTITION BY service_id ORDER BY wall_clock_time, run_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpu_filled
  FROM runs
)
SELECT service_id, avg_ms AS y, CAST(batch_size AS DOUBLE) AS batch_size, cpu_filled AS cpu_usage, tp AS throughput,
       mem AS memory_usage, cv AS cv_latency
FROM f
"""


def rows(data_dir):
    return duck(data_dir, (SQL_DIR / "_runs.sql").read_text() + ROWS)


def t_two_sided(t, df):
    """Two-sided Student-t tail by numerical integration of the regularised incomplete beta function."""
    x = df / (df + t * t)
    a, b = df / 2.0, 0.5
    v = np.linspace(0.0, math.sqrt(x), 400001)
    f = 2.0 * v ** (2 * a - 1) * (1.0 - v * v) ** (b - 1)
    integral = float(np.sum((f[1:] + f[:-1]) * np.diff(v)) / 2.0)
    return integral / math.exp(math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b))


def close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        na = a is None or (isinstance(a, float) and math.isnan(a))
        nb = b is None or (isinstance(b, float) and math.isnan(b))
        return na and nb
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_simple_regression_matches_numpy(spark, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.001" else odd
    df = rows(data_dir)
    got = stats_jobs.simple_regression(spark, data_dir).toPandas().set_index(["service_id", "predictor"])
    for sid, g in df.groupby("service_id"):
        for p in PREDICTORS:
            pair = g[[p, "y"]].dropna()
            x, y = pair[p].to_numpy(), pair["y"].to_numpy()
            row = got.loc[(sid, p)]
            assert row["n"] == len(x)
            if len(x) < 3 or np.ptp(x) == 0:
                assert row["slope"] is None or math.isnan(row["slope"])
                continue
            slope, intercept = np.polyfit(x, y, 1)
            resid = y - (slope * x + intercept)
            se = math.sqrt(resid @ resid / (len(x) - 2)) / math.sqrt(((x - x.mean()) ** 2).sum())
            assert close(row["slope"], slope, 1e-6, 1e-9) and close(row["intercept"], intercept, 1e-6, 1e-6)
            assert close(row["std_err"], se, 1e-5, 1e-9)
            if np.ptp(y) > 0 and se > 0:
                p_val = t_two_sided(abs(slope / se), len(x) - 2)
                assert close(row["p_value"], p_val, 1e-3, 1e-6), (sid, p, row["p_value"], p_val)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ols_variance_and_partials_match_numpy(spark, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.001" else odd
    df = rows(data_dir).dropna()
    ols = stats_jobs.standardized_ols(spark, data_dir).toPandas().set_index(["service_id", "predictor"])
    var = stats_jobs.variance_explained(spark, data_dir).toPandas().set_index(["service_id", "predictor"])
    part = stats_jobs.partial_correlation(spark, data_dir).toPandas().set_index(["service_id", "predictor"])
    for sid, g in df.groupby("service_id"):
        x = g[PREDICTORS].to_numpy()
        y = g["y"].to_numpy()
        n = len(y)
        sd = x.std(axis=0)
        z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)
        if n >= 7:
            design = np.column_stack([np.ones(n), z])
            beta = np.linalg.lstsq(design, y, rcond=None)[0]
            for i, p in enumerate(PREDICTORS):
                assert close(ols.loc[(sid, p), "coef"], beta[i + 1], 1e-5, 1e-7), (sid, p)
            if np.ptp(y) > 0:
                resid = y - design @ beta
                r2 = 1.0 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
                assert close(ols.loc[(sid, PREDICTORS[0]), "r2"], r2, 1e-6, 1e-8)
        for i, p in enumerate(PREDICTORS):
            if n >= 3 and np.ptp(y) > 0 and np.ptp(x[:, i]) > 0:
                r = np.corrcoef(x[:, i], y)[0, 1]
                assert close(var.loc[(sid, p), "pct"], max(0.0, 100.0 * r * r), 1e-6, 1e-8)
            else:
                assert close(var.loc[(sid, p), "pct"], None)
        full = np.column_stack([y, x])
        if n >= 8 and np.all(full.std(axis=0) > 0):
            c = np.corrcoef(full, rowvar=False)
            if np.linalg.cond(c) < 1e10:
                inv = np.linalg.inv(c)
                for i, p in enumerate(PREDICTORS):
                    want = -inv[i + 1, 0] / math.sqrt(inv[i + 1, i + 1] * inv[0, 0])
                    assert close(part.loc[(sid, p), "partial"], want, 1e-5, 1e-8), (sid, p)
        else:
            assert all(close(part.loc[(sid, p), "partial"], None) for p in PREDICTORS)


def test_rank_bottlenecks_combines_its_parts(spark, sf001):
    ols = stats_jobs.standardized_ols(spark, sf001).toPandas()
    var = stats_jobs.variance_explained(spark, sf001).toPandas()
    part = stats_jobs.partial_correlation(spark, sf001).toPandas()
    ranked = stats_jobs.rank_bottlenecks(spark, sf001).toPandas().set_index(["service_id", "predictor"])
    m = ols.merge(var, on=["service_id", "predictor"]).merge(part, on=["service_id", "predictor"])
    for sid, g in m.groupby("service_id"):
        parts = {}
        for col, f in (("coef", abs), ("pct", float), ("partial", abs)):
            vals = g[col].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else f(v))
            top = max([v for v in vals if v is not None], default=None)
            parts[col] = [0.0 if not top or v is None else v / top for v in vals]
        scores = [round(0.4 * a + 0.4 * v + 0.2 * q + 1e-12, 3)
                  for a, v, q in zip(parts["coef"], parts["pct"], parts["partial"])]
        order = sorted(zip(g["predictor"], scores), key=lambda t: (-t[1], t[0]))
        for rank, (p, s) in enumerate(order, start=1):
            assert close(ranked.loc[(sid, p), "score"], s, 0, 1.5e-3)
            assert ranked.loc[(sid, p), "rank"] == rank or abs(ranked.loc[(sid, p), "score"] - s) < 2e-3
