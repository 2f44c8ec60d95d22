"""k-means load regimes, checked against a brute-force reading of the converged state."""

import numpy as np
import pandas as pd
import pytest

from kneelab.operators import anomalies as A
from kneelab.plans import anomaly_jobs, run_jobs


def check_converged(points: pd.DataFrame, dims: list[str], k: int) -> None:
    """Every point is nearest to its own cluster's mean (ties to the lower number); numbers rise with dim 0."""
    for _, g in points.groupby("g"):
        means = g.groupby("cluster")[dims].mean()
        assert list(means.index) == sorted(means.index)
        assert means[dims[0]].is_monotonic_increasing
        x = g[dims].to_numpy()
        d = ((x[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
        own = means.index.get_indexer(g["cluster"])
        best = d.min(axis=1)
        assert np.all(d[np.arange(len(g)), own] <= best + 1e-9)
        # a tie goes to the lowest-numbered nearest cluster
        first = np.argmax(d <= best[:, None] + 1e-12, axis=1)
        assert np.all(means.index[first] == g["cluster"].to_numpy())


def test_kmeans_by_group_reaches_a_fixed_point(spark):
    rng = np.random.default_rng(7)
    rows = []
    # g1: three separated blobs, plus exact repeats of one point
    for c, (mx, my) in enumerate([(0, 0), (5, 5), (10, 0)]):
        for i in range(30):
            rows.append(("g1", f"a{c}-{i}", float(mx + rng.normal()), float(my + rng.normal())))
    rows += [("g1", f"dup-{i}", 5.0, 5.0) for i in range(4)]
    # g2: only two distinct points, left out
    rows += [("g2", f"b{i}", float(i % 2), 0.0) for i in range(6)]
    # g3: exactly three distinct points with a constant second dimension
    rows += [("g3", f"c{i}", float(v), 1.0) for i, v in enumerate([0, 0, 1, 2, 2, 2])]
    df = spark.createDataFrame(rows, "g string, run_id string, x double, y double")
    got = A.kmeans_by_group(spark, df, ["g"], ["x", "y"], k=3).toPandas()
    assert set(got["g"]) == {"g1", "g3"}
    assert len(got) == len(df.where("g != 'g2'").collect())
    assert got.groupby("g")["cluster"].nunique().eq(3).all()
    check_converged(got, ["x", "y"], 3)


def test_cluster_regimes_names_rise_with_latency(spark, sf001, odd):
    for data_dir in (sf001, odd):
        reg = anomaly_jobs.cluster_regimes(spark, data_dir).toPandas()
        assert reg["run_id"].is_unique
        assert set(reg["regime"]) <= {"Safe", "Warning", "Danger"}
        runs = run_jobs.telemetry_ingest(spark, data_dir).select("run_id", "avg_latency_ms").toPandas()
        m = reg.merge(runs, on="run_id").groupby(["service_id", "regime"])["avg_latency_ms"].mean().unstack()
        full = m.dropna()
        assert (full["Safe"] < full["Warning"]).all() and (full["Warning"] < full["Danger"]).all()


def test_unfinished_clustering_is_an_error(spark):
    d = spark.createDataFrame([(1, str(i), float(i * i)) for i in range(40)], "g int, run_id string, v double")
    with pytest.raises(RuntimeError):
        A.kmeans_by_group(spark, d, ["g"], ["v"], max_iter=1)
