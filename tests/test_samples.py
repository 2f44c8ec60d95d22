"""Approximate quantiles: each value's rank must lie within 1% of n of the exact rank."""

import pytest
from pyspark.sql import functions as F

from kneelab.operators.samples import clean_calls, index_percentiles
from kneelab.plans import sample_jobs

from compare import duck

CALLS = """
SELECT DISTINCT * FROM call_samples WHERE latency_s IS NOT NULL AND lower(CAST(latency_s AS VARCHAR)) NOT IN ('nan', '-nan')
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_quantile_ranks(spark, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.001" else odd
    calls = duck(data_dir, CALLS)
    got = sample_jobs.approx_latency_quantiles(spark, data_dir).toPandas()
    groups = {k: g["latency_s"].to_numpy() * 1000.0 for k, g in calls.groupby(["service_id", "batch_size"])}
    assert len(got) == len(groups)
    for _, row in got.iterrows():
        values = groups[(row["service_id"], row["batch_size"])]
        n = len(values)
        assert row["n"] == n
        for col, p in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            below = (values < row[col] - 1e-12).sum()
            at_most = (values <= row[col] + 1e-12).sum()
            target = p * n
            # some rank in [below, at_most] must be within 1% of n (plus one position) of p * n
            gap = max(0.0, below - target, target - at_most)
            assert gap <= 0.01 * n + 1, (row["service_id"], row["batch_size"], col, gap, n)


def test_run_table_is_written_once_and_read_back(spark, sf001):
    d = sample_jobs.run_statistics_from_samples(spark, sf001)
    plan = d._jdf.queryExecution().analyzed().toString()
    assert "call_samples" not in plan
    assert d.count() == duck(sf001, "SELECT count(DISTINCT run_key) AS n FROM call_samples "
                                    "WHERE latency_s IS NOT NULL AND lower(CAST(latency_s AS VARCHAR)) NOT IN ('nan', '-nan')")["n"][0]


def test_calls_of_a_task_do_not_grow_with_the_table(spark):
    for n in (10_000, 40_000):
        calls = spark.range(n).select(F.col("id").alias("sample_id"), (F.col("id") / 10).cast("long").alias("run_key"), F.lit(0.1).alias("latency_s"))
        clean = clean_calls(calls.union(calls), calls_per_task=1000)
        sizes = [r["count"] for r in clean.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == n and max(sizes) < 1000


def test_index_percentiles_do_not_depend_on_the_partitions(spark):
    calls = spark.range(3000).select(F.col("id").alias("sample_id"), (F.col("id") % 100).alias("run_key"), F.lit(1).alias("service_id"),
                                     F.lit(8).alias("batch_size"), (F.col("id") / 1000).alias("latency_s"))
    clean = clean_calls(calls.union(calls), calls_per_task=200)
    assert clean.rdd.getNumPartitions() == 30
    got = index_percentiles(clean, {"p95": 0.95, "p99": 0.99}).collect()
    assert len(got) == 100
    for r in got:  # 30 calls each: places 28 and 29
        assert (r.n_calls, r.p95, r.p99) == (30, pytest.approx(r.run_key + 2800), pytest.approx(r.run_key + 2900))
