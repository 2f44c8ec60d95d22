"""Timed calls to run statistics and latency quantiles.

``call_samples`` is the largest table. Every operator here moves it through
one shuffle at most: the calls are hash-partitioned by ``run_key`` once, and
both the removal of redelivered calls (same ``sample_id``) and the per-run
aggregate run on that partitioning without a second exchange. A run holds
6-15 calls, so per-run sorted arrays stay tiny whatever the table's size;
the hot service spreads over its many runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kneelab.functions import columns as C


def clean_calls(samples: DataFrame, by: Sequence[str] = ("run_key",), calls_per_task: int = 500_000) -> DataFrame:
    """Calls with a latency, each ``sample_id`` once.

    Copies of a call are identical rows, so the first copy is kept. The
    data is clustered by ``by`` first, which also serves the grouping that
    follows (its keys include ``by``). The number of partitions follows the
    number of calls, so a task holds about ``calls_per_task`` of them however
    large the table is.
    """
    tasks = -(-samples.count() // calls_per_task) or 1
    d = samples.where(C.present("latency_s"))
    return d.repartition(tasks, *by).dropDuplicates([*by, "sample_id"])


def run_statistics(calls: DataFrame) -> DataFrame:
    """One row per run: count, mean, exact interpolated p95 / p99, population sd, cv and throughput.

    ``percentile`` is Spark's exact percentile with linear interpolation
    between neighbours at position p x (n - 1).
    """
    d = calls.groupBy("run_key").agg(
        F.first("service_id").alias("service_id"),
        F.first("host").alias("host"),
        F.first("batch_size").alias("batch_size"),
        F.min("started_at").alias("started_at"),
        F.count(F.lit(1)).alias("n_calls"),
        F.avg("latency_s").alias("avg_latency"),
        F.percentile("latency_s", F.lit(0.95)).alias("p95_latency"),
        F.percentile("latency_s", F.lit(0.99)).alias("p99_latency"),
        F.stddev_pop("latency_s").alias("latency_std"),
    )
    return d.withColumns({
        "cv_latency": C.div("latency_std", "avg_latency"),
        "throughput": C.div(F.lit(1.0), "avg_latency"),
    })


def index_percentile(sorted_values: str, p: float) -> F.Column:
    """Element at zero-based index floor(p x n) of a sorted array, clamped to the last one."""
    n = F.size(sorted_values)
    idx = F.least(F.floor(F.lit(p) * n), n - F.lit(1))
    return F.element_at(F.col(sorted_values), (idx + F.lit(1)).cast("int"))


def index_percentiles(calls: DataFrame, ps: dict[str, float], scale: float = 1000.0) -> DataFrame:
    """Per run: n, scaled mean and the index-rule percentiles named by ``ps``.

    A run's latencies are collected into one sorted array; a run has at most
    a few dozen calls, so the array is bounded by the run, not the table.
    """
    d = calls.groupBy("run_key").agg(
        F.first("service_id").alias("service_id"),
        F.first("batch_size").alias("batch_size"),
        F.count(F.lit(1)).alias("n_calls"),
        (F.avg("latency_s") * F.lit(scale)).alias("mean_ms"),
        F.sort_array(F.collect_list("latency_s")).alias("_sorted"),
    )
    d = d.withColumns({name: index_percentile("_sorted", p) * F.lit(scale) for name, p in ps.items()})
    return d.drop("_sorted")


def approx_quantiles(calls: DataFrame, keys: Sequence[str], ps: dict[str, float], scale: float = 1000.0,
                     accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles per group.

    ``percentile_approx`` keeps a mergeable sketch per group and task, so the
    hot service is summarised map-side before the shuffle; rank error is at
    most n / ``accuracy``.
    """
    qs = F.percentile_approx("latency_s", list(ps.values()), accuracy)
    d = calls.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return d.select(*keys, "n", *[(F.col("_q")[i] * F.lit(scale)).alias(name) for i, name in enumerate(ps)])
