"""Jobs over the raw timed calls (``call_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.operators import curve as K
from kneelab.operators import samples as S
from kneelab.session import work_dir
from kneelab.sources.tables import read_table

RUN_COLUMNS = ("run_key", "service_id", "host", "batch_size", "started_at", "n_calls", "avg_latency",
               "p95_latency", "p99_latency", "latency_std", "cv_latency", "throughput")


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.clean_calls(read_table(spark, data_dir, "call_samples"))


def write_run_table(runs: DataFrame, path: str) -> None:
    """Store run statistics as Parquet, so later analyses start from runs, not calls."""
    runs.write.mode("overwrite").parquet(path)


def run_statistics_from_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One statistics row per run from its timed calls, written to the shared work folder and read back.

    The written table cuts the lineage: the calls are read and shuffled once,
    and every later use reads the small run table.
    """
    path = work_dir(spark, "run_statistics")
    write_run_table(S.run_statistics(calls(spark, data_dir)).select(*RUN_COLUMNS), path)
    return spark.read.parquet(path)


def sample_index_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run p95 and p99 by the index rule (sorted sample at floor(p x n)), in ms, with the p95 breach."""
    d = S.index_percentiles(calls(spark, data_dir), {"p95_index_ms": 0.95, "p99_index_ms": 0.99})
    return d.select("run_key", "service_id", "batch_size", "n_calls", "mean_ms", "p95_index_ms", "p99_index_ms",
                    (F.col("p95_index_ms") > F.lit(20.0)).alias("breach_p95"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 / p95 / p99 latency (ms) and exact call count per service and batch size."""
    return S.approx_quantiles(calls(spark, data_dir), ("service_id", "batch_size"),
                              {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})


def service_cliffs_from_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First latency cliff per service on the curve built from the calls' run statistics."""
    runs = S.run_statistics(calls(spark, data_dir))
    curve = runs.groupBy("service_id", "batch_size").agg(
        F.count(F.lit(1)).alias("runs"),
        (F.avg("avg_latency") * F.lit(1000.0)).alias("avg_latency_ms"),
        (F.avg("p95_latency") * F.lit(1000.0)).alias("p95_latency_ms"))
    zone = K.saturation_zone(K.detect_cliffs(curve))
    return zone.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("first_cliff").alias("first_cliff"),
        F.sum("saturated").cast("bigint").alias("saturated_points"))
