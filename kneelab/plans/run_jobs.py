"""Run-level jobs over ``load_runs``: one output row per run.

Each function takes the Spark session and the folder holding the tables
and returns a lazy DataFrame with the job's published columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.functions import columns as C
from kneelab.operators import runs as R
from kneelab.plans import inputs
from kneelab.session import work_dir
from kneelab.sources.tables import read_table


def clean_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean run table: declared schema, ms latencies, NaN and CPU zero as NULL, tags normalised."""
    d = R.label_breach(inputs.runs(spark, data_dir))
    return d.select("run_id", "service_id", "host", "build", "wall_clock_time", "batch_size", "repeat_index",
                    "avg_latency_ms", "p95_latency_ms", "p99_latency_ms", "std_latency_ms", "cv_latency",
                    "throughput", "cpu_usage", "memory_usage", "scenario", "regime", "breach")


def telemetry_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean run table to ``target`` (replacing it) and return the table as written.

    Without a target the table goes to a fresh folder below the shared
    checkpoint folder.
    """
    target = target or f"{work_dir(spark, 'telemetry_ingest')}/runs"
    clean_runs(spark, data_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def label_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """OK / BREACH per run by p95 against 20 ms, with the mean-rule flag beside it."""
    d = R.label_breach(inputs.runs(spark, data_dir))
    return d.select("run_id", "service_id", "batch_size", F.col("avg_latency_ms").alias("avg_ms"),
                    F.col("p95_latency_ms").alias("p95_ms"), F.col("p99_latency_ms").alias("p99_ms"),
                    "breach", "label", "mean_breach")


def fill_cpu_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing CPU readings (0, NULL, NaN) take the previous reading of the same service."""
    d = inputs.runs_filled(spark, data_dir)
    return d.select("run_id", "service_id", "wall_clock_time", F.col("cpu_raw").alias("cpu_usage"),
                    "cpu_filled", (F.col("cpu_usage").isNull() & F.col("cpu_filled").isNotNull()).alias("filled"))


def smooth_cpu_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CPU reading replaced by the centred five-run median of present readings."""
    d = inputs.runs_smoothed(spark, data_dir)
    return d.select("run_id", "service_id", F.col("cpu_raw").alias("cpu_usage"), "cpu_smooth")


def patch_cpu_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only missing CPU readings repaired with the rolling median; repairs counted per service."""
    d = inputs.runs_smoothed(spark, data_dir)
    return d.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("cpu_usage").isNull(), 1)).alias("repaired"),
        F.avg("cpu_raw").alias("mean_raw"),
        F.avg("cpu_patched").alias("mean_patched"),
    )


def run_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """rho of each run against its service's peak per-batch mean throughput."""
    d = R.add_utilization(inputs.runs(spark, data_dir))
    return d.select("run_id", "service_id", "batch_size", "throughput", "peak", "rho", "rho_capped")


def arithmetic_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work, memory traffic, intensity and working set of each measured batch size."""
    sizes = read_table(spark, data_dir, "load_runs").select("batch_size").distinct()
    return R.add_intensity(sizes).select("batch_size", "flops", "bytes", "ai", "working_set_mib")


def batch_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe / Warning / Danger band and Small / Medium / Large group of each run."""
    d = R.assign_band(read_table(spark, data_dir, "load_runs").select("run_id", "batch_size"))
    return d.select("run_id", "batch_size", "band", "size_group")


def number_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based run number within service and batch size, in time order, without gaps."""
    runs = read_table(spark, data_dir, "load_runs").select("run_id", "service_id", "batch_size", "wall_clock_time")
    return R.number_runs(runs).select("run_id", "service_id", "batch_size", "run_number")


def item_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run cost: batch size x $1e-6 plus $0.05 when the run's p95 breaches."""
    d = R.item_cost(R.label_breach(inputs.runs(spark, data_dir)))
    return d.select("run_id", "service_id", "batch_size", C.as_int(F.col("breach")).alias("breach"), "cost_usd")


def breach_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run number by batch size grid of each run's breach label and p95 (long form, no empty cells)."""
    d = R.number_runs(R.label_breach(inputs.runs(spark, data_dir)))
    return d.select("service_id", "run_number", "batch_size", "label", F.col("p95_latency_ms").alias("p95_ms"))
