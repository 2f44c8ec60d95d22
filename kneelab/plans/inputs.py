"""Shared inputs of the jobs: prepared runs, repaired CPU and the standard curves.

Every job takes the folder holding the tables and builds one lazy plan; the
helpers here are the common first steps so that each job reads only the
columns it needs (Catalyst prunes the rest at the Parquet scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.operators import curve as K
from kneelab.operators import runs as R
from kneelab.params import FEATURES_B
from kneelab.session import materialize
from kneelab.sources.tables import read_table


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared runs: ms latencies, NaN as NULL, CPU zero as NULL (``cpu_raw`` keeps it)."""
    return R.prepare_runs(read_table(spark, data_dir, "load_runs"))


def runs_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with ``cpu_filled``: missing CPU takes the previous reading of the service."""
    return R.fill_gaps(runs(spark, data_dir), "cpu_usage", "cpu_filled")


def runs_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with ``cpu_smooth`` (rolling median) and ``cpu_patched`` (only gaps repaired)."""
    d = R.smooth_median(runs(spark, data_dir), "cpu_usage", "cpu_smooth")
    return R.patch_median(d, "cpu_usage", "cpu_smooth", "cpu_patched")


def smoothed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``runs_smoothed`` written once and read back: the smoothing chain is the costliest shared step, and
    the verdict, feature and regime jobs read its result in more than one branch."""
    return materialize(spark, runs_smoothed(spark, data_dir), "smoothed_runs")


def services(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service catalogue: fixed size (one row per service), safe to broadcast."""
    return F.broadcast(read_table(spark, data_dir, "services"))


def breach_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored breach models: fixed size (two per service), safe to broadcast."""
    return F.broadcast(read_table(spark, data_dir, "breach_models"))


def curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operating curve with raw CPU (zeros averaged in)."""
    return K.operating_curve(runs(spark, data_dir))


def curve_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operating curve with CPU filled forward."""
    return K.operating_curve(runs_filled(spark, data_dir), cpu="cpu_filled")


def verdict_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve with smoothed CPU and p95 breach share, plus the six bottleneck alarms."""
    c = K.operating_curve(smoothed_table(spark, data_dir), cpu="cpu_smooth").withColumnRenamed(
        "breach_pct", "sla_breach_pct")
    return K.bottleneck_signals(c)


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.diagnose(verdict_signals(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach-model features per run (set B) and the mean-latency label.

    CPU is the rolling-median smoothed reading, rho is utilization against the
    service's peak per-batch mean throughput, AI the arithmetic intensity.
    """
    d = R.add_intensity(R.add_utilization(smoothed_table(spark, data_dir)))
    return d.select("run_id", "service_id", "wall_clock_time",
                    F.col("batch_size").cast("double").alias("batch_size"),
                    F.col("cpu_smooth").alias("cpu_usage_clean"), "throughput", "cv_latency", "rho",
                    F.col("ai").alias("AI"), "peak",
                    (F.col("avg_latency_ms") > 20.0).cast("int").alias("label"))


def complete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with every set B feature present (the rows models train and score on)."""
    return features(spark, data_dir).na.drop(subset=list(FEATURES_B))
