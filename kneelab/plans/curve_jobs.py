"""Curve-level jobs: one output row per service and batch size (or per service).

The curve is an aggregate of the runs; every window here is partitioned by
service over at most one row per distinct batch size.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.operators import capacity as P
from kneelab.operators import curve as K
from kneelab.operators.aggregates import class_members
from kneelab.operators.builds import compare_builds
from kneelab.params import DEFAULT_ALARMS
from kneelab.plans import inputs
from kneelab.session import work_dir
from kneelab.sources.reports import nest_report, read_report, write_csv, write_report


def operating_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and batch size, the unweighted mean of each run metric."""
    return inputs.curve(spark, data_dir).select(
        "service_id", "batch_size", "runs", "avg_latency_ms", "p95_latency_ms", "p99_latency_ms", "throughput",
        "cpu_usage", "memory_usage", "cv_latency", "breach_pct")


def detect_cliffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch sizes where the latency slope exceeds the service's mean slope + 1.5 sd."""
    d = K.detect_cliffs(inputs.curve(spark, data_dir))
    return d.select("service_id", "batch_size", "avg_latency_ms", "slope", "threshold", "cliff")


def saturation_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch size from the first latency cliff onward is saturated."""
    d = K.saturation_zone(K.detect_cliffs(inputs.curve(spark, data_dir)))
    return d.select("service_id", "batch_size", "saturated", "first_cliff")


def tail_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of curve p99 from the previous batch size, flagged above 20%."""
    d = K.tail_drift(inputs.curve(spark, data_dir))
    return d.select("service_id", "batch_size", "p99_latency_ms", "drift", "drifting")


def smooth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-point centred moving average of curve latency and CPU."""
    d = K.smooth_curve(inputs.curve(spark, data_dir), {"avg_latency_ms": "latency_smooth",
                                                        "cpu_usage": "cpu_smooth"})
    return d.select("service_id", "batch_size", "latency_smooth", "cpu_smooth")


def growth_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest batch size where latency and filled CPU both grow by more than 5%."""
    return K.growth_crossover(inputs.curve_filled(spark, data_dir)).select("service_id", "crossover_batch")


def latency_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second derivative of curve latency over batch size."""
    d = K.second_derivative(inputs.curve(spark, data_dir))
    return d.select("service_id", "batch_size", "avg_latency_ms", "d1", "d2")


def growth_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Healthy / Warning / Saturated by latency acceleration, and the first Saturated point."""
    d = K.growth_zones(inputs.curve(spark, data_dir))
    return d.select("service_id", "batch_size", "d2", "raw_zone", "zone", "first_saturated")


def risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted 0-100 risk per batch size with its band and the cliff at the maximum."""
    d = K.risk_index(inputs.curve(spark, data_dir))
    return d.select("service_id", "batch_size", "raw", "risk", "band", "cliff")


def resource_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 stress of five resources per batch size, the dominant one and a banded score."""
    d = K.resource_saturation(inputs.curve_filled(spark, data_dir))
    return d.select("service_id", "batch_size", "throughput_stress", "latency_stress", "variance_stress",
                    "cpu_stress", "memory_stress", "dominant", "score", "level")


def bottleneck_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch sizes where the dominant resource changes."""
    d = K.label_transitions(K.resource_saturation(inputs.curve_filled(spark, data_dir)))
    return d.select("service_id", "batch_size", "from_resource", "to_resource")


VERDICT_COLUMNS = ("service_id", "batch_size", "avg_latency_ms", "throughput", "cpu_usage", "cv_latency",
                   "sla_breach_pct", "latency_growth", "tput_collapse_pct", "n_alarms", "bottleneck_type", "severity",
                   "confidence", "recommendation")


def bottleneck_verdicts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Six alarms and the first matching bottleneck rule per operating point.

    Writes below ``target`` the verdict table, the verdicts as headed CSV
    (the alarms as JSON text) and one JSON report per service with the alarm
    thresholds and the generation time; returns the verdict table.
    """
    root = target or work_dir(spark, "bottleneck_verdicts")
    d = inputs.verdicts(spark, data_dir).withColumn("alarms", F.struct(*K.ALARMS))
    d.select(*VERDICT_COLUMNS, "alarms").write.mode("overwrite").parquet(f"{root}/table")
    v = spark.read.parquet(f"{root}/table")
    write_csv(v, f"{root}/csv")
    report = nest_report(v, ["service_id"], "batch_size", params=asdict(DEFAULT_ALARMS), records="verdicts")
    write_report(report, f"{root}/reports", by="service_id")
    return v.select(*VERDICT_COLUMNS)


def verdict_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdicts of the written per-service JSON reports, read back into the verdict table.

    The reports nest each service's verdicts under its alarm thresholds and
    generation time; reading the record arrays back must give the verdicts.
    """
    root = work_dir(spark, "verdict_report_records")
    verdicts = bottleneck_verdicts(spark, data_dir, target=root)
    records = read_report(spark, f"{root}/reports", field="verdicts")
    return records.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in verdicts.schema.fields])


def bottleneck_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six alarms of each point as a long alarm-by-batch-size table."""
    return K.unpivot_alarms(inputs.verdict_signals(spark, data_dir)).select(
        "service_id", "batch_size", "alarm", "fired", "n_alarms")


def quick_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shorter diagnosis rule set at every operating point."""
    d = K.quick_diagnosis(inputs.verdict_signals(spark, data_dir))
    return d.select("service_id", "batch_size", "bottleneck_type", "severity", "advice")


def zone_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sorted batch sizes per verdict class of four classifications."""
    v = inputs.verdicts(spark, data_dir).select("service_id", "batch_size", F.lit("bottleneck").alias("kind"),
                                                 F.col("bottleneck_type").alias("class"))
    c = inputs.curve(spark, data_dir)
    z = K.growth_zones(c).select("service_id", "batch_size", F.lit("zone").alias("kind"),
                                 F.col("zone").alias("class"))
    r = K.risk_index(c).select("service_id", "batch_size", F.lit("risk").alias("kind"),
                               F.col("band").alias("class"))
    s = K.resource_saturation(inputs.curve_filled(spark, data_dir)).select(
        "service_id", "batch_size", F.lit("resource").alias("kind"), F.col("dominant").alias("class"))
    classes = v.unionByName(z).unionByName(r).unionByName(s).filter(F.col("class").isNotNull())
    return class_members(classes).select("service_id", "kind", "class", "n", "batches")


def queue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """M/M/1 utilization, wait factor and scaled comparison with latency."""
    d = P.queue_model(inputs.curve(spark, data_dir))
    return d.select("service_id", "batch_size", "rho", "wait", "wait_scaled", "latency_scaled")


def queue_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the wait factor explains curve latency."""
    d = P.queue_fit(P.queue_model(inputs.curve(spark, data_dir)))
    return d.select("service_id", "n", "r", "slope", "intercept", "strength")


def observed_cliff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest batch size diagnosed as a throughput collapse, per service (NULL if none)."""
    v = inputs.verdicts(spark, data_dir)
    return v.groupBy("service_id").agg(
        F.min(F.when(F.col("bottleneck_type") == "throughput_collapse", F.col("batch_size"))).alias("observed"))


def critical_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated batch size where unclipped utilization first rises through 0.85."""
    d = P.critical_load(inputs.curve(spark, data_dir), observed_cliff(spark, data_dir))
    return d.select("service_id", "critical_batch", "observed", "close_match")


def phase_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order parameter, critical batch size of steepest fall, and phase of each point."""
    d = P.phase_transition(inputs.curve(spark, data_dir))
    return d.select("service_id", "batch_size", "phi_pure", "phi", "dphi", "critical_batch", "phase")


def critical_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-law fit of the order parameter approaching the critical batch size."""
    d = P.critical_exponent(P.phase_transition(inputs.curve(spark, data_dir)))
    return d.select("service_id", "n", "beta", "ln_a", "r2", "strong")


def roofline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roofline placement of each operating point."""
    d = P.roofline(inputs.curve(spark, data_dir))
    return d.select("service_id", "batch_size", "ai", "gflops", "bandwidth", "ridge", "bound")


def cache_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working set against L1 and L2 cache at each batch size of the curve."""
    d = P.cache_fit(inputs.curve(spark, data_dir))
    return d.select("service_id", "batch_size", "working_set_mib", "exceeds_l1", "exceeds_l2", "first_over_l2")


def scaling_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether achieved performance failed to grow with intensity from batch 192 to 512."""
    d = P.scaling_mismatch(P.roofline(inputs.curve(spark, data_dir)))
    return d.select("service_id", "ai_growth", "perf_growth", "mismatch")


def build_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each build's load test against the build tested before it on the same service and host."""
    return compare_builds(inputs.runs(spark, data_dir)).select(
        "service_id", "host", "build", "previous_build", "common_points", "latency_change_pct", "worse_points", "first_cliff",
        "previous_cliff", "verdict")
