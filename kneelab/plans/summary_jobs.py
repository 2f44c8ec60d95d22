"""Summary jobs: breach profiles, budgets, tails, scenarios, regimes, CPU spikes,
box plots, headline figures, the dashboard tables, alerts and text digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.functions import columns as C
from kneelab.operators import aggregates as A
from kneelab.operators import capacity as P
from kneelab.operators import cost as K
from kneelab.operators import runs as R
from kneelab.plans import inputs
from kneelab.plans.curve_jobs import observed_cliff
from kneelab.session import materialize, work_dir
from kneelab.sources.reports import write_csv


def breach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach counts, rates and risk level per service and batch size (p95 rule)."""
    d = A.breach_profile(inputs.runs(spark, data_dir))
    return d.select("service_id", "batch_size", "runs", "breaches", "breach_rate_pct", "mean_p95_ms",
                    "max_p95_ms", "p95_excess_ms", "risk")


def error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-budget use per point and per service with an EXCEEDED or OK status."""
    d = A.error_budget(inputs.runs(spark, data_dir), inputs.services(spark, data_dir))
    return d.select("service_id", "batch_size", "scope", "runs", "breaches", "rate", "budget_used_pct", "status")


def tail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail shape per point: proxy percentiles, spread, consistency and tail ratio."""
    d = A.tail_profile(inputs.curve(spark, data_dir))
    return d.select("service_id", "batch_size", "p50_ms", "p90_ms", "p99_ms", "spread_ms", "consistency",
                    "consistency_band", "tail_ratio", "tail_band", "widest", "most_consistent")


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and pressure scenario, figures over that scenario's curve."""
    d = A.scenario_summary(inputs.runs(spark, data_dir))
    return d.select("service_id", "scenario", "points", "mean_latency_ms", "mean_breach_pct", "max_p99_ms",
                    "min_throughput")


def scenario_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency change of each pressure scenario against baseline at shared batch sizes."""
    d = A.scenario_delta(A.tagged_curve(inputs.runs(spark, data_dir), "scenario"))
    return d.select("service_id", "scenario", "batch_size", "base_ms", "other_ms", "delta_ms", "delta_pct",
                    "verdict")


def regime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and load regime: run-level means (rounded) and the regime's curve."""
    d = A.regime_summary(inputs.runs(spark, data_dir))
    return d.select("service_id", "regime", "scope", "batch_size", "runs", "mean_latency_ms", "mean_p99_ms",
                    "mean_throughput", "breach_pct")


def regime_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse heavy load is than light load, metric by metric."""
    d = A.regime_gap(A.regime_summary(inputs.runs(spark, data_dir)))
    return d.select("service_id", "metric", "light", "heavy", "gap", "gap_pct", "worse")


def _spiked(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.spike_flags(inputs.smoothed_table(spark, data_dir))


def spike_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point: how much CPU spikes raise latency and how severe that is."""
    d = A.spike_attribution(_spiked(spark, data_dir))
    return d.select("service_id", "batch_size", "runs", "spike_share", "spike_ms", "clean_ms", "delta_ms",
                    "severity", "significant")


def spike_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: latency with and without spikes, CPU-latency r before and after cleaning."""
    d = A.spike_impact(_spiked(spark, data_dir))
    return d.select("service_id", "spike_ms", "clean_ms", "delta_ms", "delta_pct", "r_raw", "r_clean")


def latency_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of run latency per service, batch size and spike flag."""
    d = A.latency_box(_spiked(spark, data_dir), ["service_id", "batch_size", "spike"])
    return d.select("service_id", "batch_size", "spike", "n", "q1", "median", "q3", "low_whisker",
                    "high_whisker", "outliers")


def headline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline row per service: curve extremes, growth factors, safe and critical lists."""
    runs = inputs.runs(spark, data_dir)
    d = A.headline_summary(runs, inputs.curve(spark, data_dir))
    return d.select("service_id", "runs", "points", "peak_throughput", "peak_batch", "min_latency_ms", "min_batch",
                    "max_latency_ms", "max_batch", "growth", "collapse", "safe_batches", "critical_batches",
                    "r_throughput")


def operating_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each service can be pushed: its first safe, worst and critical batch sizes, and what drives its latency.

    The breach share is set against the service's error budget, the batch size
    where throughput falls fastest against the first one diagnosed as a collapse.
    """
    curve = materialize(spark, inputs.curve(spark, data_dir), "operating_limits")
    head = A.headline_summary(inputs.runs(spark, data_dir), curve).select("service_id", "overall_breach_pct", "r_throughput", "r_cpu", "r_batch")
    phase = P.phase_transition(curve, combined=False).groupBy("service_id").agg(F.min("critical_batch").alias("critical_batch"))
    budgets = inputs.services(spark, data_dir).select("service_id", "error_budget")
    d = head.join(K.safe_and_worst(curve), "service_id").join(P.compare_with_observed(phase, observed_cliff(spark, data_dir)), "service_id").join(
        budgets, "service_id", "left")
    return d.select("service_id", "first_safe", "worst", "critical_batch", F.col("observed").alias("collapse_batch"), "close_match",
                    "overall_breach_pct", C.div(F.col("overall_breach_pct") / 100, "error_budget").alias("budget_use"),
                    "r_throughput", "r_cpu", "r_batch")


def enriched_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with breach label, item cost, band and run number: the dashboard's run table."""
    d = R.item_cost(R.label_breach(inputs.runs(spark, data_dir)))
    return R.number_runs(R.assign_band(d))


DASHBOARD_COLUMNS = ("service_id", "batch_size", "avg_latency_ms", "p95_latency_ms", "p99_latency_ms",
                     "avg_throughput", "avg_cpu_pct", "breach_rate_pct", "avg_cost_usd", "regime")
ENRICHED_COLUMNS = ("run_id", "service_id", "batch_size", "wall_clock_time", "run_number", "avg_latency_ms",
                    "p95_latency_ms", "p99_latency_ms", "throughput", "cpu_raw", "breach", "label", "cost_usd",
                    "band", "size_group")


def _dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    d = A.dashboard_summary(R.item_cost(R.label_breach(inputs.runs(spark, data_dir))))
    return d.select(*DASHBOARD_COLUMNS)


def dashboard_summary(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The dashboard's per-batch summary with average item cost and band.

    Writes the dashboard's files below ``target``: the enriched runs (label,
    item cost, band, run number) as headed CSV, breaches and runs per band,
    and the list of breaching runs. The enriched runs are written once and
    every output, the summary included, is read from them.
    """
    root = target or work_dir(spark, "dashboard")
    enriched_runs(spark, data_dir).select(*ENRICHED_COLUMNS).write.mode("overwrite").parquet(f"{root}/runs")
    runs = spark.read.parquet(f"{root}/runs")
    write_csv(runs, f"{root}/runs_csv")
    write_csv(A.band_breaches(runs), f"{root}/band_breaches_csv")
    write_csv(runs.where(F.col("breach")), f"{root}/breaching_runs_csv")
    return A.dashboard_summary(runs).select(*DASHBOARD_COLUMNS)


def alert_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts from the dashboard summary: critical breach rate, any breach, or p95 above 15 ms."""
    d = A.alert_conditions(_dashboard(spark, data_dir))
    return d.select("service_id", "batch_size", "level", "breach_rate_pct", "p95_latency_ms")


def text_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text digest per service, a line per operating point in batch-size order."""
    d = A.text_digest(_dashboard(spark, data_dir))
    return d.select("service_id", "n_points", "n_breaching", "lines")


def service_sla_compliance(spark: SparkSession, data_dir: str, default_ms: float = 20.0) -> DataFrame:
    """Per service: breach rate of runs (p95) under the service's own latency limit and under the default.

    A service without its own limit uses ``default_ms``. budget_used_pct is
    the own-limit breach rate as a percentage of the service's error budget
    (NULL without a budget); status is EXCEEDED above the budget, OK within
    it, NO BUDGET without one.
    """
    svc = inputs.services(spark, data_dir).select(
        "service_id", F.coalesce("sla_limit_ms", F.lit(default_ms)).alias("sla_limit_ms"), "error_budget")
    runs = inputs.runs(spark, data_dir).select("service_id", "p95_latency_ms")
    d = runs.join(svc, "service_id", "left").withColumn(
        "sla_limit_ms", F.coalesce("sla_limit_ms", F.lit(default_ms)))
    p95 = F.col("p95_latency_ms")
    d = d.groupBy("service_id", "sla_limit_ms", "error_budget").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(p95 > F.col("sla_limit_ms"), 1)).alias("breaches"),
        F.count(F.when(p95 > F.lit(default_ms), 1)).alias("default_breaches"))
    d = d.withColumns({
        "breach_rate": F.col("breaches") / F.col("runs"),
        "default_breach_rate": F.col("default_breaches") / F.col("runs"),
    })
    budget = F.when(F.col("error_budget") > 0, F.col("error_budget"))
    d = d.withColumn("budget_used_pct", F.lit(100.0) * F.col("breach_rate") / budget)
    status = (F.when(F.col("budget_used_pct").isNull(), "NO BUDGET")
              .when(F.col("breach_rate") > F.col("error_budget"), "EXCEEDED").otherwise("OK"))
    return d.select("service_id", "sla_limit_ms", "runs", "breaches", "breach_rate", "default_breaches",
                    "default_breach_rate", "error_budget", "budget_used_pct", status.alias("status"))


def service_sla_curve(spark: SparkSession, data_dir: str, default_ms: float = 20.0) -> DataFrame:
    """The operating curve with breach shares under each service's own latency limit and under the default.

    ``own_breach_pct`` counts runs whose p95 exceeds the service's
    ``sla_limit_ms`` (``default_ms`` when unset); ``breach_pct`` keeps the
    default limit, so the two can be compared point by point.
    """
    limits = inputs.services(spark, data_dir).select(
        "service_id", F.coalesce("sla_limit_ms", F.lit(default_ms)).alias("sla_limit_ms"))
    runs = inputs.runs(spark, data_dir).join(limits, "service_id", "left").withColumn(
        "sla_limit_ms", F.coalesce("sla_limit_ms", F.lit(default_ms)))
    p95 = F.col("p95_latency_ms")
    return runs.groupBy("service_id", "batch_size").agg(
        F.first("sla_limit_ms").alias("sla_limit_ms"),
        F.count(F.lit(1)).alias("runs"),
        F.avg("avg_latency_ms").alias("avg_latency_ms"),
        F.avg("p95_latency_ms").alias("p95_latency_ms"),
        C.pct_true(p95 > F.col("sla_limit_ms")).alias("own_breach_pct"),
        C.pct_true(p95 > F.lit(default_ms)).alias("breach_pct"),
    )
