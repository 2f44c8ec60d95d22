"""Live breach monitoring of per-call telemetry.

Every function here is a plain DataFrame transformation, so the same code
runs on a batch table and on a stream from ``readStream``:

* ``score_events`` attaches each event's breach probability under its
  service's stored model (a fixed-size table, broadcast into the join) and
  labels it: alert, actual breach, outcome and severity level.
* ``metric_windows`` and ``latency_histogram`` are the aggregates a metrics
  scraper would expose: last-value gauges and counters per 15-second window,
  and a cumulative latency histogram per hour.

Aggregates are keyed by event-time window, so their state grows with the
covered time span and the number of services, never with the event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kneelab.functions import columns as C
from kneelab.operators import classifier as M
from kneelab.operators import monitoring as Q
from kneelab.params import DEFAULT_LIMITS, FEATURES_B, HISTOGRAM_BOUNDS_MS, Limits

GAUGES = ("latency_ms", "cpu_pct", "memory_pct", "throughput", "cv_latency", "batch_size")


def monitor_features(events: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Model features of each event: clean CPU (0 is "not read"), rho from the model's peak, and AI.

    Expects ``peak_throughput`` from the joined model row.
    """
    d, width = limits.matrix_dim, limits.value_bytes
    return events.withColumns({
        "batch_size_f": F.col("batch_size").cast("double"),
        "cpu_usage_clean": C.reading("cpu_pct"),
        "rho": C.clip(F.lit(1.0) - C.div("throughput", "peak_throughput"), 0.0, None),
        "AI": C.div(C.intensity_flops("batch_size", d), C.intensity_bytes("batch_size", d, width)),
    })


def score_events(events: DataFrame, models: DataFrame, keys: Sequence[str] = ("service_id",),
                 limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add ``breach_probability``, ``alert``, ``actual``, ``outcome`` and ``level`` to every event.

    ``models`` holds one row per service (coefficients, scaler, intercept,
    peak and threshold). Events of a service without a model keep a NULL
    probability, as do events with a NULL feature.
    """
    m = models.select(*keys, F.col("scaler_mean").alias("_mean"),
                      F.transform("scaler_sd", lambda s: F.when(s == 0, F.lit(1.0)).otherwise(s)).alias("_scale"),
                      F.col("coefficients").alias("_coef"), F.col("intercept").alias("_b0"), "peak_throughput",
                      F.col("threshold").alias("model_threshold"))
    d = monitor_features(events.join(F.broadcast(m), list(keys), "left"), limits)
    names = ["batch_size_f", *FEATURES_B[1:]]
    d = M.design(d, names, mean="_mean", scale="_scale")
    d = M.score(d, len(names), "_coef", "_b0", out="breach_probability")
    alert = F.col("breach_probability") >= F.col("model_threshold")
    actual = F.col("latency_ms") > F.lit(limits.sla_ms)
    d = d.withColumns({"alert": alert, "actual": actual})
    d = d.withColumns({"outcome": Q.outcome(F.col("alert"), F.col("actual")),
                       "level": Q.level(F.col("breach_probability"), F.col("alert"), F.col("actual"))})
    return d.drop(M.X, "_mean", "_scale", "_coef", "_b0", "batch_size_f")


def session_id(service: Column, ts: Column) -> Column:
    """Monitoring session of an event: its service and UTC day, as text like ``svc-7-2026-03-02``."""
    return F.concat(F.lit("svc-"), service.cast("string"), F.lit("-"), C.utc_day(ts).cast("string"))


def log_record(scored: DataFrame, time_col: str = "event_time") -> DataFrame:
    """One nested log record per scored event: features, model output and ground truth as structs."""
    return scored.select(
        session_id(F.col("service_id"), F.col(time_col)).alias("session_id"),
        "event_id", "service_id", F.col(time_col).alias("logged_at"),
        C.utc_day(time_col).alias("day"), "batch_size",
        F.struct(F.col("cpu_usage_clean").alias("cpu"), "throughput", "cv_latency", "rho", "AI").alias("features"),
        F.struct("breach_probability", F.col("model_threshold").alias("threshold_used")).alias("model_output"),
        F.struct("latency_ms", F.lit(DEFAULT_LIMITS.sla_ms).alias("sla_threshold_ms")).alias("ground_truth"),
        "alert", "actual", "outcome", "level")


def metric_windows(events: DataFrame, every: str = "15 seconds", limits: Limits = DEFAULT_LIMITS,
                   gauges: Sequence[str] = GAUGES) -> DataFrame:
    """Per service and tumbling event-time window: requests, breaches and last-value gauges.

    The gauges come from the window's event with the latest ``event_time``,
    ties to the largest ``event_id``.
    """
    last = F.max_by(F.struct(*[F.col(g) for g in gauges]), F.struct("event_time", "event_id"))
    d = events.groupBy("service_id", F.window("event_time", every).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        Q.count_if(F.col("latency_ms") > F.lit(limits.sla_ms)).alias("breaches"),
        last.alias("_last"))
    return d.select("service_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "requests", "breaches", *[F.col(f"_last.{g}").alias(g) for g in gauges])


def latency_histogram(events: DataFrame, bounds: Sequence[float] = HISTOGRAM_BOUNDS_MS, every: str = "1 hour"
                      ) -> DataFrame:
    """Per service and event-time window: one cumulative count per bound, the latency sum and the count."""
    aggs = [Q.count_if(F.col("latency_ms") <= F.lit(b)).alias(f"le_{i}") for i, b in enumerate(bounds)]
    return events.groupBy("service_id", F.window("event_time", every).alias("w")).agg(
        *aggs, F.sum("latency_ms").alias("sum_ms"), F.count(F.lit(1)).alias("count"))


def histogram_rows(wide: DataFrame, bounds: Sequence[float] = HISTOGRAM_BOUNDS_MS) -> DataFrame:
    """One row per bound (``le``) from the wide histogram."""
    rows = F.array(*[F.struct(F.lit(float(b)).alias("le"), F.col(f"le_{i}").alias("cumulative_count"))
                     for i, b in enumerate(bounds)])
    return wide.select("service_id", F.col("w.start").alias("hour"), "sum_ms", "count", F.inline(rows))
