"""Aggregations and comparisons over runs and curves: breach profiles, budgets,
tails, scenarios, regimes, CPU spikes, box plots and headline figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kneelab.functions import columns as C
from kneelab.functions.quantiles import exact_quantiles
from kneelab.operators.curve import KEYS, X, operating_curve, w_series
from kneelab.params import DEFAULT_LIMITS, Limits


def breach_profile(runs: DataFrame, limits: Limits = DEFAULT_LIMITS, keys: Sequence[str] = KEYS,
                   x: str = X) -> DataFrame:
    """Runs, p95 breaches, rate, mean and max p95 and a risk level per point."""
    lim = limits.sla_ms
    d = runs.groupBy(*keys, x).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(C.as_int(F.col("p95_latency_ms") > lim)).cast("long").alias("breaches"),
        F.avg("p95_latency_ms").alias("mean_p95_ms"),
        F.max("p95_latency_ms").alias("max_p95_ms"),
    )
    d = d.withColumns({
        "breach_rate_pct": F.lit(100.0) * F.col("breaches") / F.col("runs"),
        "p95_excess_ms": F.col("mean_p95_ms") - F.lit(lim),
    })
    r = C.round_half_even("breach_rate_pct", 1)
    return d.withColumn("risk", F.when(r >= 50, "Critical").when(r >= 10, "Warning").otherwise("Safe"))


def error_budget(runs: DataFrame, allowed: DataFrame, limits: Limits = DEFAULT_LIMITS,
                 keys: Sequence[str] = KEYS, x: str = X) -> DataFrame:
    """Error-budget use per point and per series in one grouping-sets aggregate.

    ``allowed`` has the series keys and ``error_budget`` (allowed breach rate).
    """
    lim = limits.sla_ms
    d = (runs.groupingSets([[*keys, x], [*keys]], *keys, x)
         .agg(F.count(F.lit(1)).alias("runs"),
              F.sum(C.as_int(F.col("p95_latency_ms") > lim)).cast("long").alias("breaches"),
              F.grouping(x).alias("_g")))
    d = d.withColumn("scope", F.when(F.col("_g") == 1, "service").otherwise("batch")).drop("_g")
    d = d.join(allowed.select(*keys, "error_budget"), list(keys), "left")
    d = d.withColumn("rate", F.col("breaches") / F.col("runs"))
    used = C.clip(F.lit(100.0) * C.div("rate", "error_budget"), 0.0, 1000.0)
    d = d.withColumn("budget_used_pct", used)
    return d.withColumn("status", F.when(C.flag(C.round_half_even("budget_used_pct", 1) > 0.1), "EXCEEDED")
                        .otherwise("OK"))


def tail_profile(curve: DataFrame, keys: Sequence[str] = KEYS, x: str = X) -> DataFrame:
    """Proxy p50 / p90 from the mean, spread, consistency and tail-ratio bands."""
    wa = w_series(keys)
    d = curve.withColumns({
        "p50_ms": F.lit(0.85) * F.col("avg_latency_ms"),
        "p90_ms": F.lit(1.15) * F.col("avg_latency_ms"),
        "p99_ms": F.col("p99_latency_ms"),
    })
    d = d.withColumns({
        "spread_ms": F.col("p99_ms") - F.col("p50_ms"),
        "consistency": C.round_half_even(C.div("p50_ms", "p99_ms"), 3),
        "tail_ratio": C.div("p99_ms", "p50_ms"),
    })
    d = d.withColumns({
        "consistency_band": F.when(F.col("consistency") >= 0.7, "Good").when(F.col("consistency") >= 0.5,
                                                                              "Moderate").otherwise("Poor"),
        "tail_band": F.when(F.col("tail_ratio") > 3, "Severe").when(F.col("tail_ratio") > 2, "Elevated")
        .otherwise("Normal"),
        "_widest": C.argmax_first("spread_ms", x).over(wa),
        "_consistent": C.argmax_first("consistency", x).over(wa),
    })
    return (d.withColumn("widest", C.flag(F.col(x) == F.col("_widest")))
            .withColumn("most_consistent", C.flag(F.col(x) == F.col("_consistent")))
            .drop("_widest", "_consistent"))


def tagged_curve(runs: DataFrame, tag: str, keys: Sequence[str] = KEYS, x: str = X,
                 limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Operating curve per series and tag value (runs without the tag are left out)."""
    return operating_curve(runs.filter(F.col(tag).isNotNull()), keys=[*keys, tag], x=x, limits=limits)


def scenario_summary(runs: DataFrame, tag: str = "scenario", keys: Sequence[str] = KEYS, x: str = X,
                     limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Figures taken over each scenario's curve (means over points, not runs)."""
    curve = tagged_curve(runs, tag, keys, x, limits)
    return curve.groupBy(*keys, tag).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("avg_latency_ms").alias("mean_latency_ms"),
        F.avg("breach_pct").alias("mean_breach_pct"),
        F.max("p99_latency_ms").alias("max_p99_ms"),
        F.min("throughput").alias("min_throughput"),
    )


def scenario_delta(curve: DataFrame, base: str = "baseline", others: Sequence[str] = ("medium_pressure",
                                                                                       "high_pressure"),
                   tag: str = "scenario", keys: Sequence[str] = KEYS, x: str = X) -> DataFrame:
    """Latency change of each other scenario against the base at batch sizes both measured."""
    b = curve.filter(F.col(tag) == base).select(*keys, x, F.col("avg_latency_ms").alias("base_ms"))
    o = curve.filter(F.col(tag).isin(*others)).select(*keys, x, tag, F.col("avg_latency_ms").alias("other_ms"))
    d = o.join(b, [*keys, x], "inner")
    d = d.withColumn("delta_ms", F.col("other_ms") - F.col("base_ms"))
    d = d.withColumn("delta_pct", F.lit(100.0) * C.div("delta_ms", "base_ms"))
    return d.withColumn("verdict", F.when(C.flag(F.col("delta_ms") > 0), "worse").otherwise("better"))


def regime_summary(runs: DataFrame, tag: str = "regime", keys: Sequence[str] = KEYS, x: str = X,
                   limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Run-level means per regime (rounded) and the regime's curve (unrounded), in one aggregate."""
    lim = limits.sla_ms
    d = (runs.filter(F.col(tag).isNotNull())
         .groupingSets([[*keys, tag], [*keys, tag, x]], *keys, tag, x)
         .agg(F.count(F.lit(1)).alias("runs"),
              F.avg("avg_latency_ms").alias("mean_latency_ms"),
              F.avg("p99_latency_ms").alias("mean_p99_ms"),
              F.avg("throughput").alias("mean_throughput"),
              C.pct_true(F.col("p95_latency_ms") > lim).alias("breach_pct"),
              F.grouping(x).alias("_g")))
    is_regime = F.col("_g") == 1
    d = d.withColumn("scope", F.when(is_regime, "regime").otherwise("point"))
    for c in ("mean_latency_ms", "mean_p99_ms", "mean_throughput", "breach_pct"):
        d = d.withColumn(c, F.when(is_regime, C.round_half_up(c, 2)).otherwise(F.col(c)))
    return d.drop("_g")


REGIME_METRICS = {"latency": "mean_latency_ms", "p99": "mean_p99_ms", "throughput": "mean_throughput",
                  "breach_rate": "breach_pct"}


def regime_gap(summary: DataFrame, light: str = "light_load", heavy: str = "heavy_load",
               tag: str = "regime", keys: Sequence[str] = KEYS) -> DataFrame:
    """Gap of heavy against light load per metric; lower throughput is worse."""
    rows = summary.filter(F.col("scope") == "regime")
    aggs = []
    for m, c in REGIME_METRICS.items():
        aggs.append(F.max(F.when(F.col(tag) == light, F.col(c))).alias(f"{m}__light"))
        aggs.append(F.max(F.when(F.col(tag) == heavy, F.col(c))).alias(f"{m}__heavy"))
    aggs.append(F.max(F.when(F.col(tag) == light, 1)).alias("_has_light"))
    aggs.append(F.max(F.when(F.col(tag) == heavy, 1)).alias("_has_heavy"))
    wide = rows.groupBy(*keys).agg(*aggs).filter(F.col("_has_light").isNotNull() & F.col("_has_heavy").isNotNull())
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}__light").alias("light"),
                                 F.col(f"{m}__heavy").alias("heavy")) for m in REGIME_METRICS])
    d = wide.select(*keys, F.inline(entries))
    d = d.withColumn("gap", F.col("heavy") - F.col("light"))
    d = d.withColumn("gap_pct", F.lit(100.0) * C.div("gap", "light"))
    worse = F.when(F.col("metric") == "throughput", F.col("gap") < 0).otherwise(F.col("gap") > 0)
    return d.withColumn("worse", C.flag(worse))


def spike_flags(runs: DataFrame, cpu: str = "cpu_patched", limit: float = 75.0) -> DataFrame:
    return runs.withColumn("spike", C.flag(F.col(cpu) > limit))


def spike_attribution(runs: DataFrame, keys: Sequence[str] = KEYS, x: str = X) -> DataFrame:
    """Per point: share of CPU-spike runs, latency of each side, delta and severity.

    ``runs`` carries the boolean ``spike`` column (see ``spike_flags``).
    """
    s = F.col("spike")
    lat = F.col("avg_latency_ms")
    d = runs.groupBy(*keys, x).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(s.cast("int")).alias("_spikes"),
        F.avg(F.when(s, lat)).alias("spike_ms"),
        F.avg(F.when(~s, lat)).alias("clean_ms"),
    )
    d = d.withColumn("spike_share", F.col("_spikes") / F.col("runs")).drop("_spikes")
    d = d.withColumn("delta_ms", F.col("spike_ms") - F.col("clean_ms"))
    d = d.withColumn("severity", F.coalesce(F.col("spike_share") * F.greatest(F.col("delta_ms"), F.lit(0.0)),
                                            F.lit(0.0)))
    return d.withColumn("significant", C.flag(C.round_half_even("delta_ms", 2) > 2))


def spike_impact(runs: DataFrame, keys: Sequence[str] = KEYS, raw_cpu: str = "cpu_raw",
                 clean_cpu: str = "cpu_patched") -> DataFrame:
    """Per series: latency with and without spikes and CPU-latency r before and after cleaning."""
    s = F.col("spike")
    lat = F.col("avg_latency_ms")
    d = runs.groupBy(*keys).agg(
        F.avg(F.when(s, lat)).alias("spike_ms"),
        F.avg(F.when(~s, lat)).alias("clean_ms"),
        C.guarded_corr(raw_cpu, "avg_latency_ms").alias("r_raw"),
        C.guarded_corr(clean_cpu, "avg_latency_ms").alias("r_clean"),
    )
    d = d.withColumn("delta_ms", F.col("spike_ms") - F.col("clean_ms"))
    return d.withColumn("delta_pct", F.lit(100.0) * C.div("delta_ms", "clean_ms"))


def latency_box(runs: DataFrame, by: Sequence[str], value: str = "avg_latency_ms", fence: float = 1.5,
                approx: bool = False) -> DataFrame:
    """Quartiles, whiskers at the last values inside 1.5 IQR, and outlier counts per group.

    Exact quartiles by default (a sketch brackets them, then only the values
    inside the bracket are counted); ``approx=True`` returns the sketch's
    ``percentile_approx`` values directly.
    """
    v = F.col(value)
    if approx:
        qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        stats = (runs.filter(v.isNotNull()).groupBy(*by)
                 .agg(F.count(v).alias("n"), F.percentile_approx(v, qs, 10000).alias("_q"))
                 .select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3")))
    else:
        stats = exact_quantiles(runs, by, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    stats = stats.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(fence) * F.col("iqr")
    hi = F.col("q3") + F.lit(fence) * F.col("iqr")
    joined = runs.filter(v.isNotNull()).select(*by, value).join(stats, list(by), "inner")
    return joined.groupBy(*by, "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(v >= lo, v)).alias("low_whisker"),
        F.max(F.when(v <= hi, v)).alias("high_whisker"),
        F.count(F.when((v < lo) | (v > hi), 1)).alias("outliers"),
    )


def headline_summary(runs: DataFrame, curve: DataFrame, keys: Sequence[str] = KEYS, x: str = X) -> DataFrame:
    """Extremes of the curve with their batch sizes, growth and collapse factors, safe and critical lists.

    Beside them the correlations of throughput, CPU and batch size with latency and the overall breach share.
    """
    by_curve = curve.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.max("throughput").alias("peak_throughput"),
        C.argmax_first("throughput", x).alias("peak_batch"),
        F.min("avg_latency_ms").alias("min_latency_ms"),
        C.argmin_first("avg_latency_ms", x).alias("min_batch"),
        F.max("avg_latency_ms").alias("max_latency_ms"),
        C.argmax_first("avg_latency_ms", x).alias("max_batch"),
        F.max_by("throughput", x).alias("_tp_at_largest"),
        F.sort_array(F.collect_list(F.when(F.col("breach_pct") == 0, F.col(x)))).alias("safe_batches"),
        F.sort_array(F.collect_list(F.when(F.col("breach_pct") >= 50, F.col(x)))).alias("critical_batches"),
    )
    by_curve = by_curve.withColumns({
        "growth": C.div("max_latency_ms", "min_latency_ms"),
        "collapse": C.div("peak_throughput", "_tp_at_largest"),
    }).drop("_tp_at_largest")
    by_runs = runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        C.guarded_corr("throughput", "avg_latency_ms").alias("r_throughput"),
        C.guarded_corr("cpu_raw", "avg_latency_ms").alias("r_cpu"),
        C.guarded_corr(F.col(x).cast("double"), "avg_latency_ms").alias("r_batch"),
        C.pct_true(F.col("p95_latency_ms") > F.lit(DEFAULT_LIMITS.sla_ms)).alias("overall_breach_pct"),
    )
    return by_runs.join(by_curve, list(keys), "inner")


def dashboard_summary(runs: DataFrame, limits: Limits = DEFAULT_LIMITS, keys: Sequence[str] = KEYS,
                      x: str = X) -> DataFrame:
    """Per point: latency, throughput, raw CPU (zeros averaged in), p95 breach rate, item cost, band.

    ``runs`` carries ``cost_usd`` (see ``runs.item_cost``).
    """
    lim = limits.sla_ms
    d = runs.groupBy(*keys, x).agg(
        F.avg("avg_latency_ms").alias("avg_latency_ms"),
        F.avg("p95_latency_ms").alias("p95_latency_ms"),
        F.avg("p99_latency_ms").alias("p99_latency_ms"),
        F.avg("throughput").alias("avg_throughput"),
        F.avg("cpu_raw").alias("avg_cpu_pct"),
        C.pct_true(F.col("p95_latency_ms") > lim).alias("breach_rate_pct"),
        F.avg("cost_usd").alias("avg_cost_usd"),
    )
    b = F.col(x)
    return d.withColumn("regime", F.when(b <= 96, "Safe").when(b <= 128, "Warning").otherwise("Danger"))


def band_breaches(enriched_runs: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Breaching runs and all runs per dashboard band."""
    return enriched_runs.groupBy(*keys, "band").agg(
        F.count(F.lit(1)).alias("runs"), F.sum(C.as_int(F.col("breach"))).alias("breaches"))


def alert_conditions(summary: DataFrame, metric: str = "p95_latency_ms", caution_ms: float = 15.0) -> DataFrame:
    """CRITICAL at >= 50% breaches, WARNING at any breach, CAUTION above 15 ms; other points dropped."""
    r = F.col("breach_rate_pct")
    level = (F.when(r >= 50, "CRITICAL").when(r > 0, "WARNING")
             .when(F.col(metric) > caution_ms, "CAUTION"))
    return summary.withColumn("level", level).filter(F.col("level").isNotNull())


def text_digest(summary: DataFrame, keys: Sequence[str] = KEYS, x: str = X) -> DataFrame:
    """One formatted line per point in batch-size order, tagged safe or breaching."""
    breaching = C.flag(F.col("breach_rate_pct") > 0)
    line = F.format_string("batch %d: %.2f ms mean, %.1f%% breaching runs [%s]", F.col(x),
                           F.round("avg_latency_ms", 2), F.round("breach_rate_pct", 1),
                           F.when(breaching, "breaching").otherwise("safe"))
    d = summary.select(*keys, F.struct(F.col(x).alias("x"), line.alias("line"),
                                       breaching.cast("int").alias("b")).alias("_e"))
    d = d.groupBy(*keys).agg(F.sort_array(F.collect_list("_e")).alias("_es"))
    return d.select(*keys,
                    F.size("_es").alias("n_points"),
                    F.aggregate("_es", F.lit(0), lambda acc, e: acc + e["b"]).alias("n_breaching"),
                    F.transform("_es", lambda e: e["line"]).alias("lines"))


def class_members(classes: DataFrame, keys: Sequence[str] = KEYS, x: str = X) -> DataFrame:
    """Count and ascending list of batch sizes per series, kind and class."""
    return classes.groupBy(*keys, "kind", "class").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(x)).alias("batches"))
