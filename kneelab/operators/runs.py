"""Run preparation: unit conversion, breach labels, CPU repair and run-level columns.

One row is one load-test run (a repeat at one batch size). CPU repair needs
the runs of a service in time order; those steps use the block-split helpers
of ``kneelab.functions.series`` so that a hot service is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kneelab.functions import columns as C
from kneelab.functions import series
from kneelab.params import DEFAULT_LIMITS, DEFAULT_ORDER, Limits, SeriesOrder

RUN_METRICS_MS = {
    "avg_latency": "avg_latency_ms",
    "p95_latency": "p95_latency_ms",
    "p99_latency": "p99_latency_ms",
    "latency_std": "std_latency_ms",
}


def normalise_tag(c: str) -> Column:
    """Trim surrounding white space and lower-case a tag; NULL stays NULL."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def prepare_runs(raw: DataFrame) -> DataFrame:
    """Canonical run table: latencies in ms, NaN as NULL, tags normalised.

    ``cpu_raw`` keeps zero readings (for means that average them in);
    ``cpu_usage`` turns the 0.0 "not read" sentinel into NULL.
    """
    cols = [F.col(c) for c in ("run_id", "service_id", "host", "build", "wall_clock_time", "batch_size",
                               "repeat_index")]
    cols += [(C.nan_to_null(src) * F.lit(1000.0)).alias(dst) for src, dst in RUN_METRICS_MS.items()]
    cols += [
        C.nan_to_null("cv_latency").alias("cv_latency"),
        C.nan_to_null("throughput").alias("throughput"),
        C.nan_to_null("cpu_usage").alias("cpu_raw"),
        C.reading("cpu_usage").alias("cpu_usage"),
        C.nan_to_null("memory_usage").alias("memory_usage"),
        normalise_tag("scenario").alias("scenario"),
        normalise_tag("regime").alias("regime"),
        F.col("sla_breach"),
    ]
    return raw.select(*cols)


def label_breach(runs: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Breach flags: p95 over the limit (``breach``) and mean over the limit (``mean_breach``)."""
    lim = F.lit(limits.sla_ms)
    return runs.withColumns({
        "breach": C.flag(F.col("p95_latency_ms") > lim),
        "mean_breach": C.flag(F.col("avg_latency_ms") > lim),
    }).withColumn("label", F.when(F.col("breach"), "BREACH").otherwise("OK"))


def _order(order: SeriesOrder) -> list[Column]:
    return [F.col(order.time), F.col(order.tiebreak)]


def _block(runs: DataFrame, keys: list[str], order: SeriesOrder) -> Column:
    return series.sized_block(runs, keys, order.time, order.block_rows, order.block_seconds)


def fill_gaps(runs: DataFrame, value: str = "cpu_usage", out: str = "cpu_filled",
              order: SeriesOrder = DEFAULT_ORDER) -> DataFrame:
    """Missing readings (NULL; prepare zeros and NaN as NULL first) take the previous present one."""
    keys = list(order.keys)
    return series.fill_forward(runs, keys, _order(order), _block(runs, keys, order), value, out)


def smooth_median(runs: DataFrame, value: str = "cpu_usage", out: str = "cpu_smooth",
                  width: int = 5, order: SeriesOrder = DEFAULT_ORDER) -> DataFrame:
    """Centred rolling median of present readings, then forward, then backward fill.

    The frame is ``width`` runs in series order and crosses batch sizes. A
    frame with one present reading is enough; an even count averages the two
    middle values (``percentile`` 0.5 interpolates linearly). Each series is
    worked on in time blocks; the two rows on either side of a block are
    copied into it, so the frame is exact at block edges.
    """
    half = width // 2
    keys = list(order.keys)
    cols = _order(order)
    d = series.halo_frame(runs, keys, cols, _block(runs, keys, order), before=half, after=half)
    w = Window.partitionBy(*keys, series.BLOCK).orderBy(*cols).rowsBetween(-half, half)
    d = (d.withColumn("_median", F.percentile(F.col(value), 0.5).over(w))
         .filter(F.col("_home")).drop("_home"))
    d = series.fill_both(d, keys, cols, series.BLOCK, "_median", "_fwd", "_bwd")
    return (d.withColumn(out, F.coalesce("_median", "_fwd", "_bwd"))
            .drop("_median", "_fwd", "_bwd", series.BLOCK))


def patch_median(runs: DataFrame, value: str = "cpu_usage", smooth: str = "cpu_smooth",
                 out: str = "cpu_patched") -> DataFrame:
    """Keep present readings; only missing ones take the rolling median."""
    return runs.withColumn(out, F.coalesce(F.col(value), F.col(smooth)))


def service_peak(runs: DataFrame, keys: tuple[str, ...] = ("service_id",), x: str = "batch_size",
                 metric: str = "throughput") -> DataFrame:
    """Largest per-batch mean of ``metric`` per series: one small row per series."""
    per_point = runs.groupBy(*keys, x).agg(F.avg(metric).alias("_m"))
    return per_point.groupBy(*keys).agg(F.max("_m").alias("peak"))


def add_utilization(runs: DataFrame, keys: tuple[str, ...] = ("service_id",), cap: float = 0.97) -> DataFrame:
    """rho = max(0, 1 - throughput / peak), and rho clipped to [0, cap].

    The peak is the largest per-batch mean throughput of the series; it is a
    one-row-per-series aggregate joined back on the series keys.
    """
    peak = service_peak(runs, keys)
    rho = C.clip(F.lit(1.0) - C.div("throughput", "peak"), 0.0, None)
    return (runs.join(peak, list(keys), "left")
            .withColumn("rho", rho)
            .withColumn("rho_capped", C.clip("rho", 0.0, cap)))


def add_intensity(df: DataFrame, x: str = "batch_size", limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Work, traffic and arithmetic intensity of the (b x d)(d x d) product at each batch size."""
    d, width = limits.matrix_dim, limits.value_bytes
    return df.withColumns({
        "flops": C.intensity_flops(x, d),
        "bytes": C.intensity_bytes(x, d, width),
    }).withColumns({
        "ai": C.div("flops", "bytes"),
        "working_set_mib": F.col("bytes").cast("double") / F.lit(float(2 ** 20)),
    })


def assign_band(df: DataFrame, x: str = "batch_size") -> DataFrame:
    """Dashboard band (Safe up to 96, Warning up to 128, else Danger) and size group."""
    b = F.col(x)
    return df.withColumns({
        "band": F.when(b <= 96, "Safe").when(b <= 128, "Warning").otherwise("Danger"),
        "size_group": F.when(b <= 64, "Small").when(b <= 192, "Medium").otherwise("Large"),
    })


def number_runs(runs: DataFrame, x: str = "batch_size", order: SeriesOrder = DEFAULT_ORDER,
                out: str = "run_number") -> DataFrame:
    """1-based position of each run among runs of the same series and batch size, in time order."""
    keys = [*order.keys, x]
    d = series.positions(runs, keys, _order(order), _block(runs, keys, order), out=out)
    return d.withColumn(out, F.col(out).cast("int"))


def item_cost(runs: DataFrame, rate: float = 1e-6, penalty: float = 0.05, x: str = "batch_size",
              breach: str = "breach") -> DataFrame:
    """Per-run cost: batch size x rate plus a penalty for a breaching run."""
    b = C.as_int(F.col(breach))
    return runs.withColumn("cost_usd", F.col(x).cast("double") * F.lit(rate) + b.cast("double") * F.lit(penalty))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Name every violated field of a scoring request; ``accepted`` when there is none.

    Rules: batch size present and within 1..1024; CPU present, a number, 0..100;
    throughput and cv present, numbers, not negative.
    """
    b, cpu, tp, cv = (F.col(c) for c in ("batch_size", "cpu_usage", "throughput", "cv_latency"))

    def bad(name: str, ok: Column) -> Column:
        return F.when(~C.flag(ok), F.lit(name))

    checks = [
        bad("batch_size", b.isNotNull() & (b >= 1) & (b <= 1024)),
        bad("cpu_usage", C.present(cpu) & (cpu >= 0) & (cpu <= 100)),
        bad("throughput", C.present(tp) & (tp >= 0)),
        bad("cv_latency", C.present(cv) & (cv >= 0)),
    ]
    violations = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return requests.withColumn("violations", violations).withColumn("accepted", F.size("violations") == 0)
