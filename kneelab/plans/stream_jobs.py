"""Streaming jobs over the live telemetry (``telemetry_stream``) and the run table.

Each job reads its table with ``readStream`` (all present files at once),
runs a checkpointed query to completion with ``availableNow`` and returns the
table the query landed. Restarting a job on the same checkpoint resumes
where it stopped: the file source replays an uncommitted micro-batch, and the
sinks either commit a batch atomically (file sink) or overwrite the batch's
own folder (changelog sinks), so no event is lost or counted twice.

Redelivered telemetry events are dropped by id, without a watermark. Late events (by event time)
are never dropped: the aggregates carry no event-time watermark by default,
and their state is keyed by window, so it grows with the covered time span,
not with the number of events. ``lateness`` bounds it for streams that run
indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kneelab.functions import columns as C
from kneelab.functions import series
from kneelab.operators import live as L
from kneelab.operators import monitoring as Q
from kneelab.operators import runs as R
from kneelab.plans import inputs
from kneelab.session import materialize, work_dir
from kneelab.sources.tables import read_table, stream_table
from kneelab.streaming import sinks

# Microsecond timestamps are written to JSON only with an explicit format; the default reader parses them, and faster.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

TELEMETRY_COLUMNS = ("event_id", "service_id", "host", "event_time", "arrival_time", "batch_size", "latency_ms",
                     "cpu_pct", "memory_pct", "throughput", "cv_latency")


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set B breach model of each service (fixed size: one row per service)."""
    return inputs.breach_models(spark, data_dir).where(F.col("feature_set") == "B")


def telemetry(spark: SparkSession, data_dir: str, lateness: str | None = None) -> DataFrame:
    """The telemetry stream without redelivered copies; ``lateness`` adds an event-time watermark."""
    d = sinks.dedup_by_id(stream_table(spark, data_dir, "telemetry_stream"), "event_id")
    return d.withWatermark("event_time", lateness) if lateness else d


# ---------------------------------------------------------------- exactly-once landing

def stream_dedup_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every distinct telemetry event once in a Parquet table, resumable from its checkpoint."""
    return land_events(spark, stream_table(spark, data_dir, "telemetry_stream"), work_dir(spark, "telemetry_table"))


def land_events(spark: SparkSession, raw_stream: DataFrame, root: str) -> DataFrame:
    """Append the distinct events of a raw telemetry stream to ``{root}/table`` exactly once."""
    events = sinks.dedup_by_id(raw_stream, "event_id")
    sinks.append_files(events, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table").select(*TELEMETRY_COLUMNS)


# ---------------------------------------------------------------- breach monitor

def _record_schema(spark: SparkSession, data_dir: str):
    """Schema of a landed log record, taken from the same plan over the batch table (nothing runs)."""
    batch = read_table(spark, data_dir, "telemetry_stream")
    return L.log_record(L.score_events(batch, _models(spark, data_dir))).schema


def land_scored_events(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Score the live stream and land one nested JSON line per event (with its session) exactly once."""
    scored = L.log_record(L.score_events(telemetry(spark, data_dir), _models(spark, data_dir)))
    sinks.append_files(scored, f"{root}/scored", f"{root}/checkpoint", fmt="json", options=JSON_OPTIONS)
    return spark.read.schema(_record_schema(spark, data_dir)).json(f"{root}/scored")


def write_session_log(spark: SparkSession, scored: DataFrame, root: str, block_rows: int = 1_000_000) -> DataFrame:
    """Write the monitor's session log: numbered events, and start and end markers in their own folder.

    A session is one service and UTC day. ``run_index`` numbers a session's
    events by event time, then event id; the numbering runs per time block
    and carries block offsets, so a busy session is not sorted in one task.
    Markers go outside the event folder, whose readers trust its own files.
    """
    events = scored.where(F.col("model_output.breach_probability").isNotNull())
    # one row per session and hour gives the block length, the block sizes and the markers
    hours = events.groupBy("session_id", "service_id", "day", series.time_block("logged_at").alias("hour")).agg(
        F.min("logged_at").alias("logged_at"), F.max("logged_at").alias("last_at"), F.count(F.lit(1)).alias("n"))
    hours = materialize(spark, hours, "session_hours")

    # blocks are whole hours, already counted, unless a session has an hour of more than block_rows events
    busy = (hours.agg(F.max("n")).first()[0] or 0) > block_rows
    block = (series.sized_block(hours, ["session_id"], "logged_at", block_rows, weight="n") if busy
             else series.time_block("logged_at"))
    numbered = series.positions(events, ["session_id"], [F.col("logged_at"), F.col("event_id")], block, out="_pos",
                                counted=None if busy else hours)
    numbered = numbered.withColumns({"log_type": F.lit("INFERENCE_EVENT"), "run_index": F.col("_pos") - F.lit(1)})
    numbered.drop("_pos").write.mode("overwrite").options(**JSON_OPTIONS).json(f"{root}/log/events")

    sessions = hours.groupBy("session_id", "service_id", "day").agg(
        F.min("logged_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n"))
    start = F.struct(F.lit("SESSION_START").alias("log_type"), F.col("first_at").alias("logged_at"),
                     F.lit(None).cast("long").alias("total_events"))
    end = F.struct(F.lit("SESSION_END").alias("log_type"), F.col("last_at").alias("logged_at"),
                   F.col("n").alias("total_events"))
    markers = sessions.select("session_id", "service_id", "day", F.inline(F.array(start, end)))
    markers.write.mode("overwrite").options(**JSON_OPTIONS).json(f"{root}/log/markers")

    ev = spark.read.schema(numbered.drop("_pos").schema).json(f"{root}/log/events")
    mk = spark.read.schema(markers.schema).json(f"{root}/log/markers")
    return ev.unionByName(mk, allowMissingColumns=True)


def stream_breach_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct live event scored with its service's model and labelled against the real latency.

    The stream lands nested JSON lines with their session; the session log
    then numbers each session's events and adds start and end markers.
    """
    root = work_dir(spark, "breach_monitor")
    scored = land_scored_events(spark, data_dir, root)
    write_session_log(spark, scored, root)
    return scored.select("event_id", "service_id", F.col("logged_at").alias("event_time"),
                         F.col("model_output.breach_probability").alias("breach_probability"), "alert", "actual",
                         "outcome", "level")


def monitor_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's session log read back: markers and numbered events per service and day."""
    root = work_dir(spark, "monitor_log")
    log = write_session_log(spark, land_scored_events(spark, data_dir, root), root)
    return log.select("service_id", "day", "log_type", "run_index", "event_id", "level", "total_events")


def monitor_log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's written session log read back: one flat row per logged event with its outcome.

    Reads the nested JSON event lines with a declared schema, keeps the
    inference events and derives alert, actual and outcome from the nested
    model output and ground truth, as a reader of the log would.
    """
    root = work_dir(spark, "monitor_log_outcomes")
    write_session_log(spark, land_scored_events(spark, data_dir, root), root)
    schema = _record_schema(spark, data_dir).add("log_type", "string").add("run_index", "long")
    log = spark.read.schema(schema).json(f"{root}/log/events")
    ev = log.where(F.col("log_type") == "INFERENCE_EVENT").select(
        "event_id", "service_id", "session_id", "run_index", "logged_at",
        F.col("model_output.breach_probability").alias("breach_probability"),
        F.col("model_output.threshold_used").alias("threshold_used"),
        F.col("ground_truth.latency_ms").alias("latency_ms"),
        F.col("ground_truth.sla_threshold_ms").alias("sla_threshold_ms"))
    ev = ev.withColumns({"alert": F.col("breach_probability") >= F.col("threshold_used"),
                         "actual": F.col("latency_ms") > F.col("sla_threshold_ms")})
    return ev.withColumn("outcome", Q.outcome(F.col("alert"), F.col("actual")))


def service_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alert quality of the monitor per service: confusion counts, precision, recall, fpr, health."""
    events = read_table(spark, data_dir, "telemetry_stream").dropDuplicates(["event_id"])
    scored = L.score_events(events, _models(spark, data_dir)).where(F.col("outcome").isNotNull())
    counts = scored.groupBy("service_id", C.utc_day("event_time").alias("day")).agg(*Q.outcome_counts())
    return Q.quality(counts).select("service_id", "day", "tp", "fp", "fn", "tn", "precision", "recall", "fpr",
                                    "health")


# ---------------------------------------------------------------- live aggregates

def live_metrics_windows(spark: SparkSession, data_dir: str, lateness: str | None = None) -> DataFrame:
    """Per service and 15-second window: request and breach counts, last-value gauges and running totals."""
    return live_metrics(spark, telemetry(spark, data_dir, lateness), work_dir(spark, "live_metrics"))


def live_metrics(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Run the windowed live metrics over a deduplicated event stream, checkpointed below ``root``."""
    windows = L.metric_windows(events)
    sinks.upsert_changelog(windows, f"{root}/changes", f"{root}/checkpoint")
    d = sinks.latest(spark, f"{root}/changes", ["service_id", "window_start"], schema_like=windows)
    # one row per window: the running totals sort windows, never events
    w = Window.partitionBy("service_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({"total_requests": F.sum("requests").over(w), "total_breaches": F.sum("breaches").over(w)})
    return d.select("service_id", "window_start", "window_end", "requests", "breaches", *L.GAUGES,
                    "total_requests", "total_breaches")


def latency_histogram_stream(spark: SparkSession, data_dir: str, lateness: str | None = None) -> DataFrame:
    """Per service and hour: cumulative latency counts at fixed bounds, with the sum and count."""
    return latency_histograms(spark, telemetry(spark, data_dir, lateness), work_dir(spark, "latency_histogram"))


def latency_histograms(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Run the hourly cumulative histogram over a deduplicated event stream, checkpointed below ``root``."""
    flat = L.latency_histogram(events).withColumn("hour", F.col("w.start")).drop("w")
    sinks.upsert_changelog(flat, f"{root}/changes", f"{root}/checkpoint")
    d = sinks.latest(spark, f"{root}/changes", ["service_id", "hour"], schema_like=flat)
    return L.histogram_rows(d.withColumn("w", F.struct(F.col("hour").alias("start"))).drop("hour")).select(
        "service_id", "hour", "le", "cumulative_count", "sum_ms", "count")


# ---------------------------------------------------------------- curve maintenance

CURVE_SUMS = ("avg_latency_ms", "p95_latency_ms", "p99_latency_ms", "throughput")


def curve_sums(runs: DataFrame, sla_ms: float = 20.0) -> DataFrame:
    """Mergeable form of the operating curve: run count, per-metric sums and counts, breach count."""
    aggs = [F.count(F.lit(1)).alias("runs"),
            Q.count_if(F.col("p95_latency_ms") > F.lit(sla_ms)).alias("breaches")]
    for c in CURVE_SUMS:
        aggs += [F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"n_{c}")]
    return runs.groupBy("service_id", "batch_size").agg(*aggs)


def merge_curve_sums(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` into ``current`` by service and batch size: touched points add up, others stay."""
    if current is None:
        return delta
    keys = ["service_id", "batch_size"]
    values = [c for c in delta.columns if c not in keys]
    d = current.alias("o").join(delta.alias("n"), keys, "full")
    merged = []
    for c in values:
        # sums stay NULL while no run of the point had a value
        both = F.col(f"o.{c}") + F.col(f"n.{c}")
        merged.append(F.coalesce(both, F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c))
    return d.select(*keys, *merged)


def curve_from_sums(sums: DataFrame) -> DataFrame:
    means = [(F.col(f"s_{c}") / F.when(F.col(f"n_{c}") > 0, F.col(f"n_{c}"))).alias(c) for c in CURVE_SUMS]
    return sums.select("service_id", "batch_size", "runs", *means,
                       (F.lit(100.0) * F.col("breaches") / F.col("runs")).alias("breach_pct"))


def upsert_curve_stream(spark: SparkSession, runs_stream: DataFrame, root: str) -> DataFrame:
    """Maintain the curve table ``{root}/curve`` from a stream of raw run rows.

    Each micro-batch writes a complete new version of the (small) curve
    table, ``version=N``, from version N-1 and the batch's touched points.
    A replayed batch rewrites its own version from the same inputs, so a
    restart neither loses nor double counts runs. Repeated run ids are
    dropped by the stream's dedup state before they reach the merge.
    """
    table = f"{root}/curve"

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = curve_sums(R.prepare_runs(batch))
        current = spark.read.parquet(f"{table}/version={batch_id - 1}") if batch_id > 0 else None
        merge_curve_sums(current, delta).write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    (runs_stream.dropDuplicates(["run_id"]).writeStream.foreachBatch(merge)
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return latest_curve(spark, table)


def latest_curve(spark: SparkSession, table: str) -> DataFrame:
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max("version")).first()[0]
    return curve_from_sums(versions.where(F.col("version") == F.lit(newest)).drop("version"))


def curve_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operating-curve table kept current from the run stream by merging touched points."""
    root = work_dir(spark, "curve_upsert")
    return upsert_curve_stream(spark, stream_table(spark, data_dir, "load_runs"), root)
