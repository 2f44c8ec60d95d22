"""Jobs over the monitoring event log (``inference_log``): outcomes, session
summaries, robustness across sessions, score histograms and threshold sweeps.

Session markers and scored events share one nested table. Copies of a record
are identical rows, so a record is kept once by ``record_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.functions import columns as C
from kneelab.operators import monitoring as Q
from kneelab.plans import inputs
from kneelab.session import work_dir
from kneelab.sources.tables import read_table, stream_table
from kneelab.streaming import sinks

THRESHOLDS = (0.3, 0.5, 0.7)
# Bins of the score histogram per true class.
NEGATIVE_BINS, POSITIVE_BINS = 20, 10


def flat_events(log: DataFrame) -> DataFrame:
    """Scored events only, nested fields pulled up, with alert, actual, outcome and level."""
    d = log.where(F.col("log_type") == "INFERENCE_EVENT").select(
        "record_id", "session_id", "run_index", "logged_at", "batch_size",
        F.col("features.cpu").alias("cpu"), F.col("features.throughput").alias("throughput"),
        F.col("features.cv_latency").alias("cv_latency"), F.col("features.rho").alias("rho"),
        F.col("features.AI").alias("ai"),
        F.col("model_output.breach_probability").alias("breach_probability"),
        F.col("model_output.threshold_used").alias("threshold_used"),
        F.col("ground_truth.latency_ms").alias("latency_ms"),
        F.col("ground_truth.sla_threshold_ms").alias("sla_threshold_ms"))
    alert = F.col("breach_probability") >= F.col("threshold_used")
    actual = F.col("latency_ms") > F.col("sla_threshold_ms")
    d = d.withColumns({"alert": alert, "actual": actual})
    return d.withColumns({
        "outcome": Q.outcome(F.col("alert"), F.col("actual")),
        "level": Q.level(F.col("breach_probability"), F.col("alert"), F.col("actual")),
    })


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inference_log").dropDuplicates(["record_id"])


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_events(_records(spark, data_dir)).where(F.col("breach_probability").isNotNull())


def event_log_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested log read back as one flat row per distinct scored event with its outcome."""
    return flat_events(_records(spark, data_dir)).select(
        "record_id", "session_id", "run_index", "logged_at", "batch_size", "cpu", "throughput", "cv_latency",
        "rho", "ai", "breach_probability", "threshold_used", "latency_ms", "sla_threshold_ms", "alert", "actual",
        "outcome")


def _session_counts(events: DataFrame) -> list:
    lv = F.col("level")
    return [
        F.count(F.lit(1)).alias("n_events"),
        *[Q.count_if(lv == k).alias(f"n_{k.lower()}") for k in ("CRITICAL", "ALERT", "WARNING", "INFO")],
        *Q.outcome_counts(),
        F.max(F.when(lv == "CRITICAL", F.col("logged_at"))).alias("last_critical_at"),
    ]


SESSION_COLUMNS = ("session_id", "n_events", "n_critical", "n_alert", "n_warning", "n_info", "tp", "fp", "fn", "tn",
                   "precision", "recall", "fpr", "f1", "health", "last_critical_at")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: level and outcome counts, rates and health, kept current by a checkpointed stream."""
    return summarise_sessions(spark, stream_table(spark, data_dir, "inference_log"), work_dir(spark, "session_summary"))


def summarise_sessions(spark: SparkSession, log_stream: DataFrame, root: str) -> DataFrame:
    """Run the session summary over an event-log stream with its checkpoint below ``root``.

    The stream drops redelivered records, labels events and updates one
    aggregate row per session; a restart on the same ``root`` resumes from
    the checkpoint, so no record is counted twice.
    """
    log = sinks.dedup_by_id(log_stream, "record_id")
    events = flat_events(log).where(F.col("breach_probability").isNotNull())
    counts = events.groupBy("session_id").agg(*_session_counts(events))
    sinks.upsert_changelog(counts, f"{root}/changes", f"{root}/checkpoint")
    return Q.quality(sinks.latest(spark, f"{root}/changes", ["session_id"], schema_like=counts)).select(
        *SESSION_COLUMNS)


def session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the per-session summary over the whole log."""
    events = _scored(spark, data_dir)
    return Q.quality(events.groupBy("session_id").agg(*_session_counts(events))).select(*SESSION_COLUMNS)


def session_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """service_id and noise level of each session from its start marker's JSON metadata."""
    starts = _records(spark, data_dir).where(F.col("log_type") == "SESSION_START")
    meta = F.from_json(F.col("metadata"), Q.SESSION_META)
    d = starts.select("session_id", meta.alias("m")).select("session_id", "m.service_id", "m.noise_level")
    return (d.where(F.col("service_id").isNotNull() & F.col("noise_level").isNotNull())
            .groupBy("session_id").agg(F.min_by(F.struct("service_id", "noise_level"), "service_id").alias("s"))
            .select("session_id", "s.service_id", "s.noise_level"))


def degradation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: the first sessions (by noise level) with false alarms and misses, extremes, trend, verdict."""
    s = session_quality(spark, data_dir).join(session_meta(spark, data_dir), "session_id", "inner")
    order = F.struct("noise_level", "session_id")
    var = F.var_pop("noise_level")
    slope = F.when(var > 0, F.covar_pop("fpr", "noise_level") / var)
    d = s.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.min(F.when(F.col("fp") > 0, order)).alias("_first_fp"),
        F.min(F.when(F.col("fn") > 0, order)).alias("_first_fn"),
        F.max("fpr").alias("max_fpr"), F.min("recall").alias("min_recall"), slope.alias("fpr_trend"),
        F.sum(F.col("fp") + F.col("fn")).alias("_errors"))
    verdict = (F.when(F.col("_errors") == 0, "HIGHLY ROBUST").when(F.col("max_fpr") < 0.05, "ROBUST")
               .otherwise("FRAGILE"))
    return d.select("service_id", "n_sessions", F.col("_first_fp.session_id").alias("first_fp_session"),
                    F.col("_first_fn.session_id").alias("first_fn_session"), "max_fpr", "min_recall", "fpr_trend",
                    verdict.alias("verdict"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of breach probability per session and true class over the class's own range; without ground truth there was no breach."""
    events = _scored(spark, data_dir).withColumn("actual", C.flag(F.col("actual")))
    bins = F.when(F.col("actual"), F.lit(POSITIVE_BINS)).otherwise(F.lit(NEGATIVE_BINS))
    d = Q.equal_bin_histogram(events, ["session_id", "actual"], "breach_probability", bins)
    return d.select("session_id", "actual", F.col("bin").cast("int").alias("bin"), "bin_low", "bin_high", "count",
                    "density")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert quality of logged scores at thresholds 0.3, 0.5, 0.7; best = first threshold with top recall."""
    events = _scored(spark, data_dir).withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in THRESHOLDS])))
    alert = F.col("breach_probability") >= F.col("threshold")
    events = events.withColumn("outcome", Q.outcome(alert, C.flag(F.col("actual"))))
    d = Q.quality(events.groupBy("session_id", "threshold").agg(*Q.outcome_counts()))
    top = F.min_by(F.col("threshold"), F.struct(-F.col("recall"), F.col("threshold")))
    best = d.groupBy("session_id").agg(top.alias("_best"))
    d = d.join(best, "session_id", "inner").withColumn("best", F.col("threshold") == F.col("_best"))
    return d.select("session_id", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "fpr", "fatigue",
                    "best")


def alert_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best alert threshold of each breach model over all its logged outcomes, beside the one in use.

    An event belongs to the model named by its session's earliest readable
    start marker. The best threshold has the highest recall, then precision.
    """
    log = _records(spark, data_dir)
    model = F.from_json("metadata", Q.SESSION_META)["model_id"]
    starts = log.where("log_type = 'SESSION_START'").select("session_id", "logged_at", "record_id", model.alias("model_id")).where(
        "model_id is not null").groupBy("session_id").agg(F.min_by("model_id", F.struct("logged_at", "record_id")).alias("model_id"))
    stored = inputs.breach_models(spark, data_dir).select("model_id", C.nan_to_null("threshold").alias("current"))
    truth = C.nan_to_null("ground_truth.latency_ms") > C.nan_to_null("ground_truth.sla_threshold_ms")
    events = log.where("log_type = 'INFERENCE_EVENT'").select(
        "session_id", C.nan_to_null("model_output.breach_probability").alias("p"), C.flag(truth).alias("actual")).where("p is not null")
    events = events.join(starts, "session_id").join(stored, "model_id", "left")

    def measured(t: Column) -> Column:
        """Aggregate: recall, precision (0 on a zero divisor) and minus the threshold, which orders the best one last."""
        caught = F.count_if(F.col("actual") & (F.col("p") >= t))
        recall, precision = C.div(caught, F.count_if("actual")), C.div(caught, F.count_if(F.col("p") >= t))
        return F.struct(F.coalesce(recall, F.lit(0.0)).alias("recall"), F.coalesce(precision, F.lit(0.0)).alias("precision"),
                        (-F.max(t)).alias("minus"))

    d = events.groupBy("model_id").agg(
        F.count("*").alias("events"), F.count_if("actual").alias("breaches"), F.max("current").alias("current_threshold"),
        measured(F.col("current")).alias("now"), F.greatest(*[measured(F.lit(t)) for t in THRESHOLDS]).alias("best"))
    known = F.col("current_threshold").isNotNull()
    return d.select("model_id", "events", "breaches", "current_threshold", F.when(known, F.col("now.recall")).alias("current_recall"),
                    F.when(known, F.col("now.precision")).alias("current_precision"), (-F.col("best.minus")).alias("chosen_threshold"),
                    F.col("best.recall").alias("chosen_recall"), F.col("best.precision").alias("chosen_precision"))
