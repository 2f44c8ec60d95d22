"""Declared schemas of the telemetry tables and a reader for them.

Reading with a declared schema (instead of inferring one) keeps types stable
across files and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LONG, INT, DOUBLE, STRING, TS, BOOL = (T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(),
                                        T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SERVICES = _schema(
    ("service_id", LONG), ("service_name", STRING), ("owner_team", STRING), ("sla_limit_ms", DOUBLE),
    ("error_budget", DOUBLE), ("cpu_cost_per_hour", DOUBLE), ("breach_penalty_usd", DOUBLE),
    ("daily_requests", LONG), ("created_at", TS))

BREACH_MODELS = _schema(
    ("model_id", LONG), ("service_id", LONG), ("feature_set", STRING),
    ("feature_names", T.ArrayType(STRING)), ("coefficients", T.ArrayType(DOUBLE)), ("intercept", DOUBLE),
    ("scaler_mean", T.ArrayType(DOUBLE)), ("scaler_sd", T.ArrayType(DOUBLE)), ("peak_throughput", DOUBLE),
    ("threshold", DOUBLE), ("trained_at", TS))

CALL_SAMPLES = _schema(
    ("sample_id", LONG), ("run_key", LONG), ("service_id", LONG), ("host", STRING), ("batch_size", LONG),
    ("started_at", TS), ("latency_s", DOUBLE))

LOAD_RUNS = _schema(
    ("run_id", STRING), ("service_id", LONG), ("host", STRING), ("build", STRING), ("wall_clock_time", TS),
    ("batch_size", LONG), ("repeat_index", INT), ("avg_latency", DOUBLE), ("p95_latency", DOUBLE),
    ("p99_latency", DOUBLE), ("latency_std", DOUBLE), ("cv_latency", DOUBLE), ("throughput", DOUBLE),
    ("cpu_usage", DOUBLE), ("memory_usage", DOUBLE), ("sla_breach", INT), ("scenario", STRING),
    ("regime", STRING), ("note", STRING))

SCORE_REQUESTS = _schema(
    ("request_id", LONG), ("service_id", LONG), ("received_at", TS), ("batch_size", LONG),
    ("cpu_usage", DOUBLE), ("throughput", DOUBLE), ("cv_latency", DOUBLE), ("client_tag", STRING))

INFERENCE_LOG = _schema(
    ("record_id", LONG), ("session_id", STRING), ("log_type", STRING), ("logged_at", TS),
    ("run_index", LONG), ("batch_size", LONG),
    ("features", _schema(("cpu", DOUBLE), ("throughput", DOUBLE), ("cv_latency", DOUBLE), ("rho", DOUBLE),
                         ("AI", DOUBLE))),
    ("model_output", _schema(("breach_probability", DOUBLE), ("threshold_used", DOUBLE))),
    ("ground_truth", _schema(("latency_ms", DOUBLE), ("sla_threshold_ms", DOUBLE))),
    ("metadata", STRING), ("total_events", LONG))

TELEMETRY_STREAM = _schema(
    ("event_id", LONG), ("service_id", LONG), ("host", STRING), ("event_time", TS), ("arrival_time", TS),
    ("batch_size", LONG), ("latency_ms", DOUBLE), ("cpu_pct", DOUBLE), ("memory_pct", DOUBLE),
    ("throughput", DOUBLE), ("cv_latency", DOUBLE))

SCHEMAS: dict[str, T.StructType] = {
    "services": SERVICES,
    "breach_models": BREACH_MODELS,
    "call_samples": CALL_SAMPLES,
    "load_runs": LOAD_RUNS,
    "score_requests": SCORE_REQUESTS,
    "inference_log": INFERENCE_LOG,
    "telemetry_stream": TELEMETRY_STREAM,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one telemetry table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files (new files become new micro-batches).

    A table is normally a folder of files. A table stored as one file is
    streamed from its folder with a file-name filter, since the file stream
    source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/")):
        parent, _, leaf = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", leaf).parquet(parent or ".")
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one telemetry table as a stream of its files, with its declared schema."""
    return stream_path(spark, table_path(data_dir, name), SCHEMAS[name], max_files)
