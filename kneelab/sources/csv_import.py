"""Headed CSV telemetry exports: read with a declared layout and map onto the run table.

Load-test tools often export runs as headed CSV in one of four layouts:

* ``runs``      one row per run with its repeat index;
* ``scenario``  and ``regime``: runs tagged with a pressure scenario or load
  regime in the third column, without a repeat index;
* ``early``     an early, thinner export with a bare timestamp and no run id;
* ``features``  breach-model feature rows with their label.

Each is read with its declared schema (no inference pass over the data),
NaN becomes NULL, and ``as_load_runs`` maps the run layouts onto the
``load_runs`` table so that every job can run on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kneelab.functions import series
from kneelab.sources.tables import LOAD_RUNS

_D = T.DoubleType()
_METRICS = [("avg_latency", _D), ("p95_latency", _D), ("p99_latency", _D), ("latency_std", _D), ("cv_latency", _D),
            ("throughput", _D), ("cpu_usage", _D), ("memory_usage", _D), ("sla_breach", T.IntegerType())]


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LAYOUTS: dict[str, T.StructType] = {
    "runs": _schema([("run_id", T.StringType()), ("wall_clock_time", T.TimestampType()),
                     ("batch_size", T.LongType()), ("repeat_index", T.IntegerType()), *_METRICS]),
    "scenario": _schema([("run_id", T.StringType()), ("wall_clock_time", T.TimestampType()),
                         ("scenario", T.StringType()), ("batch_size", T.LongType()), *_METRICS]),
    "regime": _schema([("run_id", T.StringType()), ("wall_clock_time", T.TimestampType()),
                       ("regime", T.StringType()), ("batch_size", T.LongType()), *_METRICS]),
    "early": _schema([("timestamp", T.TimestampType()), ("batch_size", T.LongType()), ("avg_latency", _D),
                      ("p95_latency", _D), ("p99_latency", _D), ("throughput", _D), ("cpu_usage", _D),
                      ("memory_usage", _D), ("sla_breach", T.IntegerType())]),
    "features": _schema([("batch_size", T.LongType()), ("cpu_usage_clean", _D), ("throughput", _D),
                         ("cv_latency", _D), ("rho", _D), ("AI", _D), ("sla_breach_new", T.IntegerType())]),
}


def read_telemetry_csv(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a headed CSV export in ``layout`` with its declared schema; NaN in a double becomes NULL."""
    schema = LAYOUTS[layout]
    d = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return d.select(*[F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
                      if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in schema.fields])


def as_load_runs(runs: DataFrame, layout: str, service_id: int, host: str = "unknown", build: str = "unknown"
                 ) -> DataFrame:
    """Map a run-layout export onto the ``load_runs`` columns; columns the layout lacks are NULL.

    The early layout has no run id: a run is named after its service, time
    and batch size. Without a repeat index, repeats are numbered 0, 1, ...
    in time order within each batch size (exact block-split positions).
    """
    if layout not in ("runs", "scenario", "regime", "early"):
        raise ValueError(f"not a run layout: {layout}")
    d = runs
    if layout == "early":
        d = d.withColumnRenamed("timestamp", "wall_clock_time").withColumn(
            "run_id", F.concat_ws("-", F.lit(str(service_id)), F.unix_micros("wall_clock_time").cast("string"),
                                  F.col("batch_size").cast("string")))
    if "repeat_index" not in d.columns:
        d = series.positions(d, ["batch_size"], [F.col("wall_clock_time"), F.col("run_id")],
                             series.time_block("wall_clock_time"), out="_pos")
        d = d.withColumn("repeat_index", (F.col("_pos") - F.lit(1)).cast("int")).drop("_pos")
    fixed: dict[str, Column] = {"service_id": F.lit(service_id).cast("long"), "host": F.lit(host),
                                "build": F.lit(build)}
    cols = []
    for f in LOAD_RUNS.fields:
        if f.name in fixed:
            cols.append(fixed[f.name].alias(f.name))
        elif f.name in d.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return d.select(*cols)


def import_runs(spark: SparkSession, path: str, layout: str, target: str, service_id: int, host: str = "unknown",
                build: str = "unknown") -> DataFrame:
    """Read a run-layout CSV export and write it as a ``load_runs`` Parquet table at ``target``."""
    as_load_runs(read_telemetry_csv(spark, path, layout), layout, service_id, host, build).write.mode(
        "overwrite").parquet(target)
    return spark.read.parquet(target)
