"""Outlier runs and load-regime clusters over ``load_runs``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.functions import columns as C
from kneelab.operators import anomalies as A
from kneelab.plans import inputs
from kneelab.session import materialize

REGIME_NAMES = ("Safe", "Warning", "Danger")
# Clustering dimensions: latency first, so cluster numbers rise with mean latency.
REGIME_DIMS = ("avg_latency_ms", "throughput", "cpu_smooth")


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose mean latency is a z-score (|z| > 3) or IQR-fence (1.5 IQR) outlier within service and batch."""
    d = A.flag_outliers(inputs.runs(spark, data_dir), ["service_id", "batch_size"], "avg_latency_ms")
    return d.select("run_id", "service_id", "batch_size", "z", "z_outlier", "iqr_outlier", "anomaly")


def regime_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with their clustering dimensions and ``cluster``, one of three k-means load regimes of their service.

    The z-scored points are written once below the shared checkpoint folder,
    so each Lloyd iteration reads a plain table instead of recomputing the
    CPU smoothing.
    """
    runs = inputs.runs_smoothed(spark, data_dir).select("run_id", "service_id", *REGIME_DIMS).na.drop(subset=list(REGIME_DIMS))
    runs = materialize(spark, runs, "cluster_regimes")
    points = materialize(spark, A.zscore_by_group(runs, ["service_id"], REGIME_DIMS), "cluster_regimes")
    return A.kmeans_by_group(spark, points, ["service_id"], [f"z_{c}" for c in REGIME_DIMS], k=len(REGIME_NAMES))


def cluster_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means load regimes per service over z-scored latency, throughput and clean CPU."""
    names = F.element_at(F.array(*[F.lit(n) for n in REGIME_NAMES]), F.col("cluster") + 1)
    return regime_runs(spark, data_dir).select("run_id", "service_id", names.alias("regime"))


def regime_model(runs: DataFrame) -> DataFrame:
    """The regimes of each service as a small table: ``centres`` in the order of their names, and the ``scales`` of the dimensions."""
    scales = runs.groupBy("service_id").agg(F.array(*[F.stddev_pop(c) for c in REGIME_DIMS]).alias("scales"))
    centres = runs.groupBy("service_id", "cluster").agg(F.array(*[F.avg(c) for c in REGIME_DIMS]).alias("centre")).groupBy(
        "service_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("cluster", "centre"))), lambda x: x["centre"]).alias("centres"))
    return centres.join(scales, "service_id")


def nearest_regime(rows: DataFrame, model: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Add ``regime``, the number of the nearest centre after scaling; a tie goes to the safer one.

    ``dims`` are the columns of ``rows`` in the order of the model's
    dimensions. Rows of services without a model are left out. A dimension that was
    constant in the model's runs counts for nothing.
    """
    def distance(centre: Column) -> Column:
        steps = [C.div(F.col(c) - centre[i], F.col("scales")[i]) for i, c in enumerate(dims)]
        return sum((F.coalesce(x * x, F.lit(0.0)) for x in steps), F.lit(0.0))

    near = [F.struct(distance(F.col("centres")[i]).alias("d"), F.lit(i).alias("i")) for i in range(len(REGIME_NAMES))]
    return rows.join(model, "service_id").withColumn("regime", F.least(*near)["i"]).drop("centres", "scales")
