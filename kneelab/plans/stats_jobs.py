"""Statistics jobs over runs: correlations, drivers, regressions and feature profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.operators import statistics as S
from kneelab.params import FEATURES_B
from kneelab.plans import inputs

# Run metrics of the correlation matrix, in their published names.
MATRIX_METRICS = ("batch_size", "avg_latency_ms", "p95_latency_ms", "p99_latency_ms", "latency_std_ms",
                  "cv_latency", "throughput", "cpu_usage", "memory_usage")

# Predictors of latency in the regression jobs, in their published names.
PREDICTORS = ("batch_size", "cpu_usage", "throughput", "memory_usage", "cv_latency")


def _metric_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with filled CPU under the published metric names."""
    d = inputs.runs_filled(spark, data_dir)
    return d.select("service_id", F.col("batch_size").cast("double").alias("batch_size"), "avg_latency_ms",
                    "p95_latency_ms", "p99_latency_ms", F.col("std_latency_ms").alias("latency_std_ms"),
                    "cv_latency", "throughput", F.col("cpu_filled").alias("cpu_usage"), "memory_usage")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r between every ordered pair of nine run metrics per service."""
    d = S.correlation_matrix(_metric_runs(spark, data_dir), MATRIX_METRICS)
    return d.select("service_id", "metric_a", "metric_b", "n", "r")


def rank_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run metrics ranked by the strength of their correlation with latency."""
    m = S.correlation_matrix(_metric_runs(spark, data_dir), MATRIX_METRICS)
    d = S.rank_drivers(m, "avg_latency_ms")
    return d.select("service_id", "metric", "r", "strength", "direction", F.col("rank").cast("int").alias("rank"))


def simple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line of latency on each predictor with standard error and two-sided p-value."""
    d = S.simple_regression(_metric_runs(spark, data_dir), PREDICTORS, "avg_latency_ms")
    return d.select("service_id", "predictor", "n", "slope", "intercept", "r", "std_err", "p_value", "significant")


def _complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("avg_latency_ms",) + PREDICTORS
    return _metric_runs(spark, data_dir).na.drop(subset=list(cols))


def _solved(spark: SparkSession, data_dir: str) -> DataFrame:
    mom = S.moments(_complete_rows(spark, data_dir), ("avg_latency_ms",) + PREDICTORS)
    return S.regression_solves(mom, PREDICTORS)


def standardized_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiple regression of latency on five z-scored predictors per service."""
    return _solved(spark, data_dir).select("service_id", "predictor", "n", "coef", "intercept", "r2")


def variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of latency variance each predictor explains alone, in percent."""
    return _solved(spark, data_dir).select("service_id", "predictor", "pct")


def partial_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of latency with each predictor after removing the other four."""
    return _solved(spark, data_dir).select("service_id", "predictor", "partial")


def rank_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient, variance share and partial correlation combined into one ranked score."""
    d = S.rank_bottlenecks(_solved(spark, data_dir))
    return d.select("service_id", "predictor", "score", F.col("rank").cast("int").alias("rank"))


def feature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach-model features per run (set B) and the mean-latency label."""
    return inputs.features(spark, data_dir)


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the model features and the class balance per service."""
    d = S.profile_features(feature_runs(spark, data_dir), FEATURES_B, "label")
    return d.select("service_id", "feature", "count", "mean", "sd", "min", "q25", "median", "q75", "max",
                    "positive_share", "imbalanced")
