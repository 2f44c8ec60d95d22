"""Cost jobs: cost per request, frontier, weighted scenarios, recommendation,
nearest-point lookups, quotes and constrained choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.operators import cost as K
from kneelab.operators import curve as V
from kneelab.plans import inputs
from kneelab.session import work_dir
from kneelab.sources.reports import nest_report, read_report, write_report
from kneelab.sources.tables import read_table

COST_COLUMNS = ("service_id", "batch_size", "avg_latency_ms", "sla_breach_pct", "cost_per_call_usd",
                "compute_per_request_usd", "penalty_per_request_usd", "total_cost_per_request_usd",
                "cost_efficiency_score")


def cost_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost curve with every cost column, throughput and breach rate (the input of later steps)."""
    curve = K.cost_curve(inputs.runs(spark, data_dir))
    return K.request_cost(curve, inputs.services(spark, data_dir))


def _points_table(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the cost points once and read them back, so the report steps do not recompute them."""
    cost_points(spark, data_dir).write.mode("overwrite").parquet(f"{root}/points")
    return spark.read.parquet(f"{root}/points")


def cost_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per service and batch size: dollar cost per request and the efficiency score.

    Writes one JSON report per service below ``target``: prices, the optimal
    and the cheapest-compute batch size and the per-batch records.
    """
    root = target or work_dir(spark, "cost_report")
    pts = _points_table(spark, data_dir, root)
    write_report(cost_documents(pts), f"{root}/reports", by="service_id")
    return pts.select(*COST_COLUMNS)


def cost_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-batch records of the written per-service cost reports, read back into a table.

    The reports are nested JSON documents, one per service; reading their
    record arrays back must give the cost report itself.
    """
    root = work_dir(spark, "cost_report_records")
    cost_report(spark, data_dir, target=root)
    return read_report(spark, f"{root}/reports", field="per_batch_costs").select(*COST_COLUMNS)


def cost_documents(pts: DataFrame) -> DataFrame:
    """One report per service: prices, the best-scoring and cheapest-compute batch and per-batch records."""
    prices = pts.groupBy("service_id").agg(
        F.first("cpu_cost_per_hour").alias("cpu_cost_per_hour"),
        F.first("breach_penalty_usd").alias("sla_penalty_per_breach"),
        F.min_by("batch_size", F.struct((-F.col("cost_efficiency_score")).alias("s"),
                                        F.col("batch_size").alias("b"))).alias("optimal_batch_size"),
        F.min_by("batch_size", F.struct(F.col("compute_per_request_usd").alias("c"),
                                        F.col("batch_size").alias("b"))).alias("cheapest_compute_batch"))
    report = nest_report(pts.select(*COST_COLUMNS), ["service_id"], "batch_size", records="per_batch_costs")
    return report.join(prices, "service_id", "inner")


def pareto_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating points not dominated on latency and total cost per request."""
    d = K.pareto_frontier(cost_points(spark, data_dir))
    return d.select("service_id", "batch_size", "avg_latency_ms",
                    F.col("total_cost_per_request_usd").alias("total_cost_usd"), "on_frontier")


def scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point scored under the three weighting scenarios, with each scenario's winner."""
    d = K.scenario_scores(cost_points(spark, data_dir))
    return d.select("service_id", "scenario", "batch_size", "score", "winner")


RECOMMENDATION_COLUMNS = ("service_id", "recommended_batch", "votes", "latency_first", "cost_first", "safety_first",
                          "safety_margin", "daily_savings_usd", "annual_savings_usd")


def recommendations(spark: SparkSession, data_dir: str, pts: DataFrame) -> DataFrame:
    d = K.recommend(K.scenario_scores(pts), pts, inputs.services(spark, data_dir))
    return d.select(*RECOMMENDATION_COLUMNS)


def batch_recommendation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Recommended batch size per service by majority vote, with margin and yearly savings.

    Writes one recommendation JSON per service below ``target``, with the
    batch sizes on the cost-latency frontier and the dominated ones.
    """
    root = target or work_dir(spark, "batch_recommendation")
    pts = _points_table(spark, data_dir, root)
    recommendations(spark, data_dir, pts).write.mode("overwrite").parquet(f"{root}/table")
    rec = spark.read.parquet(f"{root}/table")
    write_report(recommendation_documents(rec, pts), f"{root}/reports", by="service_id")
    return rec.select(*RECOMMENDATION_COLUMNS)


def recommendation_documents(rec: DataFrame, pts: DataFrame) -> DataFrame:
    """The recommendation per service with its frontier and dominated batch-size lists."""
    lists = K.frontier_lists(K.pareto_frontier(pts))
    return rec.join(lists, "service_id", "left").withColumn("generated_at", F.current_timestamp())


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with repeated deliveries (same request_id) counted once."""
    return read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])


def nearest_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request joined to the nearest measured batch size of its service, with its quick diagnosis."""
    req = distinct_requests(spark, data_dir).filter(F.col("batch_size").isNotNull()).select(
        "request_id", "service_id", "batch_size")
    diag = V.quick_diagnosis(inputs.verdict_signals(spark, data_dir)).select(
        "service_id", "batch_size", "bottleneck_type", "severity")
    matched = K.nearest_point(req, diag)
    d = matched.join(diag.withColumnRenamed("batch_size", "matched_batch"), ["service_id", "matched_batch"], "inner")
    return d.select("request_id", "service_id", "batch_size", "matched_batch", "bottleneck_type", "severity")


def cost_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost quote per request at its nearest point: parts, daily and annual cost, safety verdict."""
    req = distinct_requests(spark, data_dir).filter(F.col("batch_size").isNotNull()).select(
        "request_id", "service_id", "batch_size")
    pts = cost_points(spark, data_dir)
    matched = K.nearest_point(req, pts.select("service_id", "batch_size"))
    d = matched.join(pts.withColumnRenamed("batch_size", "matched_batch"), ["service_id", "matched_batch"], "inner")
    d = d.join(inputs.services(spark, data_dir).select("service_id", "daily_requests"), "service_id", "left")
    d = d.select(
        "request_id", "service_id", "matched_batch",
        F.col("compute_per_request_usd").alias("compute_usd"),
        F.col("penalty_per_request_usd").alias("penalty_usd"),
        F.col("total_cost_per_request_usd").alias("total_usd"),
        (F.col("total_cost_per_request_usd") * 1e6).alias("total_micro_usd"),
        (F.col("total_cost_per_request_usd") * F.col("daily_requests")).alias("daily_usd"),
        F.when(F.col("sla_breach_pct") > 0, "AVOID").otherwise("SAFE").alias("verdict"))
    return d.withColumn("annual_usd", F.col("daily_usd") * 365.0).select(
        "request_id", "service_id", "matched_batch", "compute_usd", "penalty_usd", "total_usd", "total_micro_usd",
        "daily_usd", "annual_usd", "verdict")


def best_under_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and runner-up batch size per service for three goals under breach constraints."""
    d = K.goal_ranking(cost_points(spark, data_dir))
    return d.select("service_id", "goal", F.col("rank").cast("int").alias("rank"), "batch_size", "value")
