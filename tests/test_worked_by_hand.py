"""Small tables whose results were worked out by hand: ties, NULLs, one-point curves and constant columns."""

import pytest

from kneelab.operators import cost, runs
from kneelab.plans import log_jobs, summary_jobs

# fired alarms, breach share, CPU -> type, severity, confidence
VERDICTS = [
    ("", 0.0, 50.0, "healthy", "healthy", "high"),
    ("", 10.0, 50.0, "low_risk", "low", "medium"),
    ("", None, None, "low_risk", "low", "medium"),
    ("TL", 10.0, 50.0, "throughput_collapse", "high", "medium"),
    ("TLS", 60.0, 50.0, "throughput_collapse", "critical", "high"),
    ("TLCVSN", 60.0, 99.0, "throughput_collapse", "critical", "high"),
    ("LN", 10.0, 50.0, "computation_scaling", "high", "medium"),
    ("LNS", 60.0, 50.0, "computation_scaling", "high", "high"),
    ("LNC", 10.0, 80.0, "cpu_saturation", "high", "medium"),
    ("LC", 10.0, 95.0, "cpu_saturation", "critical", "medium"),
    ("V", 10.0, 50.0, "scheduling_noise", "medium", "medium"),
    ("VL", 50.0, 50.0, "scheduling_noise", "high", "medium"),
    ("VC", 10.0, 80.0, "degrading", "high", "low"),
    ("T", 0.0, 50.0, "degrading", "medium", "low"),
    ("LS", 60.0, 50.0, "degrading", "high", "low"),
]


def test_cost_of_a_request(spark):
    d = spark.createDataFrame([(1, 10, t, 5.0) for t in (500.0, 1500.0)] + [(1, 20, 10.0, 5.0), (1, 20, None, None)],
                              "service_id int, batch_size int, avg_latency_ms double, throughput double")
    prices = spark.createDataFrame([(1, 3.6, 2.0)], "service_id int, cpu_cost_per_hour double, breach_penalty_usd double")
    got = {r.batch_size: r for r in cost.request_cost(cost.cost_curve(d), prices).collect()}
    # one second of a 3.60 $ hour is 0.001 $; every call of the first point breaches
    assert got[10].cost_per_call_usd == pytest.approx(0.001) and got[10].penalty_per_request_usd == pytest.approx(2 / 10)
    assert got[10].total_cost_per_request_usd == pytest.approx(0.0001 + 0.2)
    assert got[20].total_cost_per_request_usd == pytest.approx(0.00001 / 20) and got[20].cost_efficiency_score == pytest.approx(100)


POINTS = "service_id int, batch_size int, avg_latency_ms double, total_cost_per_request_usd double, breach_rate double"


def test_recommendation(spark):
    d = spark.createDataFrame([(1, 8, 10.0, 2.5, 0.0), (1, 16, 20.0, 1.0, 0.5), (1, 32, 30.0, 3.0, 1.0), (2, 64, 5.0, 1.0, 0.0)], POINTS)
    daily = spark.createDataFrame([(1, 100)], "service_id int, daily_requests long")
    got = {r.service_id: r for r in cost.recommend(cost.scenario_scores(d), d, daily).collect()}
    # scores of 8 and 16: latency first 0.85 and 0.6, cost first 0.55 and 0.8, safety first 0.85 and 0.6
    r = got[1]
    assert (r.latency_first, r.cost_first, r.safety_first, r.recommended_batch, r.votes, r.safety_margin) == (8, 16, 8, 8, 2, 8)
    assert r.daily_savings_usd == pytest.approx(50) and r.annual_savings_usd == pytest.approx(18_250)
    assert (got[2].recommended_batch, got[2].votes, got[2].safety_margin, got[2].daily_savings_usd) == (64, 3, 999, None)


def test_frontier_with_ties_and_missing_values(spark):
    points = {8: (10.0, 5.0), 16: (10.0, 5.0), 24: (10.0, 6.0), 32: (12.0, 5.0), 48: (12.0, 4.0), 64: (20.0, 4.0), 96: (30.0, 1.0),
              128: (None, 0.5), 192: (1.0, None)}
    d = spark.createDataFrame([(1, x, *p, 0.0) for x, p in points.items()], POINTS)
    got = {r.batch_size for r in cost.pareto_frontier(d).where("on_frontier").collect()}
    assert got == {8, 16, 48, 96, 128, 192}


def test_first_safe_and_worst_point(spark):
    d = spark.createDataFrame([(1, 8, 9.0, 5.0), (1, 16, 7.0, 0.0), (1, 32, 9.0, 0.0), (2, 8, 1.0, 1.0)],
                              "service_id int, batch_size int, avg_latency_ms double, breach_pct double")
    assert sorted(map(tuple, cost.safe_and_worst(d).collect())) == [(1, 16, 8), (2, None, 8)]


def test_tags_lose_all_white_space_around_them(spark):
    d = spark.createDataFrame([("\t Baseline \n",), ("medium pressure",), (" ",), (None,)], "tag string")
    assert [r[0] for r in d.select(runs.normalise_tag("tag")).collect()] == ["baseline", "medium pressure", "", None]


def test_events_without_ground_truth_count_as_no_breach(spark, tmp_path):
    event = "'s' AS session_id, 'INFERENCE_EVENT' AS log_type, timestamp'2026-03-02' AS logged_at, 0L AS run_index, 8L AS batch_size, " \
            "named_struct('cpu', 1D, 'throughput', 1D, 'cv_latency', 1D, 'rho', 1D, 'AI', 1D) AS features"
    truth = {1: (0.1, "5D"), 2: (0.3, "CAST(NULL AS DOUBLE)"), 3: (0.9, "50D")}
    rows = " UNION ALL ".join(f"SELECT {i}L AS record_id, {event}, named_struct('breach_probability', {p}D, 'threshold_used', 0.5D) AS model_output, "
                              f"named_struct('latency_ms', {ms}, 'sla_threshold_ms', 20D) AS ground_truth, '' AS metadata, 0L AS total_events"
                              for i, (p, ms) in truth.items())
    spark.sql(rows).write.parquet(f"{tmp_path}/inference_log.parquet")
    got = log_jobs.score_histogram(spark, str(tmp_path)).where("count > 0").collect()
    assert sorted((r.actual, r.bin, r["count"]) for r in got) == [(False, 1, 1), (False, 20, 1), (True, 1, 1)]


def test_operating_limits_agree_with_the_jobs_they_sum_up(spark, sf001):
    got = summary_jobs.operating_limits(spark, sf001).toPandas().set_index("service_id")
    budget = summary_jobs.error_budget(spark, sf001).where("scope = 'service'").toPandas().set_index("service_id")
    assert len(got) == len(budget) > 0
    assert got["budget_use"].clip(upper=10).to_dict() == pytest.approx((budget["budget_used_pct"] / 100).to_dict(), nan_ok=True)
    head = summary_jobs.headline_summary(spark, sf001).toPandas().set_index("service_id")
    assert got["worst"].to_dict() == head["max_batch"].to_dict() and got["r_throughput"].to_dict() == head["r_throughput"].to_dict()
