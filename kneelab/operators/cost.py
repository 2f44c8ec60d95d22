"""Cost of serving a request at each operating point, the latency-cost frontier,
weighted scenarios, the recommendation and nearest-point lookups.

All of these work on curves (one row per series and batch size) or join a
large request table to a curve; no step pairs points with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kneelab.functions import columns as C
from kneelab.operators.curve import KEYS, X, w_curve, w_series
from kneelab.params import DEFAULT_COST, DEFAULT_LIMITS, CostParams, Limits


def cost_curve(runs: DataFrame, limits: Limits = DEFAULT_LIMITS, keys: Sequence[str] = KEYS,
               x: str = X) -> DataFrame:
    """Curve for costing: mean latency, mean-rule breach rate and mean throughput per point."""
    return runs.groupBy(*keys, x).agg(
        F.avg("avg_latency_ms").alias("avg_latency_ms"),
        F.avg(C.as_int(F.col("avg_latency_ms") > limits.sla_ms).cast("double")).alias("breach_rate"),
        F.avg("throughput").alias("throughput"),
    )


def request_cost(curve: DataFrame, prices: DataFrame, cost: CostParams = DEFAULT_COST,
                 keys: Sequence[str] = KEYS, x: str = X) -> DataFrame:
    """Dollar cost per request from compute time and breach penalties, and an efficiency score.

    ``prices`` has the series keys, ``cpu_cost_per_hour`` and ``breach_penalty_usd``.
    """
    d = curve.join(prices.select(*keys, "cpu_cost_per_hour", "breach_penalty_usd"), list(keys), "left")
    d = d.withColumns({
        "sla_breach_pct": F.lit(100.0) * F.col("breach_rate"),
        "cost_per_call_usd": F.col("avg_latency_ms") / 1000.0 * F.col("cpu_cost_per_hour") / 3600.0,
    })
    d = d.withColumns({
        "compute_per_request_usd": C.div("cost_per_call_usd", x),
        "penalty_per_request_usd": C.div(F.col("breach_rate") * F.col("breach_penalty_usd"), x),
    })
    d = d.withColumn("total_cost_per_request_usd", F.col("compute_per_request_usd") + F.col("penalty_per_request_usd"))
    wa = w_series(keys)
    scaled = C.min_max_scaled("total_cost_per_request_usd", wa, constant=0.0)
    d = d.withColumn("cost_efficiency_score", C.div(C.div("throughput", F.max("throughput").over(wa)),
                                                    scaled + F.lit(cost.efficiency_eps)))
    return d


def pareto_frontier(points: DataFrame, lat: str = "avg_latency_ms", cost: str = "total_cost_per_request_usd",
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """``on_frontier``: no other point of the series is <= on both and < on one.

    In order of latency, then cost, a point is dominated when an earlier one
    costs no more. Identical points share the costs before the first of them, so both stay.
    """
    found = F.col(lat).isNotNull() & F.col(cost).isNotNull()
    earlier = Window.partitionBy(*keys).orderBy(lat, cost).rowsBetween(Window.unboundedPreceding, -1)
    cheapest = F.coalesce(F.min(F.when(found, F.col(cost))).over(earlier), F.lit(float("inf")))
    first = F.max("_cheapest").over(Window.partitionBy(*keys, lat, cost))
    return points.withColumn("_cheapest", cheapest).withColumn("_cheapest", first).withColumn(
        "on_frontier", ~C.flag(found & (F.col("_cheapest") <= F.col(cost)))).drop("_cheapest")


def safe_and_worst(points: DataFrame, keys: Sequence[str] = KEYS, x: str = X) -> DataFrame:
    """Per series, ``first_safe``: the smallest point without a breach, and ``worst``: the one with the highest latency."""
    return points.groupBy(*keys).agg(F.min(F.when(F.col("breach_pct") == 0, F.col(x))).alias("first_safe"),
                                     C.argmax_first("avg_latency_ms", x).alias("worst"))


CRITERIA = ("avg_latency_ms", "total_cost_per_request_usd", "breach_rate")


def scenario_scores(points: DataFrame, cost: CostParams = DEFAULT_COST, keys: Sequence[str] = KEYS,
                    x: str = X) -> DataFrame:
    """Score of every point under each weighting scenario and the scenario's winner.

    Each criterion is min-max scaled over the series (constant gives 0);
    score = sum of weight x (1 - scaled). One row per point and scenario.
    """
    wa = w_series(keys)
    d = points.withColumns({f"_s{i}": F.lit(1.0) - C.min_max_scaled(c, wa, constant=0.0)
                            for i, c in enumerate(CRITERIA)})
    entries = []
    for order, (name, weights) in enumerate(cost.weights.items()):
        score = sum((F.lit(w) * F.col(f"_s{i}") for i, w in enumerate(weights)), F.lit(0.0))
        entries.append(F.struct(F.lit(name).alias("scenario"), F.lit(order).alias("scenario_order"),
                                score.alias("score")))
    d = d.select("*", F.inline(F.array(*entries))).drop("_s0", "_s1", "_s2")
    ws = Window.partitionBy(*keys, "scenario")
    best = F.min_by(F.col(x), F.when(F.col("score").isNotNull(),
                                     F.struct((-F.col("score")).alias("s"), F.col(x).alias("x")))).over(ws)
    return d.withColumn("winner", C.flag(F.col(x) == best))


def recommend(scores: DataFrame, points: DataFrame, daily: DataFrame, cost: CostParams = DEFAULT_COST,
              keys: Sequence[str] = KEYS, x: str = X) -> DataFrame:
    """Majority vote over the scenarios' winners, safety margin and projected savings per series.

    ``daily`` has the series keys and ``daily_requests``.
    """
    winners = scores.filter("winner").select(*keys, "scenario", "scenario_order", x)
    per_scenario = winners.groupBy(*keys).agg(
        *[F.max(F.when(F.col("scenario") == s, F.col(x))).alias(s) for s in cost.weights])
    votes = winners.groupBy(*keys, x).agg(F.count(F.lit(1)).cast("int").alias("votes"),
                                          F.min("scenario_order").alias("_first"))
    choice = votes.groupBy(*keys).agg(
        F.min_by(F.struct(F.col(x).alias("b"), F.col("votes").alias("v")),
                 F.struct((-F.col("votes")).alias("nv"), F.col("_first").alias("f"))).alias("_c"))
    choice = choice.select(*keys, F.col("_c.b").alias("recommended_batch"), F.col("_c.v").alias("votes"))
    d = choice.join(per_scenario, list(keys), "inner")
    pts = points.select(*keys, F.col(x).alias("_x"), "breach_rate", "total_cost_per_request_usd")
    pj = d.join(pts, list(keys), "inner")
    agg = pj.groupBy(*keys).agg(
        F.min(F.when(F.col("breach_rate") > 0, F.abs(F.col("_x") - F.col("recommended_batch")))).alias("_margin"),
        F.max("total_cost_per_request_usd").alias("_dearest"),
        F.max(F.when(F.col("_x") == F.col("recommended_batch"), F.col("total_cost_per_request_usd"))).alias("_chosen"),
    )
    d = d.join(agg, list(keys), "inner").join(daily.select(*keys, "daily_requests"), list(keys), "left")
    d = d.withColumn("safety_margin", F.coalesce(F.col("_margin"), F.lit(cost.no_breach_margin)).cast("long"))
    d = d.withColumn("daily_savings_usd", (F.col("_dearest") - F.col("_chosen")) * F.col("daily_requests"))
    d = d.withColumn("annual_savings_usd", F.col("daily_savings_usd") * 365.0)
    return d.drop("_margin", "_dearest", "_chosen")


def frontier_lists(frontier: DataFrame, keys: Sequence[str] = KEYS, x: str = X) -> DataFrame:
    """Ascending lists of frontier and dominated batch sizes per series."""
    return frontier.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(F.col("on_frontier"), F.col(x)))).alias("frontier"),
        F.sort_array(F.collect_list(F.when(~F.col("on_frontier"), F.col(x)))).alias("dominated"))


def nearest_point(requests: DataFrame, points: DataFrame, req_x: str = "batch_size", keys: Sequence[str] = KEYS,
                  x: str = X, out: str = "matched_batch") -> DataFrame:
    """Join each request to the nearest point of its series, ties to the smaller point.

    Each point owns the range (midpoint to the previous point, midpoint to the
    next point]; the join is an equi-join on the series keys plus that range,
    so every request meets only its own series' points and keeps exactly one.
    Adaptive execution broadcasts the point table when it is small and splits
    skewed series otherwise.
    """
    p = points.select(*keys, F.col(x).alias(out)).distinct()
    wc = w_curve(keys, out)
    xv = F.col(out).cast("double")
    p = p.withColumns({"_lo": (F.lag(out).over(wc).cast("double") + xv) / 2.0,
                       "_hi": (F.lead(out).over(wc).cast("double") + xv) / 2.0})
    r = requests.alias("r")
    pa = p.alias("p")
    b = F.col(f"r.{req_x}").cast("double")
    cond = [F.col(f"r.{k}") == F.col(f"p.{k}") for k in keys]
    cond.append(F.col("p._lo").isNull() | (b > F.col("p._lo")))
    cond.append(F.col("p._hi").isNull() | (b <= F.col("p._hi")))
    joined = r.join(pa, cond, "inner")
    return joined.select("r.*", F.col(f"p.{out}"))


def goal_ranking(points: DataFrame, keys: Sequence[str] = KEYS, x: str = X, top: int = 2) -> DataFrame:
    """Best and runner-up point per series for three goals under breach constraints.

    Goals: lowest latency with no breach, lowest cost with at most 5% breaches,
    highest throughput with no breach. Ties go to the smaller batch size.
    """
    pct = F.col("sla_breach_pct")
    goals = F.array(
        F.struct(F.lit("lowest_latency").alias("goal"), (pct == 0).alias("ok"),
                 F.col("avg_latency_ms").alias("value"), F.col("avg_latency_ms").alias("key")),
        F.struct(F.lit("lowest_cost").alias("goal"), (pct <= 5).alias("ok"),
                 F.col("total_cost_per_request_usd").alias("value"),
                 F.col("total_cost_per_request_usd").alias("key")),
        F.struct(F.lit("highest_throughput").alias("goal"), (pct == 0).alias("ok"),
                 F.col("throughput").alias("value"), (-F.col("throughput")).alias("key")),
    )
    d = points.select(*keys, x, F.inline(goals)).filter(C.flag(F.col("ok")) & F.col("key").isNotNull())
    w = Window.partitionBy(*keys, "goal").orderBy("key", x)
    d = d.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return d.select(*keys, "goal", "rank", x, "value")
