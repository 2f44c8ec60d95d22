"""Breaches of live traffic over time: incidents and error-budget burn.

Both need each service's events in time order. They are worked on in time
blocks whose length follows the busiest service (``series.sized_block``), so
a hot service, or one incident that holds most of its events, is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kneelab.functions import series

ORDER = ("event_time", "event_id")


def breach_incidents(events: DataFrame, keys: Sequence[str] = ("service_id",), block_rows: int = 1_000_000) -> DataFrame:
    """Unbroken runs of breaching events, from ``event_id``, ``event_time``, ``latency_ms``, ``breach`` and ``alert``.

    The number of calm events before a breach names its incident: it is the
    same for all breaches between two calm events. An incident is ongoing if no calm
    event of its series comes after it.
    """
    keys = list(keys)
    d = events.withColumn("_calm", (~F.col("breach")).cast("long"))
    d = series.running_sum(d, keys, ORDER, series.sized_block(d, keys, "event_time", block_rows), "_calm", "_before")
    incidents = d.where("breach").groupBy(*keys, "_before").agg(
        F.min_by("event_id", F.struct(*ORDER)).alias("first_event_id"), F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"), F.count("*").alias("events"), F.max("latency_ms").alias("peak_latency_ms"),
        F.min(F.when(F.col("alert"), F.col("event_time"))).alias("first_alert_at"))
    calm = events.groupBy(*keys).agg(F.count_if(~F.col("breach")).alias("_all"))
    return incidents.join(calm, keys).withColumns({
        "detected": F.col("first_alert_at").isNotNull(), "ongoing": F.col("_before") == F.col("_all")}).drop("_before", "_all")


def trailing_counts(events: DataFrame, hours: Sequence[int], keys: Sequence[str] = ("service_id",),
                    block_rows: int = 1_000_000) -> DataFrame:
    """``events_Nh`` and ``breaches_Nh`` per series and event time: all events less than N hours before it, or at it.

    A trailing count is the running count at a time less the running count N
    hours earlier. Those earlier times are put among the events as empty rows, so one
    running sum answers all of them and no event is copied into later blocks.
    """
    keys, times = list(keys), [0, *hours]
    instants = events.groupBy(*keys, "event_time").agg(F.count("*").alias("_n"), F.count_if("breach").alias("_b"))
    probes = F.array(*[F.struct(F.lit(h).alias("_ago"), (F.col("event_time") - F.expr(f"INTERVAL {h} HOURS")).alias("_at"),
                                *[(F.col(c) if h == 0 else F.lit(0).cast("long")).alias(c) for c in ("_n", "_b")]) for h in times])
    d = instants.select(*keys, "event_time", F.inline(probes))
    d = series.running_sums(d, keys, ["_at", "_ago"], series.sized_block(d, keys, "_at", block_rows), {"_cn": "_n", "_cb": "_b"})

    def at(c: str, h: int) -> Column:
        return F.max(F.when(F.col("_ago") == h, F.col(c)))

    return d.groupBy(*keys, "event_time").agg(*[
        (at(c, 0) - at(c, h)).alias(f"{name}_{h}h") for h in hours for name, c in (("events", "_cn"), ("breaches", "_cb"))])


def budget_burn(events: DataFrame, budgets: DataFrame, hours: Sequence[int] = (1, 6), block_rows: int = 1_000_000) -> DataFrame:
    """Error-budget burn of every event's service over the last hours; ``alert`` when it is above 1 over each.

    ``budgets`` has one row per service with its ``error_budget``, the share of
    events that may breach. Burn is the breaching share as a multiple of it.
    """
    counts = trailing_counts(events, hours, block_rows=block_rows).join(budgets, "service_id", "left")
    budget = F.when(F.col("error_budget") != 0, F.col("error_budget"))
    counts = counts.withColumns({f"burn_{h}h": F.col(f"breaches_{h}h") / F.col(f"events_{h}h") / budget for h in hours})
    over = F.forall(F.array(*[F.col(f"burn_{h}h") for h in hours]), lambda b: b > 1)
    return events.select("event_id", "service_id", "event_time").join(
        counts.withColumn("alert", F.coalesce(over, F.lit(False))).drop("error_budget"), ["service_id", "event_time"])
