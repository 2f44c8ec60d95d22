"""Latency summaries that add up: one small sketch per service and hour, merged for any longer period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR, DAY = 3600, 86_400
# Sketch size: ranks are off by about 0.45 % of the events at most (with 99 % confidence), also after merging.
SKETCH_K = 1000


def hourly_sketches(events: DataFrame, value: str = "latency_ms", keys: Sequence[str] = ("service_id",)) -> DataFrame:
    """(keys, hour, events, sketch): hour is the number of whole hours since the epoch."""
    hour = F.floor(F.unix_seconds("event_time") / HOUR).alias("hour")
    return events.groupBy(*keys, hour).agg(F.count("*").alias("events"), F.kll_sketch_agg_double(value, F.lit(SKETCH_K)).alias("sketch"))


def period_start(hour: Column, period: str) -> Column:
    """First second of the UTC hour, day or week (from Monday) that holds an hour."""
    day = F.floor(hour / 24)
    seconds = {"hour": hour * HOUR, "day": day * DAY, "week": (F.floor((day + 3) / 7) * 7 - 3) * DAY}  # day 0 was a Thursday
    return F.timestamp_seconds(seconds[period])


def period_quantiles(sketches: DataFrame, ps: dict[str, float], keys: Sequence[str] = ("service_id",)) -> DataFrame:
    """Events and approximate quantiles per hour, day and week, from the hourly sketches alone."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), period_start(F.col("hour"), p).alias("period_start"))
                        for p in ("hour", "day", "week")])
    merged = sketches.select(*keys, "events", "sketch", F.inline(periods)).groupBy(*keys, "period", "period_start").agg(
        F.sum("events").alias("events"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch"))
    return merged.withColumns({name: F.kll_sketch_get_quantile_double("sketch", F.lit(p)) for name, p in ps.items()}).drop("sketch")
