"""Time intervals: sessions without long gaps, their union, and the events that fall inside them.

Rows are reduced to one per series and time slice before anything is put in
order, so the ordered part grows with the time span, not with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kneelab.functions import series


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int) -> DataFrame:
    """(keys, started_at, ended_at) of the longest stretches in which each row comes at most ``gap_seconds`` after the last.

    Rows of one slice as long as the gap belong together whatever lies
    between them, so only the first and last time of each slice are compared.
    """
    slices = df.where(F.col(ts).isNotNull()).groupBy(*keys, series.time_block(ts, gap_seconds).alias("_slice")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    w = Window.partitionBy(*keys).orderBy("_slice")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(w))
    starts = F.coalesce(gap > gap_seconds * 1_000_000, F.lit(True)).cast("int")
    number = F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (slices.withColumn("_starts", starts).withColumn("_number", number).groupBy(*keys, "_number")
            .agg(F.min("_first").alias("started_at"), F.max("_last").alias("ended_at")).drop("_number"))


def union(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same times covered by intervals that do not overlap: (keys, started_at, ended_at), both ends included."""
    w = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("started_at") > reached, F.lit(True)).cast("int")
    number = F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (intervals.withColumn("_opens", opens).withColumn("_number", number).groupBy(*keys, "_number")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")).drop("_number"))


def mark_inside(events: DataFrame, intervals: DataFrame, keys: Sequence[str], ts: str, out: str,
                bin_seconds: int = 3600) -> DataFrame:
    """Add ``out``: whether each event's time lies within any interval of its series, both ends included.

    Intervals are cut into time bins and gathered per bin, so an event meets
    one row at most. That side is as small as the covered time; Spark
    broadcasts it while it is, and else splits the bins with many events.
    """
    def bin_of(c: Column) -> Column:
        return F.floor(F.unix_micros(c) / F.lit(bin_seconds * 1_000_000)).cast("long")

    covered = union(intervals, keys)
    bins = F.sequence(bin_of(F.col("started_at")), bin_of(F.col("ended_at")))
    covered = covered.withColumn("_bin", F.explode(bins)).groupBy(*keys, "_bin").agg(
        F.collect_list(F.struct("started_at", "ended_at")).alias("_spans"))
    inside = F.exists("_spans", lambda s: F.col(ts).between(s["started_at"], s["ended_at"]))
    return events.withColumn("_bin", bin_of(F.col(ts))).join(covered, [*keys, "_bin"], "left").withColumn(
        out, F.coalesce(inside, F.lit(False))).drop("_bin", "_spans")
