"""Load tests of successive builds compared point by point."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kneelab.functions import columns as C
from kneelab.operators import curve as K

SERIES = ["service_id", "host", "build"]
POINT = "avg_latency_ms"


def compare_builds(runs: DataFrame) -> DataFrame:
    """Each build's operating curve against the one of the build tested just before on the same service and host.

    Builds are ordered by their first run, ties by name. Only batch sizes with
    a latency in both curves count. The windows run over one row per build.
    """
    curve = K.operating_curve(runs, SERIES)
    cliffs = K.saturation_zone(K.detect_cliffs(curve, keys=SERIES), SERIES).groupBy(*SERIES).agg(F.min("first_cliff").alias("first_cliff"))
    in_order = Window.partitionBy("service_id", "host").orderBy("_first", "build")
    builds = runs.groupBy(*SERIES).agg(F.min("wall_clock_time").alias("_first")).join(cliffs, SERIES).withColumns({
        "previous_build": F.lag("build").over(in_order), "previous_cliff": F.lag("first_cliff").over(in_order)})

    before = curve.select("service_id", "host", F.col("build").alias("previous_build"), "batch_size", F.col(POINT).alias("_before"))
    steps = curve.select(*SERIES, "batch_size", POINT).join(builds.select(*SERIES, "previous_build"), SERIES).join(
        before, ["service_id", "host", "previous_build", "batch_size"]).where(F.col(POINT).isNotNull() & F.col("_before").isNotNull())
    change = steps.groupBy(*SERIES).agg(
        F.count("*").alias("common_points"), F.avg(100 * C.div(F.col(POINT) - F.col("_before"), "_before")).alias("latency_change_pct"),
        F.count_if(F.col(POINT) > F.col("_before")).alias("worse_points"))
    verdict = F.when(F.col("latency_change_pct") > 0, "worse").when(F.col("latency_change_pct").isNotNull(), "better")
    return builds.join(change, SERIES, "left").fillna(0, ["common_points", "worse_points"]).withColumn("verdict", verdict)
