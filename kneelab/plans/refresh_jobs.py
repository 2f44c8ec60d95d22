"""Retraining of the breach models on live traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.functions import columns as C
from kneelab.functions import series
from kneelab.operators import classifier as M
from kneelab.operators import live as L
from kneelab.params import FEATURES_B
from kneelab.plans import inputs, live_jobs, model_jobs
from kneelab.session import materialize, work_dir
from kneelab.sources import model_store


def live_features(spark: SparkSession, data_dir: str, models: DataFrame) -> DataFrame:
    """Model features and breach label of every live event that has all of them; utilization from the stored peak."""
    live = live_jobs.timed_events(spark, data_dir, "batch_size", "cpu_pct", "throughput", "cv_latency")
    d = L.monitor_features(live.join(F.broadcast(models.select("service_id", "peak_throughput")), "service_id"))
    d = d.withColumn("batch_size", F.col("batch_size_f")).where(F.forall(F.array(*FEATURES_B), C.present))
    return d.select("event_id", "service_id", "event_time", *FEATURES_B, live_jobs.breaches().cast("int").alias("label"))


def earlier_and_later(events: DataFrame, train_share: tuple[int, int] = (4, 5), block_rows: int = 1_000_000) -> DataFrame:
    """Split each service's events by time: the first four fifths (rounded down) are 'train', the rest 'test'."""
    part, whole = train_share
    blocks = series.sized_block(events, ["service_id"], "event_time", block_rows)
    d = series.positions(events, ["service_id"], ["event_time", "event_id"], blocks, "_pos")
    sizes = events.groupBy("service_id").agg(F.count("*").alias("_n"))
    early = F.col("_pos") * whole <= F.col("_n") * part
    return d.join(sizes, "service_id").withColumn("split", F.when(early, "train").otherwise("test")).drop("_pos", "_n")


def model_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Retrain every service's model on its earlier live events and put it in force where it ranks the later ones better.

    The new version of the model store below ``store`` holds the promoted
    models and, for all other services and feature sets, the stored ones.
    """
    stored = inputs.breach_models(spark, data_dir)
    old = stored.where("feature_set = 'B'")
    events = materialize(spark, earlier_and_later(live_features(spark, data_dir, old)), "model_refresh")
    new = materialize(spark, model_jobs.fit_models(spark, events, old.select("service_id", "peak_throughput")), "model_refresh")

    test = events.where("split = 'test'").join(F.broadcast(new.select("service_id")), "service_id")
    scored = [model_jobs.score_with_models(test, m).select("service_id", F.lit(name).alias("model"), "label", "p")
              for name, m in (("stored", old), ("new", new))]
    auc = M.auc(scored[0].union(scored[1]), ["service_id", "model"], "label", "p").groupBy("service_id").agg(
        *[F.max(F.when(F.col("model") == name, F.col("auc"))).alias(f"{name}_auc") for name in ("stored", "new")])
    in_test = F.col("split") == "test"
    counts = events.groupBy("service_id").agg(F.count_if(~in_test).alias("n_train"), F.count_if(in_test).alias("n_test"),
                                              F.count_if(in_test & (F.col("label") == 1)).alias("test_breaches"))
    result = counts.join(F.broadcast(new.select("service_id")), "service_id").join(auc, "service_id", "left").withColumn(
        "promoted", C.flag(F.col("new_auc") > F.col("stored_auc")))
    result = materialize(spark, result, "model_refresh")

    promoted = new.join(result.where("promoted").select("service_id"), "service_id", "left_semi")
    kept = stored.join(promoted.select("service_id", "feature_set"), ["service_id", "feature_set"], "left_anti")
    model_store.publish(promoted.unionByName(kept), store or work_dir(spark, "model_store"))
    return result.select("service_id", "n_train", "n_test", "test_breaches", "stored_auc", "new_auc", "promoted")
