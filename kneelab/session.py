"""Spark session settings the jobs are tuned for, and the shared work folder.

Adaptive execution re-plans at runtime: it coalesces small shuffle
partitions, turns a sort-merge join into a broadcast join once the measured
size of a side is below the broadcast threshold, and splits skewed join
partitions. The jobs rely on it instead of hand-tuning each join.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # streaming state (dedup ids, open windows, sessions) on local disk via RocksDB, not on the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # commit only the changed state rows each micro-batch instead of a full snapshot
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


# work folders made by this process, for remove_work_dirs
_WORK_DIRS: list[str] = []


def build_session(master: str | None = None, app: str = "kneelab", conf: dict[str, str] | None = None,
                  ) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and stream checkpoints.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) names it.
    On a cluster it must be set: any other folder might be a different disk
    on each machine. A single-machine session (``local[...]``) without one
    gets a temporary folder, which all its threads share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not single_machine(spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="kneelab-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def single_machine(master: str) -> bool:
    """Whether driver and tasks run in one process (``local`` or ``local[...]``)."""
    return master == "local" or master.startswith("local[")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job below the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/kneelab/{job}/{uuid.uuid4().hex}"
    _WORK_DIRS.append(path)
    return path


def remove_work_dirs(spark: SparkSession) -> int:
    """Delete the work folders this process has made so far; returns how many it deleted.

    Results returned by jobs read from these folders, so call this once they
    have been consumed. Folders of other processes are never touched.
    """
    removed = 0
    jvm = spark.sparkContext._jvm
    while _WORK_DIRS:
        path = jvm.org.apache.hadoop.fs.Path(_WORK_DIRS.pop())
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        removed += bool(fs.delete(path, True))
    return removed


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the shared checkpoint folder and read it back.

    Used where an expensive intermediate result feeds several branches of a
    plan: without it, each branch would recompute it (column pruning makes
    the branches differ, so Spark cannot reuse their shuffles). The written
    table also cuts the lineage, so a lost executor recomputes from it.
    """
    path = f"{work_dir(spark, job)}/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
