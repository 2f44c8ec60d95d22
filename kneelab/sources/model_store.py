"""Stored breach models, kept as complete versions of one small table.

A new version is written beside the old ones as a single file, which appears
under its name only once it is whole. Readers take the newest version, so a
refresh that fails halfway leaves the models in force as they were.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.sources.tables import BREACH_MODELS


def newest_version(spark: SparkSession, store: str) -> int | None:
    """The newest whole version (its time in microseconds), or None if the store is empty or absent."""
    try:
        return spark.read.parquet(store).agg(F.max("version")).first()[0]
    except AnalysisException:
        return None


def current_models(spark: SparkSession, store: str) -> DataFrame:
    """The models in force."""
    return spark.read.schema(BREACH_MODELS).parquet(f"{store}/version={newest_version(spark, store)}")


def publish(models: DataFrame, store: str) -> int:
    """Put ``models`` in force as a new version."""
    version = time.time_ns() // 1000
    # a row per service and feature set: fixed size, so one file holds it
    models.select(*BREACH_MODELS.names).coalesce(1).write.mode("errorifexists").parquet(f"{store}/version={version}")
    return version
