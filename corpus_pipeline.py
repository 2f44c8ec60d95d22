"""Corpus pipeline: known languages, one of each near-copy group, masked secrets, mixed sources, token digests."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kneelab.llm import chunked_bpe, language, mixing, secrets, simhash
from kneelab.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.accepted(docs, language.train(docs.where(~language.held_out())))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows are told apart by id and text together, as ids can be missing or repeated."""
    row = F.xxhash64("doc_id", "text")
    first = simhash.near_duplicates(spark, docs.select(row.alias("doc_id"), "text")).where("doc_id = component_id")
    kept = docs.select(row.alias("row"), F.struct("*").alias("doc")).join(first.select(F.col("doc_id").alias("row")), "row", "left_semi")
    return kept.dropDuplicates(["row"]).select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    mixed = mixing.mix(spark, docs)
    return mixed.repartitionByRange("mix_block", "mix_place").sortWithinPartitions("mix_block", "mix_place").select(
        *docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return chunked_bpe.digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("language", known_language), ("near_duplicates", one_of_each_group), ("secrets", mask_secrets),
          ("mixing", mix_sources), ("bpe", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, writing each result before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
