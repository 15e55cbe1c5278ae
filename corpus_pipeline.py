"""From raw documents to sharded training data, in stages that are each written before the next one reads."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from somnia.llm import decontamination, language_id, mixing, sharding, simhash
from somnia.plans.jobs import table


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a language."""
    return language_id.keep_identified(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_first_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.keep_uncontaminated(docs, table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and drop documents so that each source has its target share of the words."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give each document its shard."""
    return sharding.with_shards(docs)


STAGES = [
    ("language", identify_language),
    ("near_copies", remove_near_copies),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is Parquet in the shared checkpoint folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    folder = os.path.join(shared, f"corpus-{uuid.uuid4().hex}")
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(os.path.join(folder, name))
        docs = spark.read.parquet(os.path.join(folder, name))
    return docs
