"""The operators applied to whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.llm import (decontamination, language_id, mixing, piece_codec, pseudonyms, sharding, simhash, token_counts,
                        vector_search)
from somnia.plans.jobs import table


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of all sources to target weights takes of each document."""
    return mixing.mix(table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A shard of nearly equal bytes, and a place in it, for each document."""
    return sharding.shard_documents(table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return vector_search.nearest(table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each document for the tokenizer file in the folder that TOKENIZER_DIR names."""
    return token_counts.count_tokens(table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def pseudonymise_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents with personal numbers and dates replaced.

    The setting ``spark.somnia.pseudonymKey`` holds the secret. Where it is not set, each run draws its own, and only
    the documents of that run stay linked.
    """
    return pseudonyms.pseudonymised(table(spark, tables, "documents"), spark.conf.get("spark.somnia.pseudonymKey", None) or secrets.token_hex(32))


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    return decontamination.contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def identify_document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labels."""
    return language_id.identify_languages(table(spark, tables, "documents"))


def group_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(table(spark, tables, "documents"))


def encode_document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids, and of the text that they decode to."""
    found = piece_codec.encode_documents(table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
