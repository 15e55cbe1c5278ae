"""The staging dataset of the feature job: Parquet partitioned by batch.

A recording's batch is a hash of its id modulo ``B = max(1, ceil(files/50))``,
so it never depends on listing order and every row of a recording lands in the
same batch. Writes replace the dataset, or whole batches when resuming, so reruns
neither fail nor double rows; ``versions`` keeps the earlier rows until they are done.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.sources import versions

FILES_PER_BATCH = 50
EXPORT_SCHEMA = "Channel string, value string, id string, batch int"
"""Staged rows of the feature job; ``batch`` is the partition folder."""


def batch_count(n_files: int, per_batch: int = FILES_PER_BATCH) -> int:
    return max(1, math.ceil(n_files / per_batch))


def batch_of(rec_id: Column, n_batches: int) -> Column:
    """Batch of a recording: ``pmod(xxhash64(id), B)``."""
    return F.pmod(F.xxhash64(rec_id), F.lit(n_batches)).cast("int")


def write_staging(rows: DataFrame, folder: str, n_batches: int, id_column: str = "id") -> None:
    """Write rows by ``batch``, one file each, in place of whatever the dataset held."""
    versions.write_parts(rows.withColumn("batch", batch_of(F.col(id_column), n_batches)), folder, "batch", whole=True)


def write_batches(rows: DataFrame, folder: str) -> None:
    """Replace exactly the batches present in ``rows``; others keep their files."""
    versions.write_parts(rows, folder, "batch")


def read_staging(spark: SparkSession, folder: str, schema: str = EXPORT_SCHEMA) -> DataFrame:
    """All batches as one table."""
    return versions.read_parts(spark, folder, "batch", schema)
