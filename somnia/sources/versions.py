"""Datasets whose parts are replaced as a whole, and never changed.

A dataset is a folder in which every run has a folder of its own, and a list that says
which run holds the current rows of each part. The list is written last. So a run that
breaks off leaves the earlier rows readable, parts that a run does not touch keep their
files, and a reader sees one complete state.

    folder/run=<id>/<part column>=<number>/*.parquet
    folder/lists/<number>.json

Nothing is deleted. Folders of runs that the last list no longer names can be removed
once no reader needs them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """Spark's own access to the store that holds ``path``, and its class for paths."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    return jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf), jvm.org.apache.hadoop.fs.Path


def _names(spark: SparkSession, folder: str) -> list[str]:
    store, path = file_system(spark, folder)
    return [s.getPath().getName() for s in store.listStatus(path(folder))] if store.exists(path(folder)) else []


def _last_list(spark: SparkSession, folder: str) -> tuple[int, dict[str, str]]:
    """The number of the current list, and the run of each part; 0 if there is none."""
    numbers = [int(n.removesuffix(".json")) for n in _names(spark, f"{folder}/lists") if n[0].isdigit()]
    if not numbers:
        return 0, {}
    store, path = file_system(spark, folder)
    stream = store.open(path(f"{folder}/lists/{max(numbers)}.json"))
    try:
        return max(numbers), json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def exists(spark: SparkSession, folder: str) -> bool:
    return _last_list(spark, folder)[0] > 0


def write_parts(rows: DataFrame, folder: str, part: str, whole: bool = False) -> None:
    """Make ``rows`` the current ones of the parts they belong to, numbered in the column ``part``.

    With ``whole`` they replace all parts. If another run has finished in between, this one is an error and changes nothing.
    """
    spark = rows.sparkSession
    number, runs = _last_list(spark, folder)
    run = uuid.uuid4().hex
    rows.repartition(part).write.partitionBy(part).parquet(f"{folder}/run={run}")
    written = {n.split("=")[1]: run for n in _names(spark, f"{folder}/run={run}") if n.startswith(f"{part}=")}
    store, path = file_system(spark, folder)
    draft, final = path(f"{folder}/lists/_{run}"), path(f"{folder}/lists/{number + 1}.json")
    stream = store.create(draft)
    stream.write(json.dumps(written if whole else runs | written).encode())
    stream.close()
    if store.exists(final) or not store.rename(draft, final):
        raise RuntimeError(f"another run has changed {folder}")


def read_parts(spark: SparkSession, folder: str, part: str, schema: str, only: Sequence[int] | None = None) -> DataFrame:
    """The current rows of all parts, or of those numbered in ``only``."""
    runs = _last_list(spark, folder)[1]
    if only is not None:
        runs = {str(k): runs[str(k)] for k in only if str(k) in runs}
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(
        *(f"{folder}/run={run}/{part}={k}" for k, run in sorted(runs.items()))).drop("run")


def merge_latest(folder: str, incoming: DataFrame, keys: Sequence[str], order: Sequence[str], parts: int = 64) -> DataFrame:
    """Keep the latest row of every key in a dataset, and return all of them.

    Of a key's rows, the greatest by ``order`` stays, so merging in any order or grouping, or twice, gives the same. Keys
    are dealt to ``parts``, which must stay the same; only parts with incoming keys are read and written.
    """
    spark = incoming.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in incoming.schema.fields) + ", part int"
    rows = incoming.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    touched = [r.part for r in rows.select("part").distinct().collect()]
    if touched:
        value: Column = F.struct(*[c for c in incoming.columns if c not in keys])
        latest = read_parts(spark, folder, "part", schema, touched).unionByName(rows) \
            .groupBy("part", *keys).agg(F.max_by(value, F.struct(*order)).alias("row"))
        write_parts(latest.select("part", *keys, "row.*"), folder, "part")
    return read_parts(spark, folder, "part", schema).select(*incoming.columns)
