"""The periodogram CSV hand-off and the wide feature-matrix CSV.

The periodogram CSV has a header ``Channel,value,id``; ``value`` is the
comma-joined vector, quoted. Doubles are written with Spark's own double-to-text
cast, which round-trips exactly and spells ``Infinity``, ``-Infinity``, ``NaN``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnia.functions.columns import format_vector
from somnia.sources import versions

CSV_SCHEMA = T.StructType([
    T.StructField("Channel", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("id", T.StringType()),
])


CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
"""Options for reading and writing with which ids keep their blanks and quotes."""


def export_rows(periodograms: DataFrame, *before: str) -> DataFrame:
    """Periodogram rows as the hand-off's ``Channel, value, id``, after the columns ``before``."""
    return periodograms.select(*before, F.col("channel").alias("Channel"),
                               format_vector(F.col("log_power")).alias("value"),
                               F.col("recording_id").alias("id"))


def write_periodogram_csv(rows: DataFrame, folder: str) -> None:
    """Write ``Channel, value, id`` rows as one CSV file with a header, in place of the one an earlier run left.

    All tasks write their lines in parallel; the store then joins the files, byte by byte and without
    reading a row. The finished file takes its name last.
    """
    write_one_csv(rows.select("Channel", "value", "id"), folder, "periodograms.csv")


def write_one_csv(rows: DataFrame, folder: str, name: str) -> None:
    spark = rows.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    store, path = versions.file_system(spark, folder)
    own = path(f"{folder}/_{uuid.uuid4().hex}")
    rows.write.options(**CSV_OPTIONS | {"header": False}).csv(f"{own}/lines")
    joined = path(own, name)
    out = store.create(joined)
    out.write((",".join(rows.columns) + "\n").encode())
    for part in sorted(s.getPath().toString() for s in store.listStatus(path(own, "lines"))):
        if "/part-" in part:
            lines = store.open(path(part))
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(lines, out, conf, False)
            lines.close()
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(store.getUri(), conf).rename(joined, path(folder, name), how)
    store.delete(own, True)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the CSV files in a folder, columns by position, as text with its place in the export.

    ``part_file`` is the file name; ``line_no`` increases with the line's position
    in its file (ids follow the file splits in order), which is all the
    last-line-wins rule needs.
    """
    raw = spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS, enforceSchema=True, pathGlobFilter="*.csv").csv(folder)
    return raw.select("Channel", "value", "id", F.col("_metadata.file_name").alias("part_file"),
                      F.monotonically_increasing_id().alias("line_no"))


def write_feature_matrix_csv(rows: DataFrame, folder: str, n_features: int) -> None:
    """Write ``nsrrid, any_cvd, x0 … x{n-1}`` as one CSV file with a header."""
    cols = [F.col("subject_id").alias("nsrrid"), F.col("label").alias("any_cvd")]
    cols += [F.get(F.col("features"), i).alias(f"x{i}") for i in range(n_features)]
    write_one_csv(rows.select(*cols), folder, "features.csv")


def read_feature_matrix_csv(spark: SparkSession, folder: str, n_features: int) -> DataFrame:
    """Read the wide CSV back, gathering ``x0 …`` in order into ``features``."""
    fields = [T.StructField("nsrrid", T.LongType()), T.StructField("any_cvd", T.IntegerType())]
    fields += [T.StructField(f"x{i}", T.DoubleType()) for i in range(n_features)]
    raw = spark.read.schema(T.StructType(fields)).option("header", True).csv(folder)
    return raw.select("nsrrid", "any_cvd", F.array(*[F.col(f"x{i}") for i in range(n_features)]).alias("features"))
