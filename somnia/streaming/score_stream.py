"""Scoring recordings as their exported spectrum lines arrive.

Lines are grouped by recording id into bounded state (the current line of
each feature channel, last line read wins) with ``applyInPandasWithState``.
Whenever a recording's current lines change, its score is re-emitted with the
next version number, whatever the order in which its lines arrive; when its lines stop forming a usable
vector, a row with a null score withdraws it. The sink is append-only Parquet
with a checkpoint, so restarts neither lose nor repeat rows, and the current
score of a recording is its highest version.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from somnia.functions.vectors import number_lists

EXPORT_SCHEMA = T.StructType([
    T.StructField("Channel", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("part_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("recording_id", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
])


def _state_schema(channels: Sequence[str]) -> T.StructType:
    fields = [T.StructField("version", T.LongType())]
    for i in range(len(channels)):
        fields += [T.StructField(f"pf{i}", T.StringType()), T.StructField(f"ln{i}", T.LongType()),
                   T.StructField(f"v{i}", T.StringType())]
    return T.StructType(fields)


def _parse(value: str | None, resolution: int) -> np.ndarray | None:
    """The vector of a line, if it has ``resolution`` finite values."""
    found = number_lists(pa.array([value], pa.string())).values
    if len(found) != resolution or found.null_count:
        return None
    arr = found.to_numpy()
    return arr if np.isfinite(arr).all() else None


def _scorer(channels: Sequence[str], resolution: int, intercept: float, beta: np.ndarray,
            mean: np.ndarray, std: np.ndarray):
    index = {c: i for i, c in enumerate(channels)}
    safe_std = np.where(std == 0, 1.0, std)

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rid = key[0]
        version, *cur = state.get if state.exists else [0] + [None] * (3 * len(channels))
        changed = False
        for pdf in batches:
            for ch, value, pf, ln in zip(pdf["Channel"], pdf["value"], pdf["part_file"], pdf["line_no"]):
                i = index[ch]
                old = (cur[3 * i], cur[3 * i + 1])
                if old[0] is None or (pf, ln) > old:
                    cur[3 * i:3 * i + 3] = [pf, int(ln), value]
                    changed = True
        if not changed:
            return
        state.update((version + 1, *cur))
        parts = [_parse(cur[3 * i + 2], resolution) for i in range(len(channels))]
        if all(p is not None for p in parts):
            x = np.concatenate(parts)
            z = intercept + float(beta @ np.where(std == 0, 0.0, (x - mean) / safe_std))
            prob, pred = 1.0 / (1.0 + np.exp(-z)), int(z > 0)
        else:
            prob, pred = None, None
        yield pd.DataFrame({"recording_id": [rid], "version": [version + 1],
                            "probability": [prob], "prediction": [pred]})
    return fn


def start_score_stream(spark: SparkSession, source_folder: str, intercept: float, coefficients: np.ndarray,
                       mean: np.ndarray, std: np.ndarray, output_folder: str, checkpoint_folder: str,
                       channels: Sequence[str] = ("EEG", "ECG", "EMG"), resolution: int = 250,
                       available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Score arriving export lines (Parquet files with ``EXPORT_SCHEMA``) with a fixed model.

    Every part of the state is loaded and committed in each batch, however few lines arrive. There are two parts a core,
    unless ``state_partitions`` says otherwise; a checkpoint keeps the number that it began with.
    """
    lines = (spark.readStream.schema(EXPORT_SCHEMA).option("recursiveFileLookup", "true").parquet(source_folder)
             .filter(F.col("id").isNotNull() & F.col("Channel").isin(*channels)))
    fn = _scorer(list(channels), resolution, float(intercept), np.asarray(coefficients, dtype=np.float64),
                 np.asarray(mean, dtype=np.float64), np.asarray(std, dtype=np.float64))
    scored = lines.groupBy("id").applyInPandasWithState(
        fn, OUTPUT_SCHEMA, _state_schema(channels), "append", GroupStateTimeout.NoTimeout)
    writer = (scored.writeStream.format("parquet").option("path", output_folder)
              .option("checkpointLocation", checkpoint_folder).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()  # the query keeps the settings of this moment
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def current_scores(spark: SparkSession, output_folder: str) -> DataFrame:
    """Each recording's latest score; recordings whose latest lines are unusable are left out."""
    rows = spark.read.schema(OUTPUT_SCHEMA).parquet(output_folder)
    cur = (rows.groupBy("recording_id")
           .agg(F.max_by(F.struct("probability", "prediction"), F.col("version")).alias("s")))
    return (cur.filter(F.col("s.probability").isNotNull())
            .select("recording_id", F.col("s.probability").alias("probability"),
                    F.col("s.prediction").alias("prediction")))
