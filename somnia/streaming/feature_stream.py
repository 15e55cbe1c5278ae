"""The feature job as a stream over arriving EDF files.

A recording folder is read with Spark's ``binaryFile`` file source, which remembers every
file it has processed in the checkpoint, so a restart neither loses nor repeats
one. ``maxFileAge`` is set far out, so files that arrive late with an old
modification time are still picked up. Each micro-batch writes its feature rows
and its quarantined files under ``epoch=<id>``, replacing that folder; a batch
replayed after a failure therefore overwrites itself instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from somnia.operators import spectral
from somnia.sources import edf, spectra_csv
from somnia.sources.settings import ChannelSetting

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def arriving_recordings(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of a recording folder as they arrive."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("maxFileAge", "36500d").option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return edf.normalize_listing(reader.load(folder))


def start_feature_stream(files: DataFrame, conf: list[ChannelSetting], output_folder: str, quarantine_folder: str,
                         checkpoint_folder: str, available_now: bool = True) -> StreamingQuery:
    """Start the job on a streaming listing of files; with ``available_now`` it stops after those present now."""
    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        results = spectral.file_spectra(batch, conf).persist()
        spectra_csv.export_rows(spectral.valid_spectra(results), "path") \
            .write.mode("overwrite").parquet(f"{output_folder}/epoch={epoch_id}")
        results.filter("reason is not null").select("path", "reason") \
            .write.mode("overwrite").parquet(f"{quarantine_folder}/epoch={epoch_id}")
        results.unpersist()

    writer = files.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_folder)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_feature_stream(spark: SparkSession, output_folder: str) -> DataFrame:
    """All feature rows the stream has written: path, Channel, value, id."""
    return spark.read.parquet(output_folder).select("path", "Channel", "value", "id")
