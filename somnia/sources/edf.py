"""EDF recordings as DataFrames.

A *file listing* is the DataFrame Spark's ``binaryFile`` source produces: one row
per file with ``path``, ``modification_time``, ``length`` and the whole file in
``content``. Header fields are parsed with binary ``substring`` expressions, so
catalogs and validation are row-local (no shuffle, no Python). Only the int16
data block is decoded in Python, inside ``mapInArrow`` tasks, one file at a time.

EDF layout: a 256-byte file header, then ``256·ns`` bytes of signal header in
which every field is stored for all ``ns`` signals before the next field, then
data records; each record holds, per signal in header order, its samples per
record as little-endian int16.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnia.functions.columns import header_text, parse_double, parse_int, recording_id

CHUNK_SAMPLES = 65536
"""Samples per ``signals`` row; a channel longer than this spans several rows."""

REQUIRED_CHANNELS = ("EEG", "ECG", "EMG")
"""Signals the feature job needs in every recording, in feature order."""

# Signal-header fields: (offset multiplier, width) in bytes, per the EDF format.
_SIGNAL_FIELDS = {
    "label": (0, 16),
    "unit": (96, 8),
    "physical_min": (104, 8),
    "physical_max": (112, 8),
    "digital_min": (120, 8),
    "digital_max": (128, 8),
    "samples_per_record": (216, 8),
}

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])


def read_recording_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List every file of a recording folder with its bytes (Spark ``binaryFile``)."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return normalize_listing(reader.load(folder))


def normalize_listing(files: DataFrame) -> DataFrame:
    """Accept both ``binaryFile``'s ``modificationTime`` and ``modification_time``."""
    if "modificationTime" in files.columns:
        files = files.withColumnRenamed("modificationTime", "modification_time")
    return files


def is_edf_path(path: Column) -> Column:
    return path.endswith(".edf")


def with_header(files: DataFrame) -> DataFrame:
    """Add the parsed file header and, when complete, the signal-header arrays.

    Adds ``n_records``, ``record_seconds``, ``n_signals``, ``header_complete`` and
    the arrays ``labels``, ``units``, ``physical_mins``, ``physical_maxs``,
    ``digital_mins``, ``digital_maxs``, ``samples_per_record`` (null unless the
    whole signal header is present). Fields are read at fixed byte widths, so a
    16-character label or a label with spaces never merges with its neighbour.

    The header bytes are cut out of ``content`` once into a small ``header``
    column; every field is parsed from that, never from the whole file.
    """
    content = F.col("content")
    first = F.substring(content, 1, 256)
    ns = F.col("n_signals")
    if "length" not in files.columns:
        files = files.withColumn("length", F.length(content).cast("bigint"))
    out = (files
           .withColumn("n_records", parse_int(header_text(first, 236, 8)))
           .withColumn("record_seconds", parse_double(header_text(first, 244, 8)))
           .withColumn("n_signals", parse_int(header_text(first, 252, 4)))
           .withColumn("header_complete",
                       F.coalesce((ns >= 1) & (F.col("length") >= (ns + 1) * 256), F.lit(False)))
           .withColumn("header", F.when(F.col("header_complete"),
                                        F.substring(content, F.lit(1), (ns + 1) * 256))))
    hdr = F.col("header")

    def field(name: str) -> Column:
        mult, width = _SIGNAL_FIELDS[name]
        return F.transform(F.sequence(F.lit(0), ns - 1),
                           lambda i: header_text(hdr, ns * mult + i * width + 256, width))

    parsed = (out
              .withColumn("labels", field("label"))
              .withColumn("units", field("unit"))
              .withColumn("physical_mins", F.transform(field("physical_min"), parse_double))
              .withColumn("physical_maxs", F.transform(field("physical_max"), parse_double))
              .withColumn("digital_mins", F.transform(field("digital_min"), parse_int))
              .withColumn("digital_maxs", F.transform(field("digital_max"), parse_int))
              .withColumn("samples_per_record", F.transform(field("samples_per_record"), parse_int)))
    return parsed.drop("header")


def _arrow_fence(df: DataFrame) -> DataFrame:
    """Pass rows through an identity ``mapInArrow``.

    Catalyst cannot see through it, so filters written on the parsed header
    stay above it instead of being rewritten into expressions over the file bytes.
    """
    return df.mapInArrow(lambda batches: batches, df.schema)


def header_listing(files: DataFrame) -> DataFrame:
    """The listing with ``content`` cut down to the header bytes (``length`` kept).

    Jobs that only read headers (catalogs, validation, checks) work on this, so
    neither the parse nor later filters ever touch the data records.
    """
    files = normalize_listing(files)
    content = F.col("content")
    ns = parse_int(header_text(F.substring(content, 1, 256), 252, 4))
    size = F.col("length")
    cut = F.when((ns >= 1) & (size >= (ns + 1) * 256), (ns + 1) * 256).otherwise(F.lit(256))
    small = files.select("path", "modification_time", size.alias("length"),
                         F.substring(content, F.lit(1), cut).alias("content"))
    return _arrow_fence(small)


def scan_recordings(files: DataFrame) -> DataFrame:
    """EDF recordings of a listing: files whose path ends with ``.edf``; nothing is decoded."""
    return (normalize_listing(files)
            .filter(is_edf_path(F.col("path")))
            .select("path", "length", "modification_time"))


def with_recording_id(files: DataFrame) -> DataFrame:
    """Tag EDF files with their recording id: the file name less its final ``.edf``."""
    return (normalize_listing(files)
            .filter(is_edf_path(F.col("path")))
            .select("path", recording_id(F.col("path")).alias("recording_id")))


def recording_catalog(files: DataFrame) -> DataFrame:
    """Record count, record duration and signal count from every EDF file header."""
    edf = normalize_listing(files).filter(is_edf_path(F.col("path")))
    first = F.substring(F.col("content"), 1, 256)
    return edf.select(
        "path",
        recording_id(F.col("path")).alias("recording_id"),
        parse_int(header_text(first, 236, 8)).alias("n_records"),
        parse_double(header_text(first, 244, 8)).alias("record_seconds"),
        parse_int(header_text(first, 252, 4)).alias("n_signals"),
        F.col("length"),
    )


def native_rate(samples_per_record: Column, record_seconds: Column) -> Column:
    return F.when(record_seconds > 0, samples_per_record / record_seconds)


def channel_catalog(files: DataFrame) -> DataFrame:
    """One row per signal of every EDF file whose signal header is complete."""
    hdr = (with_header(header_listing(files).filter(is_edf_path(F.col("path"))))
           .select("path", "record_seconds",
                   F.when(F.col("header_complete"),
                          F.arrays_zip("labels", "units", "physical_mins", "physical_maxs",
                                       "digital_mins", "digital_maxs", "samples_per_record")).alias("sig")))
    return (hdr.select("path", "record_seconds", F.posexplode("sig").alias("channel_idx", "s"))
            .select(
                "path",
                F.col("channel_idx").cast("int").alias("channel_idx"),
                F.col("s.labels").alias("channel"),
                F.col("s.units").alias("unit"),
                F.col("s.physical_mins").alias("physical_min"),
                F.col("s.physical_maxs").alias("physical_max"),
                F.col("s.digital_mins").alias("digital_min"),
                F.col("s.digital_maxs").alias("digital_max"),
                F.col("s.samples_per_record").alias("samples_per_record"),
                native_rate(F.col("s.samples_per_record"), F.col("record_seconds")).alias("native_rate"),
            ))


def _data_bytes() -> Column:
    """Bytes the data block needs: ``2 · records · Σ samples_per_record``."""
    spr_sum = F.aggregate(F.col("samples_per_record"), F.lit(0).cast("bigint"),
                          lambda acc, v: acc + v.cast("bigint"))
    return F.col("n_records").cast("bigint") * spr_sum * 2


def _data_checks() -> list[tuple[Column, str]]:
    """Byte-level checks in order; each is (failure condition, reason)."""
    spr_ok = F.forall(F.col("samples_per_record"), lambda v: v.isNotNull() & (v >= 1))
    return [
        (F.col("length") < 256, "truncated file header"),
        (F.col("n_records").isNull() | (F.col("n_records") < 1), "no data records"),
        (F.col("n_signals").isNull() | (F.col("n_signals") < 1), "no signals"),
        (~F.col("header_complete"), "truncated signal header"),
        (~spr_ok, "invalid samples per record"),
        (F.col("length") < (F.col("n_signals") + 1) * 256 + _data_bytes(), "truncated data records"),
    ]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(True)), F.lit(text)).otherwise(reason)
    return reason


def _label_checks(required: Sequence[str]) -> list[tuple[Column, str]]:
    checks = []
    for ch in required:
        checks.append((F.array_position(F.col("labels"), ch) == 0, f"missing channel {ch}"))
    for ch in required:
        i = (F.array_position(F.col("labels"), ch) - 1).cast("int")
        bounds_ok = (F.get(F.col("physical_mins"), i).isNotNull()
                     & F.get(F.col("physical_maxs"), i).isNotNull()
                     & F.get(F.col("digital_mins"), i).isNotNull()
                     & F.get(F.col("digital_maxs"), i).isNotNull()
                     & (F.get(F.col("digital_mins"), i) != F.get(F.col("digital_maxs"), i)))
        checks.append((~bounds_ok, f"undefined calibration for {ch}"))
    return checks


def with_validation(files: DataFrame, required: Sequence[str] = REQUIRED_CHANNELS) -> DataFrame:
    """Parse headers and add ``recording_id``, ``valid`` and ``reason`` (null when valid)."""
    hdr = with_header(normalize_listing(files))
    checks = ([(~is_edf_path(F.col("path")), "not an .edf file")]
              + _data_checks()[:3]
              + [(F.col("record_seconds").isNull() | (F.col("record_seconds") <= 0),
                  "invalid record duration")]
              + _data_checks()[3:]
              + _label_checks(required))
    reason = _first_failure(checks)
    return (hdr.withColumn("recording_id", recording_id(F.col("path")))
            .withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull()))


def validate_edf_files(files: DataFrame, required: Sequence[str] = REQUIRED_CHANNELS) -> DataFrame:
    """Every file with ``valid`` and the first failed check as ``reason``.

    Invalid files are a quarantine list, never an error: a stray text file, a
    truncated header or data block, a record count of 0 or -1, a missing or
    uncalibratable EEG/ECG/EMG signal.
    """
    return with_validation(header_listing(files), required).select("path", "recording_id", "valid", "reason")


# ---------------------------------------------------------------- data decoding

def _record_layout(spr: Sequence[int]) -> tuple[np.ndarray, int]:
    offsets = np.zeros(len(spr) + 1, dtype=np.int64)
    np.cumsum(np.asarray(spr, dtype=np.int64), out=offsets[1:])
    return offsets, int(offsets[-1])


def decode_channel(content: bytes, n_signals: int, n_records: int, spr: Sequence[int],
                   channel_idx: int) -> np.ndarray:
    """Ordered int16 series of one signal: its samples from records 0, 1, ... in turn."""
    offsets, rec_len = _record_layout(spr)
    data = np.frombuffer(content, dtype="<i2", count=n_records * rec_len, offset=256 * (n_signals + 1))
    block = data.reshape(n_records, rec_len)
    return block[:, offsets[channel_idx]:offsets[channel_idx + 1]].reshape(-1)


SIGNAL_CHUNK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("channel_idx", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("start_idx", T.LongType()),
    T.StructField("n_samples", T.LongType()),
    T.StructField("samples", T.ArrayType(T.ShortType())),
    T.StructField("physical_min", T.DoubleType()),
    T.StructField("physical_max", T.DoubleType()),
    T.StructField("digital_min", T.IntegerType()),
    T.StructField("digital_max", T.IntegerType()),
])


def _chunk_batches(batches: Iterator[pa.RecordBatch], chunk: int, tail: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("path", pa.string()), ("channel_idx", pa.int32()), ("channel", pa.string()),
        ("start_idx", pa.int64()), ("n_samples", pa.int64()), ("samples", pa.list_(pa.int16())),
        ("physical_min", pa.float64()), ("physical_max", pa.float64()),
        ("digital_min", pa.int32()), ("digital_max", pa.int32()),
    ])
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        n_sig = batch.column("n_signals").to_pylist()
        n_rec = batch.column("n_records").to_pylist()
        sprs = batch.column("samples_per_record").to_pylist()
        labels = batch.column("labels").to_pylist()
        pmin = batch.column("physical_mins").to_pylist()
        pmax = batch.column("physical_maxs").to_pylist()
        dmin = batch.column("digital_mins").to_pylist()
        dmax = batch.column("digital_maxs").to_pylist()
        only = (batch.column("decode_idx").to_pylist()
                if "decode_idx" in batch.schema.names else [None] * batch.num_rows)
        for r, path in enumerate(paths):
            if not contents[r].is_valid:
                continue
            content = contents[r].as_buffer()
            wanted = range(n_sig[r]) if only[r] is None else sorted(set(only[r]))
            for i in wanted:
                series = decode_channel(content, n_sig[r], n_rec[r], sprs[r], i)
                n = len(series)
                starts = np.arange(0, n, chunk, dtype=np.int64)
                pieces = [series[s:s + chunk + tail] for s in starts]
                offs = np.cumsum([0, *map(len, pieces)])
                k = len(starts)
                values = pa.array(np.concatenate(pieces) if pieces else series, type=pa.int16())
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * k, pa.string()),
                    pa.array([i] * k, pa.int32()),
                    pa.array([labels[r][i]] * k, pa.string()),
                    pa.array(starts, pa.int64()),
                    pa.array([n] * k, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offs, pa.int32()), values),
                    pa.array([pmin[r][i]] * k, pa.float64()),
                    pa.array([pmax[r][i]] * k, pa.float64()),
                    pa.array([dmin[r][i]] * k, pa.int32()),
                    pa.array([dmax[r][i]] * k, pa.int32()),
                ], schema=schema)


def decodable_files(files: DataFrame) -> DataFrame:
    """EDF files with ``content`` kept only where the bytes decode.

    Decodable means a complete header and data block and at least one record.
    Other files keep their row with a null ``content``; decoders skip them.
    The rows are not filtered: a filter on header-derived columns would be
    pushed below the parse and re-read the whole file per field.
    """
    hdr = with_header(normalize_listing(files).filter(is_edf_path(F.col("path"))))
    ok = _first_failure(_data_checks()).isNull()
    return hdr.withColumn("content", F.when(ok, F.col("content")))


def signal_chunks(files: DataFrame, chunk: int = CHUNK_SAMPLES, tail: int = 0) -> DataFrame:
    """Decoded int16 chunks of every signal, with the signal's four calibration bounds.

    Each chunk also carries the ``tail`` samples that follow it, as far as the signal goes.

    When the listing carries an ``array<int>`` column ``decode_idx``, only those
    signals are decoded.
    """
    cols = ["path", "content", "n_signals", "n_records", "samples_per_record", "labels",
            "physical_mins", "physical_maxs", "digital_mins", "digital_maxs"]
    if "decode_idx" in files.columns:
        cols.append("decode_idx")
    src = decodable_files(files).select(*cols)
    return src.mapInArrow(lambda it: _chunk_batches(it, chunk, tail), SIGNAL_CHUNK_SCHEMA)


def ingest_signals(files: DataFrame, chunk: int = CHUNK_SAMPLES) -> DataFrame:
    """Ordered per-channel int16 series of every decodable EDF file, in bounded chunks.

    Chunk ``c`` holds series positions ``c·chunk`` up to ``min(n_samples, (c+1)·chunk)``.
    """
    return signal_chunks(files, chunk).select(
        "path", "channel_idx", "channel", "start_idx", "n_samples", "samples")
