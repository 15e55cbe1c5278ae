"""Channel selection, nominal rates, calibration and framing.

All of these are row-local expressions over the file listing or the decoded
chunks, except ``flat_channels`` (one small aggregation per channel).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.functions.columns import recording_id
from somnia.sources import edf
from somnia.sources.settings import (
    ChannelSetting,
    load_channel_settings,
    selected_channels,
    with_listed_rate,
)


def _selection_structs(chosen: list[ChannelSetting]) -> Column:
    """Per file: the first signal index of each chosen label, with its settings and bounds."""
    parts = []
    for s in chosen:
        i = (F.array_position(F.col("labels"), s.channel) - 1).cast("int")
        parts.append(F.struct(
            F.lit(s.channel).alias("channel"),
            i.alias("channel_idx"),
            F.lit(s.position).cast("int").alias("position"),
            F.lit(s.window).cast("int").alias("window"),
            F.lit(s.hop).cast("int").alias("hop"),
            F.get(F.col("physical_mins"), i).alias("physical_min"),
            F.get(F.col("physical_maxs"), i).alias("physical_max"),
            F.get(F.col("digital_mins"), i).alias("digital_min"),
            F.get(F.col("digital_maxs"), i).alias("digital_max"),
            edf.native_rate(F.get(F.col("samples_per_record"), i), F.col("record_seconds")).alias("native_rate"),
        ))
    return F.array(*parts)


def valid_files_with_selection(files: DataFrame, settings: DataFrame | list[ChannelSetting]) -> DataFrame:
    """Files with a ``selection`` array of chosen signals, null unless the file is valid.

    Invalid files keep their row with null ``selection`` and ``content``, so
    generators and decoders skip them. (Filtering on ``valid`` would let Spark
    push the header parse below the projection, re-reading the file per field.)
    """
    conf = settings if isinstance(settings, list) else load_channel_settings(settings)
    chosen = selected_channels(conf)
    checked = edf.with_validation(files, [s.channel for s in chosen])
    return (checked.withColumn("selection", F.when(F.col("valid"), _selection_structs(chosen)))
            .withColumn("content", F.when(F.col("valid"), F.col("content"))))


def selected_contents(files: DataFrame, settings: DataFrame | list[ChannelSetting]) -> DataFrame:
    """What ``selected_series`` needs to decode the selected signals of each file, and the ``reason`` against others."""
    return valid_files_with_selection(files, settings).select(
        "path", "modification_time", "reason", "content", "n_signals", "n_records", "samples_per_record", "selection")


def selected_series(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, dict, np.ndarray]]:
    """Path, selection entry and whole int16 series of every selected signal of the valid files."""
    for batch in batches:
        contents = batch.column("content")
        columns = [batch.column(c).to_pylist() for c in ("path", "n_signals", "n_records", "samples_per_record", "selection")]
        for r, (path, n_signals, n_records, spr, selection) in enumerate(zip(*columns)):
            for s in selection or []:
                yield path, s, edf.decode_channel(contents[r].as_buffer(), n_signals, n_records, spr, s["channel_idx"])


def calibrated(raw: np.ndarray, s: dict) -> np.ndarray:
    """``(v − dmin)/(dmax − dmin)·(pmax − pmin) + pmin`` per sample, in doubles, unclipped; ``s`` holds the four bounds."""
    low, high = float(s["digital_min"]), float(s["digital_max"])
    return (raw.astype(np.float64) - low) / (high - low) * (s["physical_max"] - s["physical_min"]) + s["physical_min"]


def select_channels(files: DataFrame, settings: DataFrame | list[ChannelSetting]) -> DataFrame:
    """The first signal with each selected label in every valid file, with window and hop."""
    sel = valid_files_with_selection(edf.header_listing(files), settings)
    return (sel.select("path", "recording_id", F.explode("selection").alias("s"))
            .select("path", "recording_id", "s.channel", "s.channel_idx", "s.position",
                    "s.window", "s.hop"))


def nominal_rates(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Every catalog signal with its listed rate where the label is listed, else its own.

    The rate only labels frequencies; samples are never touched.
    """
    return with_listed_rate(edf.channel_catalog(files), settings).select(
        "path", "channel_idx", "channel", "native_rate", "listed",
        F.when(F.col("listed"), F.col("nominal_rate").cast("double")).otherwise(F.col("native_rate")).alias("rate"))


def calibratable(pmin: Column, pmax: Column, dmin: Column, dmax: Column) -> Column:
    return pmin.isNotNull() & pmax.isNotNull() & dmin.isNotNull() & dmax.isNotNull() & (dmin != dmax)


BOUNDS = ("physical_min", "physical_max", "digital_min", "digital_max")


def calibrate(chunks: DataFrame) -> DataFrame:
    """Physical values of decoded chunks that carry their four bounds (``signal_chunks``).

    Signals whose bounds are missing or whose digital range is empty are left out.
    This is a column expression, so it adds no Python worker to those that decode and transform.
    """
    physical_min, physical_max, low, high = (F.col(b).cast("double") for b in BOUNDS)
    values = F.transform("samples", lambda v: (v.cast("double") - low) / (high - low) * (physical_max - physical_min) + physical_min)
    return chunks.filter(calibratable(*map(F.col, BOUNDS))) \
        .select("path", "channel_idx", "channel", "start_idx", "n_samples", values.alias("samples"))


def calibrated_selection(files: DataFrame, settings: DataFrame | list[ChannelSetting],
                         chunk: int = edf.CHUNK_SAMPLES, tail: int = 0) -> DataFrame:
    """Calibrated chunks of the selected signals of valid files, with window and hop.

    Only the selected signals are decoded. Window and hop come from the settings
    by label, as literals, so no join is needed. ``tail`` is as in ``signal_chunks``.
    """
    conf = settings if isinstance(settings, list) else load_channel_settings(settings)
    chosen = selected_channels(conf)
    sel = valid_files_with_selection(files, conf)
    decode = sel.withColumn("decode_idx", F.transform("selection", lambda s: s["channel_idx"]))
    cal = calibrate(edf.signal_chunks(decode, chunk, tail))
    windows = F.create_map(*[x for s in chosen for x in (F.lit(s.channel), F.lit(s.window))])
    hops = F.create_map(*[x for s in chosen for x in (F.lit(s.channel), F.lit(s.hop))])
    return (cal.withColumn("recording_id", recording_id(F.col("path")))
            .withColumn("window", F.element_at(windows, F.col("channel")).cast("int"))
            .withColumn("hop", F.element_at(hops, F.col("channel")).cast("int")))


def frame_count_expr(n: Column, d: Column, h: Column) -> Column:
    """``K = min(1 + max(0, ceil((n−d)/h)), ceil(n/h))``; 0 for an empty series."""
    k = F.least(F.lit(1) + F.greatest(F.lit(0), F.ceil((n - d) / h)), F.ceil(n / h))
    return F.when(n > 0, k).otherwise(F.lit(0))


def frame_signals(calibrated: DataFrame, chunk: int = edf.CHUNK_SAMPLES) -> DataFrame:
    """Zero-padded frames ``x[k·h : k·h+d]`` of each channel, one row per frame.

    Input rows are chunks of ``chunk`` samples (``calibrated_selection``) with ``window``
    and ``hop``. A frame belongs to the chunk where it starts. The chunk's tail completes
    frames that run past its end, so it must hold at least ``window - 1`` samples.
    """
    d, h = F.col("window"), F.col("hop")
    start = F.col("start_idx")
    k_total = frame_count_expr(F.col("n_samples"), d, h)
    k_lo = F.ceil(start / h)
    k_hi = F.least(k_total - 1, F.ceil((start + chunk) / h) - 1)
    framed = calibrated.withColumn("k_lo", k_lo).withColumn("k_hi", k_hi).filter(F.col("k_lo") <= F.col("k_hi"))
    framed = framed.withColumn("frame_idx", F.explode(F.sequence("k_lo", "k_hi")))
    piece = F.slice("samples", (F.col("frame_idx") * h - start + 1).cast("int"), d)
    padded = F.concat(piece, F.array_repeat(F.lit(0.0), d - F.size(piece)))
    return framed.select("path", "recording_id", "channel", "window", "hop",
                         F.col("frame_idx").cast("bigint").alias("frame_idx"),
                         padded.alias("samples"))


def flat_channels(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Selected channels whose calibrated series holds a single value."""
    cal = calibrated_selection(files, settings)
    per_channel = (cal.groupBy("path", "recording_id", "channel")
                   .agg(F.min(F.array_min("samples")).alias("lo"),
                        F.max(F.array_max("samples")).alias("hi"),
                        F.max("n_samples").alias("n_samples")))
    return (per_channel.filter(F.col("lo") == F.col("hi"))
            .select("path", "recording_id", "channel", "n_samples",
                    (F.col("lo") + F.lit(0.0)).alias("value")))


def _time_averages(x: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Averages of ``x`` over consecutive spans of ``ratio`` samples that lie wholly within it.

    In units of ``1/b`` sample, span i is ``[i·a, (i+1)·a)`` and sample j is ``[j·b, (j+1)·b)``. Deviations
    from the span's first sample are averaged, so a constant stays exactly the same.
    """
    a, b = ratio.numerator, ratio.denominator
    begin = np.arange(len(x) * b // a, dtype=np.int64) * a
    first = begin // b
    total = np.zeros(len(begin))
    for j in range(-(-a // b) + 1):
        at = first + j
        overlap = np.minimum((at + 1) * b, begin + a) - np.maximum(at * b, begin)
        total += np.maximum(overlap, 0) * (x[np.minimum(at, len(x) - 1)] - x[first])
    return x[first] + total / a


def downsample_signals(files: DataFrame, settings: DataFrame | list[ChannelSetting],
                       chunk: int = edf.CHUNK_SAMPLES) -> DataFrame:
    """Calibrated signals, those recorded faster than their listed rate averaged down to it.

    Each file is decoded in one task, signal by signal, and returned in chunks of ``chunk`` samples.
    Signals that are not listed, or not faster, keep their samples and their own rate.
    """
    conf = settings if isinstance(settings, list) else load_channel_settings(settings)
    listed = {s.channel: s.nominal_rate for s in conf if s.nominal_rate and s.nominal_rate > 0}
    bounds = ("physical_mins", "physical_maxs", "digital_mins", "digital_maxs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content")
            for r, row in enumerate(batch.drop_columns(["content"]).to_pylist()):
                if not contents[r].is_valid:
                    continue
                for i, (label, spr, *ends) in enumerate(zip(row["labels"], row["samples_per_record"], *[row[b] for b in bounds])):
                    if None in ends or ends[2] == ends[3]:
                        continue
                    x = edf.decode_channel(contents[r].as_buffer(), row["n_signals"], row["n_records"], row["samples_per_record"], i)
                    x = calibrated(x, dict(zip(BOUNDS, ends)))
                    seconds = row["record_seconds"]
                    rate = spr / seconds if seconds is not None and seconds > 0 else None
                    target = listed.get(label)
                    if rate is not None and target and rate > target:
                        x, rate = _time_averages(x, spr / (Fraction(repr(seconds)) * target)), float(target)
                    for start in range(0, len(x), chunk):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([row["path"]]), pa.array([i], pa.int32()), pa.array([label]), pa.array([rate], pa.float64()),
                             pa.array([start]), pa.array([len(x)]), pa.array([x[start:start + chunk]], pa.list_(pa.float64()))],
                            names=["path", "channel_idx", "channel", "rate", "start_idx", "n_samples", "samples"])

    src = edf.decodable_files(files).select("path", "content", "n_signals", "n_records", "record_seconds",
                                            "samples_per_record", "labels", *bounds)
    return src.mapInArrow(run, "path string, channel_idx int, channel string, rate double, start_idx bigint, "
                               "n_samples bigint, samples array<double>")
