"""Spectral features: tapered frame spectra, their complex sum, log power and resampling.

``periodograms`` is the production path. Every file is one row, so each task
decodes, calibrates and frame-sums the selected channels of its files in NumPy
and takes one FFT per channel. It is a map-only stage with no shuffle. Because
the taper and the DFT are linear, the sum of per-frame spectra equals the DFT of
the tapered sum of frames.

The step-by-step operators (``taper_frames`` … ``resample_bins``) expose every
intermediate table for inspection and testing; composed, they equal
``periodograms``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnia.functions import signal_math as sm
from somnia.functions.columns import recording_id, safe_log
from somnia.functions.vectors import in_pieces
from somnia.operators import signals
from somnia.sources import ranges
from somnia.sources.settings import (
    RESOLUTION,
    TAPER_RATIO,
    ChannelSetting,
    load_channel_settings,
    nominal_rate_map,
    selected_channels,
)

FILE_SPECTRA_SCHEMA = "path string, modification_time timestamp, reason string, channel string, log_power array<double>"


def _settings(settings: DataFrame | list[ChannelSetting]) -> list[ChannelSetting]:
    return settings if isinstance(settings, list) else load_channel_settings(settings)


def _file_spectra(batches: Iterator[pa.RecordBatch], ratio: float, resolution: int) -> Iterator[pa.RecordBatch]:
    about = ["path", "modification_time", "reason"]
    for batch in batches:
        for r in range(batch.num_rows):
            file = batch.slice(r, 1)
            if file.column("reason")[0].is_valid:
                found = [(None, None)]
            else:
                found = [(s["channel"], sm.channel_log_spectrum(signals.calibrated(raw, s), s["window"], s["hop"], ratio, resolution))
                         for _, s, raw in signals.selected_series(iter([file]))]
            channels, spectra = zip(*found)
            repeated = pa.array([0] * len(found))
            yield pa.RecordBatch.from_arrays(
                [*(file.column(c).take(repeated) for c in about), pa.array(channels, pa.string()),
                 pa.array(spectra, pa.list_(pa.float64()))], names=[*about, "channel", "log_power"])


def file_spectra(files: DataFrame, settings: DataFrame | list[ChannelSetting],
                 ratio: float = TAPER_RATIO, resolution: int = RESOLUTION) -> DataFrame:
    """What one reading of the files gives: a spectrum for each selected channel of a valid
    file, and a single row with the ``reason`` for any other file."""
    conf = _settings(settings)
    for s in selected_channels(conf):
        sm.check_spectral_params(s.window, s.hop, ratio, resolution)
    return signals.selected_contents(files, conf).mapInArrow(lambda it: _file_spectra(it, ratio, resolution), FILE_SPECTRA_SCHEMA)


def valid_spectra(results: DataFrame) -> DataFrame:
    """The spectra among the rows of ``file_spectra``."""
    return results.filter("reason is null").select(
        "path", recording_id(F.col("path")).alias("recording_id"), "channel", "log_power", "modification_time")


def periodograms(files: DataFrame, settings: DataFrame | list[ChannelSetting],
                 ratio: float = TAPER_RATIO, resolution: int = RESOLUTION) -> DataFrame:
    """Per valid file and selected channel, the resampled log power spectrum.

    Invalid files are skipped (``file_spectra`` gives the reasons); byte-identical
    copies give their own rows.
    """
    return valid_spectra(file_spectra(files, settings, ratio, resolution)).drop("modification_time")


PART_BYTES = 64 << 20
"""Recorded bytes that one task reads of a file."""


def _part_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each selected channel, the summed frames that begin in one part of a recording."""
    for batch in batches:
        for row in batch.to_pylist():
            spr, n_records = row["samples_per_record"], row["n_records"]
            offsets = np.concatenate([[0], np.cumsum(spr)])
            chosen = row["selection"]
            beyond = max(-(-s["window"] // spr[s["channel_idx"]]) for s in chosen)  # records that the last frames run into
            count = min(row["n_part"] + beyond, n_records - row["first"])
            records = ranges.read_records(row["path"], row["n_signals"], spr, row["first"], count)
            for s in chosen:
                i = s["channel_idx"]
                begin, end = row["first"] * spr[i], min(row["first"] + row["n_part"], n_records) * spr[i]
                sums = sm.part_frame_sum(records[:, offsets[i]:offsets[i + 1]].ravel(), begin, end, n_records * spr[i], s["window"], s["hop"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([s], batch.schema.field("selection").type.value_type), *(pa.array([v]) for v in sums)],
                    names=["path", "s", "total", "reached"])


def folder_periodograms(headers: DataFrame, settings: DataFrame | list[ChannelSetting], ratio: float = TAPER_RATIO,
                        resolution: int = RESOLUTION, part_bytes: int = PART_BYTES) -> DataFrame:
    """``periodograms`` of files that are read in parts, for recordings of any length.

    ``headers`` is the listing of ``ranges.read_recording_headers``. Every file is divided into runs of records, which
    are read where they lie and dealt over the cluster; one row of sums per channel and run is shuffled.
    """
    conf = _settings(settings)
    for s in selected_channels(conf):
        sm.check_spectral_params(s.window, s.hop, ratio, resolution)
    valid = signals.valid_files_with_selection(headers, conf).select(
        "path", "n_signals", "n_records", "samples_per_record", "selection")
    record_bytes = 2 * F.aggregate("samples_per_record", F.lit(0).cast("long"), lambda a, v: a + v)
    parts = valid.withColumn("n_part", F.greatest(F.lit(1), F.floor(F.lit(part_bytes) / record_bytes)).cast("long")) \
        .withColumn("first", F.explode(F.when(F.col("selection").isNotNull(), F.sequence(F.lit(0).cast("long"), F.col("n_records") - 1, F.col("n_part")))))
    chosen = parts.schema["selection"].dataType.elementType
    sums = parts.repartition("path", "first").mapInArrow(_part_sums, T.StructType([
        T.StructField("path", T.StringType()), T.StructField("s", chosen),
        T.StructField("total", T.ArrayType(T.LongType())), T.StructField("reached", T.ArrayType(T.LongType()))]))

    def spectrum(rows: pa.Table) -> pa.Table:
        total, reached = (np.sum([np.asarray(v.values) for v in rows[c]], axis=0) for c in ("total", "reached"))
        s = rows["s"][0].as_py()
        mean = total / np.maximum(reached, 1)
        power = sm.log_spectrum(signals.calibrated(mean, s) * reached, ratio, resolution)
        return pa.table({"path": [rows["path"][0].as_py()], "channel": [s["channel"]], "log_power": [power.tolist()]})

    found = sums.groupBy("path", "s.channel").applyInArrow(spectrum, "path string, channel string, log_power array<double>")
    return found.select("path", recording_id(F.col("path")).alias("recording_id"), "channel", "log_power")


# ------------------------------------------------------------- step by step

def frames(files: DataFrame, settings: DataFrame | list[ChannelSetting]) -> DataFrame:
    """Frames of the calibrated selected channels (see ``signals.frame_signals``)."""
    conf = _settings(settings)
    widest = max(s.window for s in selected_channels(conf))
    return signals.frame_signals(signals.calibrated_selection(files, conf, tail=widest - 1))


def _by_length(samples: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The frames of each length as a matrix, with the places of its values in the flat array."""
    offsets = np.asarray(samples.offsets)
    lengths = np.diff(offsets)
    values = samples.values.to_numpy(zero_copy_only=False)
    for d in np.unique(lengths[lengths > 0]):
        places = offsets[:-1][lengths == d][:, None] + np.arange(d)
        yield places, values[places]


def _with_lists(batch: pa.RecordBatch, **lists: np.ndarray) -> pa.RecordBatch:
    """The batch with ``samples`` replaced by lists of the same lengths over other values."""
    offsets = pa.array(np.asarray(batch.column("samples").offsets), pa.int32())
    names = [n for n in batch.schema.names if n != "samples"]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(n) for n in names), *(pa.ListArray.from_arrays(offsets, pa.array(v)) for v in lists.values())],
        names=[*names, *lists])


def _other_fields(frames: DataFrame) -> list[T.StructField]:
    return [f for f in frames.schema.fields if f.name != "samples"]


def taper_frames(framed: DataFrame, ratio: float = TAPER_RATIO) -> DataFrame:
    """Multiply every frame element-wise by the periodic Tukey taper of its length."""
    def taper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            out = np.zeros(len(batch.column("samples").values))
            for places, rows in _by_length(batch.column("samples")):
                out[places] = rows * sm.taper_weights(rows.shape[1], ratio)
            yield _with_lists(batch, samples=out)

    doubles = T.StructField("samples", T.ArrayType(T.DoubleType()))
    return framed.mapInArrow(taper, T.StructType([*_other_fields(framed), doubles]))


def _dft_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        out = np.zeros(len(batch.column("samples").values), dtype=complex)
        for places, rows in _by_length(batch.column("samples")):
            out[places] = np.fft.fft(rows, axis=1)
        yield _with_lists(batch, re=out.real.copy(), im=out.imag.copy())


def frame_spectra(tapered: DataFrame) -> DataFrame:
    """Unnormalised forward DFT of every frame, as ``re`` and ``im`` arrays."""
    doubles = T.ArrayType(T.DoubleType())
    schema = T.StructType([*_other_fields(tapered), T.StructField("re", doubles), T.StructField("im", doubles)])
    return tapered.mapInArrow(_dft_batches, schema)


def _channel_sums(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """One row for each run of frames of the same channel, with their sum."""
    for batch in batches:
        first = 0
        for _, run in groupby(zip(*(batch.column(k).to_pylist() for k in keys))):
            n = len(list(run))
            frames = batch.slice(first, n)
            sums = [frames.column(c).flatten().to_numpy(zero_copy_only=False).reshape(n, -1).sum(axis=0) for c in ("re", "im")]
            yield pa.RecordBatch.from_arrays(
                [*(frames.column(k).slice(0, 1) for k in keys), *(pa.array([v], pa.list_(pa.float64())) for v in sums)],
                names=[*keys, "re", "im"])
            first += n


def sum_spectra(spectra: DataFrame, keys: tuple[str, ...] = ("path", "recording_id", "channel")) -> DataFrame:
    """Bin-wise complex sum over all frames of a channel, which have equal lengths.

    Frames are added up where they lie; only sums are shuffled, one per channel and batch of frames.
    """
    partial = spectra.select(*keys, "re", "im")
    schema = partial.schema

    def total(sums: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_channel_sums(iter(sums.combine_chunks().to_batches()), keys))

    return partial.mapInArrow(lambda it: _channel_sums(it, keys), schema).groupBy(*keys).applyInArrow(total, schema)


def log_power(summed: DataFrame) -> DataFrame:
    """``ln(re² + im²)`` per bin; ``-Infinity`` where the bin is exactly zero."""
    power = F.zip_with("re", "im", lambda a, b: a * a + b * b)
    return summed.withColumn("power", F.transform(power, safe_log)).drop("re", "im")


def resample_expr(power: Column, resolution: int) -> Column:
    """``power[trunc(step·q)]`` for ``q < R``, ``step = (d div 2 − 1)/(R − 1)`` in doubles."""
    step = ((F.size(power) / 2).cast("int") - 1).cast("double") / F.lit(float(resolution - 1))
    return F.transform(F.sequence(F.lit(0), F.lit(resolution - 1)),
                       lambda q: F.get(power, (step * q.cast("double")).cast("int")))


def resample_bins(powered: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """Pick ``resolution`` values from the lower half of each log power spectrum."""
    return powered.withColumn("log_power", resample_expr(F.col("power"), resolution)).drop("power")


def frequency_axis(files: DataFrame, settings: DataFrame | list[ChannelSetting]) -> DataFrame:
    """Frequency of each DFT bin of every selected channel, from its nominal rate.

    ``b·rate/d`` for ``b < ceil(d/2)``, otherwise ``(b − d)·rate/d``. Selected
    channels are listed in the settings, so their rate is always the listed one
    (a 250 Hz ECG is still labelled 125 Hz).
    """
    conf = _settings(settings)
    rates = nominal_rate_map(conf)
    d = F.col("window")

    def freq(b: Column) -> Column:
        return F.when(b < F.ceil(d / 2), b * F.col("rate") / d).otherwise((b - d) * F.col("rate") / d)
    return (signals.select_channels(files, conf)
            .withColumn("rate", F.element_at(rates, F.col("channel")).cast("double"))
            .select("path", "channel", "rate",
                    F.transform(F.sequence(F.lit(0), d - 1), freq).alias("freq")))
