"""Power in the classical sleep bands, over a whole recording or per scoring epoch.

Both jobs decode a file's selected channels in the task that holds the file, so they
are map-only. Frames are cut and tapered as for the periodograms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.functions import signal_math as sm
from somnia.functions.columns import recording_id
from somnia.operators import signals
from somnia.sources.settings import TAPER_RATIO, ChannelSetting, load_channel_settings

BANDS = {"delta": (0.5, 4.0), "theta": (4.0, 8.0), "alpha": (8.0, 12.0), "sigma": (12.0, 15.0), "beta": (15.0, 30.0)}
"""Sleep bands in Hz, lower end included, upper end excluded."""

EPOCH_SECONDS = 30
FRAMES_AT_ONCE = 4096
"""Frames transformed together, which bounds a task's memory for long recordings."""

_BAND_COLUMNS = ", ".join(f"{b} double" for b in BANDS)


def band_bins(rate: float, window: int) -> list[np.ndarray]:
    """Spectrum bins of each band; empty where the band holds none."""
    freq = np.arange(-(-window // 2)) * rate / window
    return [np.flatnonzero((freq >= lo) & (freq < hi)) for lo, hi in BANDS.values()]


def _arrays(values: np.ndarray) -> list[pa.Array]:
    """One array per band column; NaN stands for a band without bins and becomes null."""
    return [pa.array(v, pa.float64(), from_pandas=True) for v in values.T]


def periodograms_by_band(files: DataFrame, settings: DataFrame | list[ChannelSetting], ratio: float = TAPER_RATIO) -> DataFrame:
    """Mean log power per band of every valid file and selected channel; null where a band has no bin.

    Every bin of the summed spectrum counts once. A channel that is zero throughout gives ``-Infinity``.
    """
    conf = settings if isinstance(settings, list) else load_channel_settings(settings)
    rates = {s.channel: s.nominal_rate for s in conf}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, s, raw in signals.selected_series(batches):
            z = np.fft.fft(sm.frame_sum(signals.calibrated(raw, s), s["window"], s["hop"]) * sm.taper_weights(s["window"], ratio))
            power = sm.log_power(z.real, z.imag)
            means = [power[b].mean() if len(b) else np.nan for b in band_bins(rates[s["channel"]], s["window"])]
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([s["channel"]]), *_arrays(np.array([means]))],
                                             names=["path", "channel", *BANDS])

    out = signals.selected_contents(files, conf).mapInArrow(run, f"path string, channel string, {_BAND_COLUMNS}")
    return out.select("path", recording_id(F.col("path")).alias("recording_id"), "channel", *BANDS)


def _epoch_powers(x: np.ndarray, s: dict, rate: float, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Epochs with frames, their frame counts, and the mean power per epoch and band."""
    window, hop = s["window"], s["hop"]
    k = sm.frame_count(len(x), window, hop)
    epochs, at, n_frames = np.unique(np.floor(np.arange(k) * hop / (EPOCH_SECONDS * s["native_rate"])).astype(np.int64),
                                     return_inverse=True, return_counts=True)
    padded = np.zeros((k - 1) * hop + window)
    padded[:len(x)] = x[:len(padded)]
    frames = np.lib.stride_tricks.sliding_window_view(padded, window)[::hop]
    taper, bins = sm.taper_weights(window, ratio), band_bins(rate, window)
    total = np.zeros((len(epochs), len(bins)))
    for start in range(0, k, FRAMES_AT_ONCE):
        z = np.fft.fft(frames[start:start + FRAMES_AT_ONCE] * taper, axis=1)
        power = z.real ** 2 + z.imag ** 2
        for j, b in enumerate(bins):
            per_frame = power[:, b].mean(axis=1) if len(b) else np.full(len(power), np.nan)
            total[:, j] += np.bincount(at[start:start + FRAMES_AT_ONCE], per_frame, len(epochs))
    return epochs, n_frames, total / n_frames[:, None]


def band_power_by_epoch(files: DataFrame, settings: DataFrame | list[ChannelSetting], ratio: float = TAPER_RATIO) -> DataFrame:
    """Mean power per band, channel and 30-second epoch of every valid file.

    A frame belongs to the epoch in which it starts. Powers are averaged over the
    epoch's frames and the band's bins, so frames out of phase do not cancel.
    """
    conf = settings if isinstance(settings, list) else load_channel_settings(settings)
    rates = {s.channel: s.nominal_rate for s in conf}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, s, raw in signals.selected_series(batches):
            epochs, n_frames, power = _epoch_powers(signals.calibrated(raw, s), s, rates[s["channel"]], ratio)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(epochs)), pa.array([s["channel"]] * len(epochs)), pa.array(epochs), pa.array(n_frames, pa.int64()),
                 *_arrays(power)], names=["path", "channel", "epoch", "n_frames", *BANDS])

    schema = f"path string, channel string, epoch bigint, n_frames bigint, {_BAND_COLUMNS}"
    out = signals.selected_contents(files, conf).mapInArrow(run, schema)
    return out.select("path", recording_id(F.col("path")).alias("recording_id"), "channel", "epoch", "n_frames", *BANDS)
