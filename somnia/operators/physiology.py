"""What the signals say about the body: heartbeats, falls of blood oxygen, and signals that move together.

One file is decoded in one task and gives some rows; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.functions import signal_math as sm
from somnia.functions.columns import recording_id
from somnia.operators import signals
from somnia.sources import edf
from somnia.sources.settings import TAPER_RATIO, ChannelSetting

REFRACTORY_SECONDS, AROUND_SECONDS = 0.25, 2
"""No two beats are closer than the first; a beat stands out among the samples within the second."""
LONGEST_INTERVAL = 2000
"""Milliseconds between beats beyond which the signal was lost."""
FALL, FALL_SECONDS, BEFORE_SECONDS = 3, 10, 120
"""Percent that saturation falls by, for how long at least, from its highest value in the time before."""


def _extreme(x: np.ndarray, before: int, after: int, highest: bool) -> np.ndarray:
    """For each sample the highest (or lowest) from ``before`` earlier to ``after`` later ones, itself included.

    Window lengths double from step to step, so the work grows with their logarithm.
    """
    pick, outside = (np.maximum, -np.inf) if highest else (np.minimum, np.inf)
    size = before + after + 1
    out = np.concatenate([np.full(before, outside), x, np.full(after, outside)])
    done = 1
    while done < size:
        step = min(done, size - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def heartbeats(x: np.ndarray, rate: float) -> np.ndarray:
    """Places of the beats in an ECG: highest among their neighbours, and above the middle of the range around them."""
    near, around = int(REFRACTORY_SECONDS * rate), int(AROUND_SECONDS * rate)
    if not len(x):
        return np.empty(0, dtype=np.int64)
    earlier = np.concatenate([[-np.inf], _extreme(x, near - 1, 0, True)[:-1]]) if near else np.full(len(x), -np.inf)
    middle = (_extreme(x, around, around, True) + _extreme(x, around, around, False)) / 2
    return np.flatnonzero((x > earlier) & (x >= _extreme(x, 0, near, True)) & (x > middle))


def _variability(beats: np.ndarray, rate: float) -> tuple[float | None, float | None, float | None]:
    """Heart rate, deviation of the intervals, and the root mean square of their changes."""
    intervals = np.diff(beats) * 1000 / rate
    whole = intervals <= LONGEST_INTERVAL
    changes = np.diff(intervals)[whole[1:] & whole[:-1]]
    kept = intervals[whole]
    if not len(kept):
        return None, None, None
    return 60_000 / kept.mean(), kept.std(), float(np.sqrt(np.mean(changes ** 2))) if len(changes) else None


def heart_rate_variability(files: DataFrame, settings: DataFrame | list[ChannelSetting], channel: str = "ECG") -> DataFrame:
    """``path, recording_id, n_beats, heart_rate, sdnn, rmssd`` of every valid file.

    Intervals are in milliseconds; those over two seconds are gaps. What no interval supports is null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, s, raw in signals.selected_series(batches):
            if s["channel"] == channel:
                beats = heartbeats(signals.calibrated(raw, s), s["native_rate"])
                row = (path, len(beats), *_variability(beats, s["native_rate"]))
                yield pa.RecordBatch.from_arrays([pa.array([row[0]]), pa.array([row[1]]), *(pa.array([v], pa.float64()) for v in row[2:])],
                                                 names=["path", "n_beats", "heart_rate", "sdnn", "rmssd"])

    found = signals.selected_contents(files, settings).mapInArrow(run, "path string, n_beats bigint, heart_rate double, sdnn double, rmssd double")
    return found.select("path", recording_id(F.col("path")).alias("recording_id"), "n_beats", "heart_rate", "sdnn", "rmssd")


def falls(x: np.ndarray, rate: float) -> np.ndarray:
    """How far each sample lies below the highest of the two minutes before it; never below the one before."""
    before = max(int(BEFORE_SECONDS * rate), 1)
    return np.concatenate([[0.0], _extreme(x, before - 1, 0, True)[:-1] - x[1:]]) if len(x) else x


def oxygen_desaturations(files: DataFrame, channel: str = "SaO2") -> DataFrame:
    """``path, recording_id, hours, n_desaturations, per_hour, deepest_fall, share_below_90`` from the first signal of that label.

    A desaturation is a stretch of at least ten seconds in which saturation stays three percent or more below its
    earlier height. Files without a usable signal have no row.
    """
    i = (F.array_position("labels", channel) - 1).cast("int")
    bounds = [F.get(c, i).alias(name) for c, name in zip(("physical_mins", "physical_maxs", "digital_mins", "digital_maxs"), signals.BOUNDS)]
    rate = edf.native_rate(F.get("samples_per_record", i), F.col("record_seconds"))
    usable = F.when((i >= 0) & signals.calibratable(*bounds) & rate.isNotNull(), F.col("content"))
    src = edf.decodable_files(files).select("path", usable.alias("content"), "n_signals", "n_records", "samples_per_record",
                                            i.alias("channel_idx"), rate.alias("rate"), *bounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content")
            for r, row in enumerate(batch.drop_columns(["content"]).to_pylist()):
                if not contents[r].is_valid:
                    continue
                raw = edf.decode_channel(contents[r].as_buffer(), row["n_signals"], row["n_records"], row["samples_per_record"], row["channel_idx"])
                x = signals.calibrated(raw, row)
                fall = falls(x, row["rate"])
                edges = np.flatnonzero(np.diff(np.concatenate([[False], fall >= FALL, [False]])))
                n = int(np.count_nonzero(edges[1::2] - edges[::2] >= FALL_SECONDS * row["rate"]))
                hours = len(x) / (3600 * row["rate"])
                yield pa.RecordBatch.from_pylist([{"path": row["path"], "hours": hours, "n_desaturations": n, "per_hour": n / hours,
                                                   "deepest_fall": float(fall.max()), "share_below_90": float(np.mean(x < 90))}])

    found = src.mapInArrow(run, "path string, hours double, n_desaturations bigint, per_hour double, deepest_fall double, share_below_90 double")
    return found.select("path", recording_id(F.col("path")).alias("recording_id"), *found.columns[1:])


def _coherence(a: np.ndarray, b: np.ndarray, window: int, hop: int, ratio: float) -> np.ndarray:
    """Coherence per bin of the lower half; NaN where a signal has no power at all."""
    half = window // 2 + 1
    together, own_a, own_b = np.zeros(half, dtype=complex), np.zeros(half), np.zeros(half)
    for x, y in zip(*(sm.frame_spectra(v, window, hop, ratio) for v in (a, b))):
        x, y = x[:, :half], y[:, :half]
        together += (x * y.conj()).sum(axis=0)
        own_a += (np.abs(x) ** 2).sum(axis=0)
        own_b += (np.abs(y) ** 2).sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where((own_a > 0) & (own_b > 0), np.minimum(np.abs(together) ** 2 / own_a / own_b, 1.0), np.nan)


def channel_coherence(files: DataFrame, settings: DataFrame | list[ChannelSetting], ratio: float = TAPER_RATIO) -> DataFrame:
    """``path, recording_id, channel_a, channel_b, coherence`` for every two selected channels with equal frames and rate.

    Coherence is 1 where two signals keep the same relation in all frames, and 0 where they have none. It is null where a signal is silent.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, found in groupby(signals.selected_series(batches), key=lambda f: f[0]):
            series = sorted(((s, signals.calibrated(raw, s)) for _, s, raw in found), key=lambda f: f[0]["position"])
            for (a, x), (b, y) in combinations(series, 2):
                if all(a[k] == b[k] for k in ("window", "hop", "native_rate")):
                    values = pa.array(_coherence(x, y, a["window"], a["hop"], ratio), from_pandas=True)
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([a["channel"]]), pa.array([b["channel"]]),
                                                      pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)],
                                                     names=["path", "channel_a", "channel_b", "coherence"])

    found = signals.selected_contents(files, settings).mapInArrow(run, "path string, channel_a string, channel_b string, coherence array<double>")
    return found.select("path", recording_id(F.col("path")).alias("recording_id"), "channel_a", "channel_b", "coherence")
