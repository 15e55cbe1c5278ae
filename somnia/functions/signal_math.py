"""NumPy kernels that run inside Spark tasks (``mapInArrow``) on whole channels.

They are the per-partition helpers of the spectral jobs; Spark distributes the
files and channels, these only do the vectorised arithmetic for one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np


def frame_count(n: int, window: int, hop: int) -> int:
    """Number of frames ``K = min(1 + max(0, ceil((n-d)/h)), ceil(n/h))``.

    A short last frame exists only if it holds a sample that no earlier frame
    holds; an empty series has no frame.
    """
    if n <= 0:
        return 0
    return min(1 + max(0, -(-(n - window) // hop)), -(-n // hop))


def taper_weights(window: int, ratio: float) -> np.ndarray:
    """Periodic Tukey taper: ``u = j/d``; cosine ramps of width ``r/2`` at both ends."""
    u = np.arange(window, dtype=np.float64) / window
    w = np.ones(window, dtype=np.float64)
    if ratio <= 0:
        return w
    k = 2.0 * math.pi / ratio
    head = u < ratio / 2
    tail = u >= 1 - ratio / 2
    w[head] = 0.5 * (1 + np.cos(k * (u[head] - ratio / 2)))
    w[tail] = 0.5 * (1 + np.cos(k * (u[tail] - 1 + ratio / 2)))
    return w


def frame_sum(x: np.ndarray, window: int, hop: int) -> np.ndarray:
    """Element-wise sum of all zero-padded frames ``x[k*h : k*h + d]`` of a series."""
    k = frame_count(len(x), window, hop)
    if k == 0:
        return np.zeros(window, dtype=np.float64)
    span = (k - 1) * hop + window
    padded = np.zeros(span, dtype=np.float64)
    m = min(len(x), span)
    padded[:m] = x[:m]
    frames = np.lib.stride_tricks.sliding_window_view(padded, window)[::hop][:k]
    return frames.sum(axis=0)


def log_power(re: np.ndarray, im: np.ndarray) -> np.ndarray:
    """``ln(re^2 + im^2)``, ``-Infinity`` where the bin is exactly zero."""
    p = re * re + im * im
    with np.errstate(divide="ignore"):
        return np.log(p)


def resample_index(window: int, resolution: int) -> np.ndarray:
    """Bins picked by truncated even spacing over the lower half (Nyquist excluded).

    ``step = (d div 2 - 1)/(R - 1)`` as a double, multiplied by ``q`` before truncation.
    """
    step = (window // 2 - 1) / (resolution - 1)
    q = np.arange(resolution, dtype=np.float64)
    return np.trunc(step * q).astype(np.int64)


def channel_log_spectrum(x: np.ndarray, window: int, hop: int, ratio: float,
                         resolution: int) -> np.ndarray:
    """Resampled log power of the summed tapered frame spectra of one channel.

    The taper and the DFT are linear, so summing the frames first and
    transforming once equals summing the per-frame spectra.
    """
    return log_spectrum(frame_sum(x, window, hop), ratio, resolution)


def log_spectrum(frame_total: np.ndarray, ratio: float, resolution: int) -> np.ndarray:
    """Resampled log power of the summed frames of one channel."""
    window = len(frame_total)
    z = np.fft.fft(frame_total * taper_weights(window, ratio))
    return log_power(z.real, z.imag)[resample_index(window, resolution)]


def check_spectral_params(window: int, hop: int, ratio: float, resolution: int) -> None:
    if window is None or hop is None or window < 2 or hop < 1:
        raise ValueError(f"window must be >= 2 and hop >= 1, got window={window}, hop={hop}")
    if not 0.0 <= ratio <= 1.0:
        raise ValueError(f"taper ratio must lie in [0, 1], got {ratio}")
    if resolution < 2:
        raise ValueError(f"resolution must be >= 2, got {resolution}")


def part_frame_sum(raw: np.ndarray, start: int, end: int, n: int, window: int, hop: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the frames that begin at samples ``start`` to ``end - 1`` of a series of ``n``, and how many frames reach each place.

    ``raw`` holds the whole numbers from ``start`` on, as far as those frames go. Whole numbers
    add up without error, so the total over all parts does not depend on where they are cut.
    """
    total, reached = np.zeros(window, dtype=np.int64), np.zeros(window, dtype=np.int64)
    first, last = -(-start // hop), min(-(-end // hop), frame_count(n, window, hop))
    if first >= last:
        return total, reached
    begin = first * hop - start
    padded = np.zeros((last - first - 1) * hop + window, dtype=np.int64)
    own = raw[begin:begin + len(padded)]
    padded[:len(own)] = own
    frames = np.lib.stride_tricks.sliding_window_view(padded, window)[::hop]
    there = len(own) - hop * np.arange(last - first)
    return frames.sum(axis=0), np.count_nonzero(np.arange(window) < there[:, None], axis=0)


def frame_spectra(x: np.ndarray, window: int, hop: int, ratio: float, at_once: int = 4096) -> Iterator[np.ndarray]:
    """Spectra of the tapered frames of a series, some at a time, one row per frame."""
    k = frame_count(len(x), window, hop)
    padded = np.zeros(max(k - 1, 0) * hop + window)
    padded[:len(x)] = x[:len(padded)]
    frames = np.lib.stride_tricks.sliding_window_view(padded, window)[::hop]
    for start in range(0, k, at_once):
        yield np.fft.fft(frames[start:min(start + at_once, k)] * taper_weights(window, ratio), axis=1)
