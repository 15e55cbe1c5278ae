"""Jobs over recordings, compared with plain NumPy on made-up files."""

from fractions import Fraction

import numpy as np
import pytest
from edf_factory import LISTING_SCHEMA, edf_bytes, listing_rows, three_channels

from somnia.functions import signal_math as sm
from somnia.operators import bands, checks, signals
from somnia.sources.settings import ChannelSetting

CONF = [ChannelSetting(c, 125, k, 250, 125) for k, c in enumerate(("EEG", "ECG", "EMG"))]


def _listing(spark, files):
    return spark.createDataFrame(listing_rows(files), LISTING_SCHEMA)


def _settings(spark):
    return spark.createDataFrame([(s.channel, s.nominal_rate, s.position, s.window, s.hop) for s in CONF],
                                 "channel string, nominal_rate int, position int, window int, hop int")


def _frame_powers(raw):
    x = (raw.astype(float) + 32768) / 65535 * 250 - 125
    n = sm.frame_count(len(x), 250, 125)
    x = np.append(x, np.zeros(250))
    z = np.array([np.fft.fft(x[k * 125:k * 125 + 250] * sm.taper_weights(250, 0.25)) for k in range(n)])
    return z


def test_band_power_equals_framewise_spectra(spark):
    header, data = three_channels(70, np.random.default_rng(1))
    files = _listing(spark, {"sls3-1.edf": edf_bytes(header, 70, data=data), "notes.txt": b"no recording"})
    z = _frame_powers(data[0])
    alpha = slice(16, 24)
    found = bands.periodograms_by_band(files, CONF).filter("channel = 'EEG'").first()
    assert found.alpha == pytest.approx(np.log(np.abs(z.sum(axis=0)) ** 2)[alpha].mean())
    epochs = {r.epoch: r for r in bands.band_power_by_epoch(files, CONF).filter("channel = 'EEG'").collect()}
    assert [epochs[e].n_frames for e in range(3)] == [30, 30, len(z) - 60]
    for e, r in epochs.items():
        assert r.alpha == pytest.approx((np.abs(z[e * 30:e * 30 + 30]) ** 2)[:, alpha].mean())


def test_band_without_bins_is_null(spark):
    header, data = three_channels(4, np.random.default_rng(2))
    slow = [ChannelSetting(s.channel, 20, s.position, 250, 125) for s in CONF]
    row = bands.periodograms_by_band(_listing(spark, {"sls3-1.edf": edf_bytes(header, 4, data=data)}), slow).first()
    assert row.sigma is None and row.beta is None and row.alpha is not None


@pytest.mark.parametrize("x, ratio, want", [([1, 3, 5, 9, 4], 2, [2, 7]), ([1, 2, 3], Fraction(3, 2), [4 / 3, 8 / 3]),
                                            ([0.1] * 9, 3, [0.1] * 3), ([5], 2, [])])
def test_time_averages(x, ratio, want):
    assert signals._time_averages(np.array(x, dtype=float), Fraction(ratio)) == pytest.approx(want, abs=1e-15)


def test_only_faster_signals_are_downsampled(spark):
    header, data = three_channels(3, np.random.default_rng(3), spr=(125, 250, 100), extra=[{"label": "LIGHT", "spr": 1}])
    files = _listing(spark, {"sls3-1.edf": edf_bytes(header, 3, data=data)})
    rows = signals.downsample_signals(files, CONF, chunk=200).collect()
    got = {(r.channel, r.start_idx): (r.rate, r.n_samples, len(r.samples)) for r in rows}
    assert got == {("EEG", 0): (125.0, 375, 200), ("EEG", 200): (125.0, 375, 175), ("ECG", 0): (125.0, 375, 200),
                   ("ECG", 200): (125.0, 375, 175), ("EMG", 0): (100.0, 300, 200), ("EMG", 200): (100.0, 300, 100),
                   ("LIGHT", 0): (1.0, 3, 3)}
    ecg = np.concatenate([r.samples for r in sorted(rows, key=lambda r: r.start_idx) if r.channel == "ECG"])
    assert np.allclose(ecg, ((data[1].astype(float) + 32768) / 65535 * 250 - 125).reshape(-1, 2).mean(axis=1))


def test_duration_counts_complete_records_only(spark):
    header, data = three_channels(60, np.random.default_rng(4))
    whole = edf_bytes(header, 60, data=data)
    size = (len(whole) - 1024) // 60
    files = _listing(spark, {"a.edf": whole, "b.edf": whole[:1024 + size * 30 + 7], "c.edf": edf_bytes(header, 60, records_field=-1),
                             "d.edf": b"junk", "e.edf": edf_bytes(header, 60, record_seconds="0")})
    got = {r.path[-5]: (r.hours, r.stored_hours) for r in checks.recording_duration_report(files).collect()}
    assert got == {"a": (1 / 60, 1 / 60), "b": (1 / 60, 1 / 120), "c": (None, 1 / 60), "d": (None, None), "e": (None, None)}


def test_quality_of_a_clipped_and_a_flat_signal(spark):
    header, data = three_channels(2, np.random.default_rng(5))
    data[0] = np.arange(250, dtype=np.int16)
    data[0][100:150] = 32767
    data[1][:] = 7
    files = _listing(spark, {"sls3-1.edf": edf_bytes(header, 2, data=data)})
    got = {r.channel: (r.n_samples, r.clipped_share, r.longest_flat_seconds)
           for r in checks.signal_quality_report(files, _settings(spark)).collect()}
    assert got["EEG"] == (250, 0.2, 0.4) and got["ECG"] == (250, 0.0, 2.0)
