"""Repair, outcome checks, coherence and significance against plain Python."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from edf_factory import LISTING_SCHEMA, edf_bytes, listing_rows, three_channels

from somnia.functions import signal_math as sm
from somnia.operators import physiology, significance
from somnia.sources import outcomes, ranges, repair
from somnia.sources.settings import ChannelSetting

CONF = [ChannelSetting(c, 125, k, 250, 125) for k, c in enumerate(("EEG", "ECG", "EMG"))]


def _listing(spark, files):
    return spark.createDataFrame(listing_rows(files), LISTING_SCHEMA)


def test_damaged_recordings_are_written_anew(spark, scratch):
    header, data = three_channels(5, np.random.default_rng(1))
    good = edf_bytes(header, 5, data=data)
    unknown = edf_bytes(header, 5, records_field="-1", data=data)
    files = {"a-1.edf": good, "a-2.edf": good + b"xx", "a-3.edf": unknown, "a-4.edf": good[:-1], "a-5.edf": good[:1024 + 700], "a-6.edf": good[:600], "n.txt": b"no"}
    written, beyond = repair.repair_edf_files(_listing(spark, files), f"file://{scratch}/new")
    got = {r.path[-7:-4]: r for r in written.collect()}
    assert {k: (r.n_records, r.changed) for k, r in got.items()} == {"a-1": (5, False), "a-2": (5, True), "a-3": (5, True), "a-4": (4, True)}
    assert got["a-2"].md5 == got["a-3"].md5 == hashlib.md5(good).hexdigest()
    assert {r.path[-7:] for r in beyond.collect()} == {"a-5.edf", "a-6.edf", "1/n.txt"}
    folder = f"{scratch}/new/data/psg/site01"
    assert sorted(os.listdir(folder)) == ["a-1.edf", "a-2.edf", "a-3.edf", "a-4.edf"]
    for r in got.values():
        content = open(f"{folder}/{r.path[-7:]}", "rb").read()
        assert (len(content), hashlib.md5(content).hexdigest()) == (r.length, r.md5)
    again = repair.repair_edf_files(ranges.edf.read_recording_folder(spark, folder), f"file://{scratch}/again")[0].collect()
    assert len(again) == 4 and not any(r.changed for r in again)


def test_contradictions_between_outcomes(spark):
    rows = [(1, 0, 0, 0, None, 0, 0, 1), (1, 0, 0, 0, None, 0, 0, 1), (2, 1, 1, 0, 0, 0, 0, None), (3, 1, None, 0, 0, 0, 0, 1),
            (4, None, 0, 0, 0, 0, 0, 1), (5, 0, 1, 0, 0, 0, 0, 1), (6, 1, 0, 0, 0, 0, 0, 1), (7, 1, 0, 1, 0, 0, 0, 1), (8, 1, 0, 0, 0, 0, 1, 1),
            (9, 0, 0, 0, 0, 0, 0, 1), (9, 1, 1, 0, 0, 0, 0, 1), (10, 1, 2, 1, 0, 0, 0, 1), (11, 1, 1, 0, 0, 0, 0, 5)]
    table = spark.createDataFrame(rows, "nsrrid long, any_cvd int, any_chd int, mi int, stroke int, chf int, cvd_death int, vital int")
    got = outcomes.validate_outcomes(table).collect()
    assert Counter(r.nsrrid for r in got) == Counter(r[0] for r in rows)
    assert {r.nsrrid for r in got if r.valid} == {1, 2, 3} and all(r.valid == (r.reason is None) for r in got)
    assert len({r.reason for r in got}) == 8


def test_coherence_follows_the_definition(spark):
    rng = np.random.default_rng(3)
    header, data = three_channels(9, rng)
    data[1] = (data[0] // 2 + rng.integers(-200, 200, len(data[0]))).astype(np.int16)
    slow, other = three_channels(9, rng, spr=(125, 250, 125))
    files = _listing(spark, {"s-1.edf": edf_bytes(header, 9, data=data), "s-2.edf": edf_bytes(header, 1, data=[d[:125] for d in data]), "s-3.edf": edf_bytes(slow, 9, data=other)})
    got = {(r.recording_id, r.channel_a, r.channel_b): r.coherence for r in physiology.channel_coherence(files, CONF).collect()}
    pairs = [("EEG", "ECG"), ("EEG", "EMG"), ("ECG", "EMG")]
    assert set(got) == {(i, *p) for i in ("s-1", "s-2") for p in pairs} | {("s-3", "EEG", "EMG")}
    assert np.allclose(got["s-2", "EEG", "ECG"], 1)
    x = [(d.astype(float) + 32768) / 65535 * 250 - 125 for d in data]
    z = [np.array([np.fft.fft(np.append(v, np.zeros(250))[k * 125:k * 125 + 250] * sm.taper_weights(250, 0.25)) for k in range(sm.frame_count(len(v), 250, 125))]) for v in x]
    for i, j in ((0, 1), (0, 2), (1, 2)):
        want = np.abs((z[i] * z[j].conj()).sum(axis=0)) ** 2 / (np.abs(z[i]) ** 2).sum(axis=0) / (np.abs(z[j]) ** 2).sum(axis=0)
        assert np.allclose(got["s-1", CONF[i].channel, CONF[j].channel], want[:len(got["s-1", "EEG", "ECG"])], atol=1e-9)


def test_significance_follows_the_definition(spark):
    conf = [ChannelSetting("EEG", 10, 0, 8, 4), ChannelSetting("ECG", 10, 1, 8, 4)]  # bins 0, 0, 1, 2, 3 of each
    rng = np.random.default_rng(5)
    rows = []
    for subject in range(60):
        label = int(rng.random() < 0.4)
        for k in range(rng.integers(1, 4)):
            x = np.round(rng.normal(size=10) + label * np.arange(10) / 8, 1)
            x[7] = 3.0
            rows += [(f"r{subject}-{k}", subject, label, x.tolist())] * rng.integers(1, 3)
    rows.append(("r0-0", 0, 1 - rows[0][2], rows[0][3]))
    got = {(r.channel, r.bin): r for r in significance.significant_frequencies(
        spark.createDataFrame(rows, "recording_id string, subject_id long, label int, features array<double>"), conf, 5).collect()}
    assert len(got) == 8
    p_values = {}
    for c, channel in enumerate(("EEG", "ECG")):
        for q, b in ((0, 0), (2, 1), (3, 2), (4, 3)):
            means = {s: (y, np.mean([x[5 * c + q] for x in {i: x for i, t, _, x in rows if t == s}.values()])) for _, s, y, _ in rows if s != 0}
            with_, without = ([v for y, v in means.values() if y == k] for k in (1, 0))
            won = sum((a > z) + (a == z) / 2 for a in with_ for z in without)
            n, m = len(with_) + len(without), len(with_) * len(without)
            ties = sum(t ** 3 - t for t in Counter(v for _, v in means.values()).values())
            var = m / 12 * (n + 1 - ties / n / (n - 1))
            r = got[channel, b]
            assert (r.n_with, r.n_without, r.frequency) == (len(with_), len(without), b * 10 / 8) and r.effect == pytest.approx(won / m)
            p_values[channel, b] = math.erfc(abs(won - m / 2) / math.sqrt(2 * var)) if var > 1e-9 else None
            assert r.p_value == (None if var <= 1e-9 else pytest.approx(p_values[channel, b]))
    known = sorted(v for v in p_values.values() if v is not None)
    assert len(known) == 7
    for k, p in p_values.items():
        want = None if p is None else pytest.approx(min([1.0, *(v * len(known) / (i + 1) for i, v in enumerate(known) if v >= p)]))
        assert got[k].q_value == want


def test_drift_follows_the_definition(spark):
    conf = [ChannelSetting("EEG", 10, 0, 8, 4)]
    rng = np.random.default_rng(6)
    old, new = np.round(rng.normal(size=(30, 5)), 1), np.round(rng.normal(0.5, 2, size=(20, 5)), 1)
    old[:, 3], old[:4, 4], new[:2, 4] = 7.0, (1, 2, 3, 4), (3, 5)

    def frame(x):
        return spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>")

    got = {r.bin: r for r in significance.spectra_drift(frame(old), frame(new), conf, 5).collect()}
    for q, b in ((0, 0), (2, 1), (3, 2), (4, 3)):
        x, y = old[:, q], new[:, q]
        assert got[b].ks == pytest.approx(max(abs((x <= v).mean() - (y <= v).mean()) for v in [*x, *y])) and (got[b].n_old, got[b].n_new) == (30, 20)
        assert got[b].mean_shift == (None if b == 2 else pytest.approx((y.mean() - x.mean()) / x.std()))
    small = {r.bin: r for r in significance.spectra_drift(frame(old[:4]), frame(new[:2]), conf, 5).collect()}
    assert small[3].ks == 0.5 and small[3].mean_shift == pytest.approx(1.341641, abs=1e-6)
    assert all(r.ks is None and r.mean_shift is None and r.n_new == 0 for r in significance.spectra_drift(frame(old), frame(new[:0]), conf, 5).collect())
