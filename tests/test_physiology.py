"""Heartbeats and oxygen against the definitions, sample by sample, on made-up recordings."""

import numpy as np
import pytest
from edf_factory import LISTING_SCHEMA, edf_bytes, listing_rows

from somnia.operators import physiology
from somnia.sources.settings import ChannelSetting

CONF = [ChannelSetting(c, 125, k, 250, 125) for k, c in enumerate(("EEG", "ECG", "EMG"))]
LOW, HIGH = -125.0, 125.0


def _physical(raw):
    return (raw.astype(float) + 32768) / 65535 * (HIGH - LOW) + LOW


def _beats(x, f):
    out = []
    for i in range(len(x)):
        near, around = int(0.25 * f), int(2 * f)
        window = x[max(0, i - around):i + around + 1]
        if all(x[i] > v for v in x[max(0, i - near):i]) and all(x[i] >= v for v in x[i + 1:i + near + 1]) and x[i] > (window.min() + window.max()) / 2:
            out.append(i)
    return np.array(out)


@pytest.mark.parametrize("rate", [1, 3, 50, 125])
def test_beats_follow_the_definition(rate):
    rng = np.random.default_rng(rate)
    for x in (rng.integers(0, 6, 700).astype(float), np.sin(np.arange(900) / rate * 7) + rng.normal(0, 0.1, 900), np.full(99, 3.0), np.empty(0), np.ones(1)):
        assert physiology.heartbeats(x, rate).tolist() == _beats(x, rate).tolist()
        assert physiology.heartbeats(x * 7, rate).tolist() == physiology.heartbeats(x, rate).tolist()


def test_heart_rate_of_a_steady_and_a_lost_signal(spark):
    ecg = np.zeros(125 * 60, dtype=np.int16)
    ecg[np.arange(50, len(ecg), 100)] = 9000  # 0.8 seconds apart
    ecg[3000:4500] = 0
    signals = [{"label": c, "spr": 125} for c in ("EEG", "ECG", "EMG")]
    files = {"sls3-1.edf": edf_bytes(signals, 60, data=[ecg * 0, ecg, ecg * 0]), "sls3-2.edf": edf_bytes(signals, 60), "notes.txt": b"made up"}
    got = {r.recording_id: r for r in physiology.heart_rate_variability(spark.createDataFrame(listing_rows(files), LISTING_SCHEMA), CONF).collect()}
    assert got["sls3-1"][2:] == (60, pytest.approx(75), 0, 0)
    assert got["sls3-2"][2:] == (0, None, None, None) and len(got) == 2


def test_desaturations_follow_the_definition(spark):
    rng = np.random.default_rng(1)
    files, want = {}, {}
    for k, (rate, seconds) in enumerate([(1, "1"), (4, "1"), (1, "2"), (3, "2")]):
        n = 400
        level = 28_000 - 900 * np.repeat(rng.integers(0, 4, -(-n * rate // 23)), 23)[:n * rate]
        raw = (level + rng.integers(0, 200, n * rate)).astype(np.int16)
        files[f"sls3-{k}.edf"] = edf_bytes([{"label": "SaO2", "spr": rate}, {"label": "SaO2", "spr": 1}], n, record_seconds=seconds, data=[raw, raw[:n]])
        x, f = _physical(raw), rate / int(seconds)
        fall = np.array([0.0] + [max(x[max(0, int(np.ceil(i - 120 * f))):i].max(), x[i - 1]) - x[i] for i in range(1, len(x))])
        runs, length = [], 0
        for v in [*(fall >= 3), False]:
            if v:
                length += 1
            elif length:
                runs.append(length)
                length = 0
        hours = len(x) / f / 3600
        events = sum(r >= 10 * f for r in runs)
        want[f"sls3-{k}"] = [hours, events, events / hours, fall.max(), (x < 90).mean()]
    files["sls3-9.edf"] = edf_bytes([{"label": "sao2", "spr": 1}], 5)
    files["sls3-8.edf"] = edf_bytes([{"label": "SaO2", "spr": 1}], 5, record_seconds="0")
    got = physiology.oxygen_desaturations(spark.createDataFrame(listing_rows(files), LISTING_SCHEMA)).collect()
    assert {r.recording_id: list(r[2:]) for r in got} == {k: pytest.approx(v) for k, v in want.items()}
    assert any(v[1] for v in want.values())
