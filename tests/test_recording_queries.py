"""Every job on recording headers against plain Python over the shared tables, the odd ones included."""

import math
import os
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from somnia.operators import signals
from somnia.plans import jobs

FIELDS = {"unit": (96, 8), "physical_min": (104, 8), "physical_max": (112, 8), "digital_min": (120, 8), "digital_max": (128, 8), "spr": (216, 8)}


def _text(raw):
    return raw.decode("utf-8", "replace").strip(" ")


def _number(text, whole=False):
    try:
        v = float(text)
    except ValueError:
        return None
    return (int(v) if v == int(v) else None) if whole else v


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def known(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.exists(folder):
        pytest.skip(f"{data_root} has no {request.param}")
    files, signals = [], []
    for f in pq.read_table(f"{folder}/edf_files.parquet").to_pylist():
        if not f["path"].endswith(".edf"):
            continue
        raw = f["content"]
        whole = len(raw) >= 256
        n_records, n_signals = (_number(_text(raw[a:b]), True) if whole else None for a, b in ((236, 244), (252, 256)))
        seconds = _number(_text(raw[244:252])) if whole else None
        file = SimpleNamespace(path=f["path"], id=f["path"].split("/")[-1][:-4], n_records=n_records, seconds=seconds, ns=n_signals, length=f["length"], labels=None)
        files.append(file)
        if n_signals and n_signals > 0 and len(raw) >= 256 * (n_signals + 1):
            file.labels = [_text(raw[256 + 16 * i:272 + 16 * i]) for i in range(n_signals)]
            for i, label in enumerate(file.labels):
                v = {k: _text(raw[(at := 256 + n_signals * off + width * i):at + width]) for k, (off, width) in FIELDS.items()}
                spr = _number(v["spr"], True)
                signals.append(SimpleNamespace(path=f["path"], i=i, label=label, unit=v["unit"], spr=spr,
                                               bounds=(*(_number(v[k]) for k in ("physical_min", "physical_max")), *(_number(v[k], True) for k in ("digital_min", "digital_max"))),
                                               rate=spr / seconds if spr is not None and seconds and seconds > 0 else None))
    settings = pq.read_table(f"{folder}/channel_settings.parquet").to_pylist()
    chosen = [s["channel"] for s in sorted((s for s in settings if s["position"] is not None), key=lambda s: s["position"])]
    return SimpleNamespace(folder=folder, files=files, signals=signals, rates={s["channel"]: s["nominal_rate"] for s in settings}, chosen=chosen)


def _bag(rows):
    return Counter(repr(tuple(r)) for r in rows)


def test_catalogs(spark, known):
    assert _bag(jobs.recording_catalog(spark, known.folder).collect()) == \
        _bag((f.path, f.id, f.n_records, f.seconds, f.ns, f.length) for f in known.files)
    assert _bag(jobs.channel_catalog(spark, known.folder).collect()) == \
        _bag((s.path, s.i, s.label, s.unit, *s.bounds, s.spr, s.rate) for s in known.signals)


def test_rates(spark, known):
    assert _bag(jobs.nominal_rates(spark, known.folder).collect()) == \
        _bag((s.path, s.i, s.label, s.rate, s.label in known.rates, float(known.rates[s.label]) if s.label in known.rates else s.rate) for s in known.signals)
    assert _bag(jobs.sampling_rate_check(spark, known.folder).collect()) == \
        _bag((s.path, s.i, s.label, s.rate, known.rates[s.label]) for s in known.signals if s.rate is not None and s.rate != known.rates.get(s.label, s.rate))
    want = []
    for label in {s.label for s in known.signals}:
        own = [s for s in known.signals if s.label == label]
        rates = [s.rate for s in own if s.rate is not None]
        want.append((label, len({s.path for s in own}), len(own), label in known.rates, min(rates, default=None), max(rates, default=None)))
    assert _bag(jobs.label_inventory(spark, known.folder).collect()) == _bag(want)


def test_reports_of_unusable_signals(spark, known):
    assert _bag(jobs.calibration_check(spark, known.folder).collect()) == \
        _bag((s.path, s.i, s.label, *s.bounds) for s in known.signals if None in s.bounds or s.bounds[2] == s.bounds[3])
    missing = [(f.path, f.id, [c for c in known.chosen if c not in f.labels]) for f in known.files if f.labels]
    assert _bag(jobs.missing_channel_report(spark, known.folder).collect()) == _bag(r for r in missing if r[2])


def test_feature_rows(spark, known):
    rows = jobs.periodograms(spark, known.folder).collect()
    valid = [r for r in jobs.validate_edf_files(spark, known.folder).collect() if r.valid]
    assert jobs.count_rows(spark, known.folder).first().n_rows == len(rows) == 3 * len(valid)
    assert _bag(jobs.union_batches(spark, known.folder).collect()) == _bag(rows)
    first = sorted(rows, key=lambda r: (r.recording_id.encode(), r.channel.encode(), r.path.encode()))[:20]
    assert [(r.recording_id, r.channel, r.path) for r in jobs.preview(spark, known.folder).collect()] == [(r.recording_id, r.channel, r.path) for r in first]
    for r in jobs.frequency_axis(spark, known.folder).collect():
        assert r.rate == known.rates[r.channel] and np.allclose(r.freq, np.fft.fftfreq(250, 1 / r.rate))


def test_flat_channels_have_one_value(spark, known):
    flat = {(r.path, r.channel): r for r in jobs.flat_channels(spark, known.folder).collect()}
    seen = {}
    selected = {(r.path, r.channel): r.channel_idx for r in jobs.select_channels(spark, known.folder).collect()}
    for r in jobs.calibrate(spark, known.folder).collect():
        if selected.get((r.path, r.channel)) == r.channel_idx:
            low, high, n = seen.get((r.path, r.channel), (math.inf, -math.inf, 0))
            seen[r.path, r.channel] = min(low, *r.samples), max(high, *r.samples), n + len(r.samples)
    assert {k: (r.value, r.n_samples) for k, r in flat.items()} == {k: (low, n) for k, (low, high, n) in seen.items() if low == high}


@pytest.mark.parametrize("value", ["NaN", "1D", "5f", "Infinity", "", "1 2"])
def test_odd_numbers_in_headers_are_reported(spark, value):
    from edf_factory import LISTING_SCHEMA, edf_bytes, listing_rows

    from somnia.sources import edf

    header = [{"label": c, "spr": 1} for c in ("EEG", "ECG", "EMG")]
    files = {"a-1.edf": edf_bytes(header, 2, record_seconds=value), "a-2.edf": edf_bytes([header[0] | {"pmin": value}, *header[1:]], 2)}
    got = edf.validate_edf_files(spark.createDataFrame(listing_rows(files), LISTING_SCHEMA)).collect()
    assert {r.recording_id: r.reason for r in got} == {"a-1": "invalid record duration", "a-2": "undefined calibration for EEG"}


def test_calibration_adds_no_python_step(spark, capsys):
    chunks = spark.createDataFrame(
        [("a.edf", 0, "EEG", 0, 3, [-100, 0, 7], -1.5, 2.5, -100, 100), ("a.edf", 1, "ECG", 0, 1, [5], 0.0, 1.0, 9, 9)],
        "path string, channel_idx int, channel string, start_idx long, n_samples long, samples array<smallint>, "
        "physical_min double, physical_max double, digital_min int, digital_max int")
    values = signals.calibrate(chunks)
    values.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert [r.samples for r in values.collect()] == [[(v + 100.0) / 200.0 * 4.0 - 1.5 for v in (-100, 0, 7)]]
