import numpy as np
import pytest
from pyspark.sql import functions as F

from edf_factory import LISTING_SCHEMA, edf_bytes, listing_rows, three_channels
from somnia.functions import signal_math as sm
from somnia.operators import signals, spectral
from somnia.sources import edf
from somnia.sources.settings import ChannelSetting

SETTINGS = [ChannelSetting("EEG", 125, 0, 8, 4), ChannelSetting("ECG", 125, 1, 8, 4),
            ChannelSetting("EMG", 125, 2, 8, 4), ChannelSetting("EOG(L)", 50, None, None, None)]


@pytest.fixture(scope="module")
def dirty(spark):
    rng = np.random.default_rng(7)
    sigs, data = three_channels(3, rng, spr=(4, 2, 1))
    good = edf_bytes(sigs, 3, data=data)
    files = {
        "sls3-1000001.edf": good,
        "notes-1.txt": b"made-up note text for the test",
        "sls3-1000002.edf": good[:-5],                                   # truncated data
        "sls3-1000003.edf": edf_bytes(sigs, 0, records_field="-1"),       # record count -1
        "sls3-1000004.edf": good[:300],                                  # truncated signal header
        "sls3-1000005.edf": edf_bytes([{"label": "EEG", "spr": 4}, {"label": "ecg", "spr": 2},
                                       {"label": "EMG", "spr": 1}], 3),   # lower-case ecg
        "sls3-1000006.edf": edf_bytes([{"label": "EEG", "spr": 4, "dmin": "0", "dmax": "0"},
                                       {"label": "ECG", "spr": 2}, {"label": "EMG", "spr": 1}], 3),
        "tedfor-1000007.edf": good + b"trailing",                        # extra bytes are fine
        "sls3-1000008.edf": edf_bytes([{"label": "ABCDEFGHIJKLMNOP", "spr": 1}, {"label": "THOR RES", "spr": 1},
                                       {"label": "EEG", "spr": 4, "pmin": "-125.000", "dmin": "-32768.0"},
                                       {"label": "ECG", "spr": 2, "unit": "µV"}, {"label": "EMG", "spr": 1}],
                                      2, record_seconds="2"),
    }
    return spark.createDataFrame(listing_rows(files), LISTING_SCHEMA)


def test_validation_reasons(dirty):
    got = {r.path.rsplit("/", 1)[1]: (r.valid, r.reason) for r in edf.validate_edf_files(dirty).collect()}
    assert got["sls3-1000001.edf"] == (True, None)
    assert got["tedfor-1000007.edf"] == (True, None)
    assert got["sls3-1000008.edf"] == (True, None)
    assert got["notes-1.txt"][0] is False
    assert got["sls3-1000002.edf"][1] == "truncated data records"
    assert got["sls3-1000003.edf"][1] == "no data records"
    assert got["sls3-1000004.edf"][1] == "truncated signal header"
    assert got["sls3-1000005.edf"][1] == "missing channel ECG"
    assert got["sls3-1000006.edf"][1] == "undefined calibration for EEG"


def test_recording_ids(dirty):
    ids = {r.recording_id for r in edf.with_recording_id(dirty).collect()}
    assert "tedfor-1000007" in ids and all("/" not in i for i in ids)
    assert len(ids) == 8


def test_catalog_fixed_width_fields(dirty):
    cat = edf.channel_catalog(dirty.filter(F.col("path").endswith("sls3-1000008.edf"))).orderBy("channel_idx").collect()
    assert [r.channel for r in cat] == ["ABCDEFGHIJKLMNOP", "THOR RES", "EEG", "ECG", "EMG"]
    assert cat[2].physical_min == -125.0 and cat[2].digital_min == -32768
    assert cat[3].unit == "µV"
    assert cat[2].native_rate == 2.0  # 4 samples per 2-second record


def test_ingest_deinterleaves_records(spark):
    sigs = [{"label": "EEG", "spr": 4}, {"label": "ECG", "spr": 2}, {"label": "EMG", "spr": 1}]
    raw = np.arange(1, 15, dtype=np.int16)
    content = edf_bytes(sigs, 0) .replace(b"0       1       3   ", b"2       1       3   ") + raw.astype("<i2").tobytes()
    df = spark.createDataFrame(listing_rows({"x-1.edf": content}), LISTING_SCHEMA)
    assert len(content) == 1052
    got = {r.channel: r.samples for r in edf.ingest_signals(df).collect()}
    assert got == {"EEG": [1, 2, 3, 4, 8, 9, 10, 11], "ECG": [5, 6, 12, 13], "EMG": [7, 14]}


def test_calibration_example(spark):
    sigs = [{"label": "EEG", "spr": 3}, {"label": "ECG", "spr": 1}, {"label": "EMG", "spr": 1}]
    data = [np.array([-32768, 0, 32767], dtype=np.int16), np.zeros(1, np.int16), np.zeros(1, np.int16)]
    df = spark.createDataFrame(listing_rows({"c-1.edf": edf_bytes(sigs, 1, data=data)}), LISTING_SCHEMA)
    cal = signals.calibrate(edf.signal_chunks(df)).filter("channel = 'EEG'").first().samples
    assert cal[0] == pytest.approx(-125) and cal[2] == pytest.approx(125)
    assert cal[1] == pytest.approx(0.0019073777, abs=1e-9)


def _direct_spectra(content: bytes, setting: ChannelSetting, ratio: float, resolution: int) -> np.ndarray:
    """Spectrum from a straight per-frame DFT sum, independent of the frame-sum shortcut."""
    ns = int(content[252:256].decode().strip())
    nrec = int(content[236:244].decode().strip())
    labels = [content[256 + 16 * i:256 + 16 * (i + 1)].decode().strip() for i in range(ns)]
    spr = [int(content[256 + ns * 216 + 8 * i:256 + ns * 216 + 8 * (i + 1)].decode()) for i in range(ns)]
    i = labels.index(setting.channel)
    raw = edf.decode_channel(content, ns, nrec, spr, i).astype(float)
    x = (raw + 32768) / 65535 * 250 - 125
    d, h = setting.window, setting.hop
    w = sm.taper_weights(d, ratio)
    z = np.zeros(d, complex)
    for k in range(sm.frame_count(len(x), d, h)):
        fr = np.zeros(d)
        seg = x[k * h:k * h + d]
        fr[:len(seg)] = seg
        z += np.fft.fft(fr * w)
    return sm.log_power(z.real, z.imag)[sm.resample_index(d, resolution)]


def test_fused_equals_step_by_step_and_direct_sum(spark):
    rng = np.random.default_rng(11)
    sigs, data = three_channels(5, rng, spr=(13, 7, 5))
    files = {"s-1.edf": edf_bytes(sigs, 5, data=data), "s-2.edf": edf_bytes(sigs[:2] + sigs[2:], 5, data=data)}
    df = spark.createDataFrame(listing_rows(files), LISTING_SCHEMA)
    fused = {(r.path, r.channel): np.array(r.log_power) for r in spectral.periodograms(df, SETTINGS, 0.5, 8).collect()}
    assert len(fused) == 6
    for size in (edf.CHUNK_SAMPLES, 6):
        chunks = signals.calibrated_selection(df, SETTINGS, size, tail=7)
        steps = spectral.resample_bins(spectral.log_power(spectral.sum_spectra(
            spectral.frame_spectra(spectral.taper_frames(signals.frame_signals(chunks, size), 0.5)),
            keys=("path", "channel"))), 8)
        got = {(r.path, r.channel): np.array(r.log_power) for r in steps.collect()}
        assert got.keys() == fused.keys()
        for k in fused:
            assert np.allclose(got[k], fused[k], atol=1e-9)
    content = files["s-1.edf"]
    for s in SETTINGS[:3]:
        ref = _direct_spectra(content, s, 0.5, 8)
        assert np.allclose(fused[("file:/data/psg/site01/s-1.edf", s.channel)], ref, atol=1e-9)


def test_frames_per_chunking_are_identical(spark):
    rng = np.random.default_rng(5)
    sigs, data = three_channels(4, rng, spr=(9, 3, 2))
    df = spark.createDataFrame(listing_rows({"f-1.edf": edf_bytes(sigs, 4, data=data)}), LISTING_SCHEMA)
    out = []
    for chunk in (5, 7, 65536):
        framed = signals.frame_signals(signals.calibrated_selection(df, SETTINGS, chunk, tail=7), chunk)
        assert "Exchange" not in framed._jdf.queryExecution().executedPlan().toString()
        fr = framed.orderBy("channel", "frame_idx").collect()
        out.append([(r.channel, r.frame_idx, tuple(r.samples)) for r in fr])
    assert out[0] == out[1] == out[2]
    eeg = [r for r in out[0] if r[0] == "EEG"]
    assert len(eeg) == sm.frame_count(36, 8, 4)


def test_invalid_files_never_fail_the_job(dirty):
    rows = spectral.periodograms(dirty, SETTINGS, 0.5, 8).collect()
    assert {r.recording_id for r in rows} == {"sls3-1000001", "tedfor-1000007", "sls3-1000008"}
    assert len(rows) == 9


def test_first_of_repeated_labels_wins(spark):
    rng = np.random.default_rng(2)
    sigs, data = three_channels(2, rng, spr=(4, 4, 4), extra=[{"label": "EEG", "spr": 4}])
    sigs = [sigs[3]] + sigs[:3]
    data = [data[3]] + data[:3]
    df = spark.createDataFrame(listing_rows({"r-1.edf": edf_bytes(sigs, 2, data=data)}), LISTING_SCHEMA)
    sel = {r.channel: r.channel_idx for r in signals.select_channels(df, SETTINGS).collect()}
    assert sel == {"EEG": 0, "ECG": 2, "EMG": 3}
