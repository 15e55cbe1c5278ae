"""Folders read by byte ranges: how much is read, and that parts make no difference."""

import os

import numpy as np
import pytest
from edf_factory import edf_bytes, three_channels

from somnia.operators import checks, signals, spectral
from somnia.sources import edf, ranges
from somnia.sources.settings import ChannelSetting

CONF = [ChannelSetting("EEG", 125, 0, 250, 125), ChannelSetting("ECG", 125, 1, 250, 125), ChannelSetting("EMG", 125, 2, 40, 7)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up recordings of odd lengths, one with a flat signal, and files that are none."""
    path = tmp_path_factory.mktemp("recordings")
    (path / "site02").mkdir()
    for i, (n, spr, seconds) in enumerate([(1, (125, 125, 125), "1"), (7, (125, 250, 30), "1"), (61, (3, 125, 7), "1"), (40, (250, 250, 1), "2")]):
        header, data = three_channels(n, np.random.default_rng(i), spr=spr, extra=[{"label": "LIGHT", "spr": 1}])
        if i == 1:
            data[1][:] = 12
        (path / ("site02" if i == 3 else "") / f"sls3-{i}.edf").write_bytes(edf_bytes(header, n, record_seconds=seconds, data=data) + b"odd" * (i == 2))
    header, data = three_channels(9, np.random.default_rng(9))
    (path / "sls3-8.edf").write_bytes(edf_bytes(header, 9, data=data)[:-1])
    (path / "notes.txt").write_bytes(b"made up for the test " * 99)
    (path / "empty.edf").write_bytes(b"")
    (path / "_hidden").write_bytes(b"x")
    return str(path)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_header_jobs_equal_those_on_whole_files(spark, folder):
    for recursive in (False, True):
        whole, headers = edf.read_recording_folder(spark, folder, recursive), ranges.read_recording_headers(spark, folder, recursive)
        assert headers.count() == (7 if recursive else 6)
        for job in (edf.recording_catalog, edf.channel_catalog, edf.validate_edf_files, edf.scan_recordings, checks.calibration_check,
                    checks.recording_duration_report, lambda files: signals.select_channels(files, CONF)):
            assert _rows(job(headers.filter("length > 0"))) == _rows(job(whole))  # Spark's own source leaves out empty files
    assert edf.validate_edf_files(headers).filter("path like '%empty.edf'").first().reason == "truncated file header"


def test_only_header_bytes_are_read(folder, monkeypatch):
    read, whole = [], ranges.read_range
    monkeypatch.setattr(ranges, "read_range", lambda *a: read.append(whole(*a)) or read[-1])
    reader = ranges.HeaderReader(folder, True)
    files = [f for part in reader.partitions() for batch in reader.read(part) for f in batch.to_pylist()]
    assert {len(f["content"]) for f in files if f["path"].endswith("sls3-2.edf")} == {5 * 256}
    assert sum(map(len, read)) == sum(len(f["content"]) for f in files) <= 4 * 5 * 256 + 4 * 256 + 256
    assert sum(f["length"] for f in files) == sum(os.path.getsize(os.path.join(d, n)) for d, _, names in os.walk(folder) for n in names if n != "_hidden")


def test_parts_of_any_size_give_the_same_spectra(spark, folder):
    headers = ranges.read_recording_headers(spark, folder, recursive=True)
    found = [{(r.path, r.channel): r.log_power for r in spectral.folder_periodograms(headers, CONF, resolution=20, part_bytes=size).collect()}
             for size in (1, 5000, 1 << 20)]
    assert found[0] == found[1] == found[2] and len(found[0]) == 12
    want = spectral.periodograms(edf.read_recording_folder(spark, folder, True), CONF, resolution=20).collect()
    assert {(r.path, r.channel) for r in want} == set(found[0])
    for r in want:
        ours, theirs = np.exp(found[0][r.path, r.channel]), np.exp(r.log_power)
        assert np.allclose(ours, theirs, rtol=1e-9, atol=1e-9 * max(theirs.max(), 1))
