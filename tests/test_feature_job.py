"""The feature job over small made-up recordings: reports, batches, merging, streams and sums of spectra."""

import math

import numpy as np
import pytest
from edf_factory import LISTING_SCHEMA, edf_bytes, listing_rows, three_channels

from somnia.operators import spectral
from somnia.plans import feature_job
from somnia.sources.settings import ChannelSetting
from somnia.streaming import feature_stream

CONF = [ChannelSetting(c, 125, k, 250, 125) for k, c in enumerate(("EEG", "ECG", "EMG"))]


def _recording(seed):
    header, data = three_channels(3, np.random.default_rng(seed))
    return edf_bytes(header, 3, data=data)


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(listing_rows(
        {"sls3-1.edf": _recording(1), "sls3-2.edf": _recording(2), "sls3-3.edf": _recording(3)[:700], "notes.txt": b"made up"}), LISTING_SCHEMA)


def test_feature_job_gives_every_output(spark, files, scratch):
    run = feature_job.extract_features(files, CONF, f"{scratch}/staging", f"{scratch}/csv")
    assert {(r.path.rsplit("/", 1)[1], r.reason) for r in run.quarantine.collect()} == \
        {("sls3-3.edf", "truncated signal header"), ("notes.txt", "not an .edf file")}
    keys = [("sls3-1", "ECG"), ("sls3-1", "EEG"), ("sls3-1", "EMG"), ("sls3-2", "ECG"), ("sls3-2", "EEG"), ("sls3-2", "EMG")]
    assert run.n_rows == 6 and [(r.id, r.Channel) for r in run.preview.collect()] == keys
    rows = run.csv_rows.collect()
    assert sorted((r.id, r.Channel) for r in rows) == keys and {len(r.value.split(",")) for r in rows} == {250}


def test_merging_keeps_the_latest_file_in_any_order(spark):
    schema = "recording_id string, channel string, path string, modification_time timestamp, log_power array<double>"
    early, late, tie = (spark.sql(f"select 'r' recording_id, 'EEG' channel, '{p}' path, timestamp'2026-01-0{day}' modification_time, "
                                  f"array({v}D) log_power") for p, day, v in (("z", 1, 1), ("a", 2, 2), ("b", 2, 3)))
    for order in ((early, late, tie), (tie, late, early), (late, tie, early, tie)):
        current = spark.createDataFrame([], schema)
        for arrived in order:
            current = feature_job.merge_periodograms(current, arrived)
        assert [(r.path, r.log_power) for r in current.collect()] == [("b", [3.0])]


def test_stream_takes_files_once_across_restarts(spark, tmp_path):
    folder = tmp_path / "recordings"
    folder.mkdir()
    for name, content in (("sls3-1.edf", _recording(1)), ("pic.edf", b"\xff\xd8 made up"), ("sls3-2.edf", _recording(2))):
        (folder / name).write_bytes(content)
        arriving = feature_stream.arriving_recordings(spark, str(folder), max_files_per_trigger=1)
        feature_stream.start_feature_stream(arriving, CONF, f"{tmp_path}/out", f"{tmp_path}/bad", f"{tmp_path}/progress").awaitTermination()
    got = feature_stream.read_feature_stream(spark, f"{tmp_path}/out").collect()
    assert sorted((r.id, r.Channel) for r in got) == [(i, c) for i in ("sls3-1", "sls3-2") for c in ("ECG", "EEG", "EMG")]
    assert [r.reason for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == ["truncated file header"]


def test_summed_spectra_of_a_ramp(spark):
    frames = [[float(v) for v in range(1, 9)], [float(v) for v in range(5, 13)], [9.0, 10.0, 11.0, 12.0, 13.0, 0.0, 0.0, 0.0]]
    framed = spark.createDataFrame([("p", "EEG", k, x) for k, x in enumerate(frames)],
                                   "path string, channel string, frame_idx long, samples array<double>").repartition(3)
    found = spectral.sum_spectra(spectral.frame_spectra(spectral.taper_frames(framed, 0.5)), ("path", "channel")).first()
    assert found.re[:4] == pytest.approx([125, -41.849242, -12, -12.150758], abs=1e-6)
    assert found.im[:4] == pytest.approx([0, -7.949747, 9, -1.949747], abs=1e-6)
    assert math.isclose(sum(found.im), 0, abs_tol=1e-9)
