"""Inputs that are wrong or degenerate in ways that real folders and cohorts are."""

import numpy as np
import pytest
from edf_factory import LISTING_SCHEMA, edf_bytes, listing_rows, three_channels

from somnia.operators import preparation, spectral
from somnia.plans import feature_job
from somnia.sources import edf
from somnia.sources.settings import ChannelSetting

CONF = [ChannelSetting(c, 125, k, 250, 125) for k, c in enumerate(("EEG", "ECG", "EMG"))]


def _recording(seed=0):
    signals, data = three_channels(3, np.random.default_rng(seed))
    return edf_bytes(signals, 3, data=data)


def _listing(spark, files):
    return spark.createDataFrame(listing_rows(files), LISTING_SCHEMA)


def test_bytes_that_are_no_utf8_give_rows_and_reasons(spark):
    latin = _recording().replace(b"uV      ", b"\xb5V      ")
    junk = bytes(range(255, 0, -1)) * 4
    files = _listing(spark, {"sls3-1.edf": latin, "pic.jpg": b"\xff\xd8\xff\xe0" + junk, "sls3-2.edf": junk})
    units = {r.unit for r in edf.channel_catalog(files).filter("path like '%sls3-1.edf'").collect()}
    assert units == {"\ufffdV"}
    assert {r.path.rsplit("/", 1)[1]: r.valid for r in edf.validate_edf_files(files, ["EEG"]).collect()} == \
        {"sls3-1.edf": True, "pic.jpg": False, "sls3-2.edf": False}
    assert spectral.periodograms(files, CONF).count() == 3


def test_no_valid_file_gives_empty_features_and_a_report(spark, scratch):
    run = feature_job.extract_features(_listing(spark, {"sls3-1.edf": b"junk"}), CONF, f"{scratch}/staging", f"{scratch}/csv")
    assert run.n_rows == 0 and run.csv_rows.count() == 0 and run.quarantine.count() == 1


@pytest.mark.parametrize("before, after", [(50, 51), (51, 50), (51, 20)])
def test_resume_after_files_came_or_went_equals_a_fresh_run(spark, scratch, before, after):
    content = _recording()
    names = [f"sls3-{i}.edf" for i in range(60)]

    def rows(folder, n):
        got = feature_job.resume_feature_extraction(_listing(spark, dict.fromkeys(names[:n], content)), CONF, folder)
        return sorted((r.path, r.channel, r.batch) for r in got.collect())

    rows(f"{scratch}/a", before)
    resumed = rows(f"{scratch}/a", after)
    assert resumed == rows(f"{scratch}/b", after) and len(resumed) == 3 * after


@pytest.mark.parametrize("value", [0.1, -3.3, 12.345678])
def test_constant_feature_scales_to_zero(spark, value):
    keys = spark.createDataFrame([([value, float(i)], 1) for i in range(3)], "features array<double>, copies bigint")
    assert [r.scaled[0] for r in preparation.standardize(keys).collect()] == [0.0] * 3
