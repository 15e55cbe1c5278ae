"""Datasets that are replaced part by part, and exports written in parallel."""

import os

import pytest
from pyspark.sql import functions as F

from somnia.sources import spectra_csv, staging, versions

SCHEMA = "k long, v string, n int"


def _files(folder):
    return {os.path.join(d, n): os.path.getmtime(os.path.join(d, n)) for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_run_that_breaks_off_leaves_the_earlier_rows(spark, scratch):
    rows = spark.createDataFrame([("EEG", "1.0", f"r{i}") for i in range(40)], "Channel string, value string, id string")
    staging.write_staging(rows, scratch, 4)
    before = _rows(staging.read_staging(spark, scratch))
    assert len(before) == 40
    broken = rows.withColumn("value", F.when(F.col("id") == "r7", F.raise_error(F.lit("made to fail"))).otherwise("2.0"))
    with pytest.raises(Exception, match="made to fail"):
        staging.write_staging(broken, scratch, 4)
    assert _rows(staging.read_staging(spark, scratch)) == before
    staging.write_staging(rows.limit(3), scratch, 1)
    assert staging.read_staging(spark, scratch).count() == 3


def test_only_touched_parts_are_rewritten(spark, scratch):
    first = spark.range(1000).selectExpr("id k", "'old' v", "1 n")
    assert versions.merge_latest(scratch, first, ["k"], ["n", "v"], 16).count() == 1000
    before = _files(scratch)
    changes = spark.createDataFrame([(5, "new", 2), (5, "newer", 2), (6, "stale", 0), (5000, "added", 1)], SCHEMA)
    current = versions.merge_latest(scratch, changes, ["k"], ["n", "v"], 16)
    assert _rows(current.filter("v <> 'old'")) == [(5, "newer", 2), (5000, "added", 1)] and current.count() == 1001
    after = _files(scratch)
    assert before.items() <= after.items() and len(after) - len(before) <= 3
    again = _rows(current)
    assert _rows(versions.merge_latest(scratch, changes, ["k"], ["n", "v"], 16)) == again
    assert _rows(versions.merge_latest(scratch, changes.limit(0), ["k"], ["n", "v"], 16)) == again


def test_two_runs_at_once_do_not_mix(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(1, "a", 0)], SCHEMA)
    versions.write_parts(rows, scratch, "n")
    stale = versions._last_list(spark, scratch)
    versions.write_parts(rows.withColumn("v", F.lit("b")), scratch, "n")
    monkeypatch.setattr(versions, "_last_list", lambda *a: stale)
    with pytest.raises(RuntimeError, match="another run"):
        versions.write_parts(rows, scratch, "n")
    monkeypatch.undo()
    assert versions.read_parts(spark, scratch, "n", SCHEMA).first().v == "b"


def test_one_csv_file_from_many_tasks(spark, scratch):
    rows = spark.range(0, 500, 1, 7).selectExpr("'EEG' Channel", "concat(id, '.5,NaN') value", "concat('r\"', id, ' ') id")
    for _ in range(2):  # a rerun replaces the file
        spectra_csv.write_periodogram_csv(rows, scratch)
    files = [f for f in os.listdir(scratch) if not f.startswith(".")]
    assert files == ["periodograms.csv"]
    with open(os.path.join(scratch, files[0])) as f:
        lines = f.read().splitlines()
    assert len(lines) == 501 and [line for line in lines if "Channel" in line] == lines[:1] == ["Channel,value,id"]
    assert _rows(spark.read.schema(spectra_csv.CSV_SCHEMA).options(**spectra_csv.CSV_OPTIONS).csv(scratch)) == _rows(rows)
    spectra_csv.write_periodogram_csv(rows.limit(0), scratch)
    assert spark.read.schema(spectra_csv.CSV_SCHEMA).options(**spectra_csv.CSV_OPTIONS).csv(scratch).count() == 0
