"""Cohort properties on the shared tables and on odd rows built here."""

import math
import os

import numpy as np
import pytest

from somnia.operators import cohort, preparation
from somnia.plans import cohort_job, jobs


@pytest.fixture(scope="module")
def built(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    c = cohort_job.build_cohort(jobs.table(spark, d, "spectra_export"), jobs.table(spark, d, "cvd_outcomes"))
    return c, c.rows.collect()


def test_split_sizes_and_scaling(built):
    _, rows = built
    n = len(rows)
    assert sum(r.split == "test" for r in rows) == math.ceil(n / 4)
    s = np.array([r.scaled for r in rows])
    assert np.allclose(s.mean(axis=0), 0, atol=1e-9)
    std = s.std(axis=0)
    assert np.all(np.isclose(std, 1, atol=1e-9) | np.isclose(std, 0, atol=1e-12))


def test_split_follows_md5_order(built):
    import hashlib
    _, rows = built
    order = sorted(rows, key=lambda r: (hashlib.md5(f"1738:{r.recording_id}".encode()).hexdigest(), r.label))
    k = math.ceil(len(rows) / 4)
    assert [r.split for r in order] == ["test"] * k + ["train"] * (len(rows) - k)


def test_folds_are_stratified(built):
    c, _ = built
    folds = cohort.expand_copies(preparation.stratified_folds(preparation.train_keys(c.keys), 10)
                                 .withColumnRenamed("fold_copies", "copies")).collect()
    by = {}
    for r in folds:
        by.setdefault(r.label, []).append(r.fold)
    for label, fs in by.items():
        counts = np.bincount(fs, minlength=10)
        assert counts.max() - counts.min() <= 1


def test_repeated_outcomes_multiply_and_unknown_dropped(spark):
    # Made-up export lines and outcomes for the test.
    vec = ",".join(["1.5"] * 250)
    lines = []
    for rid, base in (("s1-100", 0), ("s1-200", 1), ("s1-300", 2), ("x", 3)):
        for k, ch in enumerate(("EEG", "ECG", "EMG")):
            lines.append((ch, vec.replace("1.5", str(1.5 + base)), rid, "part-00000.csv", 3 * base + k + 2))
    lines.append(("EEG", ",".join(["NaN"] * 250), "s1-300", "part-00001.csv", 2))
    export = spark.createDataFrame(lines, "Channel string, value string, id string, part_file string, line_no bigint")
    outcomes = spark.createDataFrame([(100, 1), (100, 1), (200, None), (200, 0), (300, 0)],
                                     "nsrrid bigint, any_cvd int")
    c = cohort_job.build_cohort(export, outcomes)
    rows = c.rows.collect()
    assert sorted((r.recording_id, r.label) for r in rows) == [("s1-100", 1), ("s1-100", 1), ("s1-200", 0)]
    assert [r.subject_id for r in c.unlabelled.collect()] == [200]


def test_rows_of_cohort_joins_are_shuffled(spark, capsys):
    features = spark.range(4).selectExpr("concat('s1-', id) as recording_id", "id as subject_id", "array(1.5D) as features")
    outcomes = spark.range(4).selectExpr("id as nsrrid", "cast(id % 2 as int) as any_cvd")
    joined = cohort.with_outcomes(features, outcomes)
    joined.explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
    assert sorted((r.recording_id, r.label, r.copies) for r in joined.collect()) == [(f"s1-{i}", i % 2, 1) for i in range(4)]


def test_folds_join_features_in_a_shuffle(spark, capsys):
    keys = spark.range(20).selectExpr("concat('s1-', id) as recording_id", "cast(id % 2 as int) as label", "1L as copies", "array(1.5D) as scaled")
    folds = preparation.stratified_folds(keys, 5)
    folds.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert sorted(r.fold for r in folds.collect()) == sorted([*range(5)] * 4)
