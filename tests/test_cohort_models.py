"""Scaling, splitting, CSV input and uses of the trained model, on small made-up rows."""

import hashlib
import math
import os

import numpy as np
import pytest

from somnia.operators import checks, preparation
from somnia.plans import training_job
from somnia.sources import outcomes, spectra_csv
from somnia.sources.settings import ChannelSetting
from somnia.streaming import score_stream

CONF = [ChannelSetting(c, 125, k, 250, 125) for k, c in enumerate(("EEG", "ECG", "EMG"))]


def test_statistics_of_many_partitions_equal_numpy(spark):
    x = np.random.default_rng(0).normal(1e6, 1, (200, 3))
    copies = np.arange(200) % 4 + 1
    keys = spark.createDataFrame([(row.tolist(), int(c)) for row, c in zip(x, copies)], "features array<double>, copies bigint")
    got = preparation.scaler_statistics(keys.repartition(7)).orderBy("position").collect()
    rows = np.repeat(x, copies, axis=0)
    assert np.allclose([r["mean"] for r in got], rows.mean(axis=0), rtol=1e-14)
    assert np.allclose([r["std"] for r in got], rows.std(axis=0), rtol=1e-9)
    assert {r["n"] for r in got} == {len(rows)}


def test_split_takes_the_first_quarter_of_all_copies(spark):
    keys = [(f"r-{i % 25}", i // 25, i % 3 + 1) for i in range(50)]
    got = preparation.with_split(spark.createDataFrame(keys, "recording_id string, label int, copies bigint")).collect()
    rows = sorted((hashlib.md5(f"1738:{r}".encode()).hexdigest(), label, r) for r, label, n in keys for _ in range(n))
    test = [(r, label) for _, label, r in rows[:math.ceil(len(rows) / 4)]]
    assert {(g.recording_id, g.label): g.test_copies for g in got} == {(r, label): test.count((r, label)) for r, label, _ in keys}
    assert all(g.test_copies + g.train_copies == g.copies for g in got)


def test_csv_text_survives_and_other_files_are_ignored(spark, scratch):
    rows = [("EEG", "1.0,2.0", ' a"b,cé '), ("ECG", "3.0", None), ("EMG", "4.0", "x\\")]
    spectra_csv.write_periodogram_csv(spark.createDataFrame(rows, spectra_csv.CSV_SCHEMA), scratch + "/csv")
    with open(scratch + "/csv/readme.txt", "w") as f:
        f.write("no,export,line\n")
    assert sorted((r.Channel, r.value, r.id) for r in spectra_csv.read_export_lines(spark, scratch + "/csv").collect()) == sorted(rows)


def test_outcome_columns_are_found_by_name(spark, scratch):
    with open(scratch + "/o.csv", "w") as f:
        f.write('note,any_cvd,nsrrid\n"a, b",1,7\n,,8\n')
    got = outcomes.read_outcomes(outcomes.read_outcomes_csv(spark, scratch + "/o.csv")).collect()
    assert [tuple(r) for r in got] == [(7, 1), (8, None)]


def test_diagnosis_scores_finite_files_only(spark):
    model = spark.createDataFrame([(0.5, [1.0, 2.0, 3.0], [1.0, 1.0, 1.0], [2.0, 0.0, 1.0])],
                                  "intercept double, coefficients array<double>, means array<double>, deviations array<double>")
    spectra = [(p, "r", c, [v]) for p, values in {"a": (3.0, 9.0, 0.0), "b": (3.0, -math.inf, 0.0)}.items()
               for c, v in zip(("EEG", "ECG", "EMG"), values)]
    got = training_job.diagnose(spark.createDataFrame(spectra, "path string, recording_id string, channel string, log_power array<double>"), model)
    found = {r.path: (r.probability, r.prediction) for r in got.collect()}
    assert found == {"a": (pytest.approx(1 / (1 + math.exp(1.5))), 0), "b": (None, None)}


def test_weights_of_repeated_bins_add_up(spark):
    weights = np.random.default_rng(1).normal(size=750).tolist()
    got = training_job.weights_by_frequency(spark.createDataFrame([(weights,)], "coefficients array<double>"), CONF).collect()
    assert len(got) == 375 and sum(r.weight for r in got) == pytest.approx(sum(weights))
    assert {r.frequency for r in got if r.bin == 21} == {10.5}
    assert next(r.weight for r in got if r.channel == "EEG" and r.bin == 0) == pytest.approx(sum(weights[:3]))


def test_a_subjects_own_rows_never_change_its_score(spark):
    rng = np.random.default_rng(2)
    rows = [(f"s-{s}", s, int(rng.random() < 0.5), rng.normal(size=3).tolist(), 1) for s in range(999001, 999031)]
    schema = "recording_id string, subject_id bigint, label int, features array<double>, copies bigint"

    def scores(data):
        return {r.subject_id: r for r in training_job.cross_validate_by_subject(spark.createDataFrame(data, schema), 2).collect()}

    changed = [(r, s, 1 - y, [9.0, 9.0, 9.0], n) if s == 999005 else (r, s, y, x, n) for r, s, y, x, n in rows]
    first, second = scores(rows), scores([*changed, ("s-999005-2", 999005, 1, rows[4][3], 1)])
    others = [s for s in first if first[s].fold == first[999005].fold and s != 999005]
    assert others and all(first[s].probability == pytest.approx(second[s].probability) for s in others)


def test_inventory_counts_each_source(spark):
    vector = ",".join(["1.0"] * 250)
    export = [(c, vector, r, "p", i) for r in ("sls1-1000123", "sls2-01000123", "none") for i, c in enumerate(("EEG", "ECG", "EMG"))]
    files = spark.createDataFrame([("file:/x/a-5.edf", None, 4, b"junk")], "path string, modification_time timestamp, length bigint, content binary")
    got = checks.subject_inventory(files, spark.createDataFrame(export, "Channel string, value string, id string, part_file string, line_no bigint"),
                                   spark.createDataFrame([(1000123, 1), (1000123, 1), (1000123, None)], "nsrrid bigint, any_cvd int"))
    assert {tuple(r) for r in got.collect()} == {(1000123, 0, 0, 2, 3, 4), (5, 1, 0, 0, 0, 0)}


def test_older_line_arriving_last_still_updates_the_score(spark, scratch):
    lines = [[("EEG", "1.0", "r", "p2", 9), ("ECG", "1.0", "r", "p1", 2), ("EMG", "1.0", "r", "p1", 3)], [("ECG", "5.0", "r", "p1", 8)]]
    for k, batch in enumerate(lines):
        spark.createDataFrame(batch, score_stream.EXPORT_SCHEMA).write.parquet(f"{scratch}/in/{k}")
        score_stream.start_score_stream(spark, scratch + "/in", 0.0, np.ones(3), np.zeros(3), np.ones(3), scratch + "/out", scratch + "/ck",
                                        resolution=1).awaitTermination()
    assert [r.probability for r in score_stream.current_scores(spark, scratch + "/out").collect()] == [pytest.approx(1 / (1 + math.exp(-7)))]


def test_state_of_the_score_stream_has_few_parts(spark, scratch):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        lines = [(ch, "1,2", f"s-{i}", "a", i) for i in range(3) for ch in ("EEG", "ECG", "EMG")]
        spark.createDataFrame(lines, score_stream.EXPORT_SCHEMA).write.parquet(scratch + "/in")
        score_stream.start_score_stream(spark, scratch + "/in", 0.0, np.ones(6), np.zeros(6), np.ones(6), scratch + "/out", scratch + "/ck",
                                        resolution=2).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [p for p in os.listdir(scratch + "/ck/state/0") if p.isdigit()]
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism
    assert score_stream.current_scores(spark, scratch + "/out").count() == 3
