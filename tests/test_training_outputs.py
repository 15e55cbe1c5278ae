"""What the whole training and feature jobs leave behind, and scoring with the trained model."""

import glob
import math

import numpy as np
import pytest

from somnia.operators import training
from somnia.plans import cohort_job, jobs, training_job


@pytest.fixture
def reports(spark, monkeypatch):
    """Folders that jobs write to, by the name of the report."""
    folders = []
    whole = jobs.feature_job.work_folder
    monkeypatch.setattr(jobs.feature_job, "work_folder", lambda *a: folders.append(whole(*a)) or folders[-1])

    def read(name):
        found = [f for folder in folders if glob.glob(f := f"{folder.removeprefix('file:')}/{name}")]
        return spark.read.parquet(found[-1])

    return read


def test_training_writes_path_model_and_evaluation(spark, sf001, reports):
    summary = {r.split: r for r in jobs.classify_cohort(spark, sf001).collect()}
    path = reports("path").collect()
    assert len({(r.fold, r.c) for r in path}) == len(path) == 100 and {len(r.coefficients) for r in path} == {750}
    best = {}
    for r in sorted(path, key=lambda r: r.c):
        if r.fold not in best or r.accuracy > best[r.fold].accuracy:
            best[r.fold] = r
    model = reports("model").first()
    assert model.mean_c == pytest.approx(np.mean([r.c for r in best.values()]))
    assert model.intercept == pytest.approx(np.mean([r.intercept for r in best.values()]))
    assert np.allclose(model.coefficients, np.mean([r.coefficients for r in best.values()], axis=0))
    rows = jobs.build_cohort(spark, sf001).collect()
    hits = {s: [(model.intercept + np.dot(model.coefficients, r.scaled) > 0) == r.label for r in rows if r.split == s] for s in ("train", "test")}
    assert {s: r.accuracy for s, r in summary.items()} == {s: pytest.approx(np.mean(h)) for s, h in hits.items()}
    confusion = reports("test_confusion").collect()
    assert sum(r.n for r in confusion) == len(hits["test"])
    area, points = reports("test_auc").first().auc, sorted((r.fpr, r.tpr) for r in reports("test_roc").collect())
    assert area == pytest.approx(sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:])))


def test_feature_job_writes_the_row_count(spark, sf001, reports):
    n = jobs.extract_features(spark, sf001).count()
    assert reports("row_count").first().n_rows == n == jobs.count_rows(spark, sf001).first().n_rows > 0


def test_predictions_follow_from_the_model(spark):
    from somnia.plans.cohort_job import Cohort

    keys = spark.createDataFrame([(f"r{i}", i, i % 2, [float(i)], [i - 2.0], 1, int(i > 2), int(i <= 2)) for i in range(5)],
                                 "recording_id string, subject_id long, label int, features array<double>, scaled array<double>, "
                                 "copies long, test_copies long, train_copies long")
    model = training_job.TrainedModel(None, None, 0.5, np.array([2.0]))
    got = {r.recording_id: r for r in training_job.predict(Cohort(keys, None, None), model).collect()}
    for i in range(5):
        z = 0.5 + 2.0 * (i - 2)
        assert got[f"r{i}"].probability == pytest.approx(1 / (1 + math.exp(-z))) and got[f"r{i}"].prediction == int(z > 0)


def test_accuracy_by_c(spark):
    path = training.path_frame(spark, [{"fold": f, "c": c, "accuracy": a, "intercept": 0.0, "coefficients": [0.0]}
                                       for f, c, a in ((0, 1.0, 0.5), (1, 1.0, 1.0), (0, 2.0, 0.25), (1, 2.0, 0.25))])
    assert sorted(map(tuple, training.cv_accuracy_by_c(path).collect())) == [(1.0, 0.75, 0.5, 1.0, 2), (2.0, 0.25, 0.25, 0.25, 2)]


def test_separable_rows_and_a_wide_grid_converge(spark):
    """With more features than rows every fold is separable, which needs the most steps."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 90)) * rng.uniform(0.1, 9, 90)
    y = (x[:, 0] > 0).astype(int)
    rows = spark.createDataFrame([(v.tolist(), int(t), i % 3, 1) for i, (v, t) in enumerate(zip(x, y))],
                                 "scaled array<double>, label int, fold int, fold_copies long")
    found = training.fit(rows, [0, 1, 2], [1e-4, 1e4, 1.0], {0: 1.0, 1: 1.0})
    assert len(found) == 9
    for r in found:
        own, b = np.arange(60) % 3 != r["fold"], np.array(r["coefficients"])
        p = 1 / (1 + np.exp(-(r["intercept"] + x[own] @ b)))
        slope = b + r["c"] * x[own].T @ (p - y[own])
        assert np.abs(slope).max() < 1e-4 * max(1.0, r["c"] * np.abs(x[own].T @ (p * (1 - p))).max()) and abs((p - y[own]).sum()) * r["c"] < 1e-3


def test_saved_model_is_written_without_python(spark, capsys):
    statistics = spark.createDataFrame([(1, 4.0, 0.5), (0, 3.0, 2.0)], "position int, mean double, std double")
    cohort = cohort_job.Cohort(keys=statistics, unlabelled=statistics, statistics=statistics)
    saved = training_job.model_table(cohort, training_job.TrainedModel(None, None, 0.25, np.array([1.0, -1.0])))
    saved.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert tuple(saved.first()) == (0.25, [1.0, -1.0], [3.0, 4.0], [2.0, 0.5])
