import numpy as np
import pytest

from somnia.operators import training


def _newton_direct(x, y, w, c, iters=100):
    """Plain NumPy Newton solve of ½‖β‖² + C·Σ w·logloss with a free intercept."""
    xa = np.hstack([np.ones((len(x), 1)), x])
    b = np.zeros(xa.shape[1])
    reg = np.ones(xa.shape[1])
    reg[0] = 0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(xa @ b)))
        g = reg * b + c * xa.T @ (w * (p - y))
        h = np.diag(reg) + c * (xa * (w * p * (1 - p))[:, None]).T @ xa
        step = np.linalg.solve(h, g)
        b -= step
        if np.abs(step).max() < 1e-13:
            break
    return b


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(0)
    n, p = 120, 6
    x = rng.normal(size=(n, p))
    y = (x[:, 0] + 0.5 * rng.normal(size=n) > 0).astype(float)
    fold = np.arange(n) % 3
    copies = rng.integers(1, 3, size=n)
    return x, y, fold, copies


def _rows(spark, x, y, fold, copies, parts):
    rows = [(x[i].tolist(), int(y[i]), int(fold[i]), int(copies[i])) for i in range(len(y))]
    df = spark.createDataFrame(rows, "scaled array<double>, label int, fold int, fold_copies bigint")
    return df.repartition(parts).persist()


@pytest.mark.parametrize("parts", [1, 3, 20])
def test_path_matches_independent_newton(spark, data, parts):
    x, y, fold, copies = data
    rows = _rows(spark, x, y, fold, copies, parts)
    cw = {0: 0.25, 1: 2.9}
    res = training.fit_path(rows, [0, 1, 2], [0.01, 1.0, 100.0], cw, x.shape[1], parts)
    for r in res:
        m = fold != r["fold"]
        w = copies[m] * np.where(y[m] > 0, 2.9, 0.25)
        ref = _newton_direct(x[m], y[m], w, r["c"])
        got = np.concatenate([[r["intercept"]], r["coefficients"]])
        assert np.abs(got - ref).max() <= 1e-6 * max(1.0, np.abs(ref).max())
        held = fold == r["fold"]
        z = ref[0] + x[held] @ ref[1:]
        acc = (copies[held] * ((z > 0) == (y[held] > 0))).sum() / copies[held].sum()
        assert r["accuracy"] == pytest.approx(acc)
    rows.unpersist()


def test_c_grid():
    assert len(training.C_GRID) == 10
    assert training.C_GRID[0] == pytest.approx(1e-4) and training.C_GRID[-1] == pytest.approx(1e4)


def test_fold_with_one_class_predicts_that_class(spark, data):
    x, _, fold, copies = data
    y = (fold == 0).astype(float)  # without fold 0 only negatives are left
    rows = _rows(spark, x, y, fold, copies, 2)
    res = {(r["fold"], r["c"]): r for r in training.fit_path(rows, [0, 1], [0.1, 1.0], {0: 1.0, 1: 1.0}, x.shape[1], 2)}
    assert len(res) == 4
    for c in (0.1, 1.0):
        assert res[0, c]["coefficients"] == [0.0] * x.shape[1] and res[0, c]["intercept"] < 0 and res[0, c]["accuracy"] == 0
        assert any(res[1, c]["coefficients"])
    rows.unpersist()


def test_fit_in_principal_axes_equals_plain_fit(spark, data):
    x, y, fold, copies = data
    x = np.hstack([x, x[:, :3], np.zeros((len(x), 1))])  # repeated and constant features
    rows = _rows(spark, x, y, fold, copies, 3)
    for r in training.fit(rows, [0, 1, 2], [0.01, 1.0, 100.0], {0: 1.0, 1: 1.0}):
        m = fold != r["fold"]
        ref = _newton_direct(x[m], y[m], copies[m], r["c"])
        assert np.allclose([r["intercept"], *r["coefficients"]], ref, atol=1e-6 * max(1.0, np.abs(ref).max()))
    rows.unpersist()


def test_inverse_hessians_stay_on_the_cluster(spark):
    x, c = np.random.default_rng(5).normal(size=(60, 3)), 2.0
    rows = spark.createDataFrame([(v.tolist(), i % 2, i % 3, 1) for i, v in enumerate(x)],
                                 "scaled array<double>, label int, fold int, fold_copies bigint")
    found = training._run_pass(rows, rows.rdd.getNumPartitions(), np.zeros((3, 4)), np.arange(3), np.ones(2), np.full(3, c))
    assert not any(isinstance(v, np.ndarray) and v.size > 3 * 4 for v in vars(found).values())
    v = np.arange(1.0, 5.0)
    got = training._solved(found.inverses, {0: v, 2: v})
    assert sorted(got) == [0, 2]
    for f, step in got.items():
        xa = np.hstack([np.ones((40, 1)), x[np.arange(60) % 3 != f]])
        assert np.allclose((c * 0.25 * xa.T @ xa + np.diag([0.0, 1, 1, 1])) @ step, v)


def test_large_c_takes_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(150, 30)) * np.geomspace(1, 0.01, 30)
    y = (x[:, 0] + 0.3 * rng.normal(size=150) > 0).astype(int)
    rows = _rows(spark, x, y, np.arange(150) % 3, np.ones(150, int), 2)
    passes, run = [], training._run_pass
    monkeypatch.setattr(training, "_run_pass", lambda *a: passes.append(len(a[2])) or run(*a))
    found = training.fit_path(rows, [0, 1, 2], [1.0, 100.0, 1e4], {0: 1.0, 1: 1.0}, 30, 2)
    for r in found:
        m = np.arange(150) % 3 != r["fold"]
        ref = _newton_direct(x[m], y[m], np.ones(m.sum()), r["c"])
        assert np.allclose([r["intercept"], *r["coefficients"]], ref, atol=1e-5 * max(1.0, np.abs(ref).max()))
    assert len(passes) <= 60 and max(passes) <= 9  # nine models are scored together at the end
    rows.unpersist()


def test_wide_sums_of_a_pass_are_added_before_the_driver_gets_them(spark, monkeypatch):
    x = np.random.default_rng(3).normal(size=(64, 200))
    rows = _rows(spark, x, np.arange(64) % 2, np.zeros(64, dtype=int), np.ones(64, dtype=int), 8)
    received = []

    def added(blobs, add=training._added):
        received.extend(blobs)
        return add(received)

    monkeypatch.setattr(training, "_added", added)
    coefs = np.zeros((40, 201))
    found = training._run_pass(rows, 8, coefs, np.full(40, -1), np.ones(2))
    assert sum(map(len, received)) <= max(training.SUMS_TO_DRIVER_BYTES, 8 * 40 * 204)
    assert np.allclose(found.loss, 64 * np.log(2)) and len(received) < 8
    rows.unpersist()


def test_reading_a_path_starts_no_python(spark, capsys):
    path = training.path_frame(spark, [{"fold": 1, "c": 0.5, "accuracy": float("nan"), "intercept": 0.1, "coefficients": [1.0, 2.0]}])
    path.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert path.dtypes == [("fold", "int"), ("c", "double"), ("accuracy", "double"), ("intercept", "double"), ("coefficients", "array<double>")]
    row = path.first()
    assert np.isnan(row.accuracy) and row.coefficients == [1.0, 2.0]
