import pytest

from somnia.operators import metrics, training

ROWS = [(0, .1), (0, .4), (1, .4), (0, .5), (1, .8), (1, .9)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("test", y, p, int(p > 0.5)) for y, p in ROWS] + [("train", 1, 0.7, 1)]
    return spark.createDataFrame(rows, "split string, label int, probability double, prediction int")


def test_confusion_counts_and_rates(scored):
    counts = {(r.split, r.label, r.prediction): r.n for r in metrics.confusion_counts(scored).collect()}
    assert len(counts) == 8
    assert [counts[("test", 0, 0)], counts[("test", 0, 1)], counts[("test", 1, 0)], counts[("test", 1, 1)]] == [3, 0, 1, 2]
    rates = {(r.split, r.true_class, r.predicted_class): r.rate
             for r in metrics.confusion_rates(metrics.confusion_counts(scored)).collect()}
    assert rates[("test", "without CVD", "without CVD")] == 1.0
    assert rates[("test", "with CVD", "with CVD")] == pytest.approx(2 / 3)
    assert rates[("train", "without CVD", "without CVD")] == 0.0


def test_accuracy(scored):
    acc = {r.split: r.accuracy for r in metrics.accuracy(scored).collect()}
    assert acc["test"] == pytest.approx(5 / 6)


def test_roc_curve_and_auc(scored):
    pts = sorted(((r.fpr, r.tpr) for r in metrics.roc_curve(scored).collect() if r.split == "test"))
    want = [(0, 0), (0, 1 / 3), (0, 2 / 3), (1 / 3, 2 / 3), (2 / 3, 1), (1, 1)]
    assert [v for p in pts for v in p] == pytest.approx([v for p in want for v in p])
    auc = {r.split: r for r in metrics.roc_auc(scored).collect()}
    assert auc["test"].auc == pytest.approx(0.833333, abs=1e-6)
    assert auc["train"].auc is None
    binned = {r.split: r.auc for r in metrics.roc_auc_binned(scored).collect()}
    assert binned["test"] == pytest.approx(0.833333, abs=0.01)


def test_average_best_models(spark):
    path = spark.createDataFrame([(0, 0.1, 0.8, 0.0, [1.0]), (0, 1.0, 0.8, 0.0, [2.0]),
                                  (1, 0.1, 0.6, 0.0, [3.0]), (1, 1.0, 0.9, 0.0, [5.0])],
                                 "fold int, c double, accuracy double, intercept double, coefficients array<double>")
    m = training.average_best_models(path).first()
    assert m.coefficients == [3.0] and m.mean_c == pytest.approx(0.55)


def test_class_weights(spark):
    keys = spark.createDataFrame([(0, 6), (1, 2)], "label int, copies bigint")
    w = {(r.scheme, r.label): r.weight for r in training.class_weights(keys).collect()}
    assert w[("balanced", 0)] == pytest.approx(0.666667, abs=1e-6) and w[("balanced", 1)] == 2
    assert w[("favor_CVD", 1)] == 2.9 and w[("None", 0)] == 1.0
    with pytest.raises(ValueError):
        training.class_weight_map("heavy", {0: 1, 1: 1})
