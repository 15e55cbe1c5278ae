"""Weighted L2 logistic regression, fitted for many folds and regularisation values at once.

Objective per model: ``½‖β‖² + C·Σ wᵢ·(ln(1 + e^{zᵢ}) − yᵢ·zᵢ)`` with
``zᵢ = b + β·xᵢ`` and an unpenalised intercept ``b``.

The training rows stay distributed, and every pass over them serves all models of
the batch (NumPy on Arrow batches). Models of one regularisation value are fitted
together, one per fold. Their first pass adds up Hessians, which are inverted in tasks
of their own and stay on the cluster. Further passes need gradients only, a few hundred
numbers a model: quasi-Newton steps start from the inverse and learn from each step how it changes.
As soon as steps stop shrinking quickly, new Hessians are cheaper than more passes.

The grid is walked from small to large ``C``. Coefficients change evenly with the
logarithm of ``C``, so each value starts where the last two point to, and converges in
a few passes. Models that have converged leave them.

Where the training rows of a fold have one class only, the intercept has no finite
optimum. Such a fold gets zero coefficients and the intercept
``ln((n₁ + 1) / (n₀ + 1))``, which predicts the class that is there.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.vectors import in_pieces

C_GRID = tuple(10 ** (-4 + 8 * i / 9) for i in range(10))
"""Regularisation grid ``C = 10^(−4 + 8i/9)``, i = 0..9."""

FAVOR_CVD_WEIGHTS = {0: 0.25, 1: 2.9}
"""Per-class weights of the 'favor_CVD' scheme (negative, positive)."""

HESSIAN_BUDGET_BYTES = 256 << 20
"""Cap on the Hessian bytes that a task adds up; larger batches of models are split."""

SUMS_TO_DRIVER_BYTES = 1 << 17
"""Sums of one pass are added up on the cluster until the driver gets about this much, or one sum a model."""

SCORED_TOGETHER = 128
"""Models that one pass scores on their held-out rows."""

ROWS_PER_PARTITION = 16384
"""Training rows per partition (about 100 MB of float64 features at 750 features)."""

MIN_ROWS_PER_PARTITION = 256
"""Fewer training rows than ``ROWS_PER_PARTITION`` are spread over the cores in parts of at least this size."""

TREE_FAN_IN = 16

STEP_TOL = 1e-6
"""A model is done when its step is below this, relative to its largest coefficient; the step is still taken."""
SHRINKING = 0.4
"""Models get new Hessians when a step is longer than this part of the step before it."""
MAX_PASSES = 300


def class_weight_map(scheme: str | None, counts: dict[int, int]) -> dict[int, float]:
    """Per-label weights of a scheme, from label counts over all cohort rows.

    ``None`` or ``'None'``: 1. ``'balanced'``: ``n/(2·n_c)``. ``'favor_CVD'``: 0.25 and 2.9.
    """
    if scheme is None or scheme == "None":
        return {0: 1.0, 1: 1.0}
    if scheme == "balanced":
        n = sum(counts.values())
        return {c: (n / (2.0 * counts[c]) if counts.get(c) else 0.0) for c in (0, 1)}
    if scheme == "favor_CVD":
        return dict(FAVOR_CVD_WEIGHTS)
    raise ValueError(f"unknown class weight scheme {scheme!r}: use None, 'balanced' or 'favor_CVD'")


def label_counts(keys: DataFrame) -> dict[int, int]:
    rows = keys.groupBy("label").agg(F.sum("copies").alias("n")).collect()
    return {int(r["label"]): int(r["n"]) for r in rows}


def class_weights(keys: DataFrame, schemes: Sequence[str] = ("None", "balanced", "favor_CVD")) -> DataFrame:
    """One row per scheme and present label: ``n_rows`` and the scheme's weight."""
    counts = label_counts(keys)
    spark = keys.sparkSession
    rows = []
    for s in schemes:
        w = class_weight_map(s, counts)
        for label in sorted(counts):
            rows.append((s, label, counts[label], float(w[label])))
    schema = "scheme string, label int, n_rows bigint, weight double"
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------------ the pass

@dataclass
class PassResult:
    loss: np.ndarray          # (M,)
    grad: np.ndarray          # (M, p+1)
    held_correct: np.ndarray  # (M,)
    held_total: np.ndarray    # (M,)
    inverses: DataFrame | None = None  # model, blob: the sums and the inverse Hessian of the objective; persisted


def _examples(batches: Iterator[pa.RecordBatch], q: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Features after a column of ones, labels, folds and copies, few rows at a time."""
    for batch in in_pieces(batches):
        xa = np.ones((batch.num_rows, q))
        xa[:, 1:] = batch.column("scaled").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, q - 1)
        y, fold, cnt = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "fold", "fold_copies"))
        yield xa, y.astype(np.float64), fold, cnt.astype(np.float64)


def _partition_stats(batches: Iterator[pa.RecordBatch], coefs: np.ndarray, folds: np.ndarray,
                     weights: np.ndarray, want_hessian: bool) -> Iterator[pa.RecordBatch]:
    """Sums of every model over one partition: loss, held-out hits, gradient and, if wanted, Hessian.

    With Hessians there is a row for each model, otherwise one for all of them.
    """
    m, q = coefs.shape
    sums = np.zeros((m, 3 + q))
    hess = np.zeros((m, q, q)) if want_hessian else None
    for xa, y, fold, cnt in _examples(batches, q):
        z = xa @ coefs.T                                   # (n, M)
        held = fold[:, None] == folds[None, :]
        sw = (cnt * weights[y.astype(np.int64)])[:, None] * ~held
        p = 0.5 * (1.0 + np.tanh(0.5 * z))
        sums[:, 0] += (sw * (np.logaddexp(0.0, z) - y[:, None] * z)).sum(axis=0)
        sums[:, 1] += cnt @ (((z > 0) == (y[:, None] > 0.5)) & held)
        sums[:, 2] += cnt @ held
        sums[:, 3:] += (sw * (p - y[:, None])).T @ xa
        if want_hessian:
            d = sw * p * (1.0 - p)
            for j in range(m):
                hess[j] += xa.T @ (xa * d[:, j:j + 1])
    part = TaskContext.get().partitionId()
    for j in range(m if want_hessian else 1):  # one at a time, as Hessians are large
        blob = np.concatenate([sums[j], hess[j].ravel()]) if want_hessian else sums
        yield pa.RecordBatch.from_arrays([pa.array([j], pa.int32()), pa.array([part], pa.int32()), pa.array([blob.tobytes()], pa.binary())],
                                         names=["model", "part", "blob"])


def _added(blobs: Iterable[bytes | pa.Buffer]) -> np.ndarray:
    blobs = iter(blobs)
    total = np.frombuffer(next(blobs), dtype=np.float64).copy()
    for b in blobs:
        total += np.frombuffer(b, dtype=np.float64)
    return total


def _added_rows(table: pa.Table) -> np.ndarray:
    """The sum of the partial sums in ``table``, read where they lie, as Hessians are large."""
    return _added(b.as_buffer() for b in table["blob"])


def _add(table: pa.Table) -> pa.Table:
    """One row for the partial sums of a model."""
    return table.slice(0, 1).set_column(2, "blob", pa.array([_added_rows(table).tobytes()], pa.binary()))


def _tree_sum(partial: DataFrame, n_parts: int, last: int) -> DataFrame:
    """Add partial sums in groups until at most ``last`` parts remain."""
    while n_parts > last:
        n_parts = math.ceil(n_parts / TREE_FAN_IN)
        partial = partial.withColumn("part", F.floor(F.col("part") / TREE_FAN_IN).cast("int")) \
            .groupBy("model", "part").applyInArrow(_add, partial.schema)
    return partial


def _run_pass(rows: DataFrame, n_parts: int, coefs: np.ndarray, folds: np.ndarray,
              weights: np.ndarray, c: np.ndarray | None = None) -> PassResult:
    """One distributed pass at ``coefs``; with ``c`` also the inverse Hessians of the objectives.

    The driver gets gradients only.
    """
    m, q = coefs.shape
    hessians = c is not None
    partial = rows.mapInArrow(lambda it: _partition_stats(it, coefs, folds, weights, hessians), "model int, part int, blob binary")
    last = TREE_FAN_IN if hessians else min(TREE_FAN_IN, max(1, SUMS_TO_DRIVER_BYTES // (8 * m * (3 + q))))
    partial = _tree_sum(partial, n_parts, last)
    if not hessians:
        total = _added(r["blob"] for r in partial.collect()).reshape(m, 3 + q)
        return PassResult(total[:, 0], total[:, 3:], total[:, 1], total[:, 2])

    def finish(table: pa.Table) -> pa.Table:
        total = _added_rows(table)
        h = c[table["model"][0].as_py()] * total[3 + q:].reshape(q, q)
        h[np.arange(1, q), np.arange(1, q)] += 1.0
        h[0, 0] += 1e-12 * max(1.0, h[0, 0])
        total[3 + q:] = np.linalg.inv(h).ravel()
        return table.slice(0, 1).set_column(2, "blob", pa.array([total.tobytes()], pa.binary()))

    spread = min(m, rows.sparkSession.sparkContext.defaultParallelism)
    inverses = partial.repartition(spread, "model").groupBy("model").applyInArrow(finish, partial.schema).select("model", "blob").persist()
    found = inverses.select("model", F.substring("blob", 1, 8 * (3 + q)).alias("sums")).collect()
    total = np.stack([np.frombuffer(r["sums"], dtype=np.float64) for r in sorted(found, key=lambda r: r["model"])])
    return PassResult(total[:, 0], total[:, 3:], total[:, 1], total[:, 2], inverses)


def _solved(inverses: DataFrame, vectors: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The inverse Hessian of each model times its vector, worked out where the inverses are."""
    def times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for j, blob in zip(batch.column("model").to_pylist(), batch.column("blob")):
                if j in vectors:
                    q = len(vectors[j])
                    inverse = np.frombuffer(blob.as_buffer(), dtype=np.float64)[3 + q:].reshape(q, q)
                    yield pa.RecordBatch.from_arrays([pa.array([j], pa.int32()), pa.array([(inverse @ vectors[j]).tobytes()], pa.binary())],
                                                     names=["model", "blob"])

    return {r["model"]: np.frombuffer(r["blob"], dtype=np.float64) for r in inverses.mapInArrow(times, inverses.schema).collect()}


def _losses_along(rows: DataFrame, n_parts: int, coefs: np.ndarray, steps: np.ndarray, lengths: np.ndarray,
                  folds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The loss of every model at ``coefs - length * steps``, a row for each of ``lengths``."""
    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(lengths), len(coefs)))
        for xa, y, fold, cnt in _examples(batches, coefs.shape[1]):
            z, change = xa @ coefs.T, xa @ steps.T
            sw = (cnt * weights[y.astype(np.int64)])[:, None] * (fold[:, None] != folds[None, :])
            for i, a in enumerate(lengths):
                at = z - a * change
                total[i] += (sw * (np.logaddexp(0.0, at) - y[:, None] * at)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          pa.array([total.tobytes()], pa.binary())], names=["model", "part", "blob"])

    partial = _tree_sum(rows.mapInArrow(losses, "model int, part int, blob binary"), n_parts, TREE_FAN_IN)
    return _added(r["blob"] for r in partial.collect()).reshape(len(lengths), len(coefs))


# ---------------------------------------------------------------- the solver

class _Curvature:
    """What the last steps of one model, and the changes of gradient along them, add to its inverse Hessian.

    The step that would bring a gradient to zero is ``after(inverse @ before(gradient))``.
    """

    def __init__(self):
        self.seen, self.parts = [], []

    def learn(self, step: np.ndarray, change: np.ndarray) -> None:
        if step @ change > 0:
            self.seen = [*self.seen[-9:], (step, change, 1.0 / (step @ change))]

    def before(self, grad: np.ndarray) -> np.ndarray:
        v, self.parts = grad, []
        for step, change, scale in reversed(self.seen):
            self.parts.append(scale * (step @ v))
            v = v - self.parts[-1] * change
        return v

    def after(self, v: np.ndarray) -> np.ndarray:
        for (step, change, scale), part in zip(self.seen, reversed(self.parts)):
            v = v + (part - scale * (change @ v)) * step
        return v


def _minimised(rows: DataFrame, n_parts: int, start: np.ndarray, folds: np.ndarray, weights: np.ndarray, c: float) -> np.ndarray:
    """The models of all ``folds`` at one ``c``, from ``start``. A model that does not converge is an error."""
    coefs, at = start.copy(), np.arange(len(start))
    inverses, outdated = None, True

    def objective(points: np.ndarray, loss: np.ndarray) -> np.ndarray:
        return 0.5 * (points[..., 1:] ** 2).sum(axis=-1) + c * loss

    def evaluated(points: np.ndarray, models: np.ndarray, hessians: bool = False) -> tuple[np.ndarray, np.ndarray, DataFrame | None]:
        """Objective and gradient of ``models``, one at each point."""
        res = _run_pass(rows, n_parts, points, folds[models], weights, np.full(len(points), c) if hessians else None)
        flat = points.copy()
        flat[:, 0] = 0.0
        return objective(points, res.loss), c * res.grad + flat, res.inverses

    for _ in range(MAX_PASSES):
        if outdated:
            if inverses is not None:
                inverses.unpersist()
            obj, grad, inverses = evaluated(coefs[at], at, hessians=True)
            curved, places, before = [_Curvature() for _ in at], np.arange(len(at)), np.full(len(at), np.inf)
        solved = _solved(inverses, {int(i): k.before(g) for i, k, g in zip(places, curved, grad)})
        steps = np.stack([k.after(solved[i]) for i, k in zip(places, curved)])
        size = np.abs(steps).max(axis=1)
        near = size <= STEP_TOL * np.maximum(1.0, np.abs(coefs[at]).max(axis=1))
        coefs[at[near]] -= steps[near]
        at, places, steps, obj, grad, size, before = (v[~near] for v in (at, places, steps, obj, grad, size, before))
        curved = [k for k, done in zip(curved, near) if not done]
        if not len(at):
            inverses.unpersist()
            return coefs
        outdated = bool((size > SHRINKING * before).any())
        if outdated:
            continue
        slope = (steps * grad).sum(axis=1)
        trial, before = coefs[at] - steps, size
        new_obj, new_grad, _ = evaluated(trial, at)
        bad = np.flatnonzero(~(new_obj <= obj - 1e-4 * slope + 1e-12 * np.abs(obj)))
        if len(bad):  # take the longest of the shorter steps that helps, and look at the Hessians there
            shorter = 0.5 ** np.arange(1, 21)
            tries = coefs[at[bad]] - shorter[:, None, None] * steps[bad]
            objs = objective(tries, _losses_along(rows, n_parts, coefs[at[bad]], steps[bad], shorter, folds[at[bad]], weights))
            helps = objs <= obj[bad] - 1e-4 * shorter[:, None] * slope[bad] + 1e-12 * np.abs(obj[bad])
            helps[-1] = True
            trial[bad] = tries[helps.argmax(axis=0), np.arange(len(bad))]
            outdated = True
        else:
            for k, step, change in zip(curved, trial - coefs[at], new_grad - grad):
                k.learn(step, change)
        coefs[at], obj, grad = trial, new_obj, new_grad
    raise RuntimeError(f"no convergence for C = {c} in folds {folds[at].tolist()}")


def _one_class_folds(rows: DataFrame, folds: Sequence[int]) -> dict[int, float]:
    """Folds whose training rows lack a class, with the intercept that stands in for the fit."""
    counts = [(r["fold"], r["label"], r["n"]) for r in
              rows.groupBy("fold", "label").agg(F.sum("fold_copies").alias("n")).collect()]
    out = {}
    for f in folds:
        n = [sum(k for fold, label, k in counts if fold != f and label == y) for y in (0, 1)]
        if not all(n):
            out[int(f)] = math.log((n[1] + 1) / (n[0] + 1))
    return out


def fit_path(rows: DataFrame, folds: Sequence[int], cs: Sequence[float], class_w: dict[int, float],
             n_features: int, n_parts: int) -> list[dict]:
    """Fit one model per (fold, C).

    ``rows`` holds ``scaled``, ``label``, ``fold`` and ``fold_copies``; a model of
    fold ``f`` trains on rows with ``fold != f`` and is scored on fold ``f``
    (use fold -1 to train on every row). Returns dicts with ``fold``, ``c``,
    ``accuracy``, ``intercept`` and ``coefficients``.
    """
    q = n_features + 1
    constant = _one_class_folds(rows, folds)
    weights = np.array([class_w.get(0, 1.0), class_w.get(1, 1.0)])
    grid = sorted({float(v) for v in cs})
    fixed = np.zeros((len(constant), q))
    fixed[:, 0] = list(constant.values())
    solved = [(f, c, b) for c in grid for f, b in zip(constant, fixed)]
    fitted = np.asarray([f for f in folds if f not in constant], dtype=np.int64)
    max_models = max(1, HESSIAN_BUDGET_BYTES // (8 * q * q))
    for group in np.split(fitted, range(max_models, len(fitted), max_models)):
        path = [np.zeros((len(group), q))]
        for k, c in enumerate(grid if len(group) else []):
            start = path[-1]
            if k > 1:
                start = start + math.log(c / grid[k - 1]) / math.log(grid[k - 1] / grid[k - 2]) * (path[-1] - path[-2])
            path.append(_minimised(rows, n_parts, start, group, weights, c))
            solved += [(int(f), c, b) for f, b in zip(group, path[-1])]
    results = []
    for i in range(0, len(solved), SCORED_TOGETHER):
        part = solved[i:i + SCORED_TOGETHER]
        held = _run_pass(rows, n_parts, np.stack([b for *_, b in part]), np.array([f for f, *_ in part]), weights)
        results += [{"fold": f, "c": c, "accuracy": float(hits / n) if n else math.nan, "intercept": float(b[0]), "coefficients": b[1:].tolist()}
                    for (f, c, b), hits, n in zip(part, held.held_correct, held.held_total)]
    return results


def training_rows(fold_rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Persist the training rows in partitions of bounded size; return them, their
    partition count and the feature count."""
    slim = fold_rows.select("scaled", F.col("label").cast("int").alias("label"),
                            F.col("fold").cast("int").alias("fold"),
                            F.col("fold_copies").cast("bigint").alias("fold_copies"))
    stats = slim.agg(F.count("*").alias("n"), F.max(F.size("scaled")).alias("p")).first()
    n, p = int(stats["n"]), int(stats["p"] or 0)
    cores = fold_rows.sparkSession.sparkContext.defaultParallelism
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION), min(cores, n // MIN_ROWS_PER_PARTITION))
    persisted = slim.repartition(parts).persist()
    persisted.count()
    return persisted, parts, p


def principal_axes(rows: DataFrame, n_features: int) -> np.ndarray:
    """Orthonormal directions, one per column, in which the training rows vary at all.

    They come from the sum of ``x·xᵀ`` over all rows, one matrix per partition.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features))
        for batch in batches:
            x = np.asarray(batch.column(0).flatten(), dtype=np.float64).reshape(-1, n_features)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          pa.array([total.tobytes()], pa.binary())], names=["model", "part", "blob"])

    sums = _tree_sum(rows.select("scaled").mapInArrow(products, "model int, part int, blob binary"), rows.rdd.getNumPartitions(), 1)
    total = np.frombuffer(sums.first()["blob"], dtype=np.float64).reshape(n_features, n_features)
    size, axes = np.linalg.eigh(total)
    return axes[:, size > 1e-14 * max(size[-1], 1e-300)]


def fit(fold_rows: DataFrame, folds: Sequence[int], cs: Sequence[float], class_w: dict[int, float]) -> list[dict]:
    """``fit_path`` over ``fold_rows``, in the coordinates of their principal axes.

    The penalty is the same in any rotated coordinates, and has no part in directions
    in which no row varies. Spectra repeat many values, so fewer axes than features remain.
    """
    rows, parts, p = training_rows(fold_rows)
    try:
        axes = principal_axes(rows, p)

        def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_pieces(batches):
                x = np.asarray(batch.column(0).flatten(), dtype=np.float64).reshape(-1, p) @ axes
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1], x.ravel())
                yield pa.RecordBatch.from_arrays([lists, *batch.columns[1:]], names=batch.schema.names)

        turned = rows.mapInArrow(turn, rows.schema).persist()
        try:
            results = fit_path(turned, folds, cs, class_w, axes.shape[1], parts)
        finally:
            turned.unpersist()
    finally:
        rows.unpersist()
    return [r | {"coefficients": (axes @ np.array(r["coefficients"])).tolist()} for r in results]


def path_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    """The results as a table, handed over as Arrow data, so that reading it starts no Python workers."""
    types = {"fold": pa.int32(), "c": pa.float64(), "accuracy": pa.float64(), "intercept": pa.float64(), "coefficients": pa.list_(pa.float64())}
    return spark.createDataFrame(pa.table({name: pa.array([r[name] for r in results], kind) for name, kind in types.items()}))


def average_best_models(path: DataFrame) -> DataFrame:
    """Per fold the row of highest accuracy (smaller C on ties); their mean model.

    The path has one row per fold and C, so this is a small aggregation.
    """
    from pyspark.sql import Window
    best = (path.withColumn("_r", F.row_number().over(
        Window.partitionBy("fold").orderBy(F.col("accuracy").desc_nulls_last(), F.col("c").asc())))
        .filter(F.col("_r") == 1))
    coefs = (best.select(F.posexplode("coefficients").alias("j", "v"))
             .groupBy("j").agg(F.avg("v").alias("v"))
             .agg(F.array_sort(F.collect_list(F.struct("j", "v"))).alias("cv")))
    head = best.agg(F.avg("intercept").alias("intercept"), F.avg("c").alias("mean_c"))
    both = head.withColumn("_k", F.lit(1)).join(coefs.withColumn("_k", F.lit(1)), "_k")
    return both.select("intercept", F.transform("cv", lambda s: s["v"]).alias("coefficients"), "mean_c")


def cv_accuracy_by_c(path: DataFrame) -> DataFrame:
    """Mean, smallest and largest held-out accuracy per C over the folds."""
    return (path.groupBy("c")
            .agg(F.avg("accuracy").alias("mean_accuracy"), F.min("accuracy").alias("min_accuracy"),
                 F.max("accuracy").alias("max_accuracy"), F.count("*").cast("int").alias("n_folds")))
