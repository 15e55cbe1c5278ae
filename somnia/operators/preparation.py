"""Model preparation: standardisation, the train/test split and stratified folds.

All three work on cohort keys (unique ``(recording_id, label)`` rows with a
``copies`` count). Statistics are weighted by ``copies``; ranks count copies, so
a key may straddle the test boundary or several folds and is then split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.functions.columns import split_order_key, vector
from somnia.functions.vectors import in_pieces
from somnia.operators.ranking import hex_bucket, rows_before

TEST_FRACTION = 0.25
SPLIT_SEED = 1738
FOLD_SEED = "fold"


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weight, mean, squared deviations and range per feature position of one partition's rows."""
    n = 0.0
    for batch in in_pieces(batches):
        w = batch.column("copies").to_numpy(zero_copy_only=False).astype(np.float64)
        x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(w), -1)
        mean_b = w @ x / w.sum()
        m2_b, low_b, high_b = w @ (x - mean_b) ** 2, x.min(axis=0), x.max(axis=0)
        if n == 0:
            n, mean, m2, low, high = w.sum(), mean_b, m2_b, low_b, high_b
            continue
        both, d = n + w.sum(), mean_b - mean
        mean, m2 = mean + d * (w.sum() / both), m2 + m2_b + d * d * (n * w.sum() / both)
        n, low, high = both, np.minimum(low, low_b), np.maximum(high, high_b)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean)), pa.int32()), pa.array(np.full(len(mean), n)), *map(pa.array, (mean, m2, low, high))],
                                         names=["position", "w", "mean", "m2", "low", "high"])


def scaler_statistics(keys: DataFrame) -> DataFrame:
    """Per feature position: mean, population standard deviation and row count.

    One pass: every partition gives its mean and squared deviations per position, which
    are then combined about the common mean. A position whose values are all equal has
    that value as its mean and the deviation 0, which rounding would miss.
    """
    parts = keys.select("copies", "features").mapInArrow(
        _moments, "position int, w double, mean double, m2 double, low double, high double")
    found = parts.groupBy("position").agg(
        F.array_sort(F.collect_list(F.struct("w", "mean", "m2"))).alias("parts"), F.sum("w").alias("w"),
        F.min("low").alias("low"), F.max("high").alias("high"))

    def total(term) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda acc, p: acc + term(p))

    constant = F.col("low") == F.col("high")
    found = found.withColumn("mean", F.when(constant, F.col("low")).otherwise(total(lambda p: p["w"] * p["mean"]) / F.col("w")))
    var = total(lambda p: p["m2"] + p["w"] * (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean"))) / F.col("w")
    return found.select("position", "mean", F.when(constant, F.lit(0.0)).otherwise(F.sqrt(var)).alias("std"),
                        F.col("w").cast("bigint").alias("n"))


def standardizer(keys: DataFrame) -> tuple[Column, DataFrame]:
    """Fit the scaler: return the expression mapping ``features`` to ``scaled`` and the statistics.

    The statistics hold one value per feature position, so they are collected and
    inlined as literals; the data itself never leaves the executors.
    """
    stats = scaler_statistics(keys).cache()
    rows = stats.orderBy("position").collect()
    return scaling(F.col("features"), [r["mean"] for r in rows], [r["std"] for r in rows]), stats


def scaling(features: Column, means: Sequence[float], deviations: Sequence[float]) -> Column:
    """``(features − means) / deviations`` per position, 0 where the deviation is 0."""
    mean, std = vector(means), vector(deviations)
    return F.zip_with(F.zip_with(features, mean, lambda x, m: x - m), std,
                      lambda d, s: F.when(s == 0.0, F.lit(0.0)).otherwise(d / s))


def standardize(keys: DataFrame) -> DataFrame:
    """Add ``scaled``: each position z-scored by its mean and population deviation (0 if constant)."""
    scaled, _ = standardizer(keys)
    return keys.withColumn("scaled", scaled)


def with_split(keys: DataFrame, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Split keys into ``test_copies`` and ``train_copies``.

    Rows are ordered by ``md5('<seed>:' || recording_id)``, then label; the first
    ``ceil(fraction·n)`` rows (copies counted) are test rows. Unstratified. Only the
    order keys are ranked, to find the last test row; the features stay where they are.
    """
    n = keys.agg(F.sum("copies")).first()[0] or 0
    n_test = math.ceil(fraction * n)
    key = split_order_key(F.col("recording_id"), seed)
    narrow = keys.select(key.alias("key"), "label", "copies")
    ranked = rows_before(narrow, F.col("copies"), [F.col("key"), F.col("label")], hex_bucket(F.col("key")))
    last = ranked.filter((F.col("rows_before") < n_test) & (F.col("rows_before") + F.col("copies") >= n_test)).first()
    test = F.lit(0)
    if last:
        earlier = (key < last["key"]) | ((key == last["key"]) & (F.col("label") < last["label"]))
        is_last = (key == last["key"]) & (F.col("label") == last["label"])
        test = F.when(earlier, F.col("copies")).when(is_last, F.lit(n_test - last["rows_before"])).otherwise(test)
    return (keys.withColumn("test_copies", test.cast("bigint"))
            .withColumn("train_copies", (F.col("copies") - F.col("test_copies")).cast("bigint")))


def split_rows(split_keys: DataFrame) -> DataFrame:
    """Expand split keys into rows: ``test_copies`` test rows and ``train_copies`` train rows."""
    parts = F.array(F.struct(F.lit("test").alias("split"), F.col("test_copies").alias("k")),
                    F.struct(F.lit("train").alias("split"), F.col("train_copies").alias("k")))
    out = split_keys.withColumn("_part", F.explode(parts)).filter(F.col("_part.k") > 0)
    out = out.withColumn("split", F.col("_part.split")) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_part.k").cast("int"))))
    return out.drop("_part", "_copy", "copies", "test_copies", "train_copies")


def check_split_name(name: str) -> str:
    """Lower-cased split name; anything but train or test is an error."""
    low = name.lower() if isinstance(name, str) else None
    if low not in ("train", "test"):
        raise ValueError(f"unknown split {name!r}: expected 'train' or 'test'")
    return low


def train_keys(split_keys: DataFrame) -> DataFrame:
    """Training part of split keys, with ``copies`` = its train copies."""
    return (split_keys.filter(F.col("train_copies") > 0)
            .withColumn("copies", F.col("train_copies"))
            .drop("test_copies", "train_copies"))


def stratified_folds(keys: DataFrame, n_folds: int) -> DataFrame:
    """Assign copies of training keys to ``n_folds`` class-balanced folds.

    Within each label, copies are ranked by ``md5('fold:' || recording_id)`` and
    dealt round-robin, so fold sizes per label differ by at most one. Output:
    one row per key and fold it reaches, with ``fold_copies`` copies in it.
    Only ids and labels are ranked; the features join the outcome in a shuffle,
    since neither side is small enough for Spark's driver at every size.
    """
    key = F.md5(F.concat(F.lit(f"{FOLD_SEED}:"), F.col("recording_id")))
    narrow = keys.select("recording_id", "label", "copies", key.alias("_key"))
    ranked = rows_before(narrow, F.col("copies"), [F.col("_key")],
                         hex_bucket(F.col("_key")), partition=["label"])
    c = F.col("copies")
    first_copies = F.sequence(F.lit(0), (F.least(c, F.lit(n_folds)) - 1).cast("bigint"))
    deal = F.transform(first_copies, lambda j: F.struct(
        ((F.col("rows_before") + j) % n_folds).cast("int").alias("fold"),
        (F.lit(1) + F.floor((c - 1 - j) / n_folds)).cast("bigint").alias("fold_copies")))
    dealt = ranked.select("recording_id", "label", F.explode(deal).alias("_d")).select("recording_id", "label", "_d.*")
    return keys.join(dealt.hint("merge"), ["recording_id", "label"]) \
        .select(*[x for x in keys.columns if x != "copies"], "fold", "fold_copies")
