"""Evaluation of scored cohort rows: counts, accuracy, confusion tables, ROC and AUC.

A scored row has ``split``, ``label`` (0/1), ``probability`` and ``prediction``.
Everything is an aggregation per split; the ROC curve first reduces rows to
distinct scores per split and takes running totals with bucketed windows, so no
step sorts a whole split on one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.columns import sigmoid
from somnia.operators.ranking import rows_before

SPLITS = ("train", "test")
CLASS_NAMES = {0: "without CVD", 1: "with CVD"}
"""Display names of the two classes."""

ROC_BUCKETS = 1024
AUC_BINS = 1000


def score(rows: DataFrame, z: Column) -> DataFrame:
    """Add ``probability = 1/(1 + e^(−z))`` and ``prediction = (z > 0)``."""
    return (rows.withColumn("_z", z)
            .withColumn("probability", sigmoid(F.col("_z")))
            .withColumn("prediction", (F.col("_z") > 0).cast("int"))
            .drop("_z"))


def class_counts(rows: DataFrame) -> DataFrame:
    """Negative and positive rows per split, repeats counted."""
    return (rows.groupBy("split")
            .agg(F.count_if(F.col("label") == 0).alias("n_negative"),
                 F.count_if(F.col("label") == 1).alias("n_positive")))


def accuracy(scored: DataFrame) -> DataFrame:
    """Rows and unweighted share of correct predictions per split."""
    return (scored.groupBy("split")
            .agg(F.count("*").alias("n_rows"),
                 F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))


def _grid(spark: SparkSession, splits=SPLITS) -> DataFrame:
    cells = [(s, a, b) for s in splits for a in (0, 1) for b in (0, 1)]
    split, label, prediction = zip(*cells)
    return spark.createDataFrame(pa.table({"split": split, "label": pa.array(label, pa.int32()), "prediction": pa.array(prediction, pa.int32())}))


def confusion_counts(scored: DataFrame, splits=SPLITS) -> DataFrame:
    """Rows per split, true label and prediction; all cells of the 2×2 grid, zeros included."""
    counts = scored.groupBy("split", "label", "prediction").agg(F.count("*").alias("n"))
    grid = _grid(scored.sparkSession, splits)
    return (grid.join(counts, ["split", "label", "prediction"], "left")
            .select("split", "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _class_name(c: Column) -> Column:
    return F.when(c == 0, F.lit(CLASS_NAMES[0])).when(c == 1, F.lit(CLASS_NAMES[1]))


def confusion_rates(counts: DataFrame) -> DataFrame:
    """Confusion counts divided by the rows of their true class (0 when the class is absent)."""
    totals = counts.groupBy("split", "label").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, ["split", "label"])
            .select("split", _class_name(F.col("label")).alias("true_class"),
                    _class_name(F.col("prediction")).alias("predicted_class"),
                    "n",
                    F.when(F.col("_total") > 0, F.col("n") / F.col("_total")).otherwise(F.lit(0.0))
                    .alias("rate")))


def _score_table(scored: DataFrame) -> DataFrame:
    """Distinct scores per split with their positive and negative row counts."""
    return (scored.groupBy("split", F.col("probability").alias("threshold"))
            .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))


def _descending_bucket(table: DataFrame, column: str, n_buckets: int) -> Column:
    """A bucket id that grows as ``column`` falls, from approximate quantiles (bounded count)."""
    qs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = table.approxQuantile(column, qs, 1.0 / (4 * n_buckets)) if n_buckets > 1 else []
    splits = sorted({b for b in bounds if b is not None and b == b})
    return splits


def _with_buckets(table: DataFrame, column: str, n_buckets: int) -> DataFrame:
    splits = [float("-inf")] + _descending_bucket(table, column, n_buckets) + [float("inf")]
    if len(splits) < 3:
        return table.withColumn("_qb", F.lit(0.0))
    bz = Bucketizer(splits=splits, inputCol=column, outputCol="_qb", handleInvalid="keep")
    return bz.transform(table).withColumn("_qb", -F.col("_qb"))


def _split_totals(table: DataFrame) -> DataFrame:
    return table.groupBy("split").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def ranked_scores(scored: DataFrame) -> DataFrame:
    """Distinct scores per split with the rows of each class at them (``pos``, ``neg``) and above (``pos_above``, ``neg_above``)."""
    table = _with_buckets(_score_table(scored), "threshold", ROC_BUCKETS)
    return rows_before(table, {"pos_above": F.col("pos"), "neg_above": F.col("neg")},
                       [F.col("threshold").desc()], F.col("_qb"), partition=["split"]).drop("_qb")


def roc_curve(scored: DataFrame) -> DataFrame:
    """False- and true-positive rate at every distinct score per split, from (0, 0).

    A point at threshold ``t`` counts the rows scoring at least ``t``; tied scores
    form one point. Rates are null when the split lacks that class.
    """
    return curve(ranked_scores(scored))


def curve(ranked: DataFrame) -> DataFrame:
    """``roc_curve`` from ``ranked_scores``."""
    totals = _split_totals(ranked)
    pts = ranked.join(totals, "split").select(
        "split", "threshold",
        F.try_divide(F.col("neg_above") + F.col("neg"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("pos_above") + F.col("pos"), F.col("P")).alias("tpr"))
    start = totals.select("split", F.lit(float("inf")).alias("threshold"),
                          F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                          F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return pts.unionByName(start)


def area(ranked: DataFrame) -> DataFrame:
    """``roc_auc`` from ``ranked_scores``."""
    pairs = ranked.groupBy("split").agg(
        F.sum(F.col("neg") * (F.col("pos_above") + 0.5 * F.col("pos"))).alias("_won"),
        F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"))
    return pairs.select(
        "split",
        F.when((F.col("n_positive") > 0) & (F.col("n_negative") > 0),
               F.col("_won") / (F.col("n_positive") * F.col("n_negative"))).alias("auc"),
        F.col("n_positive").cast("bigint"), F.col("n_negative").cast("bigint"))


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact area under the ROC curve per split; tied scores count half.

    Equals the trapezoid area of ``roc_curve`` and the share of (positive,
    negative) pairs where the positive scores higher.
    """
    return area(ranked_scores(scored))


def roc_auc_binned(scored: DataFrame, n_bins: int = AUC_BINS) -> DataFrame:
    """Approximate AUC from scores grouped into at most ``n_bins`` quantile bins per split.

    Each bin is treated as one tied score, so only ``n_bins`` rows per split
    remain after one aggregation; the error is at most the share of
    (positive, negative) pairs that share a bin.
    """
    with_bin = _with_buckets(scored.withColumn("threshold", F.col("probability")), "threshold", n_bins)
    binned = (with_bin.groupBy("split", "_qb")
              .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
              .withColumn("threshold", -F.col("_qb")))
    return area(rows_before(binned, {"pos_above": F.col("pos")}, [F.col("threshold").desc()], F.lit(0), partition=["split"]))
