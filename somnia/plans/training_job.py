"""The training job: cross-validated L2 logistic regression averaged over folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.functions.columns import all_finite, dot, sigmoid, vector
from somnia.operators import cohort, metrics, preparation, spectral, training
from somnia.plans.cohort_job import Cohort
from somnia.plans.materialize import checkpointed
from somnia.sources.settings import ChannelSetting, selected_channels

WEIGHT_SCHEMES = ("None", "balanced", "favor_CVD")


@dataclass
class TrainedModel:
    path: DataFrame
    """One row per fold and C: held-out accuracy, intercept, coefficients."""
    model: DataFrame
    """One row: averaged intercept, coefficients and mean C."""
    intercept: float
    coefficients: np.ndarray

    def margin(self, features: str = "scaled"):
        """``intercept + β·features`` as a column."""
        return F.lit(self.intercept) + dot(F.col(features), vector(self.coefficients))


def cross_validate(c: Cohort, scheme: str | None = None, n_folds: int = 10,
                   cs: Sequence[float] = training.C_GRID) -> TrainedModel:
    """Fit every fold and C on the training split, then average each fold's best model."""
    weights = training.class_weight_map(scheme, training.label_counts(c.keys))
    folds = preparation.stratified_folds(preparation.train_keys(c.keys), n_folds)
    results = training.fit(folds, list(range(n_folds)), cs, weights)
    spark = c.keys.sparkSession
    path = training.path_frame(spark, results)
    model = training.average_best_models(path)
    m = model.first()
    return TrainedModel(path, model, float(m["intercept"]), np.asarray(m["coefficients"], dtype=np.float64))


def fit_logistic(c: Cohort, c_value: float = 1.0) -> DataFrame:
    """One unweighted fit on every training row at a fixed C."""
    train = preparation.train_keys(c.keys).withColumn("fold", F.lit(0)) \
        .withColumnRenamed("copies", "fold_copies")
    res = training.fit(train, [-1], [c_value], {0: 1.0, 1: 1.0})[0]
    schema = "intercept double, coefficients array<double>"
    return c.keys.sparkSession.createDataFrame([(res["intercept"], res["coefficients"])], schema)


def predict(c: Cohort, model: TrainedModel) -> DataFrame:
    """Probability and predicted class for every cohort row."""
    scored = metrics.score(c.rows, model.margin())
    return scored.select("recording_id", "split", "label", "probability", "prediction")


def classification_summary(scored: DataFrame) -> DataFrame:
    """Exact label counts and accuracy per split, from the rows of ``predict``."""
    return metrics.class_counts(scored).join(metrics.accuracy(scored), "split").select("split", "n_negative", "n_positive", "accuracy")


@dataclass
class Evaluation:
    confusion: DataFrame
    roc: DataFrame
    auc: DataFrame


def evaluation_report(scored: DataFrame, split: str = "test") -> Evaluation:
    """Confusion rates, ROC points and AUC of the model on one split, from the rows of ``predict``."""
    low = preparation.check_split_name(split)
    own = scored.filter(F.col("split") == low)
    ranked = checkpointed(metrics.ranked_scores(own))
    return Evaluation(metrics.confusion_rates(metrics.confusion_counts(own, splits=(low,))), metrics.curve(ranked), metrics.area(ranked))


@dataclass
class SchemeComparison:
    summary: DataFrame
    """One row per weighting scheme: the four confusion counts and the ROC area on the test rows."""
    models: DataFrame
    """Averaged intercept, coefficients and mean C per scheme."""
    rates: DataFrame
    roc: DataFrame


def compare_class_weights(c: Cohort, n_folds: int = 10) -> SchemeComparison:
    """Train under each class weighting, with the same folds, and compare the models on the test rows."""
    trained = {scheme: cross_validate(c, scheme, n_folds) for scheme in WEIGHT_SCHEMES}
    margins = F.array(*[F.struct(F.lit(s).alias("split"), m.margin().alias("z")) for s, m in trained.items()])
    test = c.rows.filter(F.col("split") == "test").select("label", F.explode(margins).alias("m")).select("label", "m.*")
    scored = checkpointed(metrics.score(test, F.col("z")).drop("z"))
    counts = metrics.confusion_counts(scored, splits=WEIGHT_SCHEMES)

    def cell(label: int, prediction: int, name: str):
        return F.sum(F.when((F.col("label") == label) & (F.col("prediction") == prediction), F.col("n")).otherwise(0)).alias(name)

    cells = counts.groupBy("split").agg(cell(0, 0, "true_negatives"), cell(0, 1, "false_positives"),
                                        cell(1, 0, "false_negatives"), cell(1, 1, "true_positives"))
    summary = cells.join(metrics.roc_auc(scored).select("split", "auc"), "split", "left").withColumnRenamed("split", "scheme")
    models = None
    for s, m in trained.items():
        one = m.model.withColumn("scheme", F.lit(s))
        models = one if models is None else models.unionByName(one)
    return SchemeComparison(summary, models, metrics.confusion_rates(counts).withColumnRenamed("split", "scheme"),
                            metrics.roc_curve(scored).withColumnRenamed("split", "scheme"))


def weights_by_frequency(model: DataFrame, conf: list[ChannelSetting], resolution: int = spectral.RESOLUTION) -> DataFrame:
    """The model's weight of every spectrum bin: the sum of its coefficients at all positions that hold the bin."""
    chosen = F.array(*[F.struct(F.lit(s.channel).alias("channel"), F.lit(s.nominal_rate).alias("rate"), F.lit(s.window).alias("window"))
                       for s in selected_channels(conf)])
    coefficients = model.select(F.posexplode("coefficients").alias("j", "weight"))
    step = (F.floor(F.col("s.window") / 2) - 1).cast("double") / (resolution - 1)
    return (coefficients.withColumn("s", F.get(chosen, F.floor(F.col("j") / resolution).cast("int")))
            .groupBy("s", (step * (F.col("j") % resolution)).cast("int").alias("bin")).agg(F.sum("weight").alias("weight"))
            .select("s.channel", "bin", (F.col("bin") * F.col("s.rate") / F.col("s.window")).alias("frequency"), "weight"))


def model_table(c: Cohort, model: TrainedModel) -> DataFrame:
    """Everything that scoring needs, in one row to be saved: intercept, coefficients, means and deviations."""
    stats = c.statistics.orderBy("position").collect()
    vectors = {"coefficients": model.coefficients, "means": [r["mean"] for r in stats], "deviations": [r["std"] for r in stats]}
    return c.keys.sparkSession.createDataFrame(pa.table(
        {"intercept": pa.array([model.intercept])} | {name: pa.array([v], pa.list_(pa.float64())) for name, v in vectors.items()}))


def diagnose(spectra: DataFrame, model: DataFrame, channels: Sequence[str] = cohort.FEATURE_CHANNELS) -> DataFrame:
    """Score every file of ``spectra`` (``spectral.periodograms``) with a saved ``model_table``.

    A file's score depends on nothing but its own spectra and the model. It is null where a feature is not finite.
    """
    m = model.first()
    vectors = [F.first(F.when(F.col("channel") == ch, F.col("log_power")), ignorenulls=True) for ch in channels]
    files = spectra.groupBy("path", "recording_id").agg(F.concat(*vectors).alias("features"))
    scaled = preparation.scaling(F.when(all_finite(F.col("features")), F.col("features")), m["means"], m["deviations"])
    z = F.lit(m["intercept"]) + dot(F.col("scaled"), vector(m["coefficients"]))
    return metrics.score(files.withColumn("scaled", scaled), z).select("path", "recording_id", "probability", "prediction")


def cross_validate_by_subject(keys: DataFrame, n_folds: int = 10, c_value: float = 1.0) -> DataFrame:
    """Probability of every labelled row from a model fitted and scaled without any row of its subject.

    Subjects are dealt to folds by the md5 of their id. ``probability`` is null where
    the other folds lack a class, since nothing can be learned there.
    """
    digest = F.substring(F.md5(F.col("subject_id").cast("string")), 1, 8)
    fold = (F.conv(digest, 16, 10).cast("bigint") % n_folds).cast("int")
    rows = checkpointed(keys.withColumn("fold", fold))
    counts = rows.groupBy("fold", "label").agg(F.sum("copies")).collect()
    probability = F.lit(None).cast("double")
    for f in sorted({r["fold"] for r in counts}):
        if len({r["label"] for r in counts if r["fold"] != f}) < 2:
            continue
        others = rows.filter(F.col("fold") != f)
        scaled, _ = preparation.standardizer(others)
        fitted = training.fit(others.select(scaled.alias("scaled"), "label", "fold", F.col("copies").alias("fold_copies")),
                              [-1], [c_value], {0: 1.0, 1: 1.0})[0]
        z = F.lit(fitted["intercept"]) + dot(scaled, vector(fitted["coefficients"]))
        probability = F.when(F.col("fold") == f, sigmoid(z)).otherwise(probability)
    scored = rows.withColumn("probability", probability)
    return cohort.expand_copies(scored).select("recording_id", "subject_id", "label", "fold", "probability")
