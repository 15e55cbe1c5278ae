"""At which frequencies groups of recordings differ: with and without the disease, or old and new."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnia.operators.ranking import rows_before
from somnia.sources.settings import RESOLUTION, ChannelSetting, selected_channels

RANGES = 256
"""Ranges of values that the subjects of one frequency are ranked within."""


def bin_values(features: DataFrame, conf: list[ChannelSetting], resolution: int = RESOLUTION) -> DataFrame:
    """One row per spectrum bin that ``features`` holds: ``channel, bin, frequency, value`` and all other columns."""
    bins = []
    for c, s in enumerate(selected_channels(conf)):
        step, seen = (s.window // 2 - 1) / (resolution - 1), set()
        for q in range(resolution):
            if (b := int(step * q)) not in seen:
                seen.add(b)
                bins.append((s.channel, b, b * s.nominal_rate / s.window, c * resolution + q))
    parts = [F.struct(F.lit(channel).alias("channel"), F.lit(b).alias("bin"), F.lit(f).alias("frequency"), F.get("features", at).alias("value"))
             for channel, b, f, at in bins]
    return features.select(*[c for c in features.columns if c != "features"], F.inline(F.array(*parts)))


def _running(values: DataFrame, weights: dict[str, Column]) -> DataFrame:
    """Add the total of each weight over the smaller values of the same channel and bin."""
    limits = values.groupBy("channel", "bin").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    place = F.coalesce(F.floor((F.col("value") - F.col("least")) / F.nullif(F.col("most") - F.col("least"), F.lit(0.0)) * RANGES), F.lit(0))
    return rows_before(values.join(limits, ["channel", "bin"]), weights, [F.col("value")], place, partition=["channel", "bin"])


@F.pandas_udf(T.DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """Chance that a standard normal number is at least as far from 0."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)), na_action="ignore")


def significant_frequencies(labelled: DataFrame, conf: list[ChannelSetting], resolution: int = RESOLUTION) -> DataFrame:
    """``channel, bin, frequency, n_with, n_without, effect, p_value, q_value`` for ``labelled(recording_id, subject_id, label, features)``.

    Each subject counts once, with the mean over its recordings; subjects with both labels are left out. ``effect`` is the
    share of pairs in which the subject with the disease has the higher value, ties counting half. ``p_value`` is that of the
    Mann-Whitney test, and ``q_value`` allows for the number of frequencies (Benjamini-Hochberg).
    """
    at = ["channel", "bin", "frequency"]
    once = labelled.groupBy("recording_id", "subject_id").agg(F.min("label").alias("low"), F.max("label").alias("label"), F.any_value("features").alias("features"))
    subjects = bin_values(once, conf, resolution).groupBy("subject_id", *at) \
        .agg(F.min("low").alias("low"), F.max("label").alias("label"), F.avg("value").alias("value")).filter("low = label")
    values = subjects.groupBy(*at, "value").agg(F.count_if(F.col("label") == 1).alias("with"), F.count_if(F.col("label") == 0).alias("without"))
    ranked = _running(values, {"below": F.col("without")})
    tied = (F.col("with") + F.col("without")).cast("double")
    sums = ranked.groupBy(*at).agg(
        F.sum("with").alias("n_with"), F.sum("without").alias("n_without"), F.sum(F.col("with") * (F.col("below") + F.col("without") / 2)).alias("won"),
        F.sum(tied * tied * tied - tied).alias("ties"))
    pairs, n = F.col("n_with") * F.col("n_without").cast("double"), (F.col("n_with") + F.col("n_without")).cast("double")
    variance = F.when(pairs > 0, pairs / 12 * (n + 1 - F.col("ties") / (n * (n - 1))))
    z = F.when(variance > 1e-9 * pairs, (F.col("won") - pairs / 2) / F.sqrt(variance))
    tested = sums.withColumn("effect", F.when(pairs > 0, F.col("won") / pairs)).withColumn("p_value", _two_sided(z))
    known = Window.partitionBy(F.col("p_value").isNotNull())  # one row per frequency, however many subjects there are
    rank, count = F.row_number().over(known.orderBy("p_value")), F.count("*").over(known)
    adjusted = tested.withColumn("q", F.col("p_value") * count / rank)
    least = F.min("q").over(known.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return adjusted.select(*at, "n_with", "n_without", "effect", "p_value", F.least(least, F.when(F.col("p_value").isNotNull(), 1.0)).alias("q_value"))


def spectra_drift(old: DataFrame, new: DataFrame, conf: list[ChannelSetting], resolution: int = RESOLUTION) -> DataFrame:
    """``channel, bin, frequency, n_old, n_new, ks, mean_shift`` for the ``features`` of old and new recordings.

    ``ks`` is the largest difference between the shares of both that lie at or below the same value, and ``mean_shift`` the
    change of the mean in deviations of the old recordings. Both are null where one kind has no recordings.
    """
    at = ["channel", "bin", "frequency"]
    rows = old.select("features", F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(new.select("features", F.lit(0).alias("old"), F.lit(1).alias("new")))
    values = bin_values(rows, conf, resolution).groupBy(*at, "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    mean_old, mean_new = (F.sum(F.col("value") * F.col(k)) / F.nullif(F.sum(k), F.lit(0)) for k in ("old", "new"))
    totals = values.groupBy(*at).agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new"), mean_old.alias("mean"), (mean_new - mean_old).alias("shift"))
    shares = [(F.col(f"{k}_below") + F.col(k)) / F.nullif(F.col(f"n_{k}"), F.lit(0)) for k in ("old", "new")]
    compared = _running(values, {"old_below": F.col("old"), "new_below": F.col("new")}).join(totals, at)
    squares = F.sum(F.col("old") * (F.col("value") - F.col("mean")) * (F.col("value") - F.col("mean"))) / F.any_value("n_old")
    found = compared.groupBy(*at, "n_old", "n_new", "shift").agg(F.max(F.abs(shares[0] - shares[1])).alias("ks"), F.when(F.any_value("n_old") > 0, squares).alias("square"),
                                                               F.count_if(F.col("old") > 0).alias("kinds"))
    return found.select(*at, "n_old", "n_new", "ks", F.when(F.col("kinds") > 1, F.col("shift") / F.sqrt("square")).alias("mean_shift"))
