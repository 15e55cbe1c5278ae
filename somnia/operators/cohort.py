"""From exported spectra lines and outcomes to the labelled cohort.

An exported line is ``(Channel, value, id)`` plus its place in the export
(``part_file``, ``line_no``). The current line of a recording and channel is the
last one read. Features are the current EEG, ECG and EMG vectors concatenated.

Repeated outcome rows multiply a recording's rows. The cohort keeps that
multiplicity as a ``copies`` count on unique ``(recording_id, label)`` keys
until the rows are written out, so ranking, scaling and training never sort or
shuffle identical rows one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.functions.columns import all_finite, subject_id
from somnia.functions.vectors import with_vectors
from somnia.sources.outcomes import read_outcomes

FEATURE_CHANNELS = ("EEG", "ECG", "EMG")
"""Channels of the feature vector, in order."""

RESOLUTION = 250
"""Values per channel in the feature vector."""

SPREAD = 32
"""Keys that the recordings of one subject are spread over when they meet its outcomes."""


def _line_order() -> Column:
    return F.struct("part_file", "line_no")


def read_periodogram_lines(export: DataFrame) -> DataFrame:
    """Every exported line with its vector parsed; nothing dropped or merged."""
    lines = export.select(F.col("id").alias("recording_id"), F.col("Channel").alias("channel"), F.col("value").alias("log_power"), "part_file", "line_no")
    return with_vectors(lines, "log_power")


def latest_per_channel(export: DataFrame) -> DataFrame:
    """The last line read for each non-null (id, Channel): greatest part file, then line."""
    cur = (export.filter(F.col("id").isNotNull())
           .groupBy("id", "Channel")
           .agg(F.max_by(F.struct("value", "part_file", "line_no"), _line_order()).alias("c")))
    return with_vectors(cur.select(F.col("id").alias("recording_id"), F.col("Channel").alias("channel"), F.col("c.value").alias("log_power"),
                                   F.col("c.part_file").alias("part_file"), F.col("c.line_no").alias("line_no")), "log_power")


def feature_layout(export: DataFrame) -> DataFrame:
    """Channels of the current spectra with their recording counts and vector lengths."""
    return (latest_per_channel(export).groupBy("channel")
            .agg(F.count("*").alias("n_recordings"),
                 F.min(F.size("log_power")).cast("int").alias("min_length"),
                 F.max(F.size("log_power")).cast("int").alias("max_length")))


def assemble_features(export: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS,
                      resolution: int = RESOLUTION) -> DataFrame:
    """One feature vector per recording: the current vectors of ``channels`` in order.

    Recordings lacking a channel, or whose current vector of it has another
    length, are left out. Non-finite and null elements are kept.

    One aggregation per recording picks each channel's current line directly
    (``max_by`` ignores lines of other channels), so the export is shuffled once.
    """
    picks = []
    for ch in channels:
        order = F.when(F.col("Channel") == ch, _line_order())
        picks.append(F.max_by(F.col("value"), order).alias(f"_v{len(picks)}"))
    vectors = [f"_v{i}" for i in range(len(channels))]
    per_rec = with_vectors(export.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("recording_id")).agg(*picks), *vectors)
    complete = F.lit(True)
    for v in vectors:
        complete = complete & F.coalesce(F.size(v) == resolution, F.lit(False))
    return per_rec.filter(complete).select("recording_id", F.concat(*vectors).alias("features"))


def with_subject_id(export: DataFrame) -> DataFrame:
    """Each distinct non-null recording id with its integer subject id (or null)."""
    ids = export.filter(F.col("id").isNotNull()).select(F.col("id").alias("recording_id")).distinct()
    return ids.withColumn("subject_id", subject_id(F.col("recording_id")))


def recording_features(export: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS,
                       resolution: int = RESOLUTION) -> DataFrame:
    """Assembled features with ``subject_id``; recordings without one are dropped."""
    feats = assemble_features(export, channels, resolution)
    return (feats.withColumn("subject_id", subject_id(F.col("recording_id")))
            .filter(F.col("subject_id").isNotNull()))


def outcomes_by_subject(outcomes: DataFrame) -> DataFrame:
    """``subject_id, outcomes``: each subject's labels, null included, with how many rows have them."""
    counts = read_outcomes(outcomes).filter("subject_id is not null").groupBy("subject_id", "label").agg(F.count("*").alias("copies"))
    return counts.groupBy("subject_id").agg(F.collect_list(F.struct("label", "copies")).alias("outcomes"))


def with_outcomes(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row for each of a recording's distinct labels, with ``copies``; recordings without an outcome vanish.

    A quality-control subject may own a large part of all recordings. Its recordings are spread over ``SPREAD`` keys,
    each of which gets a copy of the subject's few labels, so no task has to take them all. The copies are shuffled:
    broadcast, they would all pass through Spark's driver.
    """
    part = F.pmod(F.xxhash64("recording_id"), F.lit(SPREAD)).cast("int")
    everywhere = outcomes_by_subject(outcomes).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return features.withColumn("_part", part).join(everywhere.hint("merge"), ["subject_id", "_part"]) \
        .select("recording_id", "subject_id", "features", F.explode("outcomes").alias("o")) \
        .select("recording_id", "subject_id", "o.label", "features", "o.copies")


def join_outcomes(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Inner join on subject id; a subject's repeated outcome rows multiply its recordings."""
    return expand_copies(with_outcomes(features, outcomes))


def unlabelled_subjects(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Subjects of joined, all-finite recordings with at least one null outcome label."""
    finite = features.filter(all_finite(F.col("features"))).select("subject_id").distinct()
    unknown = read_outcomes(outcomes).filter(F.col("label").isNull()).select("subject_id").distinct()
    return finite.join(unknown, "subject_id")


def labelled_keys(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The labelled cohort as unique ``(recording_id, label)`` rows with ``copies``.

    ``copies`` counts the subject's outcome rows with that label, i.e. how many
    times the joined row repeats. Features must be all finite.
    """
    return outcome_keys(features, outcomes).filter(F.col("label").isNotNull())


def outcome_keys(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``labelled_keys`` together with the rows whose label is unknown."""
    return with_outcomes(features.filter(all_finite(F.col("features"))), outcomes)


def expand_copies(keys: DataFrame) -> DataFrame:
    """One row per copy (the multiplicity of repeated outcome rows)."""
    return (keys.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .drop("_copy", "copies"))


def labelled_cohort(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Joined recordings with a known label and finite features; repeats kept."""
    return expand_copies(labelled_keys(features, outcomes))


def validate_spectra_export(export: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS,
                            resolution: int = RESOLUTION) -> DataFrame:
    """Every exported line with ``valid`` and, if not, the first failed check as ``reason``."""
    vec = F.col("value")
    checks = [
        (F.col("id").isNull(), "missing recording id"),
        (subject_id(F.col("id")).isNull(), "no integer subject id in recording id"),
        (~F.col("Channel").isin(*channels), "channel not used by the features"),
        (F.size(vec) != resolution, f"vector does not hold {resolution} values"),
        (~all_finite(vec), "vector holds non-finite or unparsable values"),
    ]
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(True)), F.lit(text)).otherwise(reason)
    return with_vectors(export.select("part_file", "line_no", "id", "Channel", "value"), "value") \
        .select("part_file", "line_no", reason.alias("reason")) \
        .withColumn("valid", F.col("reason").isNull()) \
        .select("part_file", "line_no", "valid", "reason")


def nonfinite_features(export: DataFrame) -> DataFrame:
    """Current spectra holding infinite, NaN or null elements, with counts of each kind."""
    cur = latest_per_channel(export)
    lp = F.col("log_power")

    def count(pred) -> Column:
        return F.size(F.filter(lp, pred)).cast("int")
    return (cur.filter(~all_finite(lp))
            .select("recording_id", "channel",
                    F.size(lp).cast("int").alias("n_values"),
                    count(lambda x: x == float("-inf")).alias("n_neg_inf"),
                    count(lambda x: x == float("inf")).alias("n_pos_inf"),
                    count(lambda x: x.isNull() | F.isnan(x)).alias("n_nan")))


def superseded_lines(export: DataFrame) -> DataFrame:
    """Lines replaced by a later line of the same recording and channel.

    ``same_values``: equal length and element-wise equal, NaN equal to NaN.
    """
    lines = export.filter(F.col("id").isNotNull())
    cur = (lines.groupBy("id", "Channel")
           .agg(F.max_by(F.struct("value", "part_file", "line_no"), _line_order()).alias("c")))
    joined = lines.join(cur, ["id", "Channel"])
    old = joined.filter(F.struct("part_file", "line_no") != F.struct("c.part_file", "c.line_no"))
    old = with_vectors(old.select("part_file", "line_no", "id", "Channel", "value", F.col("c.value").alias("current")), "value", "current")
    a, b = F.col("value"), F.col("current")
    same = (F.size(a) == F.size(b)) & F.forall(
        F.zip_with(a, b, lambda x, y: (x == y) | (F.isnan(x) & F.isnan(y))
                   | (x.isNull() & y.isNull())),
        lambda e: F.coalesce(e, F.lit(False)))
    return old.select("part_file", "line_no", F.col("id").alias("recording_id"),
                      F.col("Channel").alias("channel"), same.alias("same_values"))


def per_channel_positions(labelled: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS,
                          resolution: int = RESOLUTION, weight: Column | None = None) -> DataFrame:
    """Explode features into ``(channel, position, value)`` rows, keeping ``label``."""
    names = F.array(*[F.lit(c) for c in channels])
    exploded = labelled.select("label", *([weight.alias("_w")] if weight is not None else []),
                               F.posexplode("features").alias("j", "value"))
    return (exploded.withColumn("channel", F.get(names, (F.col("j") / resolution).cast("int")))
            .withColumn("position", (F.col("j") % resolution).cast("int")))


def class_mean_spectra(keys: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS,
                       resolution: int = RESOLUTION) -> DataFrame:
    """Mean log power per label, channel and position over labelled rows, repeats counted.

    Works on ``labelled_keys`` (rows with ``copies``); each key counts ``copies`` times.
    """
    pos = per_channel_positions(keys, channels, resolution, weight=F.col("copies"))
    return (pos.groupBy("label", "channel", "position")
            .agg((F.sum(F.col("value") * F.col("_w")) / F.sum("_w")).alias("mean_log_power"),
                 F.sum("_w").cast("bigint").alias("n")))


def feature_medians_approx(keys: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS,
                           resolution: int = RESOLUTION, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per channel and position over the labelled rows.

    ``percentile_approx`` keeps a bounded sketch per position (rank error about
    ``1/accuracy`` of n), so no position's values are gathered in one place.
    """
    rows = expand_copies(keys)
    pos = per_channel_positions(rows, channels, resolution)
    return (pos.groupBy("channel", "position")
            .agg(F.percentile_approx("value", 0.5, accuracy).alias("median_log_power"),
                 F.count("*").alias("n")))


def cohort_attrition(export: DataFrame, outcomes: DataFrame, channels: Sequence[str] = FEATURE_CHANNELS,
                     resolution: int = RESOLUTION) -> DataFrame:
    """One row counting recordings and rows that survive each step to the labelled cohort."""
    n_recordings = export.filter(F.col("id").isNotNull()).agg(F.count_distinct("id").alias("n_recordings"))
    feats = assemble_features(export, channels, resolution).filter(all_finite(F.col("features")))
    feats = feats.withColumn("subject_id", subject_id(F.col("recording_id")))
    per_subject = (read_outcomes(outcomes).groupBy("subject_id")
                   .agg(F.count("*").alias("n_rows"),
                        F.count_if(F.col("label").isNull()).alias("n_null"),
                        F.count_if(F.col("label") == 1).alias("n_pos")))
    j = feats.join(per_subject, "subject_id", "left")
    counts = j.agg(
        F.count("*").alias("n_complete"),
        F.count_if(F.col("subject_id").isNotNull()).alias("n_with_subject"),
        F.count_if(F.col("n_rows").isNotNull()).alias("n_matched"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_joined_rows"),
        F.coalesce(F.sum("n_null"), F.lit(0)).alias("n_unlabelled_rows"),
        F.coalesce(F.sum("n_pos"), F.lit(0)).alias("n_positive_rows"))
    both = _one_row_join(n_recordings, counts)
    return both.select(
        F.col("n_recordings").cast("bigint"), F.col("n_complete").cast("bigint"),
        F.col("n_with_subject").cast("bigint"), F.col("n_matched").cast("bigint"),
        (F.col("n_with_subject") - F.col("n_matched")).cast("bigint").alias("n_no_outcome"),
        F.col("n_joined_rows").cast("bigint"), F.col("n_unlabelled_rows").cast("bigint"),
        (F.col("n_joined_rows") - F.col("n_unlabelled_rows")).cast("bigint").alias("n_labelled_rows"),
        F.col("n_positive_rows").cast("bigint"))


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join two one-row aggregates on a constant key."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")
