"""Checks over the recording files before feature extraction.

They read only headers (``edf.header_listing``) except ``duplicate_edf_files``,
which hashes whole files, and ``signal_quality_report``, which decodes the selected signals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnia.functions.columns import recording_id, subject_id
from somnia.operators import cohort, signals
from somnia.sources import edf
from somnia.sources.settings import load_channel_settings, selected_channels, with_listed_rate


def label_inventory(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Per distinct signal label: files and signals carrying it, listed or not, rate range."""
    return (with_listed_rate(edf.channel_catalog(files), settings).groupBy("channel")
            .agg(F.count_distinct("path").alias("n_files"), F.count("*").alias("n_signals"), F.bool_or("listed").alias("listed"),
                 F.min("native_rate").alias("min_rate"), F.max("native_rate").alias("max_rate")))


def sampling_rate_check(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Listed signals whose own rate (samples per record / record seconds) differs from the listed one."""
    rated = with_listed_rate(edf.channel_catalog(files), settings)
    return rated.filter(F.col("native_rate") != F.col("nominal_rate").cast("double")) \
        .select("path", "channel_idx", "channel", "native_rate", F.col("nominal_rate").cast("int").alias("nominal_rate"))


def calibration_check(files: DataFrame) -> DataFrame:
    """Signals with a missing bound or an empty digital range (calibration undefined)."""
    cat = edf.channel_catalog(files)
    bad = (F.col("physical_min").isNull() | F.col("physical_max").isNull() | F.col("digital_min").isNull()
           | F.col("digital_max").isNull() | (F.col("digital_min") == F.col("digital_max")))
    return cat.filter(bad).select("path", "channel_idx", "channel", "physical_min", "physical_max",
                                  "digital_min", "digital_max")


def missing_channel_report(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Files with a complete header lacking an exact label match for a selected channel."""
    chosen = [s.channel for s in selected_channels(load_channel_settings(settings))]
    hdr = edf.with_header(edf.header_listing(files).filter(edf.is_edf_path(F.col("path"))))
    wanted = F.array(*[F.lit(c) for c in chosen])
    missing = F.filter(wanted, lambda c: ~F.array_contains(F.col("labels"), c))
    return (hdr.select("path", recording_id(F.col("path")).alias("recording_id"),
                       F.when(F.col("header_complete"), missing).alias("missing"))
            .filter(F.size("missing") > 0))


def duplicate_edf_files(files: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's: group size and the group's smallest path.

    Files are grouped by a SHA-256 digest plus length, so only 40 bytes per file
    are shuffled, never the content.
    """
    keyed = edf.normalize_listing(files).select(
        "path", F.sha2(F.col("content"), 256).alias("_digest"), F.length("content").alias("_n"))
    groups = (keyed.groupBy("_digest", "_n")
              .agg(F.count("*").alias("n_copies"), F.min("path").alias("first_path"))
              .filter(F.col("n_copies") > 1))
    return keyed.join(groups, ["_digest", "_n"]).select("path", "n_copies", "first_path")


def recording_duration_report(files: DataFrame) -> DataFrame:
    """Hours of every EDF file, as its header states (``hours``) and as its bytes hold (``stored_hours``).

    ``hours`` is null where the number of records is unknown. Only complete data records
    count as stored; where the header does not tell the length of a record, ``stored_hours`` is null.
    """
    hdr = edf.with_header(edf.header_listing(files).filter(edf.is_edf_path(F.col("path"))))
    seconds = F.when((F.col("record_seconds") > 0) & (F.col("record_seconds") < math.inf), F.col("record_seconds"))
    spr = F.col("samples_per_record")
    samples = F.when(F.forall(spr, lambda v: F.coalesce(v >= 1, F.lit(False))),
                     F.aggregate(spr, F.lit(0).cast("bigint"), lambda total, v: total + v))
    data = F.col("length") - 256 * (F.col("n_signals").cast("bigint") + 1)
    stored = F.when(F.col("header_complete"), F.floor(data / (2 * samples)))
    return hdr.select("path", recording_id(F.col("path")).alias("recording_id"), "n_records", "record_seconds",
                      F.when(F.col("n_records") >= 0, F.col("n_records") * seconds / 3600).alias("hours"),
                      (stored * seconds / 3600).alias("stored_hours"))


def _longest_run(x: np.ndarray) -> int:
    """Length of the longest stretch of equal consecutive values."""
    ends = np.append(np.flatnonzero(x[1:] != x[:-1]), len(x) - 1)
    return int(np.diff(ends, prepend=-1).max())


def signal_quality_report(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Share of samples at the ends of the digital range and longest unchanging stretch of the selected signals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, s, raw in signals.selected_series(batches):
            clipped = np.count_nonzero((raw == s["digital_min"]) | (raw == s["digital_max"])) / len(raw)
            yield pa.RecordBatch.from_pylist([{"path": path, "channel": s["channel"], "n_samples": len(raw), "clipped_share": clipped,
                                               "longest_flat_seconds": np.float64(_longest_run(raw)) / s["native_rate"]}])

    out = signals.selected_contents(files, settings).mapInArrow(
        run, "path string, channel string, n_samples bigint, clipped_share double, longest_flat_seconds double")
    return out.select("path", recording_id(F.col("path")).alias("recording_id"), "channel", "n_samples", "clipped_share",
                      "longest_flat_seconds")


def subject_inventory(files: DataFrame, export: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Recordings, exported spectra, outcome rows and cohort rows of every subject found in any of them.

    Each source is counted per subject before the counts meet, so a subject with very many rows costs no more.
    """
    checked = edf.validate_edf_files(files).filter(edf.is_edf_path(F.col("path")))
    labelled = cohort.labelled_keys(cohort.recording_features(export), outcomes)
    one, none = F.lit(1), F.lit(0)
    counts = {"n_files": none, "n_valid_files": none, "n_exported": none, "n_outcome_rows": none, "n_cohort_rows": none}

    def part(rows: DataFrame, subject, **found) -> DataFrame:
        return rows.select(subject.alias("subject_id"), *[c.cast("bigint").alias(n) for n, c in (counts | found).items()])

    parts = [part(checked, subject_id(F.col("recording_id")), n_files=one, n_valid_files=F.col("valid").cast("int")),
             part(cohort.with_subject_id(export), F.col("subject_id"), n_exported=one),
             part(outcomes, F.col("nsrrid").cast("bigint"), n_outcome_rows=one),
             part(labelled, F.col("subject_id"), n_cohort_rows=F.col("copies"))]
    rows = parts[0]
    for other in parts[1:]:
        rows = rows.unionByName(other)
    return (rows.filter(F.col("subject_id").isNotNull()).groupBy("subject_id")
            .agg(*[F.sum(n).alias(n) for n in counts]))
