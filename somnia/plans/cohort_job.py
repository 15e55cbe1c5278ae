"""The cohort job: exported spectra and outcomes to a labelled, scaled, split cohort."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.operators import cohort, preparation
from somnia.plans.materialize import checkpointed
from somnia.sources import spectra_csv
from somnia.sources.outcomes import read_outcomes_csv

COHORT_COLUMNS = ["recording_id", "subject_id", "label", "features", "scaled", "split"]


@dataclass
class Cohort:
    keys: DataFrame
    """Unique (recording_id, label) rows with copies, scaled, test_copies, train_copies."""
    unlabelled: DataFrame
    """Subjects reported and dropped because their outcome is unknown."""
    statistics: DataFrame
    """Per-position mean and population deviation used for scaling."""

    @property
    def rows(self) -> DataFrame:
        """One row per cohort row, repeats kept: ``COHORT_COLUMNS``."""
        return preparation.split_rows(self.keys).select(*COHORT_COLUMNS)


def cohort_from_features(features: DataFrame, outcomes: DataFrame) -> Cohort:
    """Join features (with ``subject_id``) to outcomes, drop unknown labels, scale and split."""
    joined = checkpointed(cohort.outcome_keys(features, outcomes))
    keys = joined.filter(F.col("label").isNotNull())
    unlabelled = joined.filter(F.col("label").isNull()).select("subject_id").distinct()
    scaled, stats = preparation.standardizer(keys)
    split = checkpointed(preparation.with_split(keys.withColumn("scaled", scaled)))
    return Cohort(split, unlabelled, stats)


def build_cohort(export: DataFrame, outcomes: DataFrame) -> Cohort:
    """All exported CSV lines and outcomes to the cohort.

    Current lines per recording and channel, complete finite EEG+ECG+EMG vectors,
    subject ids, inner join on the subject (repeated outcome rows multiply),
    subjects with unknown outcome reported and dropped, per-position z-scores over
    all rows, and a seeded, unstratified quarter for testing.
    """
    return cohort_from_features(cohort.recording_features(export), outcomes)


def cohort_from_csv_files(spark: SparkSession, spectra_folder: str, outcome_file: str) -> Cohort:
    """``build_cohort`` from the files themselves: every ``.csv`` of a folder of exported
    spectra (other files are ignored) and the wide outcome CSV."""
    return build_cohort(spectra_csv.read_export_lines(spark, spectra_folder), read_outcomes_csv(spark, outcome_file))


def select_split(c: Cohort, name: str) -> DataFrame:
    """Rows of one split by name (case-insensitive); other names are an error."""
    low = preparation.check_split_name(name)
    return (c.rows.filter(F.col("split") == low)
            .select("recording_id", "subject_id", "label", "scaled"))
