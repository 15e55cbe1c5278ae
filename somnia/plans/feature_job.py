"""The feature job: EDF recordings to staged periodograms and the CSV hand-off.

Steps: read the listing, validate headers (invalid files are reported with a
reason, never fatal), compute the periodograms of valid files, stage them as
Parquet in batches of about 50 recordings, read every batch back and count the
rows, write exactly one CSV with header ``Channel,value,id``, and preview 20
rows in a repeatable order.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.columns import all_finite, recording_id, subject_id
from somnia.operators import spectral
from somnia.plans import cohort_job
from somnia.plans.materialize import checkpointed
from somnia.sources import edf, spectra_csv, staging, versions
from somnia.sources.settings import ChannelSetting, load_channel_settings, selected_channels


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder for a job's outputs."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass explicit output folders instead")
    return f"{base.rstrip('/')}/somnia-{name}-{uuid.uuid4().hex}"


@dataclass
class FeatureRun:
    quarantine: DataFrame
    """Invalid files with the reason."""
    staged: DataFrame
    """Every staged batch read back: Channel, value, id, batch."""
    n_rows: int
    csv_rows: DataFrame
    """The exported CSV's data lines, read back: Channel, value, id."""
    preview: DataFrame
    """First 20 staged rows by id, channel and value."""


def computed_spectra(files: DataFrame, conf: list[ChannelSetting]) -> tuple[DataFrame, DataFrame]:
    """Spectra of the valid files, and ``path, reason`` of the others, from one reading of the files.

    The results, some kilobytes per file, are kept in the shared checkpoint folder.
    """
    results = checkpointed(spectral.file_spectra(files, conf))
    return spectral.valid_spectra(results), results.filter("reason is not null").select("path", "reason")


def stage_features(spectra: DataFrame, conf: list[ChannelSetting], folder: str) -> DataFrame:
    """Write the spectra as batches of about 50 recordings and read them back."""
    n_files = spectra.count() // max(1, len(selected_channels(conf)))
    staging.write_staging(spectra_csv.export_rows(spectra), folder, staging.batch_count(n_files))
    return staging.read_staging(spectra.sparkSession, folder)


def extract_features(files: DataFrame, settings: DataFrame | list[ChannelSetting],
                     staging_folder: str, csv_folder: str) -> FeatureRun:
    """Run the whole feature job; outputs replace earlier runs in the same folders."""
    spark = files.sparkSession
    conf = settings if isinstance(settings, list) else load_channel_settings(settings)
    spectra, bad = computed_spectra(files, conf)
    staged = stage_features(spectra, conf, staging_folder)
    n_rows = staged.count()
    spectra_csv.write_periodogram_csv(staged, csv_folder)
    csv_rows = spark.read.schema(spectra_csv.CSV_SCHEMA).options(**spectra_csv.CSV_OPTIONS).csv(csv_folder)
    preview = staged.orderBy("id", "Channel", "value").limit(20)
    return FeatureRun(bad, staged, n_rows, csv_rows, preview)


def preview(periodograms: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows by recording id, channel, then path (byte order); a top-k, not a sort."""
    return periodograms.orderBy("recording_id", "channel", "path").limit(n) \
        .select("recording_id", "channel", "path", "log_power")


def count_rows(periodograms: DataFrame) -> DataFrame:
    return periodograms.agg(F.count("*").alias("n_rows"))


def union_batches(*runs: DataFrame) -> DataFrame:
    """Bag union of periodogram tables from separate runs, by column name."""
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r)
    return out


STAGED_SCHEMA = "path string, channel string, recording_id string, log_power array<double>, batch int"
"""Schema of the resumable staging table (``batch`` is the partition folder)."""


def staged_periodograms(files: DataFrame, conf: list[ChannelSetting], n_batches: int) -> DataFrame:
    """Periodograms of valid files with their batch, as the resumable staging holds them."""
    pg = spectral.periodograms(files, conf)
    return pg.withColumn("batch", staging.batch_of(F.col("recording_id"), n_batches)) \
        .select("path", "batch", "channel", "recording_id", "log_power")


def resume_feature_extraction(files: DataFrame, settings: DataFrame | list[ChannelSetting],
                              staging_folder: str) -> DataFrame:
    """Finish an interrupted staging run: recompute only missing or incomplete batches.

    A batch is complete when its staged ``(path, channel)`` rows are exactly the
    expected ones (valid files of the batch × selected channels), each once.
    The expected set comes from headers alone. Incomplete batches are rewritten
    as whole folders; complete ones are not touched. Rows of files that are gone, or
    that belong to another batch since the number of files changed, count as wrong.
    """
    spark = files.sparkSession
    conf = settings if isinstance(settings, list) else load_channel_settings(settings)
    chosen = [s.channel for s in selected_channels(conf)]
    checked = edf.validate_edf_files(files, chosen).filter("valid")
    n_batches = staging.batch_count(checked.count())
    expected = (checked.select("path", staging.batch_of(F.col("recording_id"), n_batches).alias("batch"),
                               F.explode(F.array(*[F.lit(c) for c in chosen])).alias("channel")))
    if not versions.exists(spark, staging_folder):
        staging.write_staging(staged_periodograms(files, conf, n_batches), staging_folder, n_batches, "recording_id")
    else:
        staged = staging.read_staging(spark, staging_folder, STAGED_SCHEMA)
        seen = staged.groupBy("path", "batch", "channel").agg(F.count("*").alias("n"))
        wrong = (expected.withColumn("expected", F.lit(True)).join(seen, ["path", "batch", "channel"], "full_outer")
                 .filter("expected is null or n is null or n <> 1").select("batch").distinct())
        redo = checkpointed(wrong.join(expected.select("batch", F.lit(True).alias("wanted")).distinct(), "batch", "left"))
        todo, superfluous = redo.agg(F.count("*"), F.count_if(F.col("wanted").isNull())).first()
        if superfluous:  # batches that no file belongs to any more; only a full write replaces them
            staging.write_staging(staged_periodograms(files, conf, n_batches), staging_folder, n_batches, "recording_id")
        elif todo:
            listing = edf.normalize_listing(files).filter(edf.is_edf_path(F.col("path")))
            listing = listing.withColumn("batch", staging.batch_of(recording_id(F.col("path")), n_batches)) \
                .join(redo, "batch", "left_semi").drop("batch")
            staging.write_batches(staged_periodograms(listing, conf, n_batches), staging_folder)
    return staging.read_staging(spark, staging_folder, STAGED_SCHEMA).select(
        "path", "batch", "channel", "recording_id", "log_power")


def merge_periodograms(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Keep one spectrum per (recording_id, channel): the latest file wins, then the greater path.

    The rule is a max over ``(modification_time, path)``, so merging is
    idempotent and the order and grouping of merges do not matter.
    """
    cols = ["recording_id", "channel", "path", "modification_time", "log_power"]
    rows = incoming.select(*cols) if current is None else current.select(*cols).unionByName(incoming.select(*cols))
    win = (rows.groupBy("recording_id", "channel")
           .agg(F.max_by(F.struct("path", "modification_time", "log_power"),
                         F.struct("modification_time", "path")).alias("w")))
    return win.select("recording_id", "channel", "w.path", "w.modification_time", "w.log_power")


def upsert_periodograms(folder: str, incoming: DataFrame) -> DataFrame:
    """``merge_periodograms`` into a dataset, of which only the parts with incoming recordings are rewritten."""
    return versions.merge_latest(folder, incoming.select("recording_id", "channel", "path", "modification_time", "log_power"),
                                 ["recording_id", "channel"], ["modification_time", "path"])


def current_features(current: DataFrame, channels=("EEG", "ECG", "EMG")) -> DataFrame:
    """``recording_id, features`` from one current spectrum per (recording_id, channel): channels concatenated, all finite."""
    picks = [F.first(F.when(F.col("channel") == ch, F.col("log_power")), ignorenulls=True) for ch in channels]
    found = current.groupBy("recording_id").agg(F.concat(*picks).alias("features"))  # null if a channel is missing
    return found.filter(all_finite(F.col("features")))


def recording_features(current: DataFrame, channels=("EEG", "ECG", "EMG")) -> DataFrame:
    """``current_features`` with the integer subject id; recordings without one are dropped."""
    return current_features(current, channels).withColumn("subject_id", subject_id(F.col("recording_id"))).filter(F.col("subject_id").isNotNull())


def cohort_from_spectra(spectra: DataFrame, outcomes: DataFrame) -> cohort_job.Cohort:
    """The cohort straight from computed spectra: latest file per recording, features, join, scale, split."""
    return cohort_job.cohort_from_features(recording_features(merge_periodograms(None, spectra)), outcomes)
