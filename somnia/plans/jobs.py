"""Runnable jobs over a folder of tables.

Each function takes a session and a folder holding the input tables as Parquet
(``edf_files``, ``channel_settings``, ``spectra_export``, ``cvd_outcomes``) and
returns the job's result as a DataFrame. They only load tables and compose the
operators; the work is in ``somnia.operators`` and ``somnia.sources``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.operators import bands, checks, cohort, metrics, physiology, preparation, signals, significance, spectral, training
from somnia.plans import cohort_job, feature_job, materialize, training_job
from somnia.sources import edf, outcomes, repair, spectra_csv
from somnia.sources.settings import load_channel_settings


ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder.

    Spectra and recordings are wide rows, and several Python steps of a task hold an Arrow batch of them at once.
    So batches are kept at 4 MB, unless the session sets a size of its own.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _export(spark, d):
    return table(spark, d, "spectra_export")


def _outcomes(spark, d):
    return table(spark, d, "cvd_outcomes")


def _files(spark, d):
    return table(spark, d, "edf_files")


def _settings(spark, d):
    return table(spark, d, "channel_settings")


def _cohort(spark, d) -> cohort_job.Cohort:
    return cohort_job.build_cohort(_export(spark, d), _outcomes(spark, d))


def _stand_in_scored(spark, d) -> DataFrame:
    """Cohort rows scored by the stand-in model ``z = scaled[600]`` (EMG position 100)."""
    return metrics.score(_cohort(spark, d).rows, F.get(F.col("scaled"), 600))


def _write_reports(spark, job: str, **tables: DataFrame) -> str:
    """Write a job's further results as Parquet, a folder each, and return the folder that holds them."""
    work = feature_job.work_folder(spark, job)
    for name, rows in tables.items():
        rows.write.parquet(f"{work}/{name}")
    return work


# ---------------------------------------------------------------- cohort side

def read_periodogram_csv(spark, d):
    return cohort.read_periodogram_lines(_export(spark, d))


def read_outcomes(spark, d):
    return outcomes.read_outcomes(_outcomes(spark, d))


def with_subject_id(spark, d):
    return cohort.with_subject_id(_export(spark, d))


def latest_per_channel(spark, d):
    return cohort.latest_per_channel(_export(spark, d))


def feature_layout(spark, d):
    return cohort.feature_layout(_export(spark, d))


def assemble_features(spark, d):
    return cohort.assemble_features(_export(spark, d))


def join_outcomes(spark, d):
    return cohort.join_outcomes(cohort.recording_features(_export(spark, d)), _outcomes(spark, d))


def unlabelled_subjects(spark, d):
    return cohort.unlabelled_subjects(cohort.recording_features(_export(spark, d)), _outcomes(spark, d))


def labelled_cohort(spark, d):
    return cohort.labelled_cohort(cohort.recording_features(_export(spark, d)), _outcomes(spark, d))


def validate_spectra_export(spark, d):
    return cohort.validate_spectra_export(_export(spark, d))


def nonfinite_features(spark, d):
    return cohort.nonfinite_features(_export(spark, d))


def outcome_conflicts(spark, d):
    return outcomes.outcome_conflicts(_outcomes(spark, d))


def validate_outcomes(spark, d):
    return outcomes.validate_outcomes(_outcomes(spark, d))


def significant_frequencies(spark, d):
    labelled = cohort.labelled_keys(cohort.recording_features(_export(spark, d)), _outcomes(spark, d))
    return significance.significant_frequencies(labelled, _conf(spark, d))


def cohort_attrition(spark, d):
    return cohort.cohort_attrition(_export(spark, d), _outcomes(spark, d))


def subjects_multiple_recordings(spark, d):
    rows = _cohort(spark, d).keys
    return (rows.groupBy("subject_id")
            .agg(F.count_distinct("recording_id").alias("n_recordings"),
                 F.array_sort(F.collect_set("recording_id")).alias("recording_ids"))
            .filter(F.col("n_recordings") > 1))


def superseded_lines(spark, d):
    return cohort.superseded_lines(_export(spark, d))


def build_cohort(spark, d):
    c = _cohort(spark, d)
    _write_reports(spark, "cohort", unknown_outcome=c.unlabelled)
    return c.rows


def cross_validate_by_subject(spark, d):
    keys = cohort.labelled_keys(cohort.recording_features(_export(spark, d)), _outcomes(spark, d))
    scored = materialize.checkpointed(training_job.cross_validate_by_subject(keys))
    known = scored.filter(F.col("probability").isNotNull()).withColumn("split", F.lit("held out")) \
        .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    _write_reports(spark, "by-subject", accuracy=metrics.accuracy(known), roc_auc=metrics.roc_auc(known))
    return scored


def standardize(spark, d):
    return _cohort(spark, d).rows.select("recording_id", "subject_id", "label", "scaled")


def scaler_statistics(spark, d):
    keys = cohort.labelled_keys(cohort.recording_features(_export(spark, d)), _outcomes(spark, d))
    return preparation.scaler_statistics(keys)


def split_train_test(spark, d):
    return _cohort(spark, d).rows.select("recording_id", "subject_id", "label", "split")


def select_split(spark, d):
    return cohort_job.select_split(_cohort(spark, d), "Test")


def class_weights(spark, d):
    keys = cohort.labelled_keys(cohort.recording_features(_export(spark, d)), _outcomes(spark, d))
    return training.class_weights(keys)


def stratified_folds(spark, d):
    c = _cohort(spark, d)
    folds = preparation.stratified_folds(preparation.train_keys(c.keys), 10)
    return cohort.expand_copies(folds.withColumnRenamed("fold_copies", "copies")) \
        .select("recording_id", "label", "fold")


def class_mean_spectra(spark, d):
    keys = cohort.labelled_keys(cohort.recording_features(_export(spark, d)), _outcomes(spark, d))
    return cohort.class_mean_spectra(keys)


def feature_medians_approx(spark, d):
    keys = cohort.labelled_keys(cohort.recording_features(_export(spark, d)), _outcomes(spark, d))
    return cohort.feature_medians_approx(keys)


def class_counts(spark, d):
    return metrics.class_counts(_cohort(spark, d).rows)


def accuracy(spark, d):
    return metrics.accuracy(_stand_in_scored(spark, d))


def confusion_counts(spark, d):
    return metrics.confusion_counts(_stand_in_scored(spark, d))


def confusion_rates(spark, d):
    return metrics.confusion_rates(metrics.confusion_counts(_stand_in_scored(spark, d))).drop("n")


def roc_curve(spark, d):
    return metrics.roc_curve(_stand_in_scored(spark, d))


def roc_auc(spark, d):
    return metrics.roc_auc(_stand_in_scored(spark, d))


def roc_auc_binned(spark, d):
    return metrics.roc_auc_binned(_stand_in_scored(spark, d))


# -------------------------------------------------------------- training side

def cv_path(spark, d):
    return training_job.cross_validate(_cohort(spark, d)).path


def average_best_models(spark, d):
    return training_job.cross_validate(_cohort(spark, d)).model


def cv_accuracy_by_c(spark, d):
    return training.cv_accuracy_by_c(training_job.cross_validate(_cohort(spark, d)).path)


def fit_logistic(spark, d):
    return training_job.fit_logistic(_cohort(spark, d))


def predict(spark, d):
    c = _cohort(spark, d)
    return training_job.predict(c, training_job.cross_validate(c))


def _classify(spark, c: cohort_job.Cohort, scheme: str | None = None, n_folds: int = 10) -> DataFrame:
    """Train and summarise both splits. The path, the model and the evaluation of the test rows are written."""
    model = training_job.cross_validate(c, scheme, n_folds)
    scored = materialize.checkpointed(training_job.predict(c, model))
    report = training_job.evaluation_report(scored)
    _write_reports(spark, "classification", path=model.path, model=model.model,
                   test_confusion=report.confusion, test_roc=report.roc, test_auc=report.auc)
    return training_job.classification_summary(scored)


def classify_cohort(spark, d):
    return _classify(spark, _cohort(spark, d))


def classify_cohort_balanced(spark, d):
    return _classify(spark, _cohort(spark, d), "balanced")


def classify_cohort_favor_cvd(spark, d):
    return _classify(spark, _cohort(spark, d), "favor_CVD")


def classify_cohort_100_folds(spark, d):
    return _classify(spark, _cohort(spark, d), None, 100)


def evaluation_report(spark, d):
    c = _cohort(spark, d)
    scored = materialize.checkpointed(training_job.predict(c, training_job.cross_validate(c)))
    report = training_job.evaluation_report(scored, "test")
    _write_reports(spark, "evaluation", roc=report.roc, auc=report.auc)
    return report.confusion


def compare_class_weights(spark, d):
    found = training_job.compare_class_weights(_cohort(spark, d))
    _write_reports(spark, "class-weights", models=found.models, confusion_rates=found.rates, roc=found.roc)
    return found.summary


def model_weights_by_frequency(spark, d):
    return training_job.weights_by_frequency(training_job.cross_validate(_cohort(spark, d)).model, _conf(spark, d))


def diagnose_recordings(spark, d):
    c = _cohort(spark, d)
    spectra, invalid = feature_job.computed_spectra(_files(spark, d), _conf(spark, d))
    work = _write_reports(spark, "diagnosis", model=training_job.model_table(c, training_job.cross_validate(c)), invalid_files=invalid)
    return training_job.diagnose(spectra, spark.read.parquet(f"{work}/model"))


# ------------------------------------------------------------------ EDF side

def scan_recordings(spark, d):
    return edf.scan_recordings(_files(spark, d))


def recording_catalog(spark, d):
    return edf.recording_catalog(_files(spark, d))


def channel_catalog(spark, d):
    return edf.channel_catalog(_files(spark, d))


def validate_edf_files(spark, d):
    return edf.validate_edf_files(_files(spark, d))


def with_recording_id(spark, d):
    return edf.with_recording_id(_files(spark, d))


def ingest_signals(spark, d):
    return edf.ingest_signals(_files(spark, d))


def calibrate(spark, d):
    return signals.calibrate(edf.signal_chunks(_files(spark, d)))


def select_channels(spark, d):
    return signals.select_channels(_files(spark, d), _settings(spark, d))


def nominal_rates(spark, d):
    return signals.nominal_rates(_files(spark, d), _settings(spark, d))


def frame_signals(spark, d):
    return spectral.frames(_files(spark, d), _settings(spark, d)).select("path", "channel", "frame_idx", "samples")


def taper_frames(spark, d):
    fr = spectral.frames(_files(spark, d), _settings(spark, d))
    return spectral.taper_frames(fr).select("path", "channel", "frame_idx", "samples")


def frame_spectra(spark, d):
    fr = spectral.taper_frames(spectral.frames(_files(spark, d), _settings(spark, d)))
    return spectral.frame_spectra(fr.select("path", "channel", "frame_idx", "samples"))


def _summed(spark, d):
    fr = spectral.taper_frames(spectral.frames(_files(spark, d), _settings(spark, d)))
    return spectral.sum_spectra(spectral.frame_spectra(fr.select("path", "channel", "frame_idx", "samples")),
                                keys=("path", "channel"))


def sum_spectra(spark, d):
    return _summed(spark, d)


def log_power(spark, d):
    return spectral.log_power(_summed(spark, d))


def resample_bins(spark, d):
    return spectral.resample_bins(spectral.log_power(_summed(spark, d)))


def frequency_axis(spark, d):
    return spectral.frequency_axis(_files(spark, d), _settings(spark, d))


def periodograms(spark, d):
    return spectral.periodograms(_files(spark, d), _settings(spark, d))


def flat_channels(spark, d):
    return signals.flat_channels(_files(spark, d), _settings(spark, d))


def downsample_signals(spark, d):
    return signals.downsample_signals(_files(spark, d), _settings(spark, d))


def periodograms_by_band(spark, d):
    return bands.periodograms_by_band(_files(spark, d), _settings(spark, d))


def band_power_by_epoch(spark, d):
    return bands.band_power_by_epoch(_files(spark, d), _settings(spark, d))


def heart_rate_variability(spark, d):
    return physiology.heart_rate_variability(_files(spark, d), _settings(spark, d))


def oxygen_desaturations(spark, d):
    return physiology.oxygen_desaturations(_files(spark, d))


def channel_coherence(spark, d):
    return physiology.channel_coherence(_files(spark, d), _settings(spark, d))


def repair_edf_files(spark, d):
    work = feature_job.work_folder(spark, "repair")
    repaired, beyond = repair.repair_edf_files(_files(spark, d), f"{work}/files")
    beyond.write.parquet(f"{work}/beyond_repair")
    return repaired


# ------------------------------------------------------------ feature job side

def _conf(spark, d):
    return load_channel_settings(_settings(spark, d))


def extract_features(spark, d):
    work = feature_job.work_folder(spark, "extract-features")
    run = feature_job.extract_features(_files(spark, d), _conf(spark, d), f"{work}/staging", f"{work}/csv")
    run.quarantine.write.parquet(f"{work}/invalid_files")
    run.preview.write.parquet(f"{work}/preview")
    spark.createDataFrame([(run.n_rows,)], "n_rows bigint").write.parquet(f"{work}/row_count")
    return run.csv_rows


def write_staging(spark, d):
    conf = _conf(spark, d)
    spectra, _ = feature_job.computed_spectra(_files(spark, d), conf)
    folder = feature_job.work_folder(spark, "staging") + "/staging"
    return feature_job.stage_features(spectra, conf, folder).select("Channel", "value", "id", "batch")


def read_staging(spark, d):
    return write_staging(spark, d)


def write_periodogram_csv(spark, d):
    folder = feature_job.work_folder(spark, "csv") + "/csv"
    rows = spectra_csv.export_rows(spectral.periodograms(_files(spark, d), _conf(spark, d)))
    spectra_csv.write_periodogram_csv(rows, folder)
    return spark.read.schema(spectra_csv.CSV_SCHEMA).options(**spectra_csv.CSV_OPTIONS).csv(folder)


def count_rows(spark, d):
    return feature_job.count_rows(spectral.periodograms(_files(spark, d), _conf(spark, d)))


def preview(spark, d):
    return feature_job.preview(spectral.periodograms(_files(spark, d), _conf(spark, d)))


def union_batches(spark, d):
    files = _files(spark, d)
    conf = _conf(spark, d)
    cut = F.lit("2026-03-01 00:00:00").cast("timestamp")
    early = spectral.periodograms(files.filter(F.col("modification_time") < cut), conf)
    late = spectral.periodograms(files.filter(F.col("modification_time") >= cut), conf)
    return feature_job.union_batches(early, late)


def upsert_periodograms(spark, d):
    spectra, _ = feature_job.computed_spectra(_files(spark, d), _conf(spark, d))
    cut = F.lit("2026-03-01 00:00:00").cast("timestamp")
    late, early = spectra.filter(F.col("modification_time") >= cut), spectra.filter(F.col("modification_time") < cut)
    folder = feature_job.work_folder(spark, "current-spectra")
    for arrived in (late, early, late):  # late files arrive first, and once more, which changes nothing
        current = feature_job.upsert_periodograms(folder, arrived)
    return current


def spectra_drift(spark, d):
    labelled = cohort.labelled_keys(cohort.recording_features(_export(spark, d)), _outcomes(spark, d))
    spectra, _ = feature_job.computed_spectra(_files(spark, d), _conf(spark, d))
    new = feature_job.current_features(feature_job.merge_periodograms(None, spectra))
    return significance.spectra_drift(labelled.dropDuplicates(["recording_id"]), new, _conf(spark, d))


def _cohort_from_files(spark, d) -> cohort_job.Cohort:
    spectra, invalid = feature_job.computed_spectra(_files(spark, d), _conf(spark, d))
    c = feature_job.cohort_from_spectra(spectra, _outcomes(spark, d))
    _write_reports(spark, "recordings", invalid_files=invalid, unknown_outcome=c.unlabelled)
    return c


def cohort_from_recordings(spark, d):
    return _cohort_from_files(spark, d).rows


def end_to_end_classification(spark, d):
    return _classify(spark, _cohort_from_files(spark, d))


def export_feature_matrix(spark, d):
    folder = feature_job.work_folder(spark, "feature-matrix") + "/csv"
    rows = _cohort(spark, d).rows
    spectra_csv.write_feature_matrix_csv(rows, folder, 750)
    return spectra_csv.read_feature_matrix_csv(spark, folder, 750)


def label_inventory(spark, d):
    return checks.label_inventory(_files(spark, d), _settings(spark, d))


def sampling_rate_check(spark, d):
    return checks.sampling_rate_check(_files(spark, d), _settings(spark, d))


def calibration_check(spark, d):
    return checks.calibration_check(_files(spark, d))


def missing_channel_report(spark, d):
    return checks.missing_channel_report(_files(spark, d), _settings(spark, d))


def duplicate_edf_files(spark, d):
    return checks.duplicate_edf_files(_files(spark, d))


def recording_duration_report(spark, d):
    return checks.recording_duration_report(_files(spark, d))


def signal_quality_report(spark, d):
    return checks.signal_quality_report(_files(spark, d), _settings(spark, d))


def subject_inventory(spark, d):
    return checks.subject_inventory(_files(spark, d), _export(spark, d), _outcomes(spark, d))
