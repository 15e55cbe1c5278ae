"""Jobs compared with DuckDB statements of what they return, on the shared tables."""

import math
import os

import duckdb
import pytest

from somnia.plans import jobs, reference_sql

CASES = {
    "read_outcomes": reference_sql.READ_OUTCOMES_SQL,
    "outcome_conflicts": reference_sql.OUTCOME_CONFLICTS_SQL,
    "latest_per_channel": reference_sql.LATEST_PER_CHANNEL_SQL,
    "feature_layout": reference_sql.FEATURE_LAYOUT_SQL,
    "with_subject_id": reference_sql.WITH_SUBJECT_ID_SQL,
    "superseded_lines": reference_sql.SUPERSEDED_LINES_SQL,
    "scan_recordings": reference_sql.SCAN_RECORDINGS_SQL,
    "with_recording_id": reference_sql.WITH_RECORDING_ID_SQL,
    "duplicate_edf_files": reference_sql.DUPLICATE_EDF_FILES_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("spectra_export", "cvd_outcomes", "edf_files", "channel_settings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.exists(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), folder_name)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = _duck(folder, CASES[name])
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in row) for row in expected), key=repr)
    assert got == want
