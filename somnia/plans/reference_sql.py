"""DuckDB statements that say what some jobs return, over views named as the tables; the tests compare the jobs with them."""

READ_OUTCOMES_SQL = "SELECT nsrrid AS subject_id, any_cvd AS label FROM cvd_outcomes"

OUTCOME_CONFLICTS_SQL = """
SELECT nsrrid, count(*) AS n_rows, count(*) FILTER (WHERE any_cvd = 0) AS n_negative,
       count(*) FILTER (WHERE any_cvd = 1) AS n_positive, count(*) FILTER (WHERE any_cvd IS NULL) AS n_unknown
FROM cvd_outcomes GROUP BY nsrrid
HAVING count(DISTINCT coalesce(CAST(any_cvd AS VARCHAR), 'null')) > 1
"""

LATEST_PER_CHANNEL_SQL = """
SELECT id AS recording_id, Channel AS channel,
       list_transform(string_split(value, ','), lambda x: TRY_CAST(x AS DOUBLE)) AS log_power,
       part_file, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY id, Channel ORDER BY part_file DESC, line_no DESC) AS rn
      FROM spectra_export WHERE id IS NOT NULL)
WHERE rn = 1
"""

FEATURE_LAYOUT_SQL = """
WITH cur AS (""" + LATEST_PER_CHANNEL_SQL + """)
SELECT channel, count(*) AS n_recordings, min(len(log_power)) AS min_length, max(len(log_power)) AS max_length
FROM cur GROUP BY channel
"""

WITH_SUBJECT_ID_SQL = """
SELECT DISTINCT id AS recording_id,
       CASE WHEN regexp_full_match(trim(split_part(id, '-', 2)), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(split_part(id, '-', 2)) AS BIGINT) END AS subject_id
FROM spectra_export WHERE id IS NOT NULL
"""

SUPERSEDED_LINES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, Channel ORDER BY part_file DESC, line_no DESC) AS rn,
         list_transform(string_split(value, ','), lambda x: TRY_CAST(x AS DOUBLE)) AS v
  FROM spectra_export WHERE id IS NOT NULL)
SELECT o.part_file, o.line_no, o.id AS recording_id, o.Channel AS channel,
       len(o.v) = len(c.v) AND list_bool_and(list_transform(range(1, len(o.v) + 1),
           lambda i: coalesce(o.v[i] = c.v[i] OR (isnan(o.v[i]) AND isnan(c.v[i])), o.v[i] IS NULL AND c.v[i] IS NULL)))
         AS same_values
FROM ranked o JOIN ranked c ON o.id = c.id AND o.Channel = c.Channel AND c.rn = 1
WHERE o.rn > 1
"""

SCAN_RECORDINGS_SQL = "SELECT path, length, modification_time FROM edf_files WHERE suffix(path, '.edf')"

WITH_RECORDING_ID_SQL = """
SELECT path, regexp_extract(path, '([^/]*)\\.edf$', 1) AS recording_id
FROM edf_files WHERE suffix(path, '.edf')
"""

DUPLICATE_EDF_FILES_SQL = """
WITH g AS (SELECT sha256(content) AS h, octet_length(content) AS n, count(*) AS n_copies, min(path) AS first_path
           FROM edf_files GROUP BY ALL HAVING count(*) > 1)
SELECT f.path, g.n_copies, g.first_path FROM edf_files f JOIN g ON sha256(f.content) = g.h AND octet_length(f.content) = g.n
"""
