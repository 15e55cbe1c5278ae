"""Every cohort job against plain Python over the shared tables, the odd ones included."""

import math
import os
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from somnia.functions.vectors import number_lists
from somnia.operators import cohort
from somnia.plans import jobs

CHANNELS = ("EEG", "ECG", "EMG")


def _number(text):
    try:
        return float(text)
    except ValueError:
        return None


def _subject(recording):
    token = (recording.split("-") + ["", ""])[1].strip(" ")
    return int(token) if re.fullmatch("[+-]?[0-9]+", token) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def known(request, data_root):
    """The cohort step by step, one dict or list for each job."""
    folder = os.path.join(data_root, request.param)
    if not os.path.exists(folder):
        pytest.skip(f"{data_root} has no {request.param}")
    rows = {name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in ("spectra_export", "cvd_outcomes")}
    lines = [SimpleNamespace(**r, vector=[_number(v) for v in r["value"].split(",")]) for r in rows["spectra_export"]]
    current = {}
    for line in sorted(lines, key=lambda r: (r.part_file, r.line_no)):
        if line.id is not None:
            current[line.id, line.Channel] = line.vector
    features = {i: sum((current[i, c] for c in CHANNELS), []) for i in {i for i, _ in current}
                if all(len(current.get((i, c), [])) == 250 for c in CHANNELS)}
    joined = [(i, _subject(i), o["any_cvd"], x) for i, x in features.items() if _subject(i) is not None
              for o in rows["cvd_outcomes"] if o["nsrrid"] == _subject(i)]
    finite = {i for i, x in features.items() if None not in x and all(map(math.isfinite, x))}
    labelled = [r for r in joined if r[0] in finite and r[2] is not None]
    return SimpleNamespace(folder=folder, lines=lines, current=current, features=features, joined=joined, finite=finite, labelled=labelled,
                           subjects_with_outcome={o["nsrrid"] for o in rows["cvd_outcomes"]})


def _bag(rows):
    """Rows in any order, repeats counted, with NaN equal to itself."""
    return Counter(repr(tuple(r)) for r in rows)


def test_lines_and_features(spark, known):
    got = jobs.read_periodogram_csv(spark, known.folder).collect()
    assert _bag(got) == _bag((r.id, r.Channel, r.vector, r.part_file, r.line_no) for r in known.lines)
    assert _bag(jobs.assemble_features(spark, known.folder).collect()) == _bag(known.features.items())


def test_joined_and_labelled_rows(spark, known):
    assert _bag(jobs.join_outcomes(spark, known.folder).collect()) == _bag(known.joined)
    assert _bag(jobs.labelled_cohort(spark, known.folder).collect()) == _bag(known.labelled)
    assert {r.subject_id for r in jobs.unlabelled_subjects(spark, known.folder).collect()} == \
        {s for i, s, label, _ in known.joined if i in known.finite and label is None}


def test_checks_of_the_export(spark, known):
    def usable(r):
        return r.id is not None and _subject(r.id) is not None and r.Channel in CHANNELS and len(r.vector) == 250 \
            and None not in r.vector and all(map(math.isfinite, r.vector))

    got = jobs.validate_spectra_export(spark, known.folder).collect()
    assert _bag((r.part_file, r.line_no, r.valid, r.reason is None) for r in got) == \
        _bag((r.part_file, r.line_no, usable(r), usable(r)) for r in known.lines)
    want = [(i, c, len(x), x.count(-math.inf), x.count(math.inf), sum(v is None or v != v for v in x)) for (i, c), x in known.current.items()]
    assert _bag(jobs.nonfinite_features(spark, known.folder).collect()) == _bag(r for r in want if sum(r[3:]))


def test_counts_along_the_way(spark, known):
    with_subject = [i for i in known.finite if _subject(i) is not None]
    matched = [i for i in with_subject if _subject(i) in known.subjects_with_outcome]
    n = len([r for r in known.joined if r[0] in known.finite])
    assert tuple(jobs.cohort_attrition(spark, known.folder).first()) == (
        len({i for i, _ in known.current}), len(known.finite), len(with_subject), len(matched), len(with_subject) - len(matched), n,
        n - len(known.labelled), len(known.labelled), sum(r[2] for r in known.labelled))
    owned = defaultdict(set)
    for i, s, *_ in known.labelled:
        owned[s].add(i)
    assert {r.subject_id: (r.n_recordings, r.recording_ids) for r in jobs.subjects_multiple_recordings(spark, known.folder).collect()} == \
        {s: (len(i), sorted(i, key=str.encode)) for s, i in owned.items() if len(i) > 1}


def test_means_and_medians(spark, known):
    x, y = np.array([r[3] for r in known.labelled]), np.array([r[2] for r in known.labelled])
    means = jobs.class_mean_spectra(spark, known.folder).collect()
    assert len(means) == 750 * len(set(y))
    for r in means:
        assert r.n == sum(y == r.label)
        assert r.mean_log_power == pytest.approx(x[y == r.label, 250 * CHANNELS.index(r.channel) + r.position].mean())
    for r in jobs.feature_medians_approx(spark, known.folder).collect():
        values = np.sort(x[:, 250 * CHANNELS.index(r.channel) + r.position])
        middle, slack = math.ceil(len(values) / 2), 0.01 * len(values)
        assert r.n == len(values) and r.median_log_power in values[math.ceil(middle - slack) - 1:math.floor(middle + slack)]


def test_splits_and_matrix(spark, known):
    rows = jobs.build_cohort(spark, known.folder).collect()
    assert _bag((r.recording_id, r.subject_id, r.label, r.features) for r in rows) == _bag(known.labelled)
    counts = {r.split: (r.n_negative, r.n_positive) for r in jobs.class_counts(spark, known.folder).collect()}
    assert counts == {s: tuple(sum(r.split == s and r.label == y for r in rows) for y in (0, 1)) for s in ("train", "test")}
    assert _bag(r[:3] for r in jobs.select_split(spark, known.folder).collect()) == \
        _bag((r.recording_id, r.subject_id, r.label) for r in rows if r.split == "test")
    assert _bag(jobs.export_feature_matrix(spark, known.folder).collect()) == _bag(r[1:] for r in known.labelled)


def test_each_vector_is_parsed_once(spark, known):
    features = cohort.recording_features(jobs.table(spark, known.folder, "spectra_export"))
    plan = cohort.labelled_keys(features, jobs.table(spark, known.folder, "cvd_outcomes"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "split(" not in plan.split("MapInArrow")[1]


def test_odd_numbers():
    import pyarrow as pa

    texts = ["1.5,-Infinity,NaN", " +2 ,1_0,5f,0x1", "", None, "1e3,inf"]
    assert repr(number_lists(pa.array(texts)).to_pylist()) == repr([[1.5, -math.inf, math.nan], [2.0, None, None, None], [None], None, [1000.0, math.inf]])


def test_a_subject_with_half_of_all_rows_is_spread(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        features = spark.range(20_000).selectExpr("concat('r', id) recording_id", "if(id % 2 = 0, 999001, id) subject_id", "array(1D) features")
        outcomes = spark.range(20_000).selectExpr("id nsrrid", "1 any_cvd").union(spark.sql("select 999001L, 0 union all select 999001L, 0"))
        joined = cohort.with_outcomes(features, outcomes)
        sizes = [r["count"] for r in joined.selectExpr("spark_partition_id() p").groupBy("p").count().collect()]
        assert sum(sizes) == 20_000 and len(sizes) == 8 and max(sizes) < 0.25 * sum(sizes)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
