"""Plan-shape checks: the spectral job stays a map-only stage over the file scan."""

import pyarrow as pa

from somnia.operators import spectral
from somnia.plans import jobs


def test_periodograms_do_not_shuffle(spark, sf001):
    files = jobs.table(spark, sf001, "edf_files")
    settings = jobs.table(spark, sf001, "channel_settings")
    plan = spectral.periodograms(files, settings)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan


def test_outcome_reader_prunes_columns(spark, sf001):
    df = jobs.read_outcomes(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<nsrrid:bigint,any_cvd:int>" in plan


def test_tasks_get_wide_rows_in_small_batches(spark, scratch):
    spark.range(0, 24, 1, 1).selectExpr("id", "repeat('x', 1000000) as content").write.parquet(f"{scratch}/edf_files.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = jobs.table(spark, scratch, "edf_files").coalesce(1).mapInArrow(sizes, "size long").collect()
    assert sum(r.size for r in found) > 24e6 and max(r.size for r in found) < 8e6
