"""Cutting lineage at reuse points.

Tables that later steps read many times (the cohort, the training rows) are
checkpointed to the cluster's shared checkpoint folder, so a lost executor
costs a re-read, not a recomputation from the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the folder named by ``spark.checkpoint.dir``."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
