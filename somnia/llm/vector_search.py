"""Exact top-k search by inner product with vector-approximation files.

Vectors are cut into whole numbers, and each number falls into a cell. One pass
over the cells bounds every score from both sides. The exact vectors are then
read in the order of their best possible score, until the k-th best score found
is certain: no unread vector can reach it.

Queries and candidates are divided into blocks of bounded size. Every block of
queries meets every block of candidates in a task of its own, and the best of
all blocks are merged.

Defined results: vectors that are null or hold null or non-finite numbers take
no part. Vectors of different lengths have no inner product and never meet.
Ties go to the smaller id. Repeated ids are all candidates, but never of a query
with that id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnia.plans.materialize import checkpointed

SCALE = 1024
NEIGHBOURS = 10
CELL = 16
"""Width of a cell in scaled units."""
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 16_384
READ = 256
"""Exact vectors read at a time."""


def _best(ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors, read in the order of their upper bounds."""
    middle = CELL * (cells @ query.astype(np.float64))
    high = middle + (CELL - 1) * np.maximum(query, 0).sum()
    low = middle + (CELL - 1) * np.minimum(query, 0).sum()
    others = ids != query_id
    high, low = high[others], low[others]
    if len(low) > k:
        near = np.flatnonzero(high >= np.partition(low, len(low) - k)[len(low) - k])
    else:
        near = np.arange(len(low))
    near = near[np.argsort(-high[near], kind="stable")]
    rows = np.flatnonzero(others)[near]
    got_ids, got = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for i in range(0, len(rows), READ):
        if len(got) == k and high[near[i]] < got[-1]:
            break
        part = rows[i:i + READ]
        got_ids, got = np.concatenate([got_ids, ids[part]]), np.concatenate([got, vectors[part] @ query])
        order = np.lexsort((got_ids, -got))[:k]
        got_ids, got = got_ids[order], got[order]
    return got_ids, got


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best other vectors for every row with ``is_query``."""
    x = F.col("embedding")
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = checkpointed(vectors.filter(x.isNotNull()).filter(F.coalesce(finite, F.lit(False)))
                        .select("vec_id", whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_c, n_q = max(1, -(-n // CANDIDATE_BLOCK)), max(1, -(-asking // QUERY_BLOCK))
    block = F.xxhash64("vec_id", F.monotonically_increasing_id())

    def side(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, asks: bool) -> DataFrame:
        return df.select("vec_id", "v", F.lit(asks).alias("asks"), F.size("v").alias("length"), F.pmod(block, F.lit(own_blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    pairs = side(rows, "c", n_c, "q", n_q, False).unionByName(side(rows.filter("asks"), "q", n_q, "c", n_c, True))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        values = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        own, against = values[asks], values[~asks]
        cells = (against // CELL).astype(np.float64)
        found = [(np.full(len(got), q), got, scores) for q, query in zip(ids[asks], own)
                 for got, scores in [_best(ids[~asks], against, cells, q, query, k)]]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, dtype=np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])

    best = pairs.groupBy("length", "q", "c").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
