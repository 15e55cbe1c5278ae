"""Hard negatives by exact scores from tables of subset sums.

A vector's whole numbers are stored as bit planes: one byte holds one bit of eight
dimensions. For each anchor and each eight dimensions, a table gives the sum of the
anchor's numbers over all 256 subsets. A plane's byte picks its sum, the sum is
shifted by the plane's weight, and all of them added up are the exact inner product.

Anchors and candidates are divided into blocks, and every two blocks meet in a task of
their own. The first pass finds each anchor's positives, the best of its own label; the
second finds, for each positive, the best of other labels within a range below it.

Defined results: rows whose label or vector is null, or whose vector holds null or
non-finite numbers, take no part. Vectors of different lengths never meet. Ties go to
the smaller id. Where anchors share an id, one counts, the first by label and vector; no
row with the anchor's own id is its positive or negative. Scores are exact below 2^63.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnia.plans.materialize import checkpointed

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90
"""Range of a hard negative's score, in hundredths of the positive's."""
ANCHOR_BLOCK, CANDIDATE_BLOCK = 4096, 16_384
TOGETHER = 32
"""Anchors whose tables are read at once."""
TILE = 2048
"""Candidates that are scored at once, so that their sums stay in the processor's cache."""


def _planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Bytes by plane, eight dimensions and vector; the last plane is the sign's."""
    padded = np.zeros((len(vectors), -(-vectors.shape[1] // 8) * 8), dtype=np.int64)
    padded[:, :vectors.shape[1]] = vectors
    return np.stack([np.packbits((padded >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(planes)])


def _subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums by eight dimensions, subset and anchor."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((len(anchors), groups * 8), dtype=np.int64)
    padded[:, :anchors.shape[1]] = anchors
    sums = np.zeros((groups, 256, len(anchors)), dtype=np.int64)
    for d in range(8):  # subsets with dimension d are those without it, and its number
        sums[:, 1 << d:2 << d] = sums[:, :1 << d] + padded[:, d::8].T[:, None]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products by candidate and anchor."""
    largest = int(np.abs(anchors).sum(axis=1).max()) << len(planes)
    tables = _subset_sums(anchors).astype(np.int32 if largest < 2**31 else np.int64)
    out = np.zeros((planes.shape[2], len(anchors)), dtype=tables.dtype)
    for i in range(0, len(out), TILE):
        total = out[i:i + TILE]
        read = np.empty_like(total)
        for p in reversed(range(len(planes))):  # from the sign down, so that each step shifts once
            total <<= 1
            for table, byte in zip(tables, planes[p][:, i:i + TILE]):
                np.take(table, byte, axis=0, out=read, mode="clip")
                if p == len(planes) - 1:
                    total -= read
                else:
                    total += read
    return out.astype(np.int64)


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by id."""
    at = np.arange(len(score))
    if len(score) > k:
        at = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
    return at[np.lexsort((ids[at], -score[at]))[:k]]


def _numbers(table: pa.Table) -> np.ndarray:
    return table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).astype(np.int64)


def _meet(anchors: DataFrame, candidates: DataFrame, n_anchors: int, n_candidates: int, pick: Callable, schema: str) -> DataFrame:
    """What ``pick(anchor row, ids, labels, scores)`` finds for every anchor in every block of candidates."""
    a_blocks, c_blocks = max(1, -(-n_anchors // ANCHOR_BLOCK)), max(1, -(-n_candidates // CANDIDATE_BLOCK))
    place = F.xxhash64("vec_id", F.monotonically_increasing_id())

    def side(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.withColumn("length", F.size("v")).withColumn(own, F.pmod(place, F.lit(own_blocks)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))).groupBy("length", "a", "c")

    names = [part.split()[0] for part in schema.split(", ")]

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(own) and len(others):
            numbers, vectors = _numbers(own), _numbers(others)
            planes = _planes(vectors, int(max(vectors.max(), ~vectors.min())).bit_length() + 1)
            ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
            rows = own.drop_columns(["v"]).to_pylist()
            for i in range(0, len(rows), TOGETHER):
                for row, score in zip(rows[i:i + TOGETHER], np.ascontiguousarray(scores(numbers[i:i + TOGETHER], planes).T)):
                    found += pick(row, ids, labels, score)
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, dtype=np.int64)] * len(names)
        return pa.table(columns, names)

    return side(anchors, "a", a_blocks, "c", c_blocks).cogroup(side(candidates, "c", c_blocks, "a", a_blocks)).applyInArrow(search, schema)


def _ranked(found: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    """The ``k`` best of all blocks."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low: int = LOW, high: int = HIGH, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``vectors(vec_id, label, embedding)``.

    Positives are the best other rows with the label of the anchor, each with the best rows of other
    labels whose score lies between ``low`` and ``high`` hundredths of its own.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = checkpointed(vectors.filter(x.isNotNull() & F.col("label").isNotNull()).filter(finite & (F.size(x) > 0)).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")))
    anchors = rows.filter("asks").groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.*")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    candidates = rows.drop("asks")

    def best_of_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, score: np.ndarray) -> list[tuple]:
        own = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        own = own[_best(score[own], ids[own], positives)]
        return [(np.full(len(own), anchor["vec_id"]), ids[own], score[own])]

    near = _meet(anchors, candidates, asking, n, best_of_label, "anchor_id long, positive_id long, positive_score long")
    near = _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = near.groupBy("anchor_id").agg(F.collect_list(F.struct("rank", "positive_id", "positive_score")).alias("positives"))
    asked = checkpointed(anchors.join(chosen, anchors["vec_id"] == chosen["anchor_id"]).drop("anchor_id"))

    def best_in_range(anchor: dict, ids: np.ndarray, labels: np.ndarray, score: np.ndarray) -> list[tuple]:
        others = np.flatnonzero((labels != anchor["label"]) & (ids != anchor["vec_id"]))
        found = []
        for p in anchor["positives"]:
            top = p["positive_score"]
            fit = others[(score[others] >= -(-low * top // 100)) & (score[others] <= high * top // 100)]
            fit = fit[_best(score[fit], ids[fit], negatives)]
            same = [np.full(len(fit), v) for v in (anchor["vec_id"], p["rank"], p["positive_id"], top)]
            found.append((*same, ids[fit], score[fit]))
        return found

    hard = _meet(asked, candidates, asking, n, best_in_range,
                 "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _ranked(hard, ["anchor_id", "place"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
