"""Sharding by a k-d tree with distributed weighted medians.

The tree starts with all documents and all shards. A node that still has several
shards is cut in two along the dimension of its metadata that spreads widest,
where the bytes on either side match the shards on either side. All nodes of a
level are cut together, until each holds one shard. The finished tree is a column
expression, so documents get their shards where they lie, without a shuffle.

A cut is found by counting bytes along the dimension in ranges, then again
inside the one range that straddles the cut. Only one row per node and pass
reaches the driver. Documents with equal texts have equal metadata, so they stay
together unless they weigh more than half a shard; then ids decide.

Defined results: a null text has no bytes and counts like an empty one. Rows
that are equal in id and text are never parted. An empty table has no shards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnia.plans.materialize import checkpointed

SHARDS = 40
ROW_BYTES = 16
"""What a row takes beside its text."""
TOLERANCE = 0.005
"""A range lighter than this part of a shard is not cut further."""
TOGETHER = 0.5
"""Equal texts lighter than this part of a shard are never parted."""
RANGES = 1 << 16


def text_size(text: Column) -> Column:
    """Bytes of a document as stored."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def text_metadata(text: Column) -> dict[str, Column]:
    """Dimensions that follow from the text: its length, and the bytes per character that tell scripts apart."""
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return {"length": F.log2(size + 1.0), "script": size / F.greatest(F.coalesce(F.length(text), F.lit(0)), F.lit(1))}


@dataclass
class Cut:
    """Rows below ``at`` go left, compared by the dimension, then the text's hash, then the row's."""

    shards: int
    dimension: str = ""
    at: list[int] = field(default_factory=list)

    def places(self) -> list[Column]:
        return [F.col(self.dimension), F.col("text_key"), F.col("row_key")]

    def left(self) -> Column:
        out = F.lit(False)
        for place, at in reversed(list(zip(self.places(), self.at))):
            out = (place < at) | ((place == at) & out)
        return out


def _walk(tree: dict[int, Cut], leaf: Callable[[int], Column], node: int = 1) -> Column:
    """``leaf(node)`` of the node that each row is in; the children of a node are twice its number, and one more."""
    if 2 * node not in tree:
        return leaf(node)
    return F.when(tree[node].left(), _walk(tree, leaf, 2 * node)).otherwise(_walk(tree, leaf, 2 * node + 1))


def _find_cuts(rows: DataFrame, tree: dict[int, Cut], level: dict[int, Cut], shard: float) -> None:
    """Fill in where the nodes of ``level`` are cut: along the dimension, if need be by text, and by row."""
    for depth in range(3):
        def leaf(node: int, depth: int = depth) -> Column:
            cut = level.get(node)
            if cut is None or len(cut.at) != depth:
                return F.lit(None)
            inside, before = F.lit(True), F.lit(False)
            for place, at in zip(cut.places(), cut.at):
                before = before | (inside & (place < at))
                inside = inside & (place == at)
            at = F.when(inside, cut.places()[depth]).when(before, -1).otherwise(RANGES)
            return F.struct(F.lit(node).alias("node"), F.lit(cut.shards // 2 / cut.shards).alias("share"), at.alias("at"))

        still = [cut for cut in level.values() if len(cut.at) == depth]
        if not still:
            return
        node = Window.partitionBy("node")
        found = (rows.select("size", _walk(tree, leaf).alias("n")).filter("n is not null").groupBy("n.node", "n.share", "n.at")
                 .agg(F.sum("size").alias("bytes"))
                 .withColumn("end", F.sum("bytes").over(node.orderBy("at")))
                 .withColumn("goal", F.col("share") * F.sum("bytes").over(node))
                 .filter((F.col("at") >= 0) & (F.col("at") < RANGES) & (F.col("end") >= F.col("goal")))
                 .groupBy("node").agg(F.min_by(F.struct("at", "bytes", "end", "goal"), "at").alias("c")).select("node", "c.*"))
        for number, at, weight, end, goal in found.collect():
            light = depth == 2 or weight <= (TOGETHER if depth else TOLERANCE) * shard
            whole_left = light and end - goal <= goal - (end - weight)
            level[number].at += [at + whole_left] + [0] * (2 - depth) * light
        for cut in still:
            if len(cut.at) == depth:  # no row is there to cut
                cut.at += [RANGES] * (3 - depth)


def kd_tree(rows: DataFrame, dimensions: list[str], shards: int = SHARDS) -> Column:
    """The shard of any row with ``dimensions``, ``text_key`` and ``row_key``, whole numbers below ``RANGES``.

    ``rows`` also has ``size``. The expression has one comparison per shard, which suits up to some hundred shards.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    tree = {1: Cut(shards)}
    level = dict(tree)
    while level := {k: c for k, c in level.items() if c.shards > 1}:
        spread = F.struct(*[F.coalesce(F.stddev_pop(d), F.lit(0.0)).alias(d) for d in dimensions]).alias("spread")
        widths = {r.node: r.spread for r in rows.groupBy(_walk(tree, F.lit).alias("node")).agg(spread).collect()}
        for node, cut in level.items():
            cut.dimension = max(dimensions, key=lambda d: widths[node][d] if node in widths else 0)
        _find_cuts(rows, tree, level, total / shards)
        level = {child: Cut(n) for node, cut in level.items()
                 for child, n in ((2 * node, cut.shards // 2), (2 * node + 1, cut.shards - cut.shards // 2))}
        tree |= level
    leaves = [k for k in tree if 2 * k not in tree]
    numbers = {k: i for i, k in enumerate(sorted(leaves, key=lambda k: bin(k)[3:]))}
    return _walk(tree, lambda node: F.lit(numbers[node]))


def _laid_out(documents: DataFrame, *more: Column) -> DataFrame:
    """The columns ``more`` and what the tree needs; dimensions are stretched to ``RANGES`` so that widths compare."""
    text = F.col("text")
    dimensions = text_metadata(text)
    limits = documents.agg(*[f(c) for c in dimensions.values() for f in (F.min, F.max)]).first()
    scaled = [F.floor((c - limits[2 * k]) / max(limits[2 * k + 1] - limits[2 * k], 1e-9) * (RANGES - 1)).cast("long").alias(name)
              for k, (name, c) in enumerate(dimensions.items())] if limits[0] is not None else [F.lit(0).alias(d) for d in dimensions]
    keys = {"text_key": F.xxhash64(F.coalesce(text, F.lit(""))), "row_key": F.xxhash64("doc_id", F.lit(7))}
    return documents.select(*more, text_size(text).alias("size"), *scaled,
                            *[F.pmod(c, F.lit(RANGES)).alias(k) for k, c in keys.items()])


def with_slots(rows: DataFrame, order: Column) -> DataFrame:
    """Add ``slot``, each row's place within its shard, counted from 0 in the order of the hash ``order``.

    Rows are numbered within ranges of the hash; the sums of earlier ranges, of which there are few, are added.
    """
    rows = rows.withColumn("_order", order).withColumn("_range", F.shiftrightunsigned("_order", 54).cast("int"))
    counts = rows.groupBy("shard", "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_order"))
    return rows.withColumn("_at", within - 1).join(starts, ["shard", "_range"]) \
        .withColumn("slot", (F.col("_start") + F.col("_at")).cast("long")).drop("_order", "_range", "_start", "_at")


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document, with sizes in bytes."""
    crc = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    rows = checkpointed(_laid_out(documents, F.col("doc_id"), crc))
    tree = kd_tree(rows, list(text_metadata(F.col("text"))), shards)
    return with_slots(rows.select("doc_id", "size", "text_crc32", tree.alias("shard")), F.xxhash64("doc_id", "text_crc32")) \
        .select("doc_id", "size", "text_crc32", "shard", "slot")


def with_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with the number of their ``shard``, which replaces a column of that name."""
    names = [F.col(f"`{c}`") for c in documents.columns if c != "shard"]
    rows = _laid_out(documents, F.struct(*names).alias("document"))
    tree = kd_tree(checkpointed(rows.drop("document")), list(text_metadata(F.col("text"))), shards)
    return rows.select("document", tree.alias("shard")).select("document.*", "shard")
