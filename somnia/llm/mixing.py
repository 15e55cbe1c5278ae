"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. The target over the source's own
words is the number of copies that each of its documents should have on
average. The whole part is certain; the fractions are rounded so that they
depend on each other: of two documents, one gives its fraction to the other at
random until one of them is at 0 or 1 and settled, and the other goes on to meet
the next. So the copies of a source sum to their expectation, each document
keeps its own chance, and as documents of like size meet, words do so nearly too.

Documents meet in blocks of bounded size. Each block leaves one unsettled
document, these meet in blocks again, and so on up the tree. Chance comes from
hashes of ids, so reruns agree.

Defined results: a null or empty text has size 0 and copies that add no words.
The null source is a source, the last. A source without words has the target 0.
Documents that share an id share the number of copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnia.llm.words import count_words
from somnia.plans.materialize import checkpointed

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 20
BLOCK = 64
"""Documents that meet in one block on average."""
ONE = 1 << 40
"""A whole copy; fractions are integers below it, so that they sum without error."""
SALTS = 16
"""Parts into which the documents of a source are split to meet their source's target."""


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` for ``sizes(source, source_size)``, which has one row per source.

    All words together are shared by weight; the weights repeat over the sources in order of their names. No target
    exceeds ``max_copies`` times its source. What a source cannot take goes to the others by weight: their level is
    the largest of those that follow from filling up the sources one by one, soonest full first.
    """
    everything = Window.partitionBy(F.lit(0))
    order = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(order, F.lit(len(weights))))
    full = F.col("source_size") * max_copies
    before = Window.partitionBy(F.lit(0)).orderBy(full / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / \
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return sizes.withColumn("weight", weight).withColumn("level", level) \
        .withColumn("target", F.least(F.col("weight") * F.max("level").over(everything), full.cast("double"))) \
        .select("source", "source_size", "target")


def _meet(carry: Column, other: Column) -> Column:
    """One meeting: who carries on with which fraction, and who is settled at 0 or 1."""
    total = carry["part"] + other["part"]
    chance = F.xxhash64(F.lit(SEED), carry["doc_id"], other["doc_id"])
    goes_on = F.when(total < ONE, F.pmod(chance, F.greatest(total, F.lit(1))) < carry["part"]) \
        .otherwise(F.pmod(chance, 2 * ONE - total) >= ONE - other["part"])
    return F.struct(goes_on.alias("goes_on"), F.when(total < ONE, total).otherwise(total - ONE).alias("part"),
                    (total >= ONE).cast("int").alias("extra"))


def _settle(block: Column) -> Column:
    """Let the documents of a block meet one after the other; the last one is left over."""
    start = F.struct(F.get(block, F.lit(0)).alias("carry"),
                     F.array().cast("array<struct<doc_id:bigint,size:bigint,extra:int>>").alias("settled"))

    def step(state: Column, other: Column) -> Column:
        def resolved(m: Column) -> Column:
            carry = state["carry"]
            on, off = F.when(m["goes_on"], carry).otherwise(other), F.when(m["goes_on"], other).otherwise(carry)
            return F.struct(F.struct(on["size"].alias("size"), on["doc_id"].alias("doc_id"), m["part"].alias("part")).alias("carry"),
                            F.concat(state["settled"], F.array(F.struct(off["doc_id"].alias("doc_id"), off["size"].alias("size"),
                                                                       m["extra"].alias("extra")))).alias("settled"))
        return F.get(F.transform(F.array(_meet(state["carry"], other)), resolved), F.lit(0))

    return F.aggregate(F.slice(block, 2, F.greatest(F.size(block) - 1, F.lit(0))), start, step)


def mix(documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every document; sizes are in words."""
    sized = checkpointed(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    like = F.floor(4 * F.log2(F.col("size") + 1)).cast("int")
    groups = sized.withColumn("like", like).groupBy("source", "like").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    groups = checkpointed(groups)
    targets = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_copies)
    plan = groups.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))) \
        .withColumn("copies", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)) \
        .select(F.col("source").alias("_s"), F.col("like").alias("_l"), "source_size", "target",
                F.floor("copies").alias("whole"), F.round((F.col("copies") - F.floor("copies")) * ONE).cast("long").alias("part"),
                F.ceil(F.col("n") / BLOCK).alias("blocks"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    rows = sized.withColumn("like", like).withColumn("salt", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SALTS)))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("_s")) & (F.col("like") == F.col("_l")) & (F.col("salt") == F.col("_salt"))) \
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("blocks")))
    per_source = ["source", "source_size", "target", "whole"]
    member = F.struct("size", "doc_id", "part")
    level = rows.groupBy(*per_source, "like", "block").agg(F.array_sort(F.collect_list(member)).alias("members"))
    largest = groups.groupBy("source").agg(F.sum(F.ceil(F.col("n") / BLOCK)).alias("n")).agg(F.max("n")).first()[0] or 0
    settled = []
    while True:
        met = checkpointed(level.select(*per_source, _settle(F.col("members")).alias("met")))
        settled.append(met.select(*per_source, F.explode("met.settled").alias("d")).select(*per_source, "d.*"))
        left = met.select(*per_source, "met.carry.*")
        if largest <= 1:
            break
        largest = -(-largest // BLOCK)
        level = left.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(largest))) \
            .groupBy(*per_source, "block").agg(F.array_sort(F.collect_list(member)).alias("members"))
    last = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(ONE)) < F.col("part")
    settled.append(left.select(*per_source, "doc_id", "size", last.cast("int").alias("extra")))
    return reduce(DataFrame.union, settled).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Every document as often as the mix takes it. Columns stay as they are."""
    copies = mix(documents).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0")
    whole = documents.select(F.col("doc_id").alias("id"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    taken = whole.join(copies, whole["id"].eqNullSafe(copies["doc_id"]))
    return taken.select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")
