"""Benchmark decontamination by a prefix-filtered set join.

An item leaks into a document where the document holds one of its windows, a
run of consecutive words. A window is cut into short shingles. As every shingle
of a window must occur where the window occurs, it is enough to look for one of
them: the rarest over all documents. Each place where that shingle stands in a
document allows one position of the window; positions that overrun the document
are dropped, and the words at the others are compared one by one.

Texts are cut into words once, and each word is kept as a 64-bit hash. Documents
stay where they are: windows go to them in blocks of bounded size.

Defined results: null and empty texts have no words and no hits, items without
words have no windows. Repeated items count once for each different id; a null
id is not counted. Documents that share an id share their hits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnia.llm import words
from somnia.plans.materialize import checkpointed

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_WINDOWS = 50_000
"""Windows sent to the documents at once. A window takes some hundred bytes, so a block stays within tens of MB."""


def word_hashes(text: Column) -> Column:
    """The words of a text in order, each as a hash; none for null."""
    return F.transform(words.words(text), lambda w: F.xxhash64(w))


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``window, items``: every distinct run of ``window_words`` words, and the ids of its items.

    An item with fewer words is one window.
    """
    rows = items.select(F.col("item_id").cast("string").alias("item"), word_hashes(F.col("text")).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window_words + 1, F.lit(1)))
    return rows.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, window_words))).alias("window")) \
        .groupBy("window").agg(F.collect_set("item").alias("items"))


def _key(w: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(w, at + k) for k in range(size)])


def _places(documents: DataFrame, size: int) -> DataFrame:
    """Every word position of every document with the key of the shingle that starts there."""
    return documents.select("doc_id", "w", F.posexplode("w").alias("at", "_word")) \
        .select("doc_id", "w", "at", _key(F.col("w"), F.col("at"), size).alias("shingle"))


def rarest_shingles(documents: DataFrame, windows: DataFrame, size: int, blocks: int) -> DataFrame:
    """Add ``shingle`` and its ``offset`` in the window: the one that fewest places of the documents hold."""
    keys = F.transform(F.sequence(F.lit(0), F.size("window") - size), lambda i: _key(F.col("window"), i, size))
    cut = windows.select("*", F.posexplode(keys).alias("offset", "shingle"))
    wanted = cut.select("shingle").distinct()
    seen = reduce(DataFrame.union, [
        _places(documents, size).select("shingle").join(
            F.broadcast(wanted.filter(F.pmod("shingle", F.lit(blocks)) == b)), "shingle").groupBy("shingle").agg(F.count("*").alias("n"))
        for b in range(blocks)])
    first = F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("n", F.lit(0)), "shingle", "offset"))
    return cut.join(seen, "shingle", "left").groupBy("window").agg(F.first("items").alias("items"), first.alias("p")) \
        .select("window", "items", "p.*")


def window_hits(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, begin, length, items`` for every place in ``documents(doc_id, w)`` that holds a window."""
    windows = checkpointed(item_windows(items, window_words))
    sizes = windows.groupBy(F.least(F.size("window"), F.lit(SHINGLE_WORDS)).alias("size")) \
        .agg(F.sum(F.greatest(F.size("items"), F.lit(1))).alias("n")).collect()
    found = []
    for size, n in sorted(sizes):
        blocks = -(-n // BLOCK_WINDOWS)
        same = windows.filter(F.least(F.size("window"), F.lit(SHINGLE_WORDS)) == size)
        keyed = checkpointed(rarest_shingles(documents, same, size, blocks))
        begin = F.col("at") - F.col("offset")
        found += [_places(documents, size)
                  .join(F.broadcast(keyed.filter(F.pmod("shingle", F.lit(blocks)) == b)), "shingle")
                  .filter((begin >= 0) & (begin + F.size("window") <= F.size("w")))
                  .filter(F.slice("w", F.greatest(begin, F.lit(0)) + 1, F.size("window")) == F.col("window"))
                  .select("doc_id", begin.alias("begin"), F.size("window").alias("length"), "items") for b in range(blocks)]
    if not found:
        return documents.sparkSession.createDataFrame([], "doc_id long, begin int, length int, items array<string>")
    return reduce(DataFrame.union, found)


def contamination(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document the words inside any window of an item, and the items that such windows belong to."""
    rows = checkpointed(documents.select("doc_id", word_hashes(F.col("text")).alias("w")))
    hits = checkpointed(window_hits(rows, items, window_words))
    before = Window.partitionBy("doc_id").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    covered = hits.groupBy("doc_id", "begin").agg(F.max(F.col("begin") + F.col("length")).alias("end")) \
        .withColumn("from", F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0)))) \
        .groupBy("doc_id").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit"))
    leaked = hits.select("doc_id", F.explode("items").alias("item")) \
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    per_document = covered.withColumnRenamed("doc_id", "_id").join(
        leaked.withColumnRenamed("doc_id", "_other"), F.col("_id").eqNullSafe(F.col("_other")), "left")
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return rows.select("doc_id", F.size("w").cast("long").alias("n_words")) \
        .join(per_document, F.col("doc_id").eqNullSafe(F.col("_id")), "left") \
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.size(items_of).cast("long").alias("n_items"),
                F.sha2(F.concat_ws(",", items_of), 256).alias("items_sha256"),
                F.col("n_hit").isNotNull().alias("contaminated"))


def keep_uncontaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of any item. Columns stay as they are."""
    rows = checkpointed(documents.select("doc_id", word_hashes(F.col("text")).alias("w")))
    hit = window_hits(rows, items).select(F.col("doc_id").alias("_hit")).distinct()
    return documents.join(hit, documents["doc_id"].eqNullSafe(hit["_hit"]), "left_anti")
