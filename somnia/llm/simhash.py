"""Near-duplicate detection by SimHash fingerprints and tiled exact comparison.

A fingerprint has 64 bits, one vote of all word shingles for each. Two
fingerprints link if they differ in few bits. Equal fingerprints are merged
first. The others are laid out in tiles by their population counts, one count
for each quarter of the bits. Fingerprints within the radius differ by no more
than it in the sum of these counts, so all other pairs of tiles are skipped;
what is left is compared exactly with exclusive-or and bit counts.

Defined results: null and empty texts have no words and the fingerprint zero,
which links like any other. Repeated rows share a fingerprint and so a
component. Rows without an id get a component of the ids around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from somnia.llm.components import connected_components
from somnia.plans.materialize import checkpointed

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
QUARTERS = 4
TILE_ROWS = 2048
"""Fingerprints in a tile on average at most; fuller ones are divided, and all their parts compared."""


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    line = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    last = min(shingle_words, len(words)) - 1
    begins = [0, *ends[:n - 1].tolist()]
    votes = np.array([xxh64_intdigest(line[i:j - 1], SEED) for i, j in zip(begins, ends[last:].tolist())], dtype="<u8")
    counts = np.zeros(64)
    for i in range(0, n, 65536):
        bits = np.unpackbits(votes[i:i + 65536].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += np.ones(len(bits), dtype=np.float32) @ bits.astype(np.float32)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64 bits of a text's fingerprint, as a long."""
    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_fingerprint(t.as_py(), shingle_words) for t in batch], pa.int64())

    return prints(text)


def _population(bits: Column) -> list[Column]:
    width = 64 // QUARTERS
    return [F.bit_count(F.shiftrightunsigned(bits, width * k).bitwiseAND((1 << width) - 1)) for k in range(QUARTERS)]


def _half_of_neighbours(radius: int) -> list[tuple[int, ...]]:
    """Steps between tiles that may hold links, one of each pair of opposite steps."""
    steps = product(range(-radius, radius + 1), repeat=QUARTERS)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]


def _forest(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs within the radius connect, at most one per fingerprint."""
    i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
    i, j = i[a[i] != b[j]], j[a[i] != b[j]]
    if not len(i):
        return a[:0], b[:0]
    nodes, ends = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
    left, right = ends[:len(i)], ends[len(i):]
    low = np.arange(len(nodes))
    while True:
        least = np.minimum(low[left], low[right])
        new = low.copy()
        np.minimum.at(new, low[left], least)
        np.minimum.at(new, low[right], least)
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if np.array_equal(new, low):
            break
        low = new
    own = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[own], nodes[low[own]]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``bits`` whose distance is at most ``radius``."""
    tile = F.concat_ws("-", *_population(F.col("bits")))
    sizes = prints.select(tile.alias("tile")).groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = (prints.select("bits", tile.alias("tile"), *[c.alias(f"p{k}") for k, c in enumerate(_population(F.col("bits")))])
             .join(sizes, "tile").withColumn("part", F.pmod(F.xxhash64("bits"), F.col("parts")))
             .groupBy("tile", "part", *[f"p{k}" for k in range(QUARTERS)]).agg(F.collect_list("bits").alias("prints")))
    tiles = checkpointed(tiles)
    steps = F.array(*[F.struct(F.concat_ws("-", *[F.col(f"p{k}") + s[k] for k in range(QUARTERS)]).alias("tile"),
                               F.lit(not any(s)).alias("own")) for s in _half_of_neighbours(radius)])
    pairs = (tiles.select("part", "prints", F.explode(steps).alias("to"))
             .select(F.col("part").alias("part_a"), F.col("prints").alias("a"), "to.*")
             .join(tiles.select("tile", F.col("part").alias("part_b"), F.col("prints").alias("b")), "tile")
             .filter("not own or part_a <= part_b").select("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            sides = [(c.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.diff(c.offsets.to_numpy(), prepend=0).cumsum())
                     for c in (batch.column(0), batch.column(1))]
            (a, at), (b, bt) = sides
            at, bt = at - at[0], bt - bt[0]
            for k in range(batch.num_rows):
                x, y = a[at[k]:at[k + 1]], b[bt[k]:bt[k + 1]]
                links = _forest(x, y, radius)
                if len(links[0]):
                    found.append(links)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest id that links lead to from each document."""
    rows = checkpointed(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("bits")))
    first = checkpointed(rows.groupBy("bits").agg(F.min("doc_id").alias("first")))
    parts = connected_components(near_links(first.select("bits"), radius))
    classes = first.join(parts.withColumnRenamed("node", "bits"), "bits", "left") \
        .select("bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("bits", "component_id")
    return rows.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Columns stay as they are."""
    found = near_duplicates(documents)
    kept = found.filter("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return documents.join(kept, documents["doc_id"] == kept["_kept"], "left_semi")
