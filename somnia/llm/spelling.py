"""Groups of spelling variants, found with asymmetric chunks.

Two words are near if one inserted, deleted or replaced character turns one into
the other. One word gives its halves, two disjoint chunks, of which a single edit
leaves one as it is. The other word gives the pieces at every place where such a
chunk may stand: the same place, or one further on if it is the longer word. The
edit then lies in the other half, so a quarter of that stands as well, and words
meet only where both do. What meets is verified.

The usual form of a word is its commonest near word, if that is much commoner.

Defined results: null and empty texts have no words. Of near words that are equally
common, the first in the order of code points is the form. Repeated rows count as
often as they are there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.llm.words import lower_ascii
from somnia.plans.materialize import checkpointed

RUN = "[A-Za-zÀ-ÿ]+"
"""Letters of which words are made."""
MIN_CHARS, MIN_COUNT = 6, 5
RATIO = 5
"""How many times commoner than a word its form is at least."""


def word_counts(documents: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for all words of ``text`` that are long and common enough; A to Z are lower-cased."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(RUN), F.lit(0))
    return documents.select(F.explode(runs).alias("word")).filter(F.length("word") >= min_chars) \
        .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _meeting_places(word: Column, length: Column, longer: int) -> Column:
    """For an edit in each quarter: the half that stands, and the quarter beside the edit.

    ``length`` is that of the shorter word; ``longer`` is 1 if ``word`` has one character more, which moves what follows the edit.
    """
    half = F.floor(length / 2).cast("int")
    first, third = F.floor(half / 2).cast("int"), (half + F.floor((length - half) / 2)).cast("int")

    def piece(begin: Column, end: Column, moved: bool) -> Column:
        return F.substring(word, begin + 1 + (longer if moved else 0), end - begin)

    zero = F.lit(0)
    chunks = [(piece(half, length, True), piece(first, half, True)), (piece(half, length, True), piece(zero, first, False)),
              (piece(zero, half, False), piece(third, length, True)), (piece(zero, half, False), piece(half, third, False))]
    return F.array(*[F.struct(length.alias("length"), F.lit(edited).alias("edited"), chunk.alias("chunk"), beside.alias("beside"))
                     for edited, (chunk, beside) in enumerate(chunks)])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words(word, n)`` that are one edit apart, in both directions.

    Words need four characters at least.
    """
    length = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_meeting_places(F.col("word"), length, 0)).alias("at"))
    pieces = F.concat(_meeting_places(F.col("word"), length, 0), _meeting_places(F.col("word"), length - 1, 1))
    others = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(pieces).alias("at"))
    once = (F.length("b") > F.length("a")) | (F.col("b") > F.col("a"))
    met = chunks.select("a", "a_n", "at.*").join(others.select("b", "b_n", "at.*"), ["length", "edited", "chunk", "beside"])
    pairs = met.filter(once & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.explode(both).alias("p")).select("p.*").distinct()


def _with_roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: each round doubles how far a word has followed the forms."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(steps, 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def spelling_variants(documents: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word; ``root`` is where following the forms ends."""
    words = checkpointed(word_counts(documents, min_chars, min_count))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("top"))
    usual = -F.col("top.n") >= ratio * F.col("n")
    found = checkpointed(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("top.near")).alias("form"), F.when(usual, -F.col("top.n")).alias("form_n")))
    commonest = words.agg(F.max("n")).first()[0] or 1
    roots = _with_roots(found.filter("form is not null"), math.ceil(math.log(commonest, ratio)))  # each step is so much commoner
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
