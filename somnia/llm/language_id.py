"""Language identification by cross-parsing entropy.

A suffix automaton recognises every substring of the labelled text of one
language. Reading a document through it yields the longest match again and
again; each match is a phrase. The language whose text explains the document
in the fewest phrases wins. Phrase counts are normalised by the document's
length and by the logarithm of the labelled text's length, which makes them
estimates of the cross entropy in bits per character.

The automata are compiled to tables, and many stretches of text are read in
step, one table lookup per character for all of them at once.

Defined results: null text, empty text and text without a letter are ``und``
with score 0, as is every text when no labelled row exists. Ties go to the
language that sorts first. With a single learned language the score is 1.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_CHARS = 60_000
"""Characters of labelled text per language; this bounds what training gathers."""
EXCERPT_CHARS = 2_000
"""Characters taken at most from one labelled document, so that many contribute."""
STRETCH = 512
"""The parse starts afresh after so many characters; a phrase never spans two stretches."""
SLICE_CHARS = 4_000_000
"""Characters read together, which bounds the memory of a task."""

PREDICTION = "struct<lang_pred:string,score:double>"


@dataclass
class LanguageModel:
    """``tables[l][state * classes + class]`` holds the next state times two, plus one if a phrase ended."""

    languages: list[str]
    tables: list[np.ndarray]
    bits: np.ndarray
    letters: str


def _folded(text: str) -> str:
    """Lower case, every run of other characters than letters as one space."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def _suffix_automaton(codes: np.ndarray, classes: int) -> np.ndarray:
    """Transition table of all substrings of ``codes``; a missing transition restarts at the root."""
    link, length, step = [-1], [0], [{}]
    last = 0
    for c in codes.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                clone = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    root = np.array([step[0].get(c, 0) for c in range(classes)], dtype=np.int32) * 2 + 1
    table = np.tile(root, (len(step), 1))
    for state, moves in enumerate(step):
        for c, target in moves.items():
            table[state, c] = target * 2
    return table.ravel()


def train(samples: dict[str, str]) -> LanguageModel:
    """Compile one automaton per language from its labelled text."""
    folded = {k: _folded(samples[k]) for k in sorted(samples)}
    folded = {k: v for k, v in folded.items() if v}
    letters = "".join(sorted({c for v in folded.values() for c in v if c != " "}))
    code = {c: i + 2 for i, c in enumerate(letters)} | {" ": 0}  # 1: letters that no labelled text has
    tables = [_suffix_automaton(np.array([code[c] for c in v]), len(letters) + 2) for v in folded.values()]
    return LanguageModel(list(folded), tables, np.array([np.log2(len(v) + 1) for v in folded.values()]), letters)


def _classes(letters: str) -> np.ndarray:
    """Class of every code point: 0 for what is no letter, 1 for unknown letters."""
    code = {c: i + 2 for i, c in enumerate(letters)}
    out = np.zeros(sys.maxunicode + 1, dtype=np.uint8 if len(letters) < 254 else np.uint16)
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = code.get(low if len(low) == 1 else unicodedata.normalize("NFC", low)[:1], 1)
    return out


def _phrases(model: LanguageModel, classes: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases per text and language, and characters read per text."""
    points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    code = classes[points]
    keep = code > 0
    keep[1:] |= code[:-1] > 0  # the first of a run of other characters
    keep[:1] = code[:1] > 0
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[: len(code)][keep]
    code = code[keep]
    size = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(size) - size
    stretches = -(-size // STRETCH)
    text_of = np.repeat(np.arange(len(texts)), stretches)
    start = first[text_of] + STRETCH * (np.arange(len(text_of)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    long = np.minimum(STRETCH, first[text_of] + size[text_of] - start)
    order = np.argsort(-long, kind="stable")
    start, long, text_of = start[order], long[order], text_of[order]
    active = np.searchsorted(-long, -np.arange(STRETCH), side="left")  # stretches longer than each step
    n_classes = len(model.letters) + 2
    out = np.zeros((len(texts), len(model.tables)))
    for k, table in enumerate(model.tables):
        state = np.zeros(len(start), dtype=np.int64)
        ended = np.ones(len(start), dtype=np.int64)
        for i in range(int(long[0]) if len(long) else 0):
            n = active[i]
            move = table[state[:n] * n_classes + code[start[:n] + i]]
            ended[:n] += move & 1
            state[:n] = move >> 1
        out[:, k] = np.bincount(text_of, weights=ended, minlength=len(texts))
    return out, size


def _slices(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    begin, chars = 0, 0
    for i, t in enumerate(texts):
        chars += len(t)
        if chars >= SLICE_CHARS:
            yield begin, texts[begin:i + 1]
            begin, chars = i + 1, 0
    if begin < len(texts):
        yield begin, texts[begin:]


def predictor(spark: SparkSession, model: LanguageModel):
    """A function from a text column to a struct of ``lang_pred`` and ``score``."""
    shared = spark.sparkContext.broadcast((astuple(model), _classes(model.letters)))  # plain values: workers may lack this package

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields, classes = shared.value
        model = LanguageModel(*fields)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            names = np.full(len(texts), UNDETERMINED, dtype=object)
            score = np.zeros(len(texts))
            for begin, part in _slices(texts) if model.languages else ():
                phrases, size = _phrases(model, classes, part)
                cost = phrases * model.bits / np.maximum(size, 1)[:, None]
                best = np.argmin(cost, axis=1)
                ranked = np.sort(cost, axis=1)
                sure = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if cost.shape[1] > 1 and len(part) else np.ones(len(part))
                known = np.flatnonzero(size > 0)
                names[begin + known] = np.array(model.languages, dtype=object)[best[known]]
                score[begin + known] = sure[known]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return predict


def labelled_sample(rows: DataFrame, key: str, text: str, lang: str) -> dict[str, str]:
    """Up to ``SAMPLE_CHARS`` characters per language, from rows spread evenly by the hash of their key.

    The driver gets about twice the rows that it needs of each language, cut to ``EXCERPT_CHARS``.
    """
    rows = rows.filter(F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return {}
    wanted = 4 * SAMPLE_CHARS // EXCERPT_CHARS
    share = rows.sparkSession.createDataFrame([(k, min(1.0, wanted / n)) for k, n in counts.items()],
                                              "_lang string, _share double")
    place = (F.xxhash64(F.col(key).cast("string")) / F.lit(2.0 ** 64)) + 0.5
    taken = (rows.select(F.col(lang).alias("_lang"), F.substring(text, 1, EXCERPT_CHARS).alias("_text"),
                         place.alias("_place"), F.col(key).cast("string").alias("_key"))
             .join(F.broadcast(share), "_lang")
             .filter((F.col("_place") < F.col("_share")) & F.col("_text").isNotNull())
             .drop("_share").collect())
    out: dict[str, str] = {}
    for r in sorted(taken, key=lambda r: (r._place, r._key or "", r._text)):
        have = out.get(r._lang, "")
        if len(have) < SAMPLE_CHARS:
            out[r._lang] = f"{have} {r._text}"[:SAMPLE_CHARS]
    return out


def held_out(key: Column) -> Column:
    """The quarter of the keys that training never sees."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def fitted_model(documents: DataFrame) -> LanguageModel:
    """Train on the labelled ``documents`` outside the held-out quarter."""
    rows = documents.select("doc_id", "text", "lang").filter(~held_out(F.col("doc_id")))
    return train(labelled_sample(rows, "doc_id", "text", "lang"))


def identify_languages(documents: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document, from its text alone."""
    predict = predictor(documents.sparkSession, fitted_model(documents))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("_p")) \
        .select("doc_id", "held_out", "_p.*")


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents with a language; those without any letter go. Columns stay as they are.

    Where no label teaches a language, every text with a letter may have one and stays.
    """
    model = fitted_model(documents)
    if not model.languages:
        return documents.filter(documents["text"].rlike(r"\p{L}"))
    predict = predictor(documents.sparkSession, model)
    return documents.filter(predict(documents["text"])["lang_pred"] != UNDETERMINED)
