"""Token counts from a tokenizer compiled to a finite-state transducer.

A byte-pair tokenizer merges pieces until none fits. Of every text's beginnings,
each has one encoding, and it extends the encoding of a shorter beginning by one
piece that stands well next to the piece before. So a state needs only the last
piece, and the unfinished pieces that may still end here; each transition tells
how many tokens the text has gained. States are compiled when a text first
reaches them.

No piece spans the start of a word, so whatever state a word begins in, it ends
in the same one: the state map of a word is its number of tokens, and maps compose
by addition. One prefix scan over the words of many texts gives all counts.

Defined results: null and empty texts have no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LIMIT = 4096
"""``over_limit`` marks texts with more tokens."""
KEPT = 250_000
"""Compiled states, and known words, kept at most; beyond it they are forgotten and compiled afresh."""
PROBES = ("", " ", "one  two\n three", "<s> é中\U0001f600\x00", f"a{SPACE} b")


class Transducer:
    """Counts the tokens of words for a table of pieces and their scores."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.beginnings = {p[:i] for p in scores for i in range(1, len(p))}
        self.words: dict[str, int] = {}
        self.start()

    def start(self) -> None:
        self.beside: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, int] = {("", ()): 0}
        self.kept = [("", ())]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def merged(self, text: str) -> list[str]:
        """The tokenizer's own rule: merge the neighbours that give the best piece, the first of equals."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def stands(self, before: str, piece: str) -> bool:
        """Whether the two stay apart, and whole, when they are merged together."""
        pair = before, piece
        if pair not in self.beside:
            self.beside[pair] = self.merged(before + piece) == [p for p in pair if p]
        return self.beside[pair]

    def compiled(self, state: int, char: str) -> tuple[int, int]:
        """Add the transition from ``state`` over ``char``: the next state and the tokens gained."""
        last, unfinished = self.kept[state]
        grown, ended = [], None
        for start, before, tokens in (*unfinished, ("", last, 0)):
            piece = start + char
            if piece in self.beginnings:
                grown.append((piece, before, tokens))
            if ended is None and (piece in self.scores or not start) and self.stands(before, piece):
                ended = piece, tokens + (1 if piece in self.scores else len(char.encode()))
        last, gain = ended
        key = last, tuple((p, b, t - gain) for p, b, t in grown)
        if key not in self.states:
            self.states[key] = len(self.kept)
            self.kept.append(key)
            self.moves.append({})
        self.moves[state][char] = move = self.states[key], gain
        return move

    def count(self, word: str) -> int:
        if word in self.words:
            return self.words[word]
        state = tokens = 0
        moves = self.moves
        for char in word:
            state, gain = moves[state].get(char) or self.compiled(state, char)
            tokens += gain
        self.words[word] = tokens
        return tokens

    def counts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        words = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        gains = np.fromiter((self.count(w) for ws in words for w in ws), dtype=np.int64)
        scan = np.concatenate([[0], np.cumsum(gains)])
        ends = np.cumsum([len(ws) for ws in words], dtype=np.int64)
        if len(self.words) > KEPT:
            self.words = {}
        if len(self.kept) > KEPT:
            self.start()
        return np.diff(scan[ends], prepend=0)


def piece_scores(model_file: str) -> dict[str, float]:
    """The pieces that a SentencePiece BPE model merges to, with their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    if any(SPACE in p.lstrip(SPACE) for p in scores) or \
            Transducer(scores).counts(list(PROBES)).tolist() != [len(model.encode(p)) for p in PROBES]:
        raise ValueError(f"{model_file} is no byte-pair model with whole words, byte fallback and unchanged texts")
    return scores


def token_counter(spark: SparkSession, model_file: str):
    """A function from a text column to its number of tokens. Only the driver reads ``model_file``."""
    shared = spark.sparkContext.broadcast({"scores": piece_scores(model_file)})

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value  # stays with the Python process, and so do the states that its tasks compile
        transducer = own["transducer"] = own.get("transducer") or Transducer(own["scores"])
        for batch in batches:
            yield pa.concat_arrays([pa.array(transducer.counts([t or "" for t in batch.slice(i, 256).to_pylist()]))
                                    for i in range(0, len(batch), 256)] or [pa.array([], pa.int64())])

    return count


def count_tokens(documents: DataFrame, model_file: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document."""
    count = token_counter(documents.sparkSession, model_file)
    size: Column = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return documents.select("doc_id", size.alias("n_bytes"), count("text").alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
