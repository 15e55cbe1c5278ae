"""SentencePiece encoding and decoding with whole arrays of symbols.

The characters of many words lie one after the other in one flat array. In each
round, every word finds the best piece that two of its neighbours make, and merges
the leftmost of them, all words at once. Where no longer piece could come in
between, equal neighbours further right are merged in the same round. Merged
symbols are squeezed out, finished words leave, and the rounds end when no pair
remains.

No piece spans the start of a word, so words are encoded once and looked up from
then on. Words of many thousand characters are encoded in stretches. Where two
stretches meet, the pieces around the seam are encoded once more, as far as that
changes them: a sequence of pieces is right if each two neighbours are.

Defined results: null and empty texts have the begin and end ids only. Ids are packed
as little-endian unsigned 32-bit numbers. Null ids decode to null.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(" *[^ ]+| +")
NO_RANK = np.int32(2**31 - 1)
STRETCH = 512
"""Characters of a word that are encoded at a time."""
SEAM = 8
"""Pieces on either side of a seam that are encoded again at first."""
KEPT = 200_000
"""Encoded words kept at most; beyond it they are forgotten."""
SLICE = 1_000_000
"""Characters or bytes that are worked on at a time."""
PROBES = ("", " ", "one  two\n three", "<s> é中\U0001f600\x00", f"a{SPACE} b", "aaaaaaa  =====")


@dataclass
class PieceTables:
    """A model as arrays. Symbols are the ids of pieces, then characters that only occur within pieces, then all others."""

    n_symbols: int
    """Symbols that pieces are made of; from here on, a symbol is a code point that no piece holds."""
    symbol_of: np.ndarray
    """Symbol of each code point."""
    pairs: np.ndarray
    """Symbols that make a piece, as ``left * n_symbols + right`` in order."""
    made: np.ndarray
    """The piece that each pair makes."""
    rank: np.ndarray
    """Rank of each piece; the best is merged first."""
    alone: np.ndarray
    """Whether merging a piece may make way for a better one, so that only the leftmost is merged."""
    first_byte: int
    """Id of the piece for the byte 0; the others follow."""
    begin: int
    end: int
    spaced: np.ndarray
    """Whether a piece starts a word."""
    surface: np.ndarray
    """UTF-8 of all pieces, one after the other."""
    surface_at: np.ndarray
    """Where each piece begins in ``surface``, and the end of the last one."""


def read_tables(model_file: str) -> PieceTables:
    """The tables of a SentencePiece BPE model with byte fallback; other models are refused."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
    pieces = {model.id_to_piece(i): i for i in ids if i not in special}
    symbols = dict(pieces)
    for c in sorted(set("".join(pieces))):
        symbols.setdefault(c, len(ids) + len(symbols) - len(pieces))
    n_symbols = len(ids) + len(symbols) - len(pieces)
    symbol_of = np.arange(0x110000, dtype=np.int32) + n_symbols
    for c, s in symbols.items():
        if len(c) == 1:
            symbol_of[ord(c)] = s
    scores = np.array([model.get_score(i) for i in ids])
    order, rank = np.unique(-scores, return_inverse=True)
    common = set(order[np.bincount(rank[list(pieces.values())], minlength=len(order)) > 1])
    alone = np.array([-s in common for s in scores])
    made = {}
    for piece, i in pieces.items():
        for k in range(1, len(piece)):
            left, right = symbols.get(piece[:k]), symbols.get(piece[k:])
            if left is not None and right is not None:
                made[left * n_symbols + right] = i
            for part in (left, right):
                if part is not None and part < len(ids) and rank[i] <= rank[part]:
                    alone[part] = True
    surfaces = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else
                bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
    keys = np.array(sorted(made), dtype=np.int64)
    found = PieceTables(n_symbols, symbol_of, keys, np.array([made[k] for k in keys.tolist()], dtype=np.int32), rank.astype(np.int32), alone,
                        model.piece_to_id("<0x00>"), model.bos_id(), model.eos_id(), np.array([model.id_to_piece(i)[0] == SPACE for i in ids]),
                        np.frombuffer(b"".join(surfaces), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(s) for s in surfaces])]))
    codec = PieceCodec(found)
    if any(SPACE in p.lstrip(SPACE) for p in pieces) or not all(model.is_byte(found.first_byte + b) for b in range(256)) or \
            [np.frombuffer(p, "<u4").tolist() for p in codec.encode(list(PROBES))] != [model.encode(p, add_bos=True, add_eos=True) for p in PROBES] or \
            codec.decode(codec.encode(list(PROBES))) != [model.decode(model.encode(p)) for p in PROBES]:
        raise ValueError(f"{model_file} is no byte-pair model with whole words, byte fallback and unchanged texts")
    return found


class PieceCodec:
    """Encodes and decodes lists of texts, and remembers the words it has seen."""

    def __init__(self, tables: PieceTables):
        self.t = tables
        self.known: dict[str, bytes] = {}

    def _pieces(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols make, or -1."""
        t, n = self.t, self.t.n_symbols
        keys = left.astype(np.int64) * n + right
        at = np.minimum(np.searchsorted(t.pairs, keys), len(t.pairs) - 1)
        return np.where((t.pairs[at] == keys) & (left < n) & (right < n), t.made[at], -1)

    def merged(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word until no pair remains; ``word`` numbers the words, in order."""
        done = []

        def ranked(at: np.ndarray) -> None:
            """Look up what the symbols ``at`` make with their right neighbours."""
            ok = at[at < len(symbols) - 1]
            ok = ok[word[ok] == word[ok + 1]]
            piece[at] = -1
            piece[ok] = self._pieces(symbols[ok], symbols[ok + 1])

        piece = np.full(len(symbols), -1, dtype=np.int32)
        ranked(np.arange(len(symbols)))
        while len(symbols):
            rank = np.where(piece >= 0, self.t.rank[piece], NO_RANK)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(rank, starts)
            over = np.repeat(best == NO_RANK, sizes)
            if over.any():
                done.append((symbols[over], word[over]))
                symbols, word, piece, rank = (a[~over] for a in (symbols, word, piece, rank))
                sizes, best = sizes[best != NO_RANK], best[best != NO_RANK]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            leftmost = np.diff(word[at], prepend=-1) != 0
            group = np.flatnonzero(leftmost)
            single = np.repeat(self.t.alone[piece[at[group]]], np.diff(group, append=len(at)))
            at, leftmost = at[leftmost | ~single], leftmost[leftmost | ~single]
            begins = (np.diff(at, prepend=-2) != 1) | leftmost  # of neighbouring pairs, every second one is left
            run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, piece = symbols[keep], word[keep], piece[keep]
            changed = np.zeros(len(symbols), dtype=bool)
            changed[at] = changed[at[at > 0] - 1] = True
            ranked(np.flatnonzero(changed))
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(a) for a in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long word in stretches, and mend the seams."""
        out, number = self.merged(symbols.copy(), np.arange(len(symbols)) // STRETCH)
        ends = np.flatnonzero(np.diff(number)) + 1
        chars = {}  # symbols that a piece at a seam was merged from
        parts = np.split(out, ends)
        out = parts[0]
        for right in parts[1:]:
            size = SEAM
            while True:
                a, b = out[-size:], right[:size]
                again = np.concatenate([chars.setdefault(s, self._characters(s)) for s in (*a.tolist(), *b.tolist())])
                middle = self.merged(again, np.zeros(len(again), dtype=np.int64))[0]
                if (size >= len(out) or middle[0] == a[0]) and (size >= len(right) or middle[-1] == b[-1]):
                    break
                size *= 2
            out = np.concatenate([out[:-size], middle, right[size:]])
        return out

    def _characters(self, symbol: int) -> np.ndarray:
        if symbol >= len(self.t.rank):
            return np.array([symbol], dtype=np.int32)
        text = self.t.surface[self.t.surface_at[symbol]:self.t.surface_at[symbol + 1]].tobytes().decode()
        return self._symbols(text)

    def _symbols(self, text: str) -> np.ndarray:
        return self.t.symbol_of[np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), dtype="<u4")]

    def _ids(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols; characters without a piece become those of their UTF-8 bytes."""
        other = symbols >= len(self.t.rank)
        if not other.any():
            return symbols, word
        point = symbols.astype(np.int64) - self.t.n_symbols
        for i in np.flatnonzero(other & (point < 0)):  # occurs within pieces, but is none
            point[i] = np.flatnonzero(self.t.symbol_of == symbols[i])[0]
        size = np.where(other, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000), 1)
        out, place = np.repeat(symbols, size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        point, size, word, other = (np.repeat(a, size) for a in (point, size, word, other))
        bits = point >> 6 * (size - 1 - place)
        byte = np.where(place > 0, 0x80 | bits & 0x3F, bits | np.array([0, 0, 0xC0, 0xE0, 0xF0])[size])
        return np.where(other, self.t.first_byte + byte, out).astype(np.int32), word

    def _learn(self, words: list[str]) -> None:
        """Encode words and keep what they give."""
        short = [w for w in words if len(w) <= STRETCH]
        sizes = np.array([len(w) for w in short], dtype=np.int64)
        symbols, word = self.merged(self._symbols("".join(short)), np.repeat(np.arange(len(short)), sizes))
        for w in words:
            if len(w) > STRETCH:
                own = self._long(self._symbols(w))
                symbols, word = np.concatenate([symbols, own]), np.concatenate([word, np.full(len(own), len(short))])
                short.append(w)
        ids, word = self._ids(symbols, word)
        packed = ids.astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(short)))).tolist()
        self.known.update(zip(short, map(packed.__getitem__, map(slice, [0, *ends[:-1]], ends))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text, between those for begin and end."""
        begin, end = (np.uint32(i).tobytes() for i in (self.t.begin, self.t.end))
        words = [WORD.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.known) > KEPT:
            self.known = {}
        new = set().union(*words).difference(self.known)
        if new:
            self._learn(list(new))
        known = self.known.__getitem__
        return [b"".join([begin, *map(known, ws), end]) for ws in words]

    def decode(self, packed: list[bytes | None]) -> list[str | None]:
        """The text of each sequence of ids. The space that encoding puts in front is taken away."""
        ids = np.frombuffer(b"".join([p or b"" for p in packed]), dtype="<u4")
        begin, size = self.t.surface_at[ids], np.diff(self.t.surface_at)[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        text = self.t.surface[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])].tobytes()
        at, out = 0, []
        for p in packed:
            n = len(p or b"") // 4
            own = text[ends[at]:ends[at + n]]
            if own[:1] == b" " and self.t.spaced[ids[at + np.argmax(size[at:at + n] > 0)]]:
                own = own[1:]
            out.append(None if p is None else own.decode("utf-8", "one by one"))
            at += n
        return out


codecs.register_error("one by one", lambda e: ("�", e.start + 1))


def _slices(batch: pa.Array) -> Iterator[list]:
    """The values of a batch, some megabytes at a time, which bounds the memory of a task."""
    part, size = [], 0
    for value in batch:
        part.append(value.as_py())
        size += len(part[-1] or "")
        if size >= SLICE:
            yield part
            part, size = [], 0
    yield part


def _codec_udf(spark: SparkSession, model_file: str, returns: str, work: Callable[[PieceCodec, list], pa.Array]):
    """A function on a column that does ``work`` with a codec. Only the driver reads ``model_file``."""
    shared = spark.sparkContext.broadcast({"tables": read_tables(model_file)})

    @F.arrow_udf(returns)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value  # stays with the Python process, and so do the words that its tasks encode
        codec = own["codec"] = own.get("codec") or PieceCodec(own["tables"])
        for batch in batches:
            yield pa.concat_arrays([work(codec, part) for part in _slices(batch)])

    return run


def encoder(spark: SparkSession, model_file: str):
    """A function from a text column to packed ids."""
    return _codec_udf(spark, model_file, "binary", lambda codec, texts: pa.array(codec.encode(texts), pa.binary()))


def decoder(spark: SparkSession, model_file: str):
    """A function from packed ids to a text column."""
    return _codec_udf(spark, model_file, "string", lambda codec, ids: pa.array(codec.decode(ids), pa.string()))


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every document: its packed ids, and the text that these give back."""
    def both(codec: PieceCodec, texts: list) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.string())], ["ids", "decoded"])

    codec = _codec_udf(documents.sparkSession, model_file, "struct<ids:binary,decoded:string>", both)
    return documents.select("doc_id", codec("text").alias("c")).select("doc_id", "c.*")
