"""Spelling variants, piece encoding and hard negatives, against plain Python on small rows."""

import base64
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from somnia.llm import hard_negatives, piece_codec, spelling

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_variants_match_all_pairs(spark):
    # the words are made up for the test, with every kind of edit at every place
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 9))) for _ in range(400)} | {"received", "recieved", "receved", "Xreceived", "receivedd"}
    rows = [(i, " ".join([w] * rng.choice([1, 2, 3, 15, 90])), "x") for i, w in enumerate(sorted(words))]
    rows += [(900, None, "x"), (901, "", "x"), (902, "12 -- received", "x"), (903, "ANCIENT anciént ancient " * 3000, "x")]
    counts = {}
    for _, text, _ in rows:
        for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
            counts[w] = counts.get(w, 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    want = {}
    for w, n in counts.items():
        near = [v for v in counts if _one_edit(w, v)]
        top = min(near, key=lambda v: (-counts[v], v), default=None)
        want[w] = n, len(near), top if near and counts[top] >= 5 * n else None
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, word string"), 4, 2).collect()}
    assert {w: (r.n, r.n_near, r.form) for w, r in got.items()} == want
    assert any(r.form and got[r.form].form for r in got.values())
    for w, r in got.items():
        assert r.form_n == (counts[r.form] if r.form else None)
        while got[w].form:
            w = got[w].form
        assert r.root == w


def test_pieces_equal_the_library(documents):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=MODEL)
    for r in piece_codec.encode_documents(documents, MODEL).join(documents.select("doc_id", "text"), "doc_id").collect():
        ids = model.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == model.decode(ids)
    encode, decode = piece_codec.encoder(documents.sparkSession, MODEL), piece_codec.decoder(documents.sparkSession, MODEL)
    assert documents.filter("text is not null").select("text", decode(encode("text")).alias("t")).filter("t <> text").count() == 0


def test_odd_and_unbroken_texts_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    model, codec = SentencePieceProcessor(model_file=MODEL), piece_codec.PieceCodec(piece_codec.read_tables(MODEL))
    rng = random.Random(1)
    parts = ["ab", "aabbc", "=-_", "thetionsing", "\n\t ", "éüñ中文🎉", "0123456789", " ", "▁", "<s>"]
    texts = ["".join(rng.choice(rng.choice(parts)) for _ in range(rng.choice([3, 10, 50, 300]))) for _ in range(3000)]
    texts += ["a" * 9000, " " * 3000, "x" + "ab" * 3000, "中" * 3000, base64.b64encode(rng.randbytes(30_000)).decode(), "=" * 999 + "the" * 999]
    packed = codec.encode(texts)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [model.encode(t, add_bos=True, add_eos=True) for t in texts]
    assert codec.decode(packed) == [model.decode(np.frombuffer(p, "<u4").tolist()) for p in packed]


def test_any_ids_decode_like_the_library():
    from sentencepiece import SentencePieceProcessor

    model, codec = SentencePieceProcessor(model_file=MODEL), piece_codec.PieceCodec(piece_codec.read_tables(MODEL))
    rng = random.Random(2)
    rows = [[rng.choice([rng.randrange(600), rng.randrange(32_000)]) for _ in range(rng.randrange(9))] for _ in range(3000)]
    assert codec.decode([np.array(r, dtype="<u4").tobytes() for r in rows]) == [model.decode(r) for r in rows]
    assert codec.decode([None]) == [None]


@pytest.mark.parametrize("block", [7, 16_384])
def test_hard_negatives_match_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.integers(3)), (rng.integers(-9, 40, 11) / 8).tolist()) for i in range(90)]
    rows += [(i + 100, y, x) for i, y, x in rows[:20]]  # copies tie
    odd = [(200, None, [1.0] * 11), (201, 1, None), (202, 1, [None] * 11), (203, 1, [float("nan")] * 11), (204, 1, [float("inf")] * 11), (210, 1, []), (220, 1, [2.0])]
    table = spark.createDataFrame([(*r, 5) for r in rows + odd], "vec_id long, label int, embedding array<double>, rank int")
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4).collect()))
    whole = {i: (y, [int(v * 256 // 1) for v in x]) for i, y, x in rows}
    want = []
    for a in range(0, 120, 10):
        if a not in whole:
            continue
        scored = sorted((-sum(u * v for u, v in zip(whole[a][1], x)), i, y) for i, (y, x) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == whole[a][0]][:3]:
            fit = [(i, -s) for s, i, y in scored if y != whole[a][0] and 30 * -p <= 100 * -s <= 90 * -p][:4]
            want += [(a, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(fit)]
    assert got == sorted(want) and len(got) > 50


def test_tables_of_subset_sums_give_exact_scores():
    rng = np.random.default_rng(0)
    for size, dims in ((9, 1), (50, 13), (5000, 64)):
        for largest in (3, 300, 2**20):
            a, c = rng.integers(-largest, largest, (5, dims)), rng.integers(-largest, largest, (size, dims))
            planes = hard_negatives._planes(c, int(max(c.max(), ~c.min())).bit_length() + 1)
            assert (hard_negatives.scores(a, planes) == c @ a.T).all()


def test_nothing_gives_nothing(spark, nothing):
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    for df in (spelling.spelling_variants(nothing), piece_codec.encode_documents(nothing, MODEL), hard_negatives.mine_hard_negatives(vectors, F.lit(True))):
        assert df.count() == 0
