import time

import pytest
from pyspark.sql import functions as F

from somnia.llm import main_text, vector_search


def _page(text, n):
    """A made-up page for the test."""
    return (f"<html><body><nav><ul><li><a href='/'>Menu {n}</a></li></ul></nav><article><h1>Title {n}</h1><p>{text}</p></article>"
            f"<div class='comments'><p>I disagree {n}</p></div><footer>&copy; {n}</footer></body></html>")


def test_main_text_leaves_out_what_surrounds_it(spark):
    labelled = spark.createDataFrame([(_page(f"some words {i} " * 9, i), f"Title {i}\n\n" + " ".join((f"some words {i} " * 9).split()))
                                      for i in range(40)], "html string, text string")
    pages = spark.createDataFrame([(1, "u", _page("fish &amp;  chips<br>and peas", 77)), (2, None, None), (3, "u", ""), (4, "u", "<<<p")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.extract_main_text(pages, labelled).collect()}
    assert got[1].text == "Title 77\n\nfish & chips and peas" and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == ""


def test_text_after_an_empty_drawing_stays():
    page = "<p>one <svg class='a>b' width='9'/>two</p><svg viewBox=\"0 0 1 1\"><text>drawn</text></svg><p>three<svg/></p><p>four</p>"
    assert _blocks(page) == ["one two", "three", "four"]


def _blocks(page):
    return [t for t in (main_text._plain(text for _, text in block) for block in main_text.parse(page)[1]) if t]


def test_images_fields_and_odd_quotes_leave_a_paragraph_whole():
    assert _blocks("<p>one <img src=x alt=don't> two</p><p>it's <input value='a>b'> three</p>") == ["one two", "it's three"]
    assert _blocks("<p>1 < 2 and <b class=x>3 > 2</b> &lt;ok&gt;") == ["1 < 2 and 3 > 2 <ok>"]
    nodes, blocks = main_text.parse("<p>one <button>Buy</button> two</p>")
    assert [(nodes[at].tag, text) for block in blocks for at, text in block] == [("p", "one "), ("button", "Buy"), ("p", " two")]


@pytest.mark.parametrize("part", ["<a ", "<a href=", "<p>x", "<", "<!--", "<script>", "&amp;", "<a b='", "</div>", "<div></x>", "x" * 99])
def test_long_broken_pages_take_no_longer_than_whole_ones(part):
    start = time.time()
    main_text.parse(part * (1_000_000 // len(part)))
    assert time.time() - start < 15


def test_nearest_vectors_match_all_scores(spark):
    rows = [(i, [((i * k) % 17 - 8) / 5 for k in range(1, 5)]) for i in range(60)]
    odd = [(60, None), (61, [1.0, None, 1.0, 1.0]), (62, [float("nan")] * 4), (63, [float("inf")] * 4), (100, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_search.nearest(table, F.col("vec_id") % 20 == 0, 5).collect()))
    whole = {i: [int(x * 1024 // 1) for x in v] for i, v in rows}
    want = []
    for q in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert got == want
