"""Main-text extraction with a tree-structured graphical model over the page.

Every element of a page is content or not. What an element looks like speaks for
one or the other, and so does what its parent is: both potentials are learned
from labelled pages. Sum-product messages go up from the leaves and back down from
the root, which gives each element its marginal, the chance of being content given
the whole page. The text blocks of likely content are the main text.

Defined results: a null or empty page, and one without content, has an empty text.
Unclosed and stray tags are read as browsers do in the common cases. Pages whose
text is labelled as empty teach what is no content.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ATTRIBUTES = r"""((?:[^<>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)"""
"""Quotes count only after an equals sign, as in ``alt=don't``."""
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/<>]*+){ATTRIBUTES}>|<[!?][^>]*>|[^<]+|<", re.I | re.S)
HIDDEN = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "noscript", "template", "textarea", "svg", "title")}
"""Elements that are skipped up to their end."""
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr area img input picture source".split())
"""Elements within a line of text."""
CONTROLS = set("button label meter output progress select".split())
"""Elements within a line whose own text may not belong to it."""
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
"""Elements without an end."""
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
"""What an element ends when it starts in the same container."""
FIT_PAGES = 2_000
"""Labelled pages at most that the driver learns from."""


class Node:
    __slots__ = ("names", "parent", "own", "linked", "tag")

    def __init__(self, tag: str, names: list[str], parent: int):
        self.tag, self.names, self.parent = tag, names, parent
        self.own = self.linked = 0


def parse(page: str) -> tuple[list[Node], list[list[tuple[int, str]]]]:
    """The elements, parents first, and the text blocks in page order: each a list of pieces with their elements."""
    nodes: list[Node] = [Node("", [], -1)]
    blocks: list[list[tuple[int, str]]] = [[]]
    at = links = place = 0
    end = page.rfind(">") + 1  # no tag can begin behind it
    opened: dict[str, int] = defaultdict(int)

    def add(text: str) -> None:
        blocks[-1].append((at, text))
        nodes[at].own += len(text)
        if links:
            nodes[at].linked += len(text)

    def leave() -> None:
        nonlocal at
        opened[nodes[at].tag] -= 1
        at = nodes[at].parent

    while place < end:
        m = TOKEN.match(page, place, end)
        place = m.end()
        tag = m[2]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                add(m[0])
            continue
        tag = tag.lower()
        if tag in HIDDEN and not m[1] and not (tag == "svg" and m[3].endswith("/")):
            closed = HIDDEN[tag].search(page, place)
            place = closed.end() if closed else len(page)
        if tag in HIDDEN:
            continue
        if tag in INLINE or tag == "br":
            if tag == "a":
                links = 0 if m[1] else 1
            elif tag == "br":
                blocks[-1].append((at, " "))
            continue
        if tag not in CONTROLS and blocks[-1]:
            blocks.append([])
        if m[1]:
            if opened[tag]:
                while nodes[at].tag != tag:
                    leave()
                leave()
        else:
            ends = CLOSES.get(tag)
            if ends or tag not in VOID and tag not in CONTROLS:
                while at > 0 and (nodes[at].tag in ends if ends else nodes[at].tag == "p"):
                    leave()
            if tag not in VOID:
                names = [w for found in NAMES.findall(m[3]) for w in re.split(r"[^a-z]+", "".join(found).lower()) if w] if m[3] else []
                nodes.append(Node(tag, names, at))
                at = len(nodes) - 1
                opened[tag] += 1
                links = 0
    if place < len(page):
        add(page[place:])
    return nodes, blocks


def _plain(pieces: Iterable[str]) -> str:
    """The text of a block, with character references decoded and white space as single spaces."""
    return " ".join(unescape("".join(pieces)).split())


def features(node: Node) -> list[str]:
    """What an element looks like: its tag, the words of its class and id, its text and how much of that is links."""
    size = f"text {min(max(len(str(node.own)), 2), 4)}" if node.own else "text 0"
    return [f"<{node.tag}>", size, f"links {4 * node.linked // node.own}" if node.own else "links -", *{f".{w}" for w in node.names}]


@dataclass
class PageModel:
    """Log odds of content for each feature, and the log potentials of parent and child, [parent][child]."""

    odds: dict[str, float]
    pair: list[list[float]]


def label_nodes(page: str, text: str) -> tuple[list[Node], list[int | None]]:
    """Content is the smallest element that holds all of ``text``, and what of it lies below that element.

    Elements without text have no label.
    """
    nodes, blocks = parse(page)
    wanted = {" ".join(b.split()) for b in text.split("\n\n")}
    seen: list[list[int]] = [[0, 0] for _ in nodes]
    for block in blocks:
        for at in {at for at, _ in block}:
            own = _plain(text for i, text in block if i == at)
            seen[at][own in wanted] += len(own)
    for i in range(len(nodes) - 1, 0, -1):
        for k in (0, 1):
            seen[nodes[i].parent][k] += seen[i][k]
    top = max((i for i in range(len(nodes)) if seen[i][1] == seen[0][1] > 0), default=len(nodes))
    inside = [i == top for i in range(len(nodes))]
    for i in range(top + 1, len(nodes)):
        inside[i] = inside[nodes[i].parent]
    return nodes, [None if not sum(s) else int(own and s[1] > 0) for s, own in zip(seen, inside)]


def train(pages: list[tuple[str, str]]) -> PageModel:
    """Learn from pages and their main texts. Features count by how often they go with content, each page once."""
    counts: dict[str, list[float]] = defaultdict(lambda: [0.5, 0.5])
    pair = [[1.0, 1.0], [1.0, 1.0]]
    for page, text in pages:
        nodes, labels = label_nodes(page or "", text or "")
        once = set()
        for node, y in zip(nodes, labels):
            if y is None:
                continue
            once |= {(f, y) for f in features(node)}
            if node.parent >= 0:  # which has text too, so it has a label
                pair[labels[node.parent]][y] += 1
        for f, y in once:
            counts[f][y] += 1
    odds = {f: math.log(b / a) for f, (a, b) in counts.items()}
    return PageModel(odds, [[math.log(v / sum(row)) for v in row] for row in pair])


def _sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def marginals(nodes: list[Node], model: PageModel) -> list[float]:
    """Chance of content for each element, by messages to the root and back. Beliefs are log odds."""
    (p00, p01), (p10, p11) = model.pair
    odds = model.odds
    up = [sum(odds.get(f, 0.0) for f in features(n)) for n in nodes]
    sent = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
        sent[i] = _sum(p10, p11 + up[i]) - _sum(p00, p01 + up[i])
        up[nodes[i].parent] += sent[i]
    for i in range(1, len(nodes)):
        rest = up[nodes[i].parent] - sent[i]
        up[i] += _sum(p01, p11 + rest) - _sum(p00, p10 + rest)
    return [1 / (1 + math.exp(-min(max(b, -700), 700))) for b in up]


def main_text(page: str | None, model: PageModel) -> str:
    nodes, blocks = parse(page or "")
    chance = marginals(nodes, model)
    return "\n\n".join(filter(None, (_plain(text for at, text in block if chance[at] > 0.5) for block in blocks)))


def extractor(spark: SparkSession, labelled: DataFrame):
    """A function from a column of pages to their main texts, trained on ``labelled(html, text)``."""
    model = train([(r.html, r.text) for r in labelled.select("html", "text").limit(FIT_PAGES).collect()])
    shared = spark.sparkContext.broadcast((dict(model.odds), model.pair))

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PageModel(*shared.value)
        for batch in batches:
            yield pa.array([main_text(p.as_py(), model) for p in batch], pa.string())

    return extract


def extract_main_text(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""
    extract = extractor(pages.sparkSession, labelled)
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
