"""Main text of web pages from flat text blocks.

A page becomes a flat list of text blocks.  Each is described by its number of
words and its link density, those of the blocks before and after it, and by
what its enclosing elements are called.  A decision tree, trained on the small
labelled table below, tells article text from the rest of the page.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled blocks: words and link density of the block, of the one before and of the one after;
#: whether an enclosing element is page furniture; whether one is an article; the label.
LABELLED_BLOCKS = """
words links before_words before_links after_words after_links furniture article main
1 1.0 0 0.0 1 1.0 1 0 0
1 1.0 1 1.0 1 1.0 1 0 0
2 1.0 1 1.0 12 0.0 1 0 0
6 1.0 3 1.0 8 0.0 1 0 0
12 0.0 1 1.0 9 0.0 1 0 0
45 0.0 1 1.0 80 0.0 1 0 0
30 0.1 60 0.0 5 0.0 1 1 0
25 0.0 90 0.0 14 0.0 1 1 0
8 0.0 40 0.0 0 0.0 1 0 0
14 0.2 2 0.0 0 0.0 1 0 0
110 0.0 12 0.0 30 0.0 1 0 0
9 0.0 12 0.0 60 0.0 0 1 1
60 0.0 9 0.0 1 0.0 0 1 1
1 0.0 60 0.0 45 0.0 0 1 1
2 0.0 1 0.0 3 0.0 0 1 1
3 0.0 2 0.0 8 0.0 0 1 1
45 0.1 1 0.0 70 0.0 0 1 1
120 0.0 45 0.1 8 0.0 0 1 1
5 1.0 50 0.0 40 0.0 0 1 1
20 0.6 70 0.0 60 0.0 0 1 1
40 0.0 60 0.0 2 1.0 0 1 1
3 0.0 40 0.0 4 1.0 0 1 1
55 0.0 5 1.0 6 1.0 0 1 1
12 0.0 70 0.0 0 0.0 0 1 1
2 0.0 12 0.0 0 0.0 0 1 1
70 0.05 0 0.0 0 0.0 0 1 1
1 1.0 0 0.0 1 1.0 0 0 0
1 1.0 1 1.0 2 1.0 0 0 0
3 1.0 2 1.0 30 0.0 0 0 0
4 0.0 1 1.0 2 1.0 0 0 0
5 0.0 60 0.0 0 0.0 0 0 0
6 0.5 4 0.0 0 0.0 0 0 0
9 0.9 8 1.0 7 1.0 0 0 0
25 0.8 9 0.9 20 0.9 0 0 0
2 0.0 60 0.0 5 1.0 0 0 0
1 0.0 3 1.0 8 1.0 0 0 0
5 0.0 40 0.0 3 1.0 0 0 0
15 0.0 3 1.0 50 0.0 0 0 1
30 0.0 4 0.0 60 0.0 0 0 1
60 0.0 30 0.0 40 0.0 0 0 1
80 0.1 60 0.0 12 0.0 0 0 1
12 0.0 80 0.1 70 0.0 0 0 1
150 0.05 20 0.0 5 0.0 0 0 1
3 0.0 1 1.0 50 0.0 0 0 1
2 0.0 60 0.0 45 0.0 0 0 1
5 0.0 40 0.0 8 0.0 0 0 1
1 0.0 30 0.0 4 0.0 0 0 1
4 0.0 20 0.0 1 0.0 0 0 1
6 0.5 50 0.0 40 0.0 0 0 1
40 0.7 50 0.0 30 0.0 0 0 1
45 0.6 30 0.0 3 1.0 0 0 1
40 0.0 60 0.0 2 1.0 0 0 1
18 0.0 40 0.0 4 1.0 0 0 1
90 0.0 3 1.0 1 1.0 0 0 1
20 0.0 70 0.0 0 0.0 0 0 1
25 0.0 4 1.0 0 0.0 0 0 1
70 0.05 0 0.0 0 0.0 0 0 1
"""

DROPPED = {"script", "style", "noscript", "template", "svg", "iframe", "head", "title", "object", "canvas"}
FURNITURE = {"nav", "aside", "footer", "button", "select", "menu", "dialog"}
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer login masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a name, as in "comment-list"; others change its meaning, as in "has-sidebar".
NEUTRAL_NAMES = frozenset(
    "area bar block bottom box btn button buttons col column container content footer global group header inner item items layer left "
    "link links list main message mobile nav page panel post posts primary right row section secondary site slot top unit user widget "
    "wrap wrapper".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr "
    "ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


class Block(NamedTuple):
    text: str
    words: int
    links: float
    furniture: bool
    article: bool
    form: int


def names_furniture(names: str) -> bool:
    """Whether one of the names in a class, id or role says that the element is page furniture."""
    for name in names.split():
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1-\2", name).lower()))
        if not words.isdisjoint(FURNITURE_NAMES) and words <= FURNITURE_NAMES | NEUTRAL_NAMES:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects the text blocks of one page, whatever is left open or closed twice."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, bool, bool, int]] = [("", False, False, False, False, 0)]
        self.n_open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.forms = 0

    def cut(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append(Block(" ".join(words), len(words), min(1.0, self.linked / len(words)), *self.open[-1][3:]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.cut()
            if tag == self.open[-1][0] == "p":
                self.open.pop()
                self.n_open[tag] -= 1
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, dropped, link, furniture, article, form = self.open[-1]
        names, hidden = "", False
        for name, value in attrs:
            if name in ("class", "id", "role"):
                names += f" {value}"
            elif name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value or ""):
                hidden = True
        page = tag in ("html", "body")
        if tag in FURNITURE or tag == "header" and not article or names and not page and names_furniture(names):
            furniture = True
        if tag == "form" and not form:
            self.forms += 1
            form = self.forms
        self.n_open[tag] += 1
        self.open.append((tag, dropped or hidden or tag in DROPPED, link or tag == "a", furniture, article or tag in ("article", "main"), form))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.cut()
        while self.n_open[tag]:
            last = self.open.pop()[0]
            self.n_open[last] -= 1
            if last == tag:
                break

    def handle_data(self, data):
        _, dropped, link, *_ = self.open[-1]
        if not dropped:
            self.parts.append(data)
            if link:
                self.linked += len(data.split())


def text_blocks_of(html: str) -> list[Block]:
    """Text blocks of a page in page order, white space squeezed and character references decoded."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.cut()
    words = Counter()
    for block in parser.blocks:
        words[block.form] += block.words
    # A form is furniture unless it wraps the page, that is, holds half of its words.
    small = {form for form, n in words.items() if form and 2 * n < words.total()}
    return [block._replace(furniture=True) if block.form in small else block for block in parser.blocks]


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A binary decision tree: ``(feature, border, below, above)`` or the share of label 1.

    Splits minimise the Gini impurity; of equal ones, the first feature's first border wins.
    """
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for border in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < border
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, border, below)
    if best is None:
        return share
    _, feature, border, below = best
    return feature, border, train_tree(rows[below], labels[below], depth - 1), train_tree(rows[~below], labels[~below], depth - 1)


@functools.cache
def _tree():
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()[1:]], float)
    order = [6, 7, 0, 1, 2, 3, 4, 5]
    return train_tree(table[:, order], table[:, -1])


def _is_main(features: tuple) -> bool:
    node = _tree()
    while isinstance(node, tuple):
        feature, border, below, above = node
        node = below if features[feature] < border else above
    return node >= 0.5


def main_text(html: str) -> str:
    """The article's blocks, joined by empty lines."""
    blocks = text_blocks_of(html)
    nothing = Block("", 0, 0.0, False, False, 0)
    kept = []
    for before, block, after in zip([nothing, *blocks], blocks, [*blocks[1:], nothing]):
        if _is_main((block.furniture, block.article, block.words, block.links, before.words, before.links, after.words, after.links)):
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Page id, url, main ``text`` and its length ``n_chars``; null or empty pages have an empty text."""

    def extract(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64)
                texts = [main_text(h) if h else "" for h in rows.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    return rows.mapInArrow(extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")
