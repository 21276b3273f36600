"""The main text of web pages: the article without menus, adverts, forms or comments.

A page is cut into flat blocks of text. A decision tree judges each by its word count and link
density, by those of its neighbours, and by the place that its elements give it. The tree is
grown from the small table of labelled layouts below.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from walkshed import tables

#: Elements whose content is no text of the page.
_UNREAD = (
    "script|style|title|textarea|noscript|template|iframe|object|canvas|svg|math|select|audio|video|noembed|noframes|xmp"
)
#: Elements that begin and end a block.
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose end tag may be left out, with those whose beginning ends them.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_ENDED_BY["tr"] = {"tr"}

_BESIDE_TAGS = frozenset("aside button dialog footer form menu nav search".split())
#: Parts of class names, ids and roles that mark what stands beside an article.
_BESIDE = frozenset(
    "ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus footer form header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo promoted recommended related replies search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget".split()
)
_WITHOUT = frozenset(["has", "no", "with", "without"])

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({_UNREAD})(?=[\s/>])[^>]*(?:>.*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"'=]|=\s*(?:"[^"]*"|'[^']*')?|["'])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_UNSEEN = re.compile(r"""\shidden(?=[\s=/]|\Z)|\sstyle\s*=\s*["'][^"']*display\s*:\s*none""", re.IGNORECASE)

#: Places: beside the article, unknown, in the article.
BESIDE, UNKNOWN, INSIDE = -1, 0, 1


class Block(NamedTuple):
    """Text between two block boundaries, with the share of it that is linked."""

    text: str
    words: int
    links: float
    place: int


def _stands_beside(attributes: str) -> bool:
    for names in _NAMES.findall(attributes):
        for name in "".join(names).lower().split():
            parts = re.split(r"[^a-z]+", name)
            if parts[0] not in _WITHOUT and not _BESIDE.isdisjoint(parts):
                return True
    return _UNSEEN.search(attributes) is not None


def _place(tag: str, attributes: str, outer: int) -> int:
    """The place that an element gives its content. What stands beside an article stays there."""
    if outer == BESIDE or tag in ("html", "body"):
        return outer
    if tag in _BESIDE_TAGS or (tag == "header" and outer != INSIDE) or (attributes and _stands_beside(attributes)):
        return BESIDE
    return INSIDE if tag in ("article", "main") else outer


def page_blocks(html: str) -> list[Block]:
    """Cut a page into its blocks of text, in page order. Broken markup is read as browsers do."""
    found: list[Block] = []
    pieces: list[str] = []
    linked = total = link_depth = 0
    open_tags: list[tuple[str, int]] = []
    n_open = Counter[str]()
    place = UNKNOWN

    def finish() -> None:
        nonlocal linked, total
        text = " ".join("".join(pieces).split())
        if text:
            # Ten letters count as a word at least, for scripts that put no spaces.
            words = max(text.count(" ") + 1, len(text) // 10)
            found.append(Block(text, words, linked / max(total, 1), place))
        pieces.clear()
        linked = total = 0

    def add(text: str) -> None:
        nonlocal linked, total
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            size = len(text) - text.count(" ")
            total += size
            linked += size if link_depth else 0

    at = 0
    for tag in _TAG.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            link_depth = 0 if tag[2] else 1
        elif name in ("br", "img"):
            pieces.append(" ")
        if name not in _BLOCKS:
            continue
        finish()
        if tag[2]:
            while n_open[name]:
                ended = open_tags.pop()[0]
                n_open[ended] -= 1
                if ended == name:
                    break
        else:
            while open_tags and (open_tags[-1][0] == "p" or name in _ENDED_BY.get(open_tags[-1][0], ())):
                n_open[open_tags.pop()[0]] -= 1
            if name != "hr":
                outer = open_tags[-1][1] if open_tags else UNKNOWN
                n_open[name] += 1
                open_tags.append((name, _place(name, tag[4], outer)))
        place = open_tags[-1][1] if open_tags else UNKNOWN
    add(html[at:])
    finish()
    return found


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block of a page: place, then words and link density of it and its neighbours."""
    own = np.array([(b.words, b.links) for b in blocks], float).reshape(-1, 2)
    padded = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    places = np.array([[b.place] for b in blocks], float).reshape(-1, 1)
    return np.hstack([places, own, padded[:-2], padded[2:]])


#: Labelled layouts, one page a line. +n is a block of n words that belongs to the article, -n one that doesn't.
LAYOUTS = """
<nav><ul><li><a>-1</a><li><a>-1</a><li><a>-2</a></ul></nav><article><h1>+7</h1><p>+60<p>+1<p>+35<p>+4</article><footer>-9</footer>
<div class="ad">-9</div><main><h1>+5</h1><p>+2</p><p>+90</p><aside>-30</aside><p>+12</p></main><footer>-14</footer>
<header><a>-2</a><p>-8</p></header><article><p>+18</p><p>+3</p><p><a>+4</a></p><p>+120</p></article><div id="comments"><p>-25</p><p>-60</p></div>
<article><h1>+9</h1><form>-6</form><ul><li>+5<li>+8<li>+3</ul><p>+44</article><div class="cookie">-40</div>
<article><p>+1</p></article><footer>-11</footer>
<article><p>+3</p></article>
<article><h1>+4</h1><p>+2</p></article>
<article><p>+8</p><p>+40</p><p>+5</p></article>
<main><p>+12</p><p>+1</p></main>
<nav><a>-2</a></nav><main><p>+30</p><p>+11</p></main>
<main><p><a>+3</a></p><p><a>+9</a></p><p>+2</p><p>+1</p><p>+150</p><p>+1</p><p>+1</p><p>+14</p><p>+200</p><p><a>+2</a></p><p>+70</p></main>
<article><h1>+12</h1><h2>+1</h2><ol><li><a>+2</a><li><a>+4</a><li><a>+3</a><li>+2</ol><p>+5</p><p>+7</p><p>+300</p><p>+3</p><p>+110</p></article>
<article><h1>+4</h1><p>+3</p><p>+4</p><p>+6</p><p><a>+1</a></p><p>+16</p><p>+13</p><p>+2</p><p>+26</p><p>+85</p></article><div>-3</div><div>-6</div>
<aside><p>-70</p><p>-45</p></aside><article><h2>+3</h2><p>+22</p><h2>+2</h2><p>+31</p></article>
<ul><li><a>-1</a><li><a>-2</a><li><a>-1</a></ul><h1>+6</h1><p>+55</p><p>+9</p><p>+70</p><p>-5</p>
<div><a>-2</a> <a>-1</a> <a>-1</a></div><div><h1>+8</h1><p>+40</p><p>+28</p><h2>+3</h2><p>+65</p></div><div>-7</div><div><a>-4</a></div>
<table><tr><td><a>-2</a><td><a>-3</a></table><div>+34</div><div>+5</div><div>+48</div><div><a>-6</a></div><div>-4</div>
<p>-3</p><p><a>-2</a></p><h1>+10</h1><p>+25</p><p>+33</p><p>+17</p><p>+80</p><p><a>-5</a></p><p><a>-7</a></p><p>-6</p>
<div><a>-3</a></div><div><a>-12</a></div><div><a>-15</a></div><div><a>-11</a></div><div>-3</div>
<div><a>-2</a></div><h1>+5</h1><p>+16</p><p>+19</p><h2>+4</h2><p>+22</p><div>-3</div>
<h1>+7</h1><p>+18</p><p>+24</p><p>+12</p><div><a>-3</a></div><div>-5</div>
<p>+45</p><p>+15</p><p>+30</p>
<p>+20</p>
<div class="ad">-8</div><p>+60</p><div class="ad">-5</div><p>+90</p><aside>-12</aside><p>+30</p><p>+6</p><p>+41</p><footer>-4</footer>
<div class="ad">-9</div><div>+50</div><div class="promo">-12</div><div>+36</div><div id="sidebar"><p>-33</p><p>-2</p><p>-95</p></div><div>+48</div>
<form>-7</form><div>+28</div><aside>-11</aside><div>+140</div><div class="banner">-6</div><div>+61</div><div class="related"><p>-20</p><p>-40</p></div>
<div class="comments"><p>-16</p><p>-52</p><p>-4</p><p>-110</p><p>-31</p><p>-9</p><p>-75</p><p>-24</p></div>
<header>-3</header><div>+75</div><form>-2</form><div>+7</div><div>+52</div><div class="notice">-10</div><div>+64</div><nav>-1</nav><div>+33</div>
<div><a>-1</a></div><div>-2</div><div>-2</div><div>+6</div><div>+50</div><div>+11</div><div>+37</div><div>-3</div><div>-2</div>
"""


def _examples() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of all blocks of the layouts."""
    rows, labels = [], []
    for line in LAYOUTS.strip().splitlines():
        page = re.sub(r"([+-])(\d+)(?=<|\s|$)", lambda m: m[1] + " ".join(["word"] * int(m[2])), line)
        blocks = page_blocks(page)
        rows.append(features(blocks))
        labels += [b.text[0] == "+" for b in blocks]
    return np.vstack(rows), np.array(labels)


#: A leaf is a decision; other nodes name a column, a limit, and what follows up to it and above.
Node = bool | tuple[int, float, "Node", "Node"]


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Node:
    """A decision tree whose every split leaves the least Gini impurity."""
    best = None
    if depth and 0 < labels.sum() < len(labels):
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for limit in (values[1:] + values[:-1]) / 2:
                sides = (part := labels[rows[:, column] <= limit]), labels[rows[:, column] > limit]
                impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
                if len(part) and (best is None or impurity < best[0] - 1e-12):
                    best = impurity, column, float(limit)
    if best is None:
        return bool(labels.mean() >= 0.5)
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


def decide(node: Node, rows: np.ndarray) -> np.ndarray:
    """The tree's decision for each row."""
    if isinstance(node, bool):
        return np.full(len(rows), node)
    column, limit, low, high = node
    return np.where(rows[:, column] <= limit, decide(low, rows), decide(high, rows))


@lru_cache(maxsize=1)
def block_tree() -> Node:
    """The tree grown from the labelled layouts, once per process."""
    return grow(*_examples())


def extract(html: str | None) -> str:
    """The main text of one page, one line per block. Null and pages without an article give an empty text."""
    blocks = page_blocks(html or "")
    if not blocks:
        return ""
    return "\n".join(b.text for b, kept in zip(blocks, decide(block_tree(), features(blocks)), strict=True) if kept)


@F.pandas_udf(StringType())
def main_text(html: pd.Series) -> pd.Series:
    """Column function: the main text of each page."""
    return html.map(extract)


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page; an existing column of that name is replaced, all others stay.

    Every row gives one row, repeated ones too. A null or empty page has an empty text.
    """
    return pages.withColumn(text_col, main_text(F.col(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = with_main_text(tables.scan(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
