"""Main text of made-up web pages."""

import os
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import functions as F

from walkshed.llm.page_text import BESIDE, INSIDE, block_tree, decide, extract, page_texts, with_main_text

LONG = "The ferry leaves at noon and comes back before the harbour lights are lit, whatever the weather brings that day."


def test_article_among_other_parts():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p {{}}</style><script>var a = "<p>No</p>";</script></head>
    <body class="no-sidebar"><header><h1>No</h1></header><nav><ul><li><a href="/">No</a><li><a>No</a></ul></nav><!-- <p>No</p> -->
    <div class="ad-slot">No, not this offer either, whatever it may cost.</div>
    <article><h1>Ferries &amp; lights</h1><p>{LONG}<p>Yes.<p><a href="x>y">All   of\n it</a>&nbsp;&#33;<br><b>Even
    this</p><div class="cookie-notice">{LONG}</div><form><label>No</label><input><button>No</button></form>
    <table><tr><td>One<td>Two</table></article>
    <aside>{LONG}</aside><section id="comments"><article><p>{LONG}</p></article></section>
    <footer>&copy; No</footer></body></html>"""
    assert extract(page).split("\n") == ["Ferries & lights", LONG, "Yes.", "All of it ! Even this", "One", "Two"]


def test_pages_without_article_elements():
    page = f"""<div><a>Home</a> <a>News</a> <a>Shop</a></div><h1>Ferries run again after the storm</h1><div>{LONG}</div>
    <div>{LONG} {LONG}</div><div>{LONG}</div><div><a>Read more about ships</a></div><div>All rights reserved</div>"""
    assert extract(page).split("\n") == ["Ferries run again after the storm", LONG, f"{LONG} {LONG}", LONG]


def test_elements_that_name_a_place_decide():
    rng = np.random.default_rng(2)
    rows = np.stack([rng.integers(-1, 2, 20_000), *[f(20_000) for _ in range(3) for f in (lambda n: rng.integers(0, 200, n), rng.random)]], 1)
    kept = decide(block_tree(), rows)
    assert kept[rows[:, 0] == INSIDE].all() and not kept[rows[:, 0] == BESIDE].any()


def test_odd_pages(spark):
    pages = [None, "", "   ", "<p>", "<", "<!-- x", "<script>x", "<article>1 < 2 &lt; 3 &amp;amp; </article", "<article>a<div>" * 3]
    pages += ["<article>" + "<p>word" * 50_000, "<div>" * 100_000 + "x", "<a href='" * 100_000]
    rows = spark.createDataFrame(list(enumerate(pages * 2)), "page_id long, html string")
    rows = rows.withColumns({"text": F.lit(1), "place": F.lit(2)})
    found = {r["page_id"]: r["text"] for r in with_main_text(rows).collect()}
    assert with_main_text(rows).columns == rows.columns
    assert len(found) == 2 * len(pages)
    texts = [found[i] for i in range(len(pages))]
    assert texts[:7] == [""] * 7
    assert texts[7:9] == ["1 < 2 < 3 &amp;", "a\na\na"]
    assert texts[9] == "\n".join(["word"] * 50_000)
    assert texts == [found[i + len(pages)] for i in range(len(pages))]
    assert with_main_text(rows.limit(0)).count() == 0


class Articles(HTMLParser):
    """Blocks of all article elements, by the standard library's parser."""

    def __init__(self, html):
        super().__init__()
        self.inside, self.blocks = False, [""]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        if tag in ("article", "h1", "p"):
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        if tag in ("article", "h1", "p"):
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data


def test_given_pages_keep_their_articles(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        pages = spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()
        want = sorted(
            (r["page_id"], "\n".join(filter(None, (" ".join(b.split()) for b in Articles(r["html"]).blocks)))) for r in pages
        )
        found = page_texts(spark, folder).collect()
        assert sorted((r["page_id"], r["text"]) for r in found) == want
        assert all(r["n_chars"] == len(r["text"]) for r in found)
