"""Main text of pages. The layouts here are made up and none is among the labelled ones."""

from __future__ import annotations

import html
import os
import re

import pytest

from studyloom.llm.jobs import page_texts
from studyloom.llm.maintext import main_text, page_blocks

LONG = "The committee met on Monday to discuss the new library, and after a long debate it agreed to build it near the river."
MORE = "Work will begin in spring. The architect expects that it takes two years, since the ground is soft and needs piles first."
LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport", "About us"))

PAGES = {
    "marked": (f"""<html><head><title>Site | Library</title><style>p{{}}</style></head><body><header><h2>The Daily</h2><nav><ul>{LINKS}</ul></nav></header>
        <div class="cookie-notice"><p>{MORE}</p><button>Accept</button></div>
        <main><article><header><h1>New library</h1></header><p>{LONG}<p>Short one.</p><script>document.write("<p>no</p>")</script>
        <div class="ad">Buy a car today and save a lot of money with us</div><ul><li>One <b>bo</b>ld item<li>Two</ul><p>{MORE}</p></article>
        <section id="comments"><h3>2 comments</h3><div><p>{LONG} I agree with all of it.</p></div></section></main>
        <aside><p>{MORE}</p></aside><form><label>Name</label><p>{LONG}</p><textarea>x</textarea></form>
        <footer>&copy; 2020 The Daily, all rights reserved</footer></body></html>""",
               f"New library {LONG} Short one. One bold item Two {MORE}"),
    "unmarked": (f"""<table><tr><td>{LINKS}</td></tr><tr><td><h1>New library</h1><p>{LONG}</p><p>{MORE} <a href="/more">Plans</a></p></td></tr>
        <tr><td><a href="/terms">Terms</a> <a href="/privacy">Privacy</a></td></tr></table>""", f"New library {LONG} {MORE} Plans"),
    "wrapped": (f'<body class="has-sidebar"><div class="page with-sidebar"><div class="menu">{LINKS}</div><article><p>{LONG}</p></article></div>', LONG),
    "references": ("<article><p>A&amp;B &lt;b&gt; caf&eacute; &#x6F22; &copy 1\n\t 2&nbsp;3<br>4 &amp;amp;</p></article>", "A&B <b> café 漢 © 1 2 3 4 &amp;"),
    "comment in text": ("<article><p>One<!-- <p>hidden</p> --> two</p></article>", "One two"),
    "plain": ("Only a line of text", "Only a line of text"),
    "empty": ("", ""), "null": (None, ""), "no text": ("<html><body><nav><a href='/'>x</a></nav></body></html>", ""),
}


@pytest.mark.parametrize("copies", [1, 0])
def test_layouts(spark, copies):
    rows = [(name, page, "old", 1) for name, (page, _) in PAGES.items()] * copies
    found = main_text(spark.createDataFrame(rows, "name string, html string, text string, `blocks kept` int"))
    assert found.columns == ["name", "blocks kept", "text"]
    assert {r["name"]: r["text"] for r in found.collect()} == ({name: text for name, (_, text) in PAGES.items()} if copies else {})


def test_pages_table(spark):
    """The article elements of the given pages, read by a pattern, are their main text."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    expected = {}
    for r in spark.read.parquet(f"{root}/pages.parquet").collect():
        article = re.search("<article>(.*?)</article>", r["html"], re.S)[1]
        parts = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", article))
        expected[r["page_id"]] = " ".join(" ".join(html.unescape(p) for p in parts).split())
    found = page_texts(spark, root).collect()
    assert {r["page_id"]: r["text"] for r in found} == expected
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_very_long_and_deep_pages():
    blocks = page_blocks("<article>" + "<p>word</p>" * 100_000)
    assert len(blocks) == 100_000
    assert page_blocks("<div>" * 20_000 + "deep")[-1][0] == "deep"
