"""Main text extraction: blocks of odd markup, held-out accuracy of the labeller, and stored pages."""

from __future__ import annotations

import os
import re
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm.html_text import block_labeller, main_text, main_texts, read_blocks
from starwright.llm.train_html_text import accuracy, lstm_gradients
from starwright.llm.html_text import lstm


def test_blocks():
    # Markup made up for this test.
    html = ("<head><title>T</title></head><script>'<p>no</p>'</script><!-- <p>no</p> --><p title='a > b'>A&nbsp;&amp; <b>b</b>\n c<p>two<br>lines"
            "<ul><li>x<li>y</ul>tail < end <STYLE>p{}</STYLE> &lt;b&gt;<svg><text>no</text></svg>")
    assert [b.text for b in read_blocks(html)] == ["A & b c", "two lines", "x", "y", "tail < end <b>"]
    assert read_blocks("") == [] and read_blocks("<!-- open") == [] and [b.text for b in read_blocks("<p>a</i></div><")] == ["a", "<"]


def test_elements_without_end_tag():
    # Markup made up for this test.
    pages = {
        '<p>a <svg class="icon"/> b</p><p>c</p>': ["a b", "c"],
        "<p>a<svg><path d='M0'><text>no</text><p>b": ["a", "b"],
        "<p>a<svg><foreignObject><div>no</div></foreignObject><svg><g/></svg>no</svg>b": ["ab"],
        "<head><title>no</title><meta charset=utf-8><h1>a</h1><p>b": ["a", "b"],
        "<html><head><link rel=x><style>no</style>a": ["a"],
        "<div><object data=x>no</div><p>a<iframe src=x><p>b": ["a", "b"],
        "<p>If <math><mi>x</mi><mo>=</mo><mn>2</mn><mspace/><annotation>no</annotation></math> then": ["If x = 2 then"],
    }
    for html, texts in pages.items():
        assert [b.text for b in read_blocks(html)] == texts


def test_labeller_on_unseen_layouts():
    assert accuracy(block_labeller().weights) > 0.99


@pytest.mark.parametrize("around", [
    "{}", "<article>{}</article>", "<article><div>{}</div></article>", "<article><div><div><div>{}</div></div></div></article>",
    "<article>" + "<div>" * 9 + "{}" + "</div>" * 9 + "</article>", "<article><section>{}</section></article>",
    '<article class="post"><div class="entry-content">{}</div></article>', '<div id="content"><main><div>{}</div></main></div>',
])
def test_articles_in_any_wrapper(around):
    # A page made up for this test.
    article = ["Bridges of the old town", "The first bridge was built of wood, and it burnt down twice before anyone thought of stone.",
               "Masons came from three valleys to raise the piers.", "Their marks can still be read at low water, next to the dates of the great floods.",
               "Today the bridge carries trams, and on market days half the town seems to be standing on it."]
    body = around.format(f"<h1>{article[0]}</h1>" + "".join(f"<p>{p}</p>" for p in article[1:]))
    menu = '<header><nav><ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About us</a></ul></nav></header>'
    notice = '<div class="cookie-consent"><div><div><p>We use cookies to make this site work, to measure visits and to show offers. You can change this at any time.</p></div></div></div>'
    comments = '<section class="comments"><div><p>Lovely piece, my grandfather worked on those piers.</p><p>Which valley did they come from?</p></div></section>'
    footer = "<footer>" + "<div>" * 17 + "<p>Copyright 2024 The Town Paper. All rights reserved.</p>" + "</div>" * 17 + "</footer>"
    assert main_texts([f"<html><body>{notice}{menu}{body}{comments}{footer}</body></html>"]) == ["\n".join(article)]


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    x, w, b = draw.normal(size=(4, 3, 5)), draw.normal(size=(7, 8)), np.zeros(8)
    mask = np.arange(4)[:, None, None] < np.array([4, 2, 1])[None, :, None]
    states, steps = lstm(x, mask, w, b)
    weight = draw.normal(size=states.shape)
    dw, _, _ = lstm_gradients(x, mask, w, steps, weight)
    w2 = w.copy()
    w2[6, 3] += 1e-6
    assert np.isclose(((lstm(x, mask, w2, b)[0] - states) * weight).sum() / 1e-6, dw[6, 3], rtol=1e-3)


def test_stored_pages(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    for row in pages.select("html", main_text(F.col("html")).alias("text")).collect():
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]+>", " ", part)).split()) for part in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n".join(b for b in blocks if b)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (3, "<nav>Home</nav>"), (None, "<article><p>" + "long text. " * 90_000 + "</p></article>"), (4, "<div>" * 30_000 + "x")]
    pages = spark.createDataFrame([(i, h, "clash") for i, h in rows], "page_id long, html string, text string")
    found = {r.page_id: r.found for r in pages.select("page_id", main_text(F.col("html")).alias("found")).collect()}
    assert found[1] == found[2] == found[3] == "" and len(found[None]) == 11 * 90_000 - 1
    assert pages.limit(0).select(main_text(F.col("html"))).count() == 0
