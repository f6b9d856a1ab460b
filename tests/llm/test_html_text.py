"""Main text extraction on pages made up for the tests and on composed ones."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.llm.html_text import Composer, Page, extract_main_text, fitted_trees, known_blocks
from moodwire.sources.tables import read_table

ONE = "The council met on Tuesday, after weeks of delay, to decide on the bridge."
TWO = "Nobody spoke against it &amp; the vote took two&nbsp;minutes; work starts in May."
TEXT = "The bridge The council met on Tuesday, after weeks of delay, to decide on the bridge. " \
       "Nobody spoke against it & the vote took two minutes; work starts in May. Good."
BODY = f"<h1>The bridge</h1><p>{ONE}\n<p>{TWO}</p><p>Good.</p>"
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/s>Sport</a></li></ul>"
PAGES = {
    "tags": f"<html><head><title>x</title><script>var a='<p>no</p>'</script></head><body><nav>{MENU}</nav>"
            f"<article>{BODY}</article><footer>&copy; The Paper. All rights reserved.</footer></body></html>",
    "names": f"<div class='navbar'>{MENU}</div><div class='cookie-banner'>We use cookies. <button>Fine</button></div>"
             f"<div id='content'>{BODY}</div><div class='sidebar'><h3>Most read</h3>{MENU}</div>"
             f"<div class='footer'>Printed in Leeds.</div>",
    "comments": f"<header><a href=/>The Paper</a></header><main>{BODY}</main><section class='comments'><h3>Comments</h3>"
                "<div class='comment'><b>Ann</b><p>I am not sure, the old bridge was fine.</p></div>"
                "<div class='comment'><b>Bo</b><p>Finally! It took them long enough.</p></div></section>",
    "inside": f"<body><div class='post'><h1>The bridge</h1><p>{ONE}</p><div class='ad'>Buy a boat. Boats are good.</div>"
              f"<p>{TWO}</p><p>Good.</p><form><label>Mail</label><input></form></div></body>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_keeps_the_article_and_nothing_else(spark, layout):
    rows = extract_main_text(spark.createDataFrame([(1, PAGES[layout], 5)], "page_id long, html string, n_chars int")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in rows] == [(1, TEXT, len(TEXT))]


@pytest.mark.parametrize("html, text", [
    ("<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation encoding=x>a=2</annotation></math> holds.</p>", "So a=2 holds."),
    ("<head><title>x</title><meta charset=utf-8><style>p {}</style><p>No body tag.</p>", "No body tag."),
    ("<head><title>x</title>\n<svg><text>x</text></svg><p>A drawing first.</p>", "A drawing first."),
    ("<head><title>x</title> Text alone.", "Text alone."),
    ("<head><noscript><img src=x></noscript><title>x</title></head><body><p>A full head.</p>", "A full head."),
])
def test_visible_text_is_read(html, text):
    page = Page(html)
    assert page.text(np.ones(len(page.tags), dtype=bool)) == text


def test_unseen_layouts():
    composer, trees = Composer(77, []), fitted_trees(())
    pages = [Page(composer.page()) for _ in range(300)]
    right = [p.text(known_blocks(p)) == p.text(p.chosen(trees.log_odds(p.features()), 2.0)) for p in pages]
    assert np.mean(right) > 0.9


def test_odd_pages(spark):
    odd = [None, "", "   ", "<", "<p", "</div></div>", "<div>" * 3000, PAGES["tags"], PAGES["tags"]]
    docs = spark.createDataFrame([(i, h) for i, h in enumerate(odd)], "page_id long, html string")
    texts = {r.page_id: r.text for r in extract_main_text(docs).collect()}
    assert [texts[i] for i in (0, 1, 2, 6)] == ["", "", "", ""]
    assert texts[7] == texts[8] == TEXT
    assert extract_main_text(docs.limit(0)).collect() == []


def test_parsing_time_grows_with_the_page_alone():
    """Made-up pages with very many unclosed tags and stray end tags."""
    def seconds(n):
        start = time.perf_counter()
        Page("<span>" * n + "</b>" * n + "<p>x" * n)
        return time.perf_counter() - start
    assert seconds(40_000) < 20 * max(seconds(4_000), 0.01)


def test_articles_without_a_telling_tag_or_name(spark, sf01):
    """Most texts stay the same when the article's tag says nothing."""
    pages = read_table(spark, sf01, "pages")
    plain = pages.withColumn("html", F.regexp_replace(F.regexp_replace("html", "<article[^>]*>", "<div>"), "</article>", "</div>"))
    both = pages.unionByName(plain.withColumn("page_id", -1 - F.col("page_id")))
    texts = {row.page_id: row.text for row in extract_main_text(both).collect()}
    marked = {i: text for i, text in texts.items() if i >= 0}
    same = sum(texts[-1 - i] == text for i, text in marked.items())
    assert same >= 0.85 * len(marked) and sum(not texts[-1 - i] for i in marked) <= 0.02 * len(marked)
