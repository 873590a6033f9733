"""Main text of pages: stored pages against their articles, template texts, odd markup."""

from __future__ import annotations

import html
import os
import re
import time

import pytest

from recordflow.llm import common, html_text
from recordflow.llm.html_text import read_page


def test_stored_pages_give_their_articles(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    source = {r.page_id: r.html or "" for r in common.documents(spark, folder, "pages").collect()}
    rows = html_text.page_texts(spark, folder).collect()
    assert len(rows) == len(source)
    for r in rows:
        article = re.search("<article>(.*?)</article>", source[r.page_id], re.DOTALL)
        marked = re.sub("</?b>", "", article[1] if article else "")
        assert r.text == " ".join(html.unescape(re.sub("<[^>]*>", " ", marked)).split())
        assert r.n_chars == len(r.text)


def blocks(page):
    return [text for text, _ in html_text.read_page(page)[1]]


def test_markup_is_read_as_browsers_do():
    assert blocks("<p>one <b>bold</b>ly\n set<p>two<br>three") == ["one boldly set", "two", "three"]
    assert blocks("<div class='x sidebar-left'><p>no</div><p>yes</p>") == ["yes"]
    assert blocks("<body class='no-sidebar'><form>no</form>5 &lt; 6 &amp;amp; <script>if (a</p>b) {}</script>x") == [
        "5 < 6 &amp;", "x"]
    assert blocks("<!-- a > b --><p>a<!-- c -->b<p class=ad>no<p>end <") == ["ab", "end <"]
    assert blocks("<ul><li>a<li id='menu'>no<li>b</ul></div>c") == ["a", "b", "c"]
    assert blocks("<article><h1>T</h1><p>x<section id=comments><p>no</section>") == ["T", "x"]


def test_elements_around_the_article_are_no_asides():
    story = "<article><p>the whole story</article>"
    for start in ("<div class=has-sidebar>", "<div class='no-comments'><div id=header-on>", "<form>", "<main><div class=with-nav>"):
        page = f"<p>Site</p>{start}<p class=menu>no</p>{story}<div class=related><article>no"
        assert blocks(page) == ["Site", "the whole story"]
    assert blocks("<div class=no-sidebar><main>short</main></div>a longer text") == ["short", "a longer text"]
    # An article element in an aside is not the page's own if the text stands elsewhere.
    assert blocks(f"{story}<div id=comments><article>a comment longer than the story") == ["the whole story"]
    assert blocks("<p>a story without an element</p><div id=comments><article>comment") == ["a story without an element"]
    assert blocks("<p>story</p><aside><article>a longer teaser") == ["story"]


def test_constant_texts_of_a_host_are_template(spark):
    promo = "<div><p>Buy the book</div>"
    rows = [(i, "http://Site.example/a", f"<p>Read us daily</p><p>story {i}</p>{promo if i % 2 else ''}", None) for i in range(30)]
    rows += [(100 + i, "http://few.example/", "<p>Read us daily</p><p>story</p>", None) for i in range(3)]
    rows += [(200, None, "<p>Read us daily", "x"), (201, "no host", None, "x"), (202, "http://site.example/b", "", "x"),
             (None, "http://few.example", "<p>" + "long " * 300_000, "x"), (100, "http://few.example/", "<p>again", "x")]
    # Twenty copies of one page say nothing about a template.
    rows += [(300 + i, "http://copies.example/", "<p>the same story", None) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING, text STRING")
    got = html_text.main_texts(pages).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert all(texts[i] == f"story {i}" for i in range(30))
    assert texts[101] == "Read us daily story" and texts[300] == "the same story"
    assert (texts[200], texts[201], texts[202], len(texts[None])) == ("Read us daily", "", "", 1_499_999)
    assert html_text.main_texts(pages.where("false")).collect() == []


def test_near_copies_of_a_page_are_one_page(spark):
    story = "<article><h1>Title</h1><section><p>first part</p><p>second part</p></section></article>"
    rows = [(i, f"http://{host}.example/{i}", f"<ul class=menu>{'<li>link' * i}</ul><p>Advert {i}</p>{story}")
            for host, first in (("copies", 0), ("mixed", 100)) for i in range(first, first + 12)]
    rows += [(200 + i, "http://mixed.example/", f"<article><p>Read us daily</p><p>story {i}</p></article>") for i in range(12)]
    got = html_text.main_texts(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")).collect()
    assert {r.text for r in got if r.page_id < 200} == {"Title first part second part"}


@pytest.mark.parametrize("piece", [
    "a <b ", "a <b> ", "<font>x", "</script ", "<p title='", '<a "', "<div class=ad><article>x", "<p><i>", "<div></i>", "<!-- ", "<! ", "<li><ul>", "&amp", "<script>"])
@pytest.mark.parametrize("end", ["", ">", "'>", '">end'])
def test_badly_formed_pages_take_time_by_their_length(piece, end):
    """Made-up pages of 300 KB of tags that are not closed, not opened, or cut off."""
    started = time.process_time()
    read_page(piece * (300_000 // len(piece)) + end)
    assert time.process_time() - started < 5


def test_text_around_broken_tags_stays():
    assert [b for b, _ in read_page("<p>one < two</p><p>three <b")[1]] == ["one < two", "three <b"]
    assert [b for b, _ in read_page("<p title='x>one</p><p>two</p>")[1]] == ["one", "two"]
