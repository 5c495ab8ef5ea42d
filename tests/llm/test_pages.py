"""Main text of invented web pages."""

from __future__ import annotations

import pytest

from basketry.llm.page_text import extract_text, main_text

PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
<div class="content sidebar-right"><article><header><h1>Big <i>T</i>itle</h1><span>by X</span></header>
<p>One&nbsp;two &amp; three<p>Four</p><div class="ad-box">Buy</div><ul><li>a<li>b</ul><form>Name</form></article>
<section id="comments"><p>A reader writes far more than the article has, again and again and again.</p></section></div>
<aside>Side</aside><footer>End"""


def test_text_without_what_surrounds_it():
    assert main_text(PAGE) == "Big Title One two & three Four a b"


def test_broken_and_empty_pages():
    assert main_text(None) == main_text("") == main_text("<p") == ""
    assert main_text("a < b <p>c<!-- d") == "a < b c"


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>Lead</p><div class='body'>{long}</div></article><div>Box</div>",
    "<main><h1>Title</h1><section>Lead</section><section class='b'><div>{long}</div></section></main><div>Box</div>",
    "<article><h1>Title</h1><section><p>Lead</p></section><article class='part'>{long}</article></article><p>Box</p>",
    "<div class='post'><h1><a>Title</a></h1><div class='a'>Lead</div><div class='b'><div>{long}</div></div></div><div>Box</div>",
    "<h1>Title</h1><p>Lead</p><div class='body'>{long}</div>",
])
def test_nested_parts_belong_to_their_article(spark, page):
    long = "text of the longest part " * 40
    source = f"<html><body>{page.format(long=f'<p>{long}</p>')}</body></html>"
    expected = f"Title Lead {long.strip()}"
    assert main_text(source) == expected
    pages = spark.createDataFrame([(i, "http://nested.example/", source) for i in range(3)], "page_id long, url string, html string")
    assert {r["text"] for r in extract_text(pages).collect()} == {expected}


def test_pages_follow_the_path_of_their_host(spark):
    story = '<body><div class="story">{}</div><div class="box">{}</div>'
    rows = [(i, "http://Host.example/x", story.format("main text of the page " * 9, "x")) for i in range(5)]
    rows += [(5, "http://host.example/y", story.format("short", "a long box that is not the story of this page")), (6, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert found[5] == "short" and found[6] == "" and len(found) == 7
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<html><head><title>x</title><meta charset=utf-8><body><h1>Title</h1><p>{long}</p>",
    "<html><head><title>x</title><h1>Title</h1><p>{long}</p>",
    "<body><form id='page'><nav>Menu</nav><div><h1>Title</h1><p>{long}</p></div><input></form>",
    "<body><h1>Title</h1><form><p>{long}</p></form>",
    "<body><div class='overflow-hidden'><article><h1>Title</h1><p>{long}</p></article></div>",
    "<body><div class='sidebar-right'><article><h1>Title</h1><p>{long}</p></article></div>",
    "<body><article><h1 id='related-work'>Title</h1><p title='hidden gems'>{long}</p></article>",
    "<body><article><h1 id='search-algorithms'>Title</h1><p>{long}</p></article>",
    "<body><article><h1 id='advertising' class='ad'>Title</h1><section id='related-work'>{long}</section></article>",
    *(f"<body><article><h1>Title</h1><div class='{name}'>Left out</div><p>{{long}}</p></article>" for name in (
        "ad-wrapper", "newsletter-text", "comment-content", "cookie-text", "sponsored-post", "promo-body")),
    "<body><article><h1>Title</h1><p>{long}</p><div hidden>Left out</div><p style='display: none'>Left out</p></article>",
])
def test_whole_articles_and_nothing_else(page):
    long = "text of the article " * 20
    assert main_text(page.format(long=long)) == f"Title {long.strip()}"


def test_text_that_repeats_beside_different_articles_is_left_out(spark):
    page = "<article><h1>Title {0}</h1><p>{1}</p><p>Shared words.</p><div class='zz{0}'>Join us today</div><div class='own'>Own words {1}</div></article>"
    rows = [(i, "http://a.example/", page.format(i, f"Story number {i} " * 9)) for i in range(6)]
    rows += [(10 + i, "http://b.example/", page.format(7, "One story on several pages " * 5)) for i in range(6)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(6):
        story = f"Story number {i} " * 9
        assert found[i] == f"Title {i} {story}Shared words. Own words {story}".strip()
        assert found[10 + i].count("Join us today") == 1


def test_a_very_long_page():
    paragraphs = [f"Paragraph {i} of a very long page." for i in range(40_000)]
    assert main_text("<article>" + "".join(f"<p>{p}" for p in paragraphs) + "<div class='ad'>" * 300) == " ".join(paragraphs)
