"""Main text of web pages made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from weftlog.llm.html_text import extract_text, main_text, read_page, vote

ARTICLE = "<h1>Title &amp; more</h1><p>First\n  <b>bold</b>&nbsp;text.<br>Next<p>Second <a href=x>link</a></p><ul><li>Item</li></ul>"
TEXT = "Title & more\nFirst bold text. Next\nSecond link\nItem"
PAGE = ("<!doctype html><html><head><title>no</title><style>p{}</style><script>var t='</p>';</script></head><body>"
        "<header><a href=/>Home</a></header><nav><ul><li>Menu</ul></nav><!-- <p>no</p> --><div class='ad'>Buy</div>"
        f"<div class='post-17'>{ARTICLE}<form>Mail <input></form></div><div id=comments><p>{'I disagree. ' * 50}</p></div>"
        "<div class='cookie-notice'>Cookies</div><aside>Side</aside><footer>&copy; us</footer></body></html>")


def test_a_page_keeps_only_its_article():
    assert main_text(PAGE, None) == TEXT
    assert main_text(PAGE[: PAGE.index("<form>")], None) == TEXT
    assert main_text(None, None) == main_text("", None) == main_text("<nav>only</nav>", "/html") == ""
    assert main_text("plain < text", None) == "plain < text"


def test_the_whole_article_is_kept():
    body = f"<div class=body>{'<p>Words of the article.</p>' * 40}</div>"
    words = "\n".join(["Words of the article."] * 40)
    for tag in ("article", "main", "div"):
        assert main_text(f"<body><nav>Menu</nav><{tag}><h1>Title</h1><p>Lead</p>{body}</{tag}></body>", None) == f"Title\nLead\n{words}"
    parts = f"<article><header><h1>Title</h1></header>{body}<section><p>More.</p></section></article>"
    assert main_text(f"<body>{parts}<div>Elsewhere</div></body>", None) == f"Title\n{words}\nMore."


def test_layout_classes_do_not_drop_the_article():
    text = "<p>Words of the article.</p>" * 40
    words = "\n".join(["Words of the article."] * 40)
    side = "<div class=sidebar><p>Side</p></div>"
    for page in (f"<div class='content-sidebar-wrap'><main>{text}</main>{side}</div>", f"<main class='no-sidebar'>{text}{side}</main>",
                 f"<article class='post has-comments'>{text}<div id=comments><p>{'No. ' * 900}</p></div></article>",
                 f"<div class='content-sidebar-wrap'><div class=text>{text}</div>{side}</div>"):
        assert main_text(f"<body><div class=top>Site</div>{page}</body>", None) == words


def test_pages_of_a_host_agree(spark):
    long, short = "<p>Words of the article.</p>" * 40, "<p>Brief.</p>"
    promo = f"<div class='teaser'>{'<p>Read this too.</p>' * 9}</div>"
    page = lambda n, body: f"<html><body><div class='text-{n}'>{body}</div>{promo}</body></html>"
    rows = [(k, f"http://User@Host.example:80/{k}", page(k, long)) for k in range(5)]
    rows += [(5, "http://host.example/5", page(5, short)), (6, None, None), (7, None, short)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", F.lit("a column of the caller"))
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found[0] == "\n".join(["Words of the article."] * 40)
    assert (found[5], found[6], found[7]) == ("Brief.", "", "Brief.")
    assert extract_text(pages.limit(0)).count() == 0


def test_parts_of_an_article_stay_whatever_their_class_mentions():
    text = "<p>Words of the article.</p>" * 9
    words = "\n".join(["Words of the article."] * 9)
    for name, kept in {"share-price-table": True, "related-work": True, "sharePriceTable": True, "form-of-government": True,
                       "responses": False, "kommentare": False, "comment-list": False, "share": False, "cookie-notice": False}.items():
        for page in (f"<article>{text}<div class='{name}'><p>Part</p></div></article>", f"<div>{text}<div id='{name}'><p>Part</p></div></div>"):
            assert main_text(f"<body>{page}</body>", None) == (f"{words}\nPart" if kept else words), name
    links = "<div class='related-stories'><p><a href=x>Read this</a></p></div>"
    assert main_text(f"<article>{text}{links}</article>", None) == words


@pytest.mark.parametrize("html", ["<div>" * 100_000 + "<p>Deep.</p>", "<div><p>Some words.</p>" * 30_000, "<div class=ad><p>Some words.</p>" * 30_000,
                                  "<div>" * 50_000 + "</section>" * 50_000 + "<body>" * 9_000])
def test_deep_nesting_takes_time_in_proportion(html):
    def seconds(text: str) -> float:
        start = time.process_time()
        main_text(text, vote(read_page(text))[0])
        return time.process_time() - start

    assert seconds(html) < 10  # hours if each block looked at all containers around it
