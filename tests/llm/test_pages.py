"""Main text of made-up pages, and web archives read back."""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import functions as F

from cobuy.llm.main_text import extract_main_text, main_text
from cobuy.llm.web_archive import archive_pages, read_archives

PAGE = """<html><head><title>T</title><style>p {}</style></head><body>
<nav><a href="/">Home</a> <a href="/n">News</a></nav>
<article><h1>A &amp; B</h1><p>First  paragraph with <b>bold</b>
text that is long enough.</p><p>Second &eacute; one, also long enough to count.</p></article>
<div class="comments"><p>A reader's comment that is not part of the article at all.</p></div>
<footer>All rights reserved</footer><script>var x = "<p>no</p>";</script></body></html>"""
TEXT = "A & B\nFirst paragraph with bold text that is long enough.\nSecond é one, also long enough to count."


def test_article_without_its_surroundings(spark):
    assert main_text(PAGE) == TEXT
    assert main_text(PAGE.replace("article>", "div>")) == TEXT
    rows = [(1, "u", PAGE), (2, None, None), (None, "v", ""), (4, "w", "<p>open <i>tags"), (5, "x", "<" * 50)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS text")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert found[1] == (TEXT, len(TEXT)) and found[2] == found[None] == ("", 0) and found[4] == ("open tags", 9)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_article_split_over_several_elements():
    lines = [f"Paragraph {i} of a text that goes on in a second element." for i in range(10)]
    parts = ["".join(f"<p>{line}</p>" for line in half) for half in (lines[:5], lines[5:])]
    page = f"<body><nav><a href='/'>Home</a></nav><div><article>{parts[0]}</article><article>{parts[1]}</article></div></body>"
    for html in (page, page.replace("article>", "div>")):
        assert main_text(html).split("\n") == lines


def test_names_and_forms_do_not_cost_the_article():
    lines = [f"Paragraph {i} of an article, which says the same thing at some length, as articles do." for i in range(5)]
    body = "".join(f"<p>{line}</p>" for line in lines)
    comments = "<div class='comment-list'><p>" + "A reader's view. " * 25 + "</p></div>"
    for page in (
        f"<div class='site has-sidebar'>{body}{comments}</div>",
        f"<div class='post no-comments'>{body}</div>{comments}",
        f"<form action='/'><div class='menu-open'>{body}{comments}</div><input name='q'></form>",
        f"<div>{body}<form>Your address <input></form></div>{comments}",
        f"<div>{body.replace('<p>', '<p class=share-price>')}<p class='share-buttons'>Tell others</p></div>",
    ):
        assert main_text(f"<body><nav><a href='/'>Home</a></nav>{page}</body>").split("\n") == lines
    headed = f"<header>Site name</header><article><header><h1>Heading</h1></header>{body}</article>"
    assert main_text(headed).split("\n") == ["Heading", *lines]
    assert main_text("<nav>Menu</nav><div class='cookie-notice'>We use cookies.</div>") == ""


def test_deeply_nested_page_takes_little_time():
    start = time.process_time()
    assert main_text("<div><p>Text inside.</p>" + "<ul>" * 100_000 + "</i>" * 100_000) == "Text inside."
    assert time.process_time() - start < 5


def test_archives_give_back_every_page(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "a", long), (2, "b", long), (7, None, long), (3, "c", "short"), (4, "d", "short"), (5, "e\r\nf", None), (None, "g", PAGE)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS stored")
    packages = archive_pages(pages, (tmp_path / "archives").as_uri(), package_bytes=200)
    # Each package is read by its own task.
    assert read_archives(packages).select(F.spark_partition_id()).distinct().count() == packages.count()
    found = {r.page_id: r for r in read_archives(packages).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload, row = (html or "").encode(), found[page]
        revisit = page in (1, 2)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload
    assert read_archives(archive_pages(pages.limit(0), (tmp_path / "none").as_uri())).count() == 0
