"""Main-text extraction on layouts that the training pages don't hold. The pages are made up for the test."""

import pytest

from vitrina.llm import page_layouts, page_text

SHOP_BLOG = """<!doctype html><html><head><title>Not this</title><style>p{color:red}</style></head><body class="single-post">
<div id="cookie-consent"><p>We use cookies to improve our service. Please accept them.</p><button>OK</button></div>
<header class="site-header"><a href="/">Bean &amp; Leaf</a><nav><ul><li><a href="/a">Shop</a></li><li><a href="/b">Blog</a></li></ul></nav></header>
<div class="wrapper"><div class="post-content"><h1>How to brew   tea</h1>
<p>Warm the pot first, then add <b>one spoon</b> per cup. Water should be <i>just</i> off the boil.</p><!-- <p>old text</p> -->
<script>document.write("<p>no</p>")</script><ul><li>Black tea takes four minutes.</li><li>Green tea takes two.</li></ul>
<p>5 &lt; 7, and caf&eacute;&nbsp;owners know it.</p></div>
<div id="comments"><h3>2 comments</h3><div class="comment"><p>Great article, thank you! I tried it at once.</p></div></div>
<aside class="sidebar"><h2>Popular</h2><ul><li><a href="/1">Ten best mugs</a></li><li><a href="/2">Why milk?</a></li></ul></aside></div>
<form class="newsletter"><label>Your address</label><input><button>Join</button></form>
<footer>&copy; 2024 Bean &amp; Leaf. <a href="/legal">Legal</a></footer></body></html>"""


@pytest.fixture(scope="module")
def extractor():
    return page_text.train(*page_layouts.labelled_pages())


def test_unseen_page(extractor):
    assert extractor.main_texts([SHOP_BLOG]) == [
        "How to brew tea Warm the pot first, then add one spoon per cup. Water should be just off the boil. "
        "Black tea takes four minutes. Green tea takes two. 5 < 7, and café owners know it."]


def test_held_out_layouts(extractor):
    pages, texts = page_layouts.labelled_pages(400, seed=2)
    right = sum(a == " ".join(b.split()) for a, b in zip(extractor.main_texts(pages), texts))
    assert right >= 0.93 * 400


def test_blocks_of_broken_markup():
    read = lambda page: [b[0] for b in page_text.blocks(page)]
    assert read("") == [] and read("a < b <3") == ["a < b <3"]
    assert read("<p>one<p>two<br>three<b>f</b>our") == ["one", "two", "threefour"]
    assert read("<p>x</p><!-- never closed <p>y") == ["x"] and read("x<script>never closed <p>y") == ["x"]
    assert read("x<p class='a") == ["x"] and read('<p title="a > b">x</p >y') == ["x", "y"]
    assert read("<![foo[ x ]]>y<?php z ?>") == ["y"] and read("</>" * 3 + "z") == ["z"]
    deep = page_text.blocks("<div>" * 3_000 + "deep" + "</div>" * 3_000)
    assert deep[0][0] == "deep" and len(deep[0][2]) == 3_000


def test_tables(spark, extractor):
    rows = [(1, None, "old"), (2, "", None), (3, SHOP_BLOG, "old"), (3, SHOP_BLOG, "old"), (None, "<article><p>" + "Long text. " * 200_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    got = page_text.extract_main_text(pages, extractor).collect()
    assert sorted(len(r.main_text) for r in got)[:2] == [0, 0] and max(len(r.main_text) for r in got) == 11 * 200_000 - 1
    assert len(got) == 5 and page_text.extract_main_text(pages.limit(0), extractor).count() == 0


def test_fit_on_labelled_rows(spark):
    rows = [(f"<div class=x>Menu {i}</div><div class=y>Body text {i}.</div>", f"Body text {i}.") for i in range(40)]
    fitted = page_text.fit_extractor(spark.createDataFrame([*rows, (None, "a"), ("b", None)], "html string, text string"))
    assert fitted.main_texts(["<div class=x>Other</div><div class=y>Kept.</div>"]) == ["Kept."]
