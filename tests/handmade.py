"""Small hand-made capture tables for tests. All pages, names and phone
numbers here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from vitrina.sources.captures import SCHEMAS

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def card(href: str | None, title: str = "T", price: str | None = "9 Azn", extra: str = "") -> str:
    link = f'<a href="{href}"><img src="/i.jpg"></a>' if href is not None else "<a>x</a>"
    price_html = f'<span class="sprice">{price}</span>' if price is not None else ""
    return (f'<div class="nobj prod">{link}<b> {title} </b>'
            f'<small class="catshwopen">Cat,\nSub</small>{price_html}{extra}</div>')


def detail(code: str, labels: list[tuple[str, str]], token: dict | None = None, contact: str = " Agent ",
           date: str = "01.02.2026", article: bool = True) -> str:
    paras = "".join(f"<p><b>{k}</b> {v}</p>" for k, v in labels)
    body = (f'<span class="open_idshow">Elan kodu: {code}</span><h1>Title {code}</h1>'
            f'<div id="picsopen"><a rel="slider" href="/g/{code}.jpg"></a></div>')
    if article:
        body += (f"<article>{paras}<p class=\"infop100 fullteshow\">Desc {code}</p>"
                 f'<div class="infocontact"><span class="glyphicon-user"></span>{contact}</div>'
                 f'<span class="viewsbb">{date}</span></article>')
    if token is not None:
        attrs = " ".join(f'data-{k}="{v}"' for k, v in token.items() if v is not None)
        body += f'<div id="telshow" {attrs}></div>'
    return "<html><body>" + body + "</body></html>"


def write_tables(spark, folder: str, index_rows, detail_rows, lookup_rows, watch_rows=()) -> str:
    for name, rows in (("index_pages", index_rows), ("detail_pages", detail_rows),
                       ("lookups", lookup_rows), ("watchlist", watch_rows)):
        spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


BASE = "https://listings.example"


def small_site(spark, folder: str) -> str:
    """Page 0 is fine, page 1 fails, page 2 is fine again."""
    tok1 = {"id": "1", "t": "product", "h": "h1", "rf": ""}
    tok3 = {"id": "3", "t": None, "h": "h3", "rf": None}
    index = [
        (0, 200, card("/a-1.html") + card(None) + card("/b-2.html", title="\xa0Two\t")
         + card("/a-1.html", price=None), at(1)),
        (0, 503, None, at(0)),
        (4, 500, None, at(2)),
        (8, 200, card("/c-3.html") + card("/d-4.html?x=1"), at(3)),
        (8, 200, card("/c-3.html") + card("/d-4.html?x=1"), at(3)),
        (400, 200, card("/zzz-9.html"), at(4)),
    ]
    details = [
        (BASE + "/a-1.html", 200, detail("1", [("Sahə", "55 m²"), ("price", "7"), ("date", "label date")], tok1),
         at(5)),
        (BASE + "/a-1.html", 200, detail("1-old", [], tok1), at(4)),
        (BASE + "/b-2.html", 404, None, at(5)),
        (BASE + "/c-3.html", 200, detail("3", [("phone", "label phone"), ("Sahə", "1"), ("Sahə", "2")], tok3),
         at(6)),
        (BASE + "/d-4.html?x=1", 200, detail("4", [], {"id": "", "t": "product"}), at(6)),
    ]
    lookups = [
        ("1", "product", "h1", "", 200, "application/json; charset=utf-8", '{"tel":"0001","ok":1.0}', at(7)),
        ("1", "product", "h1", "", 500, None, None, at(6)),
        ("3", None, "h3", None, 200, "application/json", '{"ok":"1","tel":"0003"}', at(7)),
    ]
    watch = [
        (1, BASE + "/a-1.html", at(9), "web"),
        (2, " " + BASE + "/a-1.html", at(9), "api"),
        (3, None, at(9), "web"),
        (4, BASE + "/b-2.html", at(9), "import"),
        (5, BASE + "/a-1.html", at(10), "web"),
    ]
    return write_tables(spark, folder, index, details, lookups, watch)
