"""Typed values, medians, reposted and promoted listings, agents, the crawl
frontier and extraction health. All listings are made up for the tests."""

import random
import statistics
from datetime import date

from handmade import BASE, at, card, detail, small_site, write_tables
from vitrina.functions.text import WHITESPACE
from vitrina.operators.cards import card_fields
from vitrina.operators.medians import exact_medians
from vitrina.operators.similar import similar_groups
from vitrina.operators.typed import typed_values
from vitrina.plans import export_jobs, foreign_jobs, listing_jobs, market_jobs, page_jobs, watch_jobs
from vitrina.sources.captures import SCHEMAS

RECORD = "url string, listing_code string, attributes array<struct<key:string,value:string>>, date string"


def test_typed_values_and_quarantine(spark):
    def typed(labels, day="01.02.2026"):
        row = typed_values(spark.createDataFrame([("u", "c", labels, day)], RECORD)).first()
        return row, {u.column: u.text for u in row.unread}

    row, unread = typed([("Kateqoriya", "Yeni  tikili"), ("Otaq Sayı:", " 3 "), ("Mərtəbə", "2"), ("Mərtəbə sayı", " 9"),
                         ("Sahə", "55,5 M²"), ("Qiymət", "1 550 Azn/ Ay"), ("Qiymət:", "2 000 AZN / ay")])
    assert (row.category, row.rooms, row.floor, row.floors, row.area, row.price, row.monthly, row.listed_on) == \
        ("Yeni  tikili", 3, 2, 9, 55.5, 2000, True, date(2026, 2, 1)) and unread == {} and row.city is None
    row, unread = typed([("Otaq Sayı", "99999999999"), ("Mərtəbə", "-1"), ("Mərtəbə sayı", ""), ("Sahə", "55"),
                         ("Qiymət", "9" * 30 + " azn")], "31.02.2026")
    assert unread == {"rooms": "99999999999", "floor": "-1", "floors": "", "area": "55", "price": "9" * 30 + " azn", "listed_on": "31.02.2026"}
    assert [row[c] for c in ("rooms", "floor", "floors", "area", "price", "monthly", "listed_on")] == [None] * 7
    row, unread = typed(None, None)
    assert unread == {} and row.price is None
    assert typed([("Qiymət", "70000azn\n")])[0].monthly is False


def test_medians_equal_a_plain_sort(spark):
    pick = random.Random(2)
    values = [0.0, -3.5, 1e-300, 7.0, 7.0001, 7.0002, 1e6, 1e300, *[pick.uniform(5, 9) for _ in range(40)]]
    rows = [(pick.choice(["a", "b", None]), pick.choice([1, None]), pick.choice([*values, None])) for _ in range(900)] + [("one", 1, 5.0), ("none", 1, None)]
    got = {(r.a, r.b): r.m for r in exact_medians(spark.createDataFrame(rows, "a string, b int, v double"), ["a", "b"], "v", "m").collect()}
    groups = {}
    for a, b, v in rows:
        if v is not None:
            groups.setdefault((a, b), []).append(v)
    assert got == {k: statistics.median(v) for k, v in groups.items()}


def test_prices_count_each_listing_in_both_scopes(spark):
    row = "url string, listing_code string, category string, city string, rooms int, area double, price long, monthly boolean"
    rows = [("b", "1", "flat", "X", 2, 50.0, 100, True), ("a", "1", "flat", "Y", 2, 50.0, 300, True), ("c", None, "flat", "X", 2, None, 200, True),
            ("d", None, "flat", "X", 2, 0.0, 400, True), ("e", "2", None, None, None, 10.0, 50, False), ("f", "3", "flat", "X", 2, 1.0, None, None)]
    got = {(r.scope, r.category, r.city): tuple(r)[5:] for r in market_jobs.price_report(spark.createDataFrame(rows, row)).collect()}
    assert got == {("city", "flat", "Y"): (1, 300.0, 6.0), ("city", "flat", "X"): (2, 300.0, None), ("city", None, None): (1, 50.0, 5.0),
                   ("site", "flat", None): (3, 300.0, 6.0), ("site", None, None): (1, 50.0, 5.0)}


def test_groups_equal_all_pairs(spark):
    pick = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(25):
        base = pick.choices(vocabulary, k=pick.choice([4, 5, 8, 30, 80]))
        for _ in range(pick.randint(1, 6)):
            copy = list(base)
            for _ in range(pick.choice([0, 1, 1, 2])):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "  ".join(texts[0].upper().split()))]
    rows += [(1000 + i, "one text on very many pages of this site") for i in range(3000)]
    got = {r.id: r.group for r in similar_groups(spark.createDataFrame(rows, "id int, text string"), "id", "text").collect()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t in rows if i < 1000 for w in [(t or "").lower().split()] if len(w) >= 5}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) * 5 >= len(sets[a] | sets[b]) * 4:
                root[top(b)] = top(a)
    groups = {}
    for i in sets:
        groups.setdefault(top(i), set()).add(i)
    want = {frozenset(g) for g in groups.values() if len(g) > 1} | {frozenset(range(1000, 4000))}
    mine = {}
    for i, g in got.items():
        mine.setdefault(g, set()).add(i)
    assert {frozenset(g) for g in mine.values()} == want


def test_promoted_cards_in_any_class_order(spark, scratch):
    promoted = lambda classes, href: f'<div class="{classes}"><a>no link</a><a href="{href}"><b>Top</b></a></div>'
    index = [(0, 200, promoted("vip nobj  prod", "/a-1.html") + promoted("prod vip", "/x.html") + card("/b-2.html"), at(1)),
             (400, 200, promoted("nobj prod vip hot", "/a-1.html") + promoted("nobj prod vip", "//[x") + promoted("nobj prod vip", "/b-2.html"), at(1)),
             (4, 500, promoted("nobj prod vip", "/c.html"), at(1))]
    details = [(BASE + "/a-1.html", 200, detail("1", [], {"id": "1"}), at(1))]
    folder = write_tables(spark, scratch, index, details, [("1", None, None, None, 200, "application/json", '{"ok":1,"tel":"07"}', at(1))])
    got = {r.url: (r.n_cards, r.in_crawl, r.found, r.listing_code, r.phone) for r in page_jobs.promoted_listings(spark, folder).collect()}
    assert got == {BASE + "/a-1.html": (2, False, True, "Elan kodu: 1", "07"), BASE + "/b-2.html": (1, True, False, None, None)}
    mine = spark.createDataFrame([("x", BASE + "/a-1.html"), ("y", None)], "who string, url string")
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("detail_pages", "lookups")]
    assert {(r.who, r.phone) for r in page_jobs.look_up_urls(mine, *tables).collect()} == {("x", "07"), ("y", None)}


def test_agents_frontier_and_health(spark, scratch):
    tokens = [{"id": str(i), "h": "h"} for i in range(4)]
    details = [(f"{BASE}/a-{i}.html", 200, detail(code, [("Sahə", "1")], tokens[i]), at(i)) for i, code in enumerate(["7", "7", "8", "9"])]
    details += [(f"{BASE}/p", 200, "<a href='/new-50.html#x'>n</a><a href='//LISTINGS.example/new-50.html'>", at(1)), (f"{BASE}/gone-51.html", 500, None, at(1))]
    phones = ["01 2", "0-12", "012", "x"]
    lookups = [(str(i), None, "h", None, 200, "application/json", f'{{"ok":1,"tel":"{p}"}}', at(i)) for i, p in enumerate(phones)]
    index = [(0, 200, card("/new-50.html") + card("/gone-51.html") + card("/a-1.html") + card("https://other.example/n-52.html"), at(1))] * 2
    folder = write_tables(spark, scratch, index, details, lookups)
    assert {(r.url[-6], r.n_listings) for r in watch_jobs.agent_listings(spark, folder).collect()} == {("0", 2), ("1", 2), ("2", 2)}
    assert [tuple(r) for r in watch_jobs.crawl_frontier(spark, folder).collect()] == [("50", "https://LISTINGS.example/new-50.html", 2, True)]
    health = {(r.source, r.field): (r.n_total, r.n_found) for r in watch_jobs.extraction_health(spark, folder).collect()}
    assert health["index", "cards"] == (1, 1) and health["card", "url"] == (4, 4) and health["detail", "attributes"] == (5, 4)
    assert health["lookup", "phone"] == (4, 4) and health["detail", "ajax_data"] == (5, 4) and len(health) == 15


def test_small_jobs_by_hand(spark, scratch):
    folder = small_site(spark, scratch)
    requests = {tuple(r) for r in page_jobs.lookup_requests(spark, folder).collect()}
    assert requests == {(BASE + "/a-1.html", "telshow", "1", "product", "h1", ""), (BASE + "/c-3.html", "telshow", "3", None, "h3", None)}
    sources = {r.key: (r.source, r.value) for r in listing_jobs.overlay_fields(spark, folder, 1).where("card_pos = 0").collect()}
    assert sources == {
        "listing_id": ("card", "1"), "url": ("card", BASE + "/a-1.html"), "title": ("card", "T"), "category": ("card", "Cat, Sub"),
        "price": ("label", "7"), "listing_code": ("header", "Elan kodu: 1"), "full_title": ("header", "Title 1"), "Sahə": ("label", "55 m²"),
        "date": ("detail", "01.02.2026"), "description": ("detail", "Desc 1"), "contact_name": ("detail", "Agent"),
        "ajax_data": ("detail", None), "phone": ("phone", "0001")}
    flat = {r.key: r.value for r in export_jobs.flat_projection(spark, folder, 1).where("card_pos = 0").collect()}
    assert flat == {k: v for k, (_, v) in sources.items() if k != "ajax_data"}


def test_all_white_space_is_stripped(spark):
    assert len(WHITESPACE) == 29 == len(set(WHITESPACE)) and WHITESPACE.isspace()
    raw = "page_no long, card_pos int, href string, url string, title_raw string, category_raw string, price_raw string, image_url string, href_malformed boolean, image_malformed boolean"
    text = WHITESPACE + "a\n\xa0b\r" + WHITESPACE
    row = card_fields(spark.createDataFrame([(0, 0, None, None, text, text, text, "", False, False)], raw)).first()
    assert (row.title, row.category, row.price) == ("a\n\xa0b", "a \xa0b", "a\n\xa0b")


def test_unreadable_markup_is_reported(spark, scratch):
    broken = "<![foo[ x ]]>"
    folder = write_tables(spark, scratch, [(0, 200, card("/a-1.html"), at(1)), (4, 200, broken, at(1))], [(BASE + "/a-1.html", 200, detail("1", []), at(1))], [])
    assert [tuple(r)[:2] for r in listing_jobs.rejects(spark, folder).collect()] == [("index", "4")]
    spark.createDataFrame([(1, "https://x.example/", broken), (2, "https://x.example/", "<h1>t</h1><a href=b>")], SCHEMAS["pages"]).write.parquet(f"{scratch}/pages.parquet")
    assert foreign_jobs.foreign_page_headers(spark, scratch).count() == 2
    assert [r.resolved for r in foreign_jobs.foreign_page_links(spark, scratch).collect()] == ["https://x.example/b"]
    assert foreign_jobs.foreign_page_attributes(spark, scratch).isEmpty()
