"""The crawl on a hand-made site, and its laws on the shared tables."""

import json

import pytest
from pyspark.sql import functions as F

from handmade import BASE, small_site
from vitrina.plans.crawl import run_crawl
from vitrina.session import filter_then_reduce, list_children
from vitrina.sources.captures import Captures, standing_detail_pages


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("site"))
    small_site(spark, folder)
    out = str(tmp_path_factory.mktemp("crawl"))
    stopped = run_crawl(spark, Captures.read(spark, folder), out + "/stopped", max_pages=3)
    unstopped = run_crawl(spark, Captures.read(spark, folder), out + "/all", max_pages=3, stop_at_empty_page=False)
    return folder, stopped, unstopped


def rows(df, *order):
    return [r.asDict(recursive=True) for r in df.orderBy(*order).collect()]


def test_stops_at_the_failed_page(site):
    _, stopped, _ = site
    got = rows(stopped.listings, "page_no", "card_pos")
    assert [(r["page_no"], r["card_pos"]) for r in got] == [(0, 0), (0, 3)]
    first, repeat = got
    assert first["listing_id"] == "1" and first["url"] == BASE + "/a-1.html"
    assert first["listing_code"] == "Elan kodu: 1"
    # label 'price' overrides the card; the date span overrides the label
    assert first["price"] == "7" and first["date"] == "01.02.2026"
    assert first["category"] == "Cat, Sub" and first["title"] == "T"
    assert first["attributes"] == [{"key": "Sahə", "value": "55 m²"}, {"key": "price", "value": "7"},
                                   {"key": "date", "value": "label date"}]
    assert first["phone"] == "0001" and first["phone_attempted"]
    assert first["ajax_data"] == {"id": "1", "t": "product", "h": "h1", "rf": ""}
    assert first["field_order"] == ["listing_id", "url", "title", "category", "price", "listing_code",
                                    "full_title", "Sahə", "date", "description", "contact_name",
                                    "ajax_data", "phone"]
    assert repeat["listing_id"] == "1" and repeat["price"] == "7"


def test_unstopped_crawl_keeps_later_pages(site):
    _, stopped, unstopped = site
    got = rows(unstopped.listings, "page_no", "card_pos")
    assert [(r["page_no"], r["card_pos"]) for r in got] == [(0, 0), (0, 3), (2, 0), (2, 1)]
    third = got[2]
    # '"1"' is not ok == 1; a 'phone' label is replaced by the attempted lookup
    assert third["phone_attempted"] and third["phone"] is None
    assert third["ajax_data"] == {"id": "3", "t": None, "h": "h3", "rf": None}
    assert [a for a in third["attributes"] if a["key"] == "Sahə"] == [{"key": "Sahə", "value": "2"}]
    fourth = got[3]
    assert not fourth["phone_attempted"] and fourth["phone"] is None and fourth["listing_id"] == "4?x=1"
    assert "phone" not in fourth["field_order"] and "ajax_data" in fourth["field_order"]


def test_rejects_account_for_every_card(site):
    _, stopped, _ = site
    got = {(r.stage, r.key) for r in stopped.rejects.collect()}
    assert got == {("card", "0:1"), ("detail", BASE + "/b-2.html"), ("index", "4")}


def test_page_table(site):
    _, stopped, _ = site
    got = [(r.page_no, r.fetched, r.linked_cards, r.kept_cards, r.empty)
           for r in stopped.pages.orderBy("page_no").collect()]
    assert got == [(0, True, 3, 2, False), (1, False, 0, 0, True), (2, True, 2, 2, False)]


def test_listings_by_url_matches_urls_exactly(spark, site):
    from vitrina.plans.page_jobs import listings_by_url

    folder, _, _ = site
    got = {r.request_id: r for r in listings_by_url(spark, folder).collect()}
    assert got[1].found and got[1].phone == "0001" and got[1].images == [BASE + "/g/1.jpg"]
    assert not got[2].found and got[2].listing_code is None and got[2].images is None
    assert not got[3].found and not got[3].phone_attempted
    assert not got[4].found
    assert got[5].attributes == got[1].attributes


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_laws_on_shared_tables(spark, data_dir, scratch, scale):
    folder = f"{data_dir}/{scale}"
    caps = Captures.read(spark, folder)
    stopped = run_crawl(spark, caps, scratch + "/s", max_pages=None)
    unstopped = run_crawl(spark, caps, scratch + "/u", max_pages=None, stop_at_empty_page=False)
    stop = stopped.pages.where("empty").agg(F.min("page_no")).first()[0]
    limit = stopped.max_pages if stop is None else stop
    expected = unstopped.listings.where(F.col("page_no") < limit)
    assert stopped.listings.exceptAll(expected).isEmpty() and expected.exceptAll(stopped.listings).isEmpty()
    # page counts add up to the listings
    assert stopped.pages.where(F.col("page_no") < limit).agg(F.sum("kept_cards")).first()[0] == \
        stopped.listings.count()
    # every card up to the stop page is a listing, a card reject, or reaches a rejected url
    counted = stopped.table("cards").where(F.col("page_no") <= limit)
    listed = stopped.listings.select("page_no", "card_pos")
    card_rej = stopped.rejects.where("stage = 'card'").select(
        F.split("key", ":")[0].cast("long").alias("page_no"), F.split("key", ":")[1].cast("int").alias("card_pos"))
    detail_rej = stopped.rejects.where("stage = 'detail'").select(F.col("key").alias("url"))
    unexplained = (counted.join(listed, ["page_no", "card_pos"], "left_anti")
                   .join(card_rej, ["page_no", "card_pos"], "left_anti")
                   .join(detail_rej, "url", "left_anti"))
    assert unexplained.isEmpty()
    assert stopped.rejects.groupBy("stage", "key").count().where("count > 1").isEmpty()
    assert stopped.listings.where(F.size("field_order") != F.size(F.array_distinct("field_order"))).isEmpty()
    json.dumps([r.asDict(recursive=True) for r in stopped.listings.limit(3).collect()], default=str)


def test_site_page_counts_add_up(spark, data_dir):
    from vitrina.plans import listing_jobs, page_jobs

    folder = f"{data_dir}/sf0.001"
    counts = listing_jobs.site_page_counts(spark, folder)
    assert counts.columns == ["page_no", "fetched", "linked_cards", "listings"]
    plan = page_jobs.page_plan(spark, folder)
    assert counts.select("page_no").exceptAll(plan.select("page_no")).isEmpty()
    assert counts.count() == plan.count()
    total = counts.agg(F.sum("listings")).first()[0]
    assert total == listing_jobs.site_listings(spark, folder).count()
    assert counts.where(~F.col("fetched") & (F.col("linked_cards") > 0)).isEmpty()


def test_crawl_computes_no_table_after_the_last_one_asked_for(site, spark, scratch):
    folder, stopped, _ = site
    short = run_crawl(spark, Captures.read(spark, folder), scratch + "/short", max_pages=3, until="pages")
    assert sorted(short.pages.collect()) == sorted(stopped.pages.collect())
    assert not {"lookups", "listings", "rejects"} & set(list_children(spark, short.folder))


def test_large_key_sets_filter_alike(spark, site):
    captures = Captures.read(spark, site[0])
    keys = spark.createDataFrame([(BASE + "/a-1.html",), (BASE + "/none",)], "url string")
    small, large = (filter_then_reduce(captures.detail_pages, keys, ["url"], standing_detail_pages, limit=n)
                    for n in (1 << 20, 0))
    assert small.count() == 1 and small.collect() == large.collect()
