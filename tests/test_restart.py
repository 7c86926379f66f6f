"""Streaming and restartable jobs: stopped part-way and started again, they
end with the batch results over the whole tables."""


from pathlib import Path

import pytest
from pyspark.sql import functions as F

from handmade import BASE, at, card, detail, write_tables
from vitrina.operators.enrich import LISTING_COLUMNS
from vitrina.plans import page_jobs, resume
from vitrina.plans.crawl import run_crawl
from vitrina.plans.resume import ResumableCrawl
from vitrina.sources.captures import SCHEMAS, Captures, read_table
from vitrina.streaming.jobs import DetailRecordStream, IncrementalListings, WatchlistStream

TABLES = ("index_pages", "detail_pages", "lookups", "watchlist")


def split_into_parts(spark, source, target, parts=3, seed=11):
    """Write each table as ``parts`` files of shuffled rows (out of
    fetched_at order); returns a function adding part k of every table."""
    frames = {}
    for name in TABLES:
        df = read_table(spark, source, name)
        frames[name] = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))

    def add(k):
        for name, df in frames.items():
            part = df.where(F.col("_part") == k).drop("_part").orderBy(F.rand(seed + k))
            part.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")
    return add


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty() and a.count() == b.count()


@pytest.fixture(scope="module")
def feed(spark, data_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("feed"))
    return target, split_into_parts(spark, f"{data_dir}/sf0.001", target)


def test_incremental_listings_survive_stops(spark, data_dir, feed, scratch):
    target, add = feed
    add(0)
    job = IncrementalListings(spark, target, scratch + "/state", max_pages=40)
    job.run()
    add(1)
    job.run(max_files_per_trigger=1, stop_after_batches=1)
    add(2)
    IncrementalListings(spark, target, scratch + "/state", max_pages=40).run()
    expected = run_crawl(spark, Captures.read(spark, f"{data_dir}/sf0.001"), scratch + "/batch", max_pages=40)
    got = job.publish(scratch + "/out")
    assert same(got.listings.select(*LISTING_COLUMNS), expected.listings.select(*LISTING_COLUMNS))
    assert same(got.rejects, expected.rejects)


def test_whole_site_grows_with_its_captures(spark, scratch):
    """Page 1 is found empty, then filled; a listing page and a phone change later; page 3 leaves a gap."""
    token = {"id": "7", "t": None, "h": "h", "rf": ""}
    feeds = [
        ([(0, 200, card("/a-1") + card("/b-2"), at(1)), (4, 200, "", at(1))], [(BASE + "/a-1", 200, detail("1", [], token), at(1))], []),
        ([(4, 200, card("/b-2"), at(2)), (12, 200, card("/a-1"), at(2)), (6, 200, card("/a-1"), at(2))],
         [(BASE + "/b-2", 200, detail("2", []), at(2))], [("7", None, "h", "", 200, "application/json", '{"ok":1,"tel":"01"}', at(2))]),
        ([(8, 200, card("/b-2"), at(3)), (0, 200, card("/a-1"), at(3)), (21, 500, None, at(3))],
         [(BASE + "/b-2", 200, detail("2 new", []), at(3)), (BASE + "/a-1", 404, None, at(0))],
         [("7", None, "h", "", 200, "application/json", '{"ok":1,"tel":"02"}', at(3))]),
    ]
    seen = []
    for n, feed in enumerate(feeds):
        for rows, name in zip(feed, ("index_pages", "detail_pages", "lookups")):
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        job = IncrementalListings(spark, scratch + "/in", scratch + "/state", max_pages=None)
        job.run()
        got = job.publish(f"{scratch}/out-{n}")
        expected = run_crawl(spark, Captures.read(spark, scratch + "/in"), f"{scratch}/batch-{n}", max_pages=None)
        assert same(got.listings, expected.listings.select(*LISTING_COLUMNS)) and same(got.rejects, expected.rejects)
        seen.append([(r.page_no, r.listing_code, r.phone) for r in got.listings.orderBy("page_no", "card_pos").collect()])
    assert [len(rows) for rows in seen] == [1, 3, 4] and seen[2][0][2] == "02"


def test_detail_stream_and_watchlist_stream(spark, data_dir, feed, scratch):
    target, add = feed
    # parts 0..2 already added by the previous test when run in order; add them when alone
    from vitrina.session import path_exists
    if not path_exists(spark, f"{target}/detail_pages.parquet"):
        for k in range(3):
            add(k)
    details = DetailRecordStream(spark, target, scratch + "/d")
    details.run(max_files_per_trigger=1, stop_after_batches=1)
    details = DetailRecordStream(spark, target, scratch + "/d")
    details.run()
    expected = page_jobs.detail_records(spark, f"{data_dir}/sf0.001")
    assert same(details.records(), expected)
    assert details.records().groupBy("url").count().where("count > 1").isEmpty()
    watch = WatchlistStream(spark, target, scratch + "/w")
    watch.run()
    assert same(watch.answers(), page_jobs.listings_by_url(spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize("max_pages", [10, None])
def test_resumable_crawl_reads_captures_once(spark, data_dir, scratch, max_pages):
    folder = f"{data_dir}/sf0.001"
    first = ResumableCrawl(spark, folder, scratch + "/r", max_pages)
    first.run(stop_after_commits=2)
    assert first.commits() == [0, 1]
    expected = run_crawl(spark, Captures.read(spark, folder), scratch + "/batch", max_pages=max_pages)
    assert same(first.listings().select(*LISTING_COLUMNS), expected.listings.where("page_no < 2").select(*LISTING_COLUMNS))
    again = ResumableCrawl(spark, scratch + "/no-captures-here", scratch + "/r", max_pages)
    again.run(stop_after_commits=1)
    again.run()
    assert same(again.listings().select(*LISTING_COLUMNS), expected.listings.select(*LISTING_COLUMNS))
    assert same(again.rejects(), expected.rejects)
    before = again.commits()
    again.run()
    assert again.commits() == before == list(range(len(before)))


def test_resumable_crawl_without_pages(spark, scratch):
    write_tables(spark, scratch + "/in", [], [], [])
    assert resume.site_listings_resume(spark, scratch + "/in").isEmpty()
    assert resume.listings_resume(spark, scratch + "/in", max_pages=0).isEmpty()


def test_resumable_crawl_rejects_a_missing_listing_once(spark, scratch):
    """Three pages link to one listing that was never captured, and to one each that was."""
    pages = [(4 * p, 200, card("/gone-1") + card(f"/here-{p + 2}"), at(p)) for p in range(3)]
    details = [(f"{BASE}/here-{p + 2}", 200, detail(str(p), []), at(p)) for p in range(3)]
    write_tables(spark, scratch + "/in", pages, details, [])
    job = ResumableCrawl(spark, scratch + "/in", scratch + "/r", max_pages=3)
    job.run()
    assert len(job.commits()) == 3 and job.listings().count() == 3
    expected = run_crawl(spark, Captures.read(spark, scratch + "/in"), scratch + "/batch", max_pages=3)
    assert same(job.rejects(), expected.rejects)
    assert job.rejects().where("stage = 'detail'").count() == 1


def test_commits_cost_no_file_each(spark, scratch):
    """A long site is committed page by page in one log; a line that a stop cut short is no commit."""
    job = ResumableCrawl(spark, scratch, scratch + "/r", None)
    spark.createDataFrame([(24_999,)], "last_page long").write.parquet(f"{job.prepared}/plan")
    job.run(stop_after_commits=12_345)
    assert job.commits() == list(range(12_345))
    log = Path(f"{job.prepared}/commit-log")
    (log / "000000012345-cut").write_text("000000012345\n00000001")
    assert job.last_committed_page() == 12_345
    job.run()
    assert job.commits() == list(range(25_000))
    files = sorted(log.rglob("*"))
    job.run()
    assert sorted(log.rglob("*")) == files and len(files) == 3
