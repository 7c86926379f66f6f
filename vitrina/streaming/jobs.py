"""Streaming jobs over the capture logs.

* ``IncrementalListings`` keeps the listings table current while index,
  listing-page and lookup captures arrive.
* ``DetailRecordStream`` keeps the parsed record of every URL's standing
  capture.
* ``WatchlistStream`` answers single-listing URL requests as they arrive,
  revising answers when a later capture changes the standing one.

Micro-batch ``b`` changes the keys it touches in versioned tables, as version
``b + 1``; a batch repeated after a stop writes the same versions again, so
restarts neither lose nor duplicate rows. What follows from the captures is
computed anew only for the index pages or requests that a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cards import card_fields, linked_cards
from ..operators.details import detail_records, parse_details, token_due
from ..operators.enrich import LISTING_COLUMNS, decoded_lookups, join_details, join_phone, overlay
from ..operators.extract import extract_cards
from ..plans.crawl import DEFAULT_MAX_PAGES, Crawl, page_table, reject_table
from ..plans.page_jobs import answer_requests
from ..profile import DEFAULT_PROFILE, SiteProfile
from ..session import null_safe_condition, write_table
from ..sources.captures import TOKEN_COLUMNS, plan_pages
from .captures import run_stream, table


class _CaptureTables:
    def __init__(self, spark: SparkSession, state: str, profile: SiteProfile):
        self.spark = spark
        self.state = state
        self.profile = profile
        self.index = table(spark, state, "index", ["start"])
        self.cards = table(spark, state, "cards", ["page_no"])
        self.details = table(spark, state, "details", ["url"])
        self.lookups = table(spark, state, "lookups", TOKEN_COLUMNS)
        self.watch = table(spark, state, "watch", ["request_id"])

    # empty tables with the right columns, for kinds that have not arrived yet
    def _empty_standing(self, key_schema: str) -> DataFrame:
        return self.spark.createDataFrame(
            [], f"{key_schema}, status int, content_type string, fetched_at timestamp_ntz, usable boolean, "
                "body string, has_body boolean")

    def upsert(self, updates: DataFrame, version: int) -> None:
        stride = self.profile.stride
        index = updates.where(F.col("kind") == "index")
        if not index.isEmpty():
            planned = F.when((F.col("start") >= 0) & (F.col("start") % stride == 0), (F.col("start") / stride).cast("long"))
            rows = index.select(planned.alias("page_no"), "start", "status", "fetched_at", "usable", "body")
            self.index.replace(rows.drop("body"), version)
            rows = rows.where("page_no IS NOT NULL")
            fetched = rows.where(F.col("usable")).select("page_no", "body")
            self.cards.replace(card_fields(extract_cards(fetched, self.profile, mark_unreadable=True)), version,
                               keys=rows.select("page_no"))
        detail = updates.where(F.col("kind") == "detail")
        if not detail.isEmpty():
            standing = detail.select("url", "status", "fetched_at", "usable", "body")
            self.details.replace(parse_details(standing, self.profile), version)
        lookup = updates.where(F.col("kind") == "lookup")
        if not lookup.isEmpty():
            self.lookups.replace(decoded_lookups(lookup.select(
                *TOKEN_COLUMNS, "status", "content_type", "fetched_at", "usable", "body", "has_body")), version)
        watch = updates.where(F.col("kind") == "watch")
        if not watch.isEmpty():
            self.watch.replace(watch.select("request_id", "url"), version)

    def current_index(self) -> DataFrame:
        stored = self.index.read()
        if stored is None:
            return self.spark.createDataFrame([], "page_no bigint, start bigint, status int, fetched_at timestamp_ntz, usable boolean")
        return stored

    def current_cards(self) -> DataFrame:
        stored = self.cards.read()
        if stored is None:
            empty = self.spark.createDataFrame([], "page_no bigint, body string")
            return card_fields(extract_cards(empty, self.profile))
        return stored

    def current_details(self) -> DataFrame:
        stored = self.details.read()
        if stored is None:
            empty = self._empty_standing("url string").select("url", "status", "fetched_at", "usable", "body")
            return parse_details(empty, self.profile)
        return stored

    def current_lookups(self) -> DataFrame:
        stored = self.lookups.read()
        if stored is None:
            return decoded_lookups(self._empty_standing(", ".join(f"{c} string" for c in TOKEN_COLUMNS)))
        return stored

    def current_watch(self) -> DataFrame:
        stored = self.watch.read()
        if stored is None:
            return self.spark.createDataFrame([], "request_id bigint, url string")
        return stored


class IncrementalListings:
    """The listings table kept current from capture streams.

    The listings of every page are kept, also those after the first empty page;
    reading applies the stop. ``max_pages=None`` plans every page that the
    captures read so far reach, so that the site may grow."""

    def __init__(self, spark: SparkSession, source: str, state: str, max_pages: int | None = DEFAULT_MAX_PAGES,
                 profile: SiteProfile = DEFAULT_PROFILE):
        self.spark = spark
        self.source = source
        self.state = state
        self.max_pages = max_pages
        self.profile = profile
        self.tables = _CaptureTables(spark, state, profile)
        self.pages = table(spark, state, "pages", ["page_no"])
        self.found = table(spark, state, "found", ["page_no"])

    def _touched(self, updates: DataFrame) -> DataFrame:
        """Pages whose captures, listing pages or lookups the updates may change."""
        stride = self.profile.stride
        index = updates.where((F.col("kind") == "index") & (F.col("start") >= 0) & (F.col("start") % stride == 0))
        tokens = updates.where("kind = 'lookup'").select(*TOKEN_COLUMNS)
        due = self.tables.current_details().where(F.col("yields") & token_due()).select("url", "ajax_data.*")
        urls = (updates.where("kind = 'detail'").select("url")
                .union(due.join(tokens, null_safe_condition(due, tokens, TOKEN_COLUMNS), "left_semi").select("url")))
        linking = linked_cards(self.tables.current_cards()).join(urls, "url", "left_semi").select("page_no")
        return index.select((F.col("start") / stride).cast("long").alias("page_no")).union(linking).distinct()

    def on_batch(self, updates: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        self.tables.upsert(updates, version)
        path = write_table(self._touched(updates), f"{self.state}/touched/v={version:010d}")
        touched = self.spark.read.parquet(path)
        linked = linked_cards(self.tables.current_cards()).join(touched, "page_no", "left_semi")
        details = self.tables.current_details().join(linked.select("url"), "url", "left_semi")
        index = self.tables.current_index().join(touched, "page_no", "left_semi")
        self.pages.replace(page_table(index, linked, details), version, keys=touched)
        rows = overlay(join_phone(join_details(linked, details), self.tables.current_lookups()))
        self.found.replace(rows, version, keys=touched)

    def run(self, max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> None:
        run_stream(self.spark, self.source, self.state, ("index", "detail", "lookup"), self.on_batch,
                   self.max_pages, self.profile.stride, max_files_per_trigger, stop_after_batches)

    def planned_pages(self) -> int:
        if self.max_pages is not None:
            return self.max_pages
        last = self.tables.current_index().agg(F.max("start")).first()[0]
        return 0 if last is None or last < 0 else last // self.profile.stride + 1

    def publish(self, folder: str) -> Crawl:
        """Write the tables of a finished crawl (pages, listings and rejects) as
        of now."""
        planned = self.planned_pages()
        crawl = Crawl(self.spark, folder, planned, True)
        plan = plan_pages(self.spark, planned, self.profile.stride)
        known = self.pages.read()
        if known is None:
            known = page_table(self.tables.current_index(), linked_cards(self.tables.current_cards()), self.tables.current_details())
        pages = plan.join(known.drop("start"), "page_no", "left")
        write_table(pages.fillna(False, ["fetched"]).fillna(0, ["linked_cards", "kept_cards"]).fillna(True, ["empty"]), f"{folder}/pages")
        rows = self.found.read()
        if rows is None:
            rows = overlay(join_phone(join_details(linked_cards(self.tables.current_cards()), self.tables.current_details()),
                                      self.tables.current_lookups()))
        write_table(rows.where(F.col("page_no") < crawl.page_limit()).select(*LISTING_COLUMNS), f"{folder}/listings")
        cards = self.tables.current_cards()
        write_table(reject_table(crawl, cards, linked_cards(cards), self.tables.current_details(), self.tables.current_lookups()),
                    f"{folder}/rejects")
        return crawl


class DetailRecordStream:
    """Per URL, the parsed record of its standing capture."""

    def __init__(self, spark: SparkSession, source: str, state: str, profile: SiteProfile = DEFAULT_PROFILE):
        self.spark = spark
        self.source = source
        self.state = state
        self.tables = _CaptureTables(spark, state, profile)

    def on_batch(self, updates: DataFrame, batch_id: int) -> None:
        self.tables.upsert(updates, batch_id + 1)

    def run(self, max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> None:
        run_stream(self.spark, self.source, self.state, ("detail",), self.on_batch,
                   max_files_per_trigger=max_files_per_trigger, stop_after_batches=stop_after_batches)

    def records(self) -> DataFrame:
        return detail_records(self.tables.current_details())


class WatchlistStream:
    """Answers to watchlist requests, revised as captures arrive."""

    def __init__(self, spark: SparkSession, source: str, state: str, profile: SiteProfile = DEFAULT_PROFILE):
        self.spark = spark
        self.source = source
        self.state = state
        self.tables = _CaptureTables(spark, state, profile)
        self.output = table(spark, state, "answers", ["request_id"])

    def on_batch(self, updates: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        self.tables.upsert(updates, version)
        watch, details = self.tables.current_watch(), self.tables.current_details()
        tokens = updates.where("kind = 'lookup'").select(*TOKEN_COLUMNS)
        due = details.where(F.col("yields") & token_due()).select("url", "ajax_data.*")
        urls = (updates.where("kind = 'detail'").select("url")
                .union(due.join(tokens, null_safe_condition(due, tokens, TOKEN_COLUMNS), "left_semi").select("url")))
        asked = updates.where("kind = 'watch'").select("request_id")
        touched = watch.join(urls, "url", "left_semi").select("request_id").union(asked).distinct()
        self.output.replace(answer_requests(watch.join(touched, "request_id", "left_semi"), details, self.tables.current_lookups()), version)

    def run(self, max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> None:
        run_stream(self.spark, self.source, self.state, ("watch", "detail", "lookup"), self.on_batch,
                   max_files_per_trigger=max_files_per_trigger, stop_after_batches=stop_after_batches)

    def answers(self) -> DataFrame | None:
        return self.output.read()
