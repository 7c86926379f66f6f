"""The full crawl: captured index, listing and lookup responses to listings.

Every step is a Spark job over tables, written to a run folder so that later
steps, the run reports and any retry read materialized results instead of
re-parsing HTML:

``index``     standing capture of every planned page (body kept when usable)
``cards``     every card of every fetched planned page, fields cleaned
``details``   parsed records of the listing pages that linked cards request
``lookups``   decoded standing lookups of the tokens those pages carry
``pages``     per planned page: fetched, linked cards, cards kept, empty
``listings``  one row per surviving card, keyed by (page_no, card_pos)
``rejects``   every page, card, listing page and lookup that failed or was dropped

The stop at the first empty page is a scalar subquery over ``pages`` (one
row per planned page), applied as a filter on the cards before the joins, so
pages after the stop are never joined or enriched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cards import card_fields, card_reject_reason, is_linked, linked_cards
from ..operators.details import detail_reject_reason, parse_details, token_due
from ..operators.enrich import decoded_lookups, join_details, join_phone, overlay
from ..operators.extract import extract_cards
from ..profile import DEFAULT_PROFILE, SiteProfile
from ..session import ensure_workers_can_import, filter_then_reduce, path_exists, write_table
from ..sources.captures import (
    TOKEN_COLUMNS,
    Captures,
    plan_pages,
    standing_detail_pages,
    standing_index_pages,
    standing_lookups,
)

# The crawler's default page limit.
DEFAULT_MAX_PAGES = 10


@dataclass
class Crawl:
    """A finished crawl run: table paths plus readers."""

    spark: SparkSession
    folder: str
    max_pages: int
    stop_at_empty_page: bool
    first_page: int = 0

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @property
    def rejects(self) -> DataFrame:
        return self.table("rejects").drop("page_no")

    @property
    def pages(self) -> DataFrame:
        return self.table("pages")

    def stop_page(self) -> Column:
        """Scalar: the first empty planned page, null when none is empty."""
        return self.pages.where(F.col("empty")).agg(F.min("page_no")).scalar()

    def page_limit(self) -> Column:
        """Scalar: pages below this number are kept."""
        if not self.stop_at_empty_page:
            return F.lit(self.max_pages)
        return F.coalesce(self.stop_page(), F.lit(self.max_pages))

    def counted_limit(self) -> Column:
        """Scalar: pages up to and including the stop page count for rejects."""
        if not self.stop_at_empty_page:
            return F.lit(self.max_pages - 1)
        return F.coalesce(self.stop_page(), F.lit(self.max_pages - 1))


def resolve_max_pages(captures: Captures, max_pages: int | None, stride: int) -> int:
    """``None`` plans every offset the index captures reach."""
    if max_pages is not None:
        return int(max_pages)
    last = captures.index_pages.agg(F.max("start")).first()[0]
    return 0 if last is None else int(last) // stride + 1


def run_crawl(spark: SparkSession, captures: Captures, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES,
              stop_at_empty_page: bool = True, profile: SiteProfile = DEFAULT_PROFILE,
              first_page: int = 0, resume: bool = False, until: str = "rejects") -> Crawl:
    """Run the crawl over captured responses and write its tables to ``folder``.

    Pages first_page..max_pages-1 are planned (``max_pages=None``: every
    offset the captures reach). With ``resume``, extraction tables that an
    earlier run over the same captures finished in ``folder`` are kept.
    ``until`` names the last table the caller reads (``pages``, ``listings`` or
    ``rejects``); later ones are not computed."""
    ensure_workers_can_import(spark)
    stride = profile.stride
    max_pages = resolve_max_pages(captures, max_pages, stride)
    crawl = Crawl(spark, folder, max_pages, stop_at_empty_page, first_page)

    def step(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if not (resume and path_exists(spark, f"{folder}/{name}/_SUCCESS")):
            write_table(build(), f"{folder}/{name}")
        return crawl.table(name)

    # The plan is the preserved side of an outer join, so it cannot be the
    # broadcast side; the captures side carries page bodies, so its size is
    # left to adaptive execution, which broadcasts it when it is small.
    plan = plan_pages(spark, max_pages, stride, first_page)
    index = step("index", lambda: standing_index_pages(captures.index_pages, plan, max_pages, stride, first_page))

    fetched = index.where(F.col("usable")).select("page_no", "body")
    cards = step("cards", lambda: card_fields(extract_cards(fetched, profile, mark_unreadable=True)))
    linked = linked_cards(cards)

    requested = linked.select("url").distinct()
    details = step("details", lambda: parse_details(
        filter_then_reduce(captures.detail_pages, requested, ["url"], standing_detail_pages), profile))

    if until == "pages":
        write_table(page_table(index, linked, details), f"{folder}/pages")
        return crawl

    due = details.where(F.col("yields") & token_due()).select("ajax_data.*").distinct()
    lookups = step("lookups", lambda: decoded_lookups(
        filter_then_reduce(captures.lookups, due, TOKEN_COLUMNS, standing_lookups, null_safe=True)))

    return assemble(crawl, index, cards, details, lookups, with_rejects=until == "rejects")


def assemble(crawl: Crawl, index: DataFrame, cards: DataFrame, details: DataFrame, lookups: DataFrame,
             with_rejects: bool = True) -> Crawl:
    """From standing index pages, cleaned cards, parsed listing pages and
    decoded lookups, write the page table, the listings and the rejects.

    ``details`` and ``lookups`` may hold more URLs and tokens than the cards
    request; only requested ones are used."""
    folder = crawl.folder
    linked = linked_cards(cards)
    write_table(page_table(index, linked, details), f"{folder}/pages")

    kept_cards = linked.where(F.col("page_no") < crawl.page_limit())
    enriched = join_phone(join_details(kept_cards, details), lookups)
    write_table(overlay(enriched), f"{folder}/listings")

    if with_rejects:
        write_table(reject_table(crawl, cards, linked, details, lookups), f"{folder}/rejects")
    return crawl


def page_table(index: DataFrame, linked: DataFrame, details: DataFrame) -> DataFrame:
    """One row per planned page: whether it was fetched, its linked cards,
    how many of them reach a page record, and whether it is empty."""
    yielding = details.where(F.col("yields")).select("url")
    kept = linked.join(yielding, "url").groupBy("page_no").agg(F.count(F.lit(1)).alias("kept_cards"))
    counts = linked.groupBy("page_no").agg(F.count(F.lit(1)).alias("linked_cards"))
    pages = (index.select("page_no", "start", "status", "fetched_at", F.col("usable").alias("fetched"))
             .join(counts, "page_no", "left").join(kept, "page_no", "left"))
    return pages.select(
        "page_no", "start", "status", "fetched_at", "fetched",
        F.coalesce(F.col("linked_cards"), F.lit(0)).alias("linked_cards"),
        F.coalesce(F.col("kept_cards"), F.lit(0)).alias("kept_cards"),
    ).withColumn("empty", ~F.col("fetched") | (F.col("kept_cards") == 0))


def reject_table(crawl: Crawl, cards: DataFrame, linked: DataFrame, details: DataFrame,
                 lookups: DataFrame) -> DataFrame:
    """(page_no, stage, key, reason) for every planned page, card, listing page
    and lookup, up to and including the stop page, that failed or was dropped.

    Listing pages and lookups count once, for the first page that asks for them."""
    limit = crawl.counted_limit()
    pages = crawl.pages.where((F.col("page_no") <= limit) & ~F.col("fetched"))
    index_rejects = pages.select(
        "page_no",
        F.lit("index").alias("stage"), F.col("start").cast("string").alias("key"),
        F.when(F.col("status").isNull() & F.col("fetched_at").isNull(), F.lit("no capture"))
        .when(F.col("status").isNull(), F.lit("no response"))
        .when(F.col("status") >= 400, F.concat(F.lit("status "), F.col("status").cast("string")))
        .otherwise(F.lit("no body")).alias("reason"))

    # A page whose markup cannot be read has one row without a card position.
    unreadable = cards.where((F.col("page_no") <= limit) & F.col("card_pos").isNull())
    index_rejects = index_rejects.unionByName(crawl.pages.join(unreadable, "page_no", "left_semi").select(
        "page_no", F.lit("index").alias("stage"), F.col("start").cast("string").alias("key"),
        F.lit("markup rejected").alias("reason")))

    counted_cards = cards.where((F.col("page_no") <= limit) & F.col("card_pos").isNotNull())
    card_rejects = counted_cards.where(~is_linked()).select(
        "page_no",
        F.lit("card").alias("stage"),
        F.concat_ws(":", F.col("page_no").cast("string"), F.col("card_pos").cast("string")).alias("key"),
        card_reject_reason().alias("reason"))

    urls = counted_cards.where(is_linked()).groupBy("url").agg(F.min("page_no").alias("page_no"))
    detail_rejects = (urls.join(details, "url", "left")
                      .select("page_no", F.lit("detail").alias("stage"), F.col("url").alias("key"),
                              detail_reject_reason().alias("reason"))
                      .where(F.col("reason").isNotNull()))

    due = (crawl.listings.where(F.col("phone_attempted")).select("page_no", "ajax_data.*")
           .groupBy(*TOKEN_COLUMNS).agg(F.min("page_no").alias("page_no")))
    lk = lookups.select(*[F.col(c).alias("lk_" + c) for c in TOKEN_COLUMNS], "failure")
    cond = None
    for c in TOKEN_COLUMNS:
        term = F.col(c).eqNullSafe(F.col("lk_" + c))
        cond = term if cond is None else cond & term
    lookup_rejects = (due.join(lk, cond, "left")
                      .select("page_no", F.col("id").alias("key"),
                              F.when(F.col("lk_id").isNull(), F.lit("no capture"))
                              .otherwise(F.col("failure")).alias("reason"))
                      .where(F.col("reason").isNotNull())
                      .groupBy("key").agg(F.min("page_no").alias("page_no"), F.min("reason").alias("reason"))
                      .select("page_no", F.lit("lookup").alias("stage"), "key", "reason"))
    return index_rejects.unionByName(card_rejects).unionByName(detail_rejects).unionByName(lookup_rejects)
