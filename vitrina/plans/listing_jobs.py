"""Jobs over a crawl's listings: the crawl itself and the reports drawn from
its tables. Each takes the folder holding the capture tables, runs the
crawl into a fresh folder under the shared checkpoint folder and reads the
written tables back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cards import linked_cards
from ..operators.enrich import join_details, join_phone, overlay_sources
from ..operators.ordering import number_rows
from ..session import new_run_folder
from ..sources.captures import Captures
from .crawl import DEFAULT_MAX_PAGES, Crawl, run_crawl
from .current import CurrentTable


def crawl(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES,
          stop_at_empty_page: bool = True, until: str = "listings") -> Crawl:
    return run_crawl(spark, Captures.read(spark, folder), new_run_folder(spark, "crawl"),
                     max_pages=max_pages, stop_at_empty_page=stop_at_empty_page, until=until)


def listings(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """One record per surviving card, stopping at the first empty page; the
    rejects are written next to the listings."""
    return crawl(spark, folder, max_pages, until="rejects").listings


def listings_all_pages(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """The crawl with the stop turned off: every planned page contributes."""
    return crawl(spark, folder, max_pages, stop_at_empty_page=False, until="rejects").listings


def site_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl over every offset the index captures reach, stopping at the
    first empty page."""
    return crawl(spark, folder, None).listings


def site_listings_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every offset the index captures reach, with no stop."""
    return crawl(spark, folder, None, stop_at_empty_page=False).listings


def site_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects of the crawl over every offset the index captures reach."""
    return crawl(spark, folder, None, until="rejects").rejects


def rejects(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Every page, card, listing page and lookup of the crawl that failed or
    was dropped, up to and including the stop page."""
    return crawl(spark, folder, max_pages, until="rejects").rejects


def stop_at_empty_page(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """(stop_page, kept_pages): the first empty planned page and the number
    of pages kept."""
    run = crawl(spark, folder, max_pages, until="pages")
    stop = run.pages.where(F.col("empty")).agg(F.min("page_no").alias("stop_page"))
    return stop.select("stop_page", F.coalesce(F.col("stop_page"), F.lit(run.max_pages).cast("long"))
                       .alias("kept_pages"))


def page_counts(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per planned page: fetched, linked cards, and listings kept."""
    run = crawl(spark, folder, max_pages, until="pages")
    kept = F.when(F.col("page_no") < run.page_limit(), F.col("kept_cards")).otherwise(F.lit(0))
    return run.pages.select("page_no", "fetched", F.col("linked_cards").cast("long"),
                            kept.cast("long").alias("listings"))


def site_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """page_counts over every offset the index captures reach, to watch how
    much of the site the captures cover."""
    return page_counts(spark, folder, None)


def lookup_outcomes(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """How the phone lookup ended: no_token, phone or no_phone."""
    rows = crawl(spark, folder, max_pages).listings
    outcome = (F.when(~F.col("phone_attempted"), F.lit("no_token"))
               .when(F.col("phone").isNotNull(), F.lit("phone"))
               .otherwise(F.lit("no_phone")))
    return rows.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_listings"), F.countDistinct("listing_id").alias("n_ids"))


def ordered_union(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Listings appended in page then card order, with their 0-based row_no."""
    run = crawl(spark, folder, max_pages)
    rows = run.listings.select("page_no", "card_pos", "listing_id")
    numbered = number_rows(rows, ["page_no", "card_pos"], "row_no", f"{run.folder}/ordered")
    return numbered.select("row_no", "page_no", "card_pos", "listing_id")


def drop_media(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Key order and labels of every listing, without gallery or thumbnail."""
    return crawl(spark, folder, max_pages).listings.select("page_no", "card_pos", "field_order", "attributes")


def _unstopped_joins(spark: SparkSession, folder: str, max_pages: int | None,
                     until: str = "listings") -> tuple[Crawl, DataFrame]:
    run = crawl(spark, folder, max_pages, stop_at_empty_page=False, until=until)
    linked = linked_cards(run.table("cards"))
    return run, join_details(linked, run.table("details"))


def join_card_detail(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Linked cards with the header of the page they link to (inner join)."""
    _, joined = _unstopped_joins(spark, folder, max_pages, until="pages")
    return joined.select("page_no", "card_pos", "url", "listing_code", "full_title")


def join_phone_numbers(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Every joined card with its token id, whether a lookup was due, and
    the decoded phone."""
    run, joined = _unstopped_joins(spark, folder, max_pages)
    enriched = join_phone(joined, run.table("lookups"))
    return enriched.select("page_no", "card_pos", F.col("ajax_data.id").alias("id"), "phone_attempted",
                           F.col("lookup_phone").alias("phone"))


def overlay_fields(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Long form of every joined card's record with the source of each value."""
    run, joined = _unstopped_joins(spark, folder, max_pages)
    return overlay_sources(join_phone(joined, run.table("lookups")))


def duplicate_listings(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Listing ids on two or more cards, with their first position."""
    rows = crawl(spark, folder, max_pages).listings
    grouped = rows.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(F.struct("page_no", "card_pos")).alias("first"))
    return grouped.where(F.col("n_rows") >= 2).select(
        "listing_id", "n_rows", F.col("first.page_no").alias("first_page_no"),
        F.col("first.card_pos").alias("first_card_pos"))


def approx_distinct_listings(spark: SparkSession, folder: str,
                             max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct listing ids
    (1% relative standard deviation)."""
    rows = crawl(spark, folder, max_pages).listings
    return rows.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.approx_count_distinct("listing_id", 0.01).cast("double").alias("approx_ids"))


def listing_current_upsert(spark: SparkSession, folder: str,
                           max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Merge the crawl's listings into an empty current-state table keyed by
    listing_id and return the table."""
    run = crawl(spark, folder, max_pages)
    table = CurrentTable(spark, f"{run.folder}/current", key="listing_id")
    table.merge(run.listings)
    return table.read()
